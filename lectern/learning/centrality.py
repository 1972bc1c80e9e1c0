"""Weighted PageRank of the words in the co-occurrence graph.

The scores solve ``(I - damping * P) x = (1 - damping) / V``. Co-occurrence is symmetric, which makes that system
symmetric and positive definite under the inner product weighted by ``1 / total``. Conjugate gradients therefore
apply, and need about a fifth of the passes over the graph that power iteration does.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from lectern.corpus.cooccurrence import with_totals, word_totals
from lectern.operators.matrices import DenseMatrix, SparseMatrix
from lectern.sources.scratch import IterationCheckpointer, materialize

_MAX_ITERATIONS = 500
# The state matrix has the columns total, score, residual and direction.
_DIRECTION_INDEX = 3


def compute_word_rank(
    neighbor_counts: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return ``word, score`` for a symmetric matrix ``word, neighbor, n``, with relative error at most ``tolerance``.

    The bound holds because the system's inverse is nonnegative: an elementwise residual within ``tolerance`` relative
    to the right-hand side implies an elementwise error within ``tolerance`` relative to the solution.
    """
    matrix = materialize(neighbor_counts)
    totals = word_totals(matrix)
    num_words, total_weight = totals.agg(count("*"), F.sum("total")).first()
    if not num_words:
        return totals.select("word", lit(0.0).alias("score"))
    teleport = (1 - damping) / num_words
    edges = with_totals(matrix, totals)
    transitions = edges.selectExpr(
        "word_id AS row", "neighbor_id AS col", "n / neighbor_total AS value"
    )
    # Scores proportional to the totals are stationary under the random walk, so the initial residual is known.
    score = col("total") * (damping / total_weight)
    residual = teleport - (1 - damping) * score
    state = DenseMatrix.of(totals, array("total", score, residual, residual), 4)
    transition_matrix = SparseMatrix.of(transitions, num_words)
    state_checkpointer = IterationCheckpointer()
    extended_checkpointer = IterationCheckpointer()
    for _ in range(_MAX_ITERATIONS):
        state = state.stored(state_checkpointer.advance)
        # Append P times the search direction as a fifth column. This is the only pass over the graph per iteration.
        extended_state = state.beside(
            transition_matrix.times(state.column(_DIRECTION_INDEX))
        ).stored(extended_checkpointer.advance)
        inner_products = _compute_inner_products(extended_state, damping)
        if inner_products.worst_residual <= tolerance * teleport:
            return totals.join(
                state.rows().selectExpr("id", "vector[1] AS score"), "id"
            ).select("word", "score")
        state = extended_state.transformed(
            _compute_step_coefficients(inner_products, damping)
        )
    raise RuntimeError(
        f"no convergence to a tolerance of {tolerance} in {_MAX_ITERATIONS} passes"
    )


def _compute_inner_products(extended_state: DenseMatrix, damping: float) -> Row:
    """Compute one iteration's weighted inner products and maximum absolute residual.

    ``image`` is the system matrix times the search direction.
    """
    field_names = ["residual_norm", "curvature", "overlap", "image_norm"]

    def aggregate_block(_: int, columns: np.ndarray) -> dict:
        total, _, residual, direction, propagated = columns
        image = direction - damping * propagated
        pairs = [
            (residual, residual),
            (direction, image),
            (residual, image),
            (image, image),
        ]
        return {
            "worst": [np.abs(residual).max()],
            "sums": [[(left * right / total).sum() for left, right in pairs]],
        }

    max_residuals, partial_sums = zip(
        *extended_state.per_block(
            aggregate_block, "worst double, sums array<double>"
        ).collect()
    )
    return Row(
        worst_residual=max(max_residuals),
        **dict(zip(field_names, np.sum(partial_sums, axis=0))),
    )


def _compute_step_coefficients(inner_products: Row, damping: float) -> np.ndarray:
    """Return the coefficients that express the next state as a linear combination of the extended state's columns."""
    step_size = inner_products.residual_norm / inner_products.curvature
    # Derive the new residual norm from the existing inner products to avoid a second aggregation.
    momentum = (
        1
        - step_size
        * (2 * inner_products.overlap - step_size * inner_products.image_norm)
        / inner_products.residual_norm
    )
    total, score, residual, direction, propagated = np.eye(5)
    residual = residual - step_size * (direction - damping * propagated)
    return np.column_stack(
        [
            total,
            score + step_size * direction,
            residual,
            residual + momentum * direction,
        ]
    )
