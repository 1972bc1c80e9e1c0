"""Test that block matrix products match NumPy and avoid unnecessary shuffles."""

import numpy as np
from pyspark.sql import functions as F

from lectern.operators import matrices
from lectern.operators.matrices import IDS_PER_BLOCK, DenseMatrix, SparseMatrix
from lectern.session import session_settings
from lectern.sources.buckets import Bucketing
from tests.support import create_df, get_physical_plan


def test_tiled_product_matches_numpy_and_is_copartitioned_with_operand(
    spark, monkeypatch
):
    monkeypatch.setattr(matrices, "_STREAMED_BYTES", 400)
    rng = np.random.default_rng(1)
    ids = [*range(20), *range(1 << 33, (1 << 33) + 10)]
    square = rng.random((30, 30)) * (rng.random((30, 30)) < 0.3)
    tall = rng.random((30, 3))
    square[8:16] = 0
    cells = [
        (ids[row], ids[col], square[row, col]) for row, col in zip(*square.nonzero())
    ]
    with session_settings(spark, {IDS_PER_BLOCK.name: 8}):
        sparse = SparseMatrix.of(
            create_df(spark, "row long, col long, value double", cells), 30
        )
        dense = DenseMatrix.of(
            create_df(spark, "id long, x array<double>", zip(ids, tall.tolist())),
            F.col("x"),
            3,
        )
        materialize_bucketed = Bucketing(["block"], dense.partitions).materialize
        dense = dense.stored(materialize_bucketed)
        stacked = dense.beside(sparse.times(dense).stored(materialize_bucketed))
        actual = dict(stacked.rows().collect())
        expected = np.hstack([tall, square @ tall])
        assert sorted(actual) == ids and sparse.tiles.count() <= 4 * 5
        assert "Exchange" not in get_physical_plan(stacked.blocks)
        np.testing.assert_allclose([actual[row_id] for row_id in ids], expected)
        np.testing.assert_allclose(stacked.gram(), expected.T @ expected)
