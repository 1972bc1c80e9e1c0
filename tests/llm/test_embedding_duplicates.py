import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from lectern.llm import queries
from lectern.llm.embedding_duplicates import (
    IndexOptions,
    find_embedding_duplicates,
    compute_edge_recall,
)
from lectern.llm.quantizer import Quantizer, scalar_dequantize, scalar_quantize
from lectern.llm.tiles import TILE_SIZE, split_oversized_cells
from lectern.session import session_settings
from lectern.sources.scratch import materialize
from tests.llm.corpus import add_conflicting_columns
from tests.llm.graphs import min_reachable_ids
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    read_table_rows,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines[:, None] ** 2)


def brute_force_duplicates(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(ids), dtype=bool)
    group_ids = min_reachable_ids(adjacency, ids)
    return [
        (n, int(degree), group_id, n == group_id)
        for n, degree, group_id in zip(ids, adjacency.sum(axis=1), group_ids)
    ]


def test_sample_with_injected_duplicates_matches_brute_force(
    spark, small_tables, tmp_path
):
    rng = np.random.default_rng(0)
    sample = np.array(
        [row.embedding for row in read_table_rows(small_tables, "embeddings")]
    )
    injected = rotate_vectors(
        rng,
        normalize_vectors(sample[[*range(20)] * 3]),
        rng.choice([0.9, 0.995, 0.999], 60),
    )
    vectors = np.vstack([sample, injected])
    pq.write_table(
        create_arrow_table(VECTOR_SCHEMA, enumerate(vectors.tolist())),
        tmp_path / "embeddings.parquet",
    )
    expected = brute_force_duplicates(list(range(len(vectors))), vectors)
    assert sum(degree for _, degree, _, _ in expected) > 100
    assert_same_rows(queries.embedding_groups(spark, str(tmp_path)), expected)


def test_exhaustive_probing_is_exact_with_dense_clusters_and_exact_duplicates(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(300, 6)))
    cluster = rotate_vectors(rng, base[[0] * 200], rng.uniform(0.96, 1, 200))
    vectors = np.vstack([base, cluster, cluster[[0] * 100], 7 * base[:20]])
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    options = IndexOptions(600, math.inf)
    with session_settings(spark, {TILE_SIZE.name: 50}):
        assert_same_rows(
            find_embedding_duplicates(df, options=options),
            brute_force_duplicates(list(range(len(vectors))), vectors),
        )


def test_recall_for_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base, rotate_vectors(rng, base, rng.uniform(0.945, 0.96, len(base)))]
    )
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result_df = materialize(find_embedding_duplicates(df))
    actual = result_df.toPandas().sort_values("vec_id")
    true_degrees = np.array(
        [
            degree
            for _, degree, _, _ in brute_force_duplicates(
                list(range(len(vectors))), vectors
            )
        ]
    )
    assert (
        actual.n_links <= true_degrees
    ).all() and actual.n_links.sum() >= 0.99 * true_degrees.sum() > 2000
    first_half_df = result_df.where("vec_id < 2000")
    assert (
        compute_edge_recall(df, first_half_df, every=2)
        == actual.n_links[:2000:2].sum() / true_degrees[::2].sum()
    )


@pytest.mark.parametrize("deviations, recall", [(math.inf, 1.0), (3.0, 0.95)])
def test_recall_for_clustered_vectors_in_split_inverted_lists(
    spark, deviations, recall
):
    rng = np.random.default_rng(3)
    vectors = rotate_vectors(
        rng,
        normalize_vectors(rng.normal(size=(150, 32)))[[*range(150)] * 20],
        rng.uniform(0.95, 0.99, 3000),
    )
    # A training sample this small yields only three inverted lists.
    df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    options = IndexOptions(20 * 32, deviations)
    with session_settings(spark, {TILE_SIZE.name: 60}):
        actual = (
            find_embedding_duplicates(df, options=options)
            .toPandas()
            .sort_values("vec_id")
        )
    true_degrees = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert (
        actual.n_links <= true_degrees
    ).all() and actual.n_links.sum() >= recall * true_degrees.sum() > 10_000


def test_two_level_split_prunes_most_candidates_but_keeps_pairs_within_radius(spark):
    quantized, _ = scalar_quantize(
        normalize_vectors(np.random.default_rng(4).normal(size=(3000, 4)))
    )
    list_ids = (np.arange(len(quantized)) < 10).astype(int)
    member_flags = (True, False)
    rows = [
        (int(list_ids[n]), n, is_member, row.tobytes())
        for n, row in enumerate(quantized)
        for is_member in member_flags
    ]
    entries_df = create_df(
        spark, "cell long, node long, is_member boolean, rounded binary", rows
    )
    with session_settings(spark, {TILE_SIZE.name: 8}):
        split = split_oversized_cells(entries_df, len(quantized), reach=0.1).toPandas()
    members = split[split.is_member]
    candidate_pairs = members.merge(split[~split.is_member], on="cell")
    pair_counts = np.zeros((len(quantized), len(quantized)), int)
    np.add.at(pair_counts, (candidate_pairs.node_x, candidate_pairs.node_y), 1)
    same_list = list_ids[:, None] == list_ids
    near = (
        scalar_dequantize(quantized) @ scalar_dequantize(quantized).T >= 1 - 0.1**2 / 2
    )
    assert (
        sorted(members.node) == list(range(len(quantized)))
        and members.cell.value_counts().max() <= 32
    )
    assert (
        pair_counts.max() == 1
        and pair_counts[near & same_list].all()
        and not pair_counts[~same_list].any()
        and pair_counts.mean() < 0.03
    )


def test_scalar_quantization_preserves_direction():
    vectors = normalize_vectors(np.random.default_rng(5).normal(size=(200, 768)))
    quantized, errors = scalar_quantize(vectors)
    assert quantized.nbytes == vectors.size and errors.max() < 0.02
    assert (scalar_dequantize(quantized.view(np.uint8)) * vectors).sum(
        axis=1
    ) == pytest.approx(1 - errors**2 / 2)


def test_lookup_table_distances_are_within_quantization_error():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(3000, 30)))
    quantizer = Quantizer.fit(vectors, lists=1)
    codes, errors = quantizer.encode(vectors, np.zeros(len(vectors), int))
    estimates = np.sqrt(quantizer.squared_distances(vectors[:50], 0, codes))
    exact = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    assert codes.shape == (3000, 8) and errors.mean() < 0.35
    assert (abs(estimates - exact) <= errors[:, None] + 1e-4).all()


def test_handles_invalid_and_edge_case_vectors(spark):
    isolated = [None, [], [0.0, -0.0], [0.0, 0.0], [-1.0, 0.0]]
    isolated += [[1.0, None], [1.0, None], [math.nan, 1.0], [math.inf, 0.0]]
    rows = [*enumerate(isolated, 10), (None, None), (5, [1.0, 0.0, 0.0])]
    rows += [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [1.0, 0.1]),
        (3, [1.0, 0.1]),
        (None, [1.0, 0.0]),
    ]
    expected = [(n, 0, n, True) for n, _ in rows[:-5]] + [
        (n, 4, 1, n == 1) for n, _ in rows[-5:]
    ]
    df = add_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "node", "digest", "kept"
    )
    assert_same_rows(find_embedding_duplicates(df), expected)


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, 0, 1, True)])])
def test_handles_empty_or_all_null_input(spark, rows, expected):
    assert_same_rows(
        find_embedding_duplicates(create_df(spark, VECTOR_SCHEMA, rows)), expected
    )
