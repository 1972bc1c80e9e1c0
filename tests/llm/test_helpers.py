import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lectern.llm import parcels
from lectern.llm.arrays import cumulative_scan, group_sorted_runs
from lectern.llm.components import EDGES_PER_TASK, connected_components
from lectern.llm.ordering import RANGE_ID, with_range_id, with_exclusive_prefix_sum
from lectern.llm.vectorized import rebatch_by_text_bytes
from lectern.session import MIN_SPLIT_ROWS, session_settings
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def test_cumulative_scan_carries_across_chunk_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    sums_df = create_df(
        spark, "values array<int>", [(values,) for values in arrays]
    ).select(cumulative_scan(col("values")))
    assert_same_rows(sums_df, [(list(accumulate(values)),) for values in arrays])


def test_group_sorted_runs_groups_equal_values(spark):
    df = create_df(spark, "values array<int>", [([3, 1, 3, 2, 1, 3],), ([],)])
    assert_same_rows(
        df.select(group_sorted_runs(col("values"), lambda value: value)),
        [([[1, 1], [2], [3, 3, 3]],), ([],)],
    )


def test_prefix_sum_handles_hot_key_split_across_tasks(spark):
    rows = [
        (["hot", None, f'é"{n % 40}'][n % 3], n * 7919 % 6000, n % 5)
        for n in range(6000)
    ]
    df = create_df(spark, "key string, place long, amount long", rows)
    running_totals = Counter()
    expected = []
    for key, position, amount in sorted(rows, key=lambda row: row[1]):
        expected.append((key, position, amount, running_totals[key]))
        running_totals[key] += amount
    for split_rows in (1, 50_000):
        with session_settings(spark, {MIN_SPLIT_ROWS.name: split_rows}):
            totals_df = with_exclusive_prefix_sum(
                df, "total", col("amount"), ["key"], ["place"]
            )
        assert (RANGE_ID in get_physical_plan(totals_df)) == (split_rows == 1)
        assert_same_rows(totals_df, expected)
    assert (
        with_range_id(df, ["key", "place"])
        .groupBy(RANGE_ID)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )


def test_connected_components_handles_chains_and_stars_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(200, 260)]
        + [(-5, -5), (-(2**63), 2**63 - 1)]
    )
    random.Random(0).shuffle(edges)
    with session_settings(
        spark,
        {EDGES_PER_TASK.name: 40, "spark.sql.execution.arrow.maxRecordsPerBatch": 40},
    ):
        roots_df = connected_components(create_df(spark, "a long, b long", edges * 2))
        components = collect_sorted_rows(
            roots_df.groupBy("root").agg(F.min("node"), count("*")).drop("root")
        )
    assert_same_rows(components, [(0, 151), (200, 61), (-5, 1), (-(2**63), 2)])


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), max_size=5))
def test_varint_encoding_round_trips(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = np.cumsum([0, *map(len, segments)])[:-1]
    decoded_values, decoded_offsets = parcels.decode_varints(
        parcels.encode_varints(values, offsets)
    )
    assert (
        decoded_values.tolist() == values.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_distinct_keys_are_exact_despite_hash_collisions(monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(parcels, "scrambled", lambda values: values % 3)
    keys = np.random.default_rng(0).integers(0, 6, (500, 3))
    unique, inverse = parcels.distinct(keys)
    assert (
        len(unique) == len(np.unique(keys, axis=0)) and (unique[inverse] == keys).all()
    )


def test_rebatch_by_text_bytes_never_splits_a_text():
    texts = ["aaaa", None, "b" * 50, "", "cccc", "dddd", "e"]
    batches = [pa.record_batch({"text": chunk}) for chunk in (texts[:5], texts[5:])]
    assert [
        batch["text"].to_pylist() for batch in rebatch_by_text_bytes(batches, 10)
    ] == [texts[:3], texts[3:6], texts[6:]]
