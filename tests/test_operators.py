"""Test that the skew-safe operators match their built-in equivalents and split hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lag, lead, rank

from lectern.grades import replay
from lectern.operators import sequences
from lectern.operators.joins import SALT, Lookup, Salting, lookup_join
from lectern.operators.picks import top_per_key
from lectern.operators.sequences import SEGMENT, Sequences
from lectern.session import BROADCAST_BYTES, session_settings
from lectern.sources.scratch import materialize
from tests.store_model import Store, Write
from tests.support import assert_same_rows, create_df, get_physical_plan

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 500) END AS key"
    value_expr = (
        "if(id % 7 = 0 OR id BETWEEN 2000 AND 4000, NULL, hash(id) % 1000) AS value"
    )
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            key_expr, "nullif(id DIV 50, 20) AS day", "id", value_expr
        )
    )


@pytest.mark.parametrize("split", [False, True], ids=["whole keys", "split keys"])
def test_scans_match_window_functions(request, skewed, split):
    if split:
        request.getfixturevalue("large_scale_plans")
    value = col("value")
    window = Window.partitionBy("key").orderBy("day", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    scanned = Sequences.of(skewed, ["key"], ["day", "id"]).scan(
        previous=sequences.lag(value),
        following=sequences.lead(value),
        highest=sequences.max_before(value),
        lowest=sequences.min_before(value),
        positives=sequences.running_count(value > 0),
    )
    expected = skewed.select(
        "*",
        *[function.over(window) for function in (lag(value), lead(value))],
        *[function.over(preceding_window) for function in (F.max(value), F.min(value))],
        count_if(value > 0).over(window),
    )
    assert scanned.any_hot == split
    assert_same_rows(scanned.rows, expected)


def test_chained_scan_skips_segments_emptied_by_filter(skewed, large_scale_plans):
    sparse_filter = col("id") % 1500 == 0
    chained = (
        Sequences.of(skewed, ["key"], ["id"])
        .scan(n=sequences.row_number())
        .where(sparse_filter)
    )
    neighbors_df = chained.scan(
        last=sequences.lag(col("n")), next=sequences.lead(col("n"))
    ).rows
    expected = [(None, 1, 501), (1, 501, 1001), (501, 1001, 1501), (1001, 1501, None)]
    assert_same_rows(neighbors_df.select("last", "n", "next"), expected)


def test_hot_key_is_spread_across_segments_and_salts(skewed, large_scale_plans):
    segment_counts = (
        Sequences.of(skewed, ["key"], ["id"]).segmented.groupBy("key", SEGMENT).count()
    )
    salt_counts = Salting(skewed, ["key"]).scatter(skewed).groupBy("key", SALT).count()
    assert max(row["count"] for row in segment_counts.collect()) < NUM_ROWS / 8
    assert max(row["count"] for row in salt_counts.collect()) < NUM_ROWS / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_scale_plans, how):
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("2", 3), (None, 4), ("absent", 5)],
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, ["key"], how))


@pytest.mark.parametrize("k, cut_early_by", [(3, "Partial"), (1500, "_task")])
def test_top_per_key_prunes_rows_before_shuffling_by_key(skewed, k, cut_early_by):
    top_df = top_per_key(skewed, ["key"], [desc("id")], k)
    ranked_df = skewed.withColumn(
        "place", rank().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert cut_early_by in get_physical_plan(top_df)
    assert_same_rows(top_df, ranked_df.where(col("place") <= k))


def test_broadcast_threshold_uses_uncompressed_lookup_size(spark):
    compressible_df = materialize(
        spark.range(100).selectExpr("id", "repeat('x', 10000) AS text")
    )
    with session_settings(spark, {BROADCAST_BYTES.name: 500_000}):
        assert Lookup.of(compressible_df.select("id")).fits_broadcast
        assert not Lookup.of(compressible_df).fits_broadcast


@pytest.mark.parametrize("seed, drift", [(1, 0.0), (2, 0.3), (3, -0.3)])
def test_segmented_replay_matches_sequential_replay(
    spark, large_scale_plans, monkeypatch, seed, drift
):
    rng = random.Random(seed)
    timestamps = [int(1000 + n * drift) + rng.randrange(12) for n in range(2000)]
    log = [
        Write(rng.choice(["SET", "DELETE"]), rng.choice([0, 0, 1, n % 97]), "A", ts, n)
        for n, ts in enumerate(timestamps)
    ]
    store = Store(None).merge(log)
    writes_df = create_df(
        spark, "op string, key int, grade string, clock bigint, n int", log
    )
    monkeypatch.setattr(replay, "_CHUNK_STEPS", 7)
    replayed_df = replay.replay_newer_wins(writes_df, ["key"], ["n"])
    assert "Arrow" not in get_physical_plan(replayed_df)
    assert_same_rows(replayed_df.where("applied").drop("applied"), store.log)
    last_applied = {write.key: write for write in store.log}
    assert_same_rows(
        replay.get_surviving_sets(writes_df, ["key"], ["n"]).select(writes_df.columns),
        map(last_applied.get, store.rows),
    )
