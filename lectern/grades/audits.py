"""Replication health checks based on the operation logs."""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    struct,
    when,
)

from lectern.grades.model import (
    KEY,
    PRECEDENCE_ORDER,
    REPLAY_ORDER,
    STORE_KEY,
    STORES,
    is_write,
    select_writes,
)
from lectern.grades.replay import get_surviving_sets
from lectern.operators.joins import lookup_join
from lectern.operators.sequences import Sequences, max_before, lag, running_count
from lectern.sources.scratch import materialize


def find_stale_reads(log: DataFrame) -> DataFrame:
    """Return the GETs that a store served before it had logged the latest write for the key.

    ``seen_ts`` is the latest preceding write in the store's own log; ``newest_ts`` is the latest write in any log
    at the time of the read. Both are running maxima, which avoids joining a key's reads to its writes.
    """
    is_read = col("op") == "GET"
    events_df = log.where(col("ts").isNotNull() & (is_read | is_write()))
    events_df = events_df.select("entry_id", *STORE_KEY, "ts", is_read.alias("read"))
    latest_write_ts = max_before(when(~col("read"), col("ts")))
    reads_df = materialize(
        Sequences.of(events_df, STORE_KEY, ["entry_id"])
        .scan(seen_ts=latest_write_ts)
        .rows.where("read")
    )
    timeline_df = reads_df.unionByName(
        events_df.where("NOT read").drop("store"), allowMissingColumns=True
    )
    with_latest_df = (
        Sequences.of(timeline_df, KEY, ["ts", "read", "entry_id"])
        .scan(newest_ts=latest_write_ts)
        .rows
    )
    stale_df = with_latest_df.where(
        "read AND newest_ts IS NOT NULL AND (seen_ts IS NULL OR seen_ts < newest_ts)"
    )
    return stale_df.select(
        "entry_id", *STORE_KEY, col("ts").alias("read_ts"), "seen_ts", "newest_ts"
    )


def find_write_conflicts(log: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return consecutive writes to a key within ``within_seconds`` that differ in both store and resulting grade.

    Last-writer-wins silently discards the earlier write of each pair.
    """
    writes_df = (
        select_writes(log)
        .where("ts IS NOT NULL")
        .select(*KEY, *PRECEDENCE_ORDER, "grade")
    )
    previous_write = lag(struct("entry_id", "store", "grade", "clock"))
    pairs_df = (
        Sequences.of(writes_df, KEY, PRECEDENCE_ORDER).scan(loser=previous_write).rows
    )
    conflicts_df = pairs_df.where("store != loser.store AND NOT grade <=> loser.grade")
    return conflicts_df.selectExpr(
        "entry_id AS winner_entry_id",
        "loser.entry_id AS loser_entry_id",
        *KEY,
        "grade AS winner_grade",
        "loser.grade AS loser_grade",
        "CAST(CAST(clock - loser.clock AS DECIMAL(19, 6)) * 1000000 AS BIGINT) AS gap_micros",
    ).where(col("gap_micros") <= within_seconds * 1_000_000)


def find_resurrected_keys(log: DataFrame) -> DataFrame:
    """Return rows that remain after replaying a store's own log even though the key's latest write is a DELETE."""
    writes_df = select_writes(log)
    latest_df = writes_df.groupBy(STORE_KEY).agg(
        F.max(when(col("op") == "SET", col("clock"))).alias("set_clock"),
        F.max(when(col("op") == "DELETE", col("clock"))).alias("delete_clock"),
        F.max(when(col("op") == "DELETE", col("ts"))).alias("deleted_at"),
    )
    deleted_df = materialize(
        latest_df.where("delete_clock > set_clock").select(*STORE_KEY, "deleted_at")
    )
    resurrected_df = get_surviving_sets(
        lookup_join(writes_df, deleted_df, STORE_KEY), STORE_KEY, REPLAY_ORDER
    )
    return resurrected_df.select(*STORE_KEY, "grade", "ts", "deleted_at")


def count_replication_gaps(log: DataFrame) -> DataFrame:
    """For each (source, target) pair of stores, count the distinct source changes missing from the target's log.

    Each change is aggregated to a bitmask of the stores that logged it, which avoids joining the logs.
    """
    bits = {store: 1 << i for i, store in enumerate(STORES)}
    store_bit = coalesce(
        *[when(col("store") == store, bit) for store, bit in bits.items()]
    )
    changes_df = (
        select_writes(log)
        .groupBy(*KEY, "grade", "ts")
        .agg(bit_or(store_bit).alias("holders"))
    )
    per_key_aggs, total_aggs = [], []
    for source, target in permutations(STORES, 2):
        pair = f"{source}_{target}"
        is_missing = f"holders & {bits[source] | bits[target]} = {bits[source]}"
        per_key_aggs.append(
            f"struct(count_if(holders & {bits[source]} > 0) AS changes, count_if({is_missing}) AS missing,"
            f" min(ts) FILTER (WHERE {is_missing}) AS oldest) AS {pair}"
        )
        total_aggs.append(
            f"struct('{source}' AS source, '{target}' AS target, zeroifnull(sum({pair}.changes)) AS changes,"
            f" zeroifnull(sum({pair}.missing)) AS missing, count_if({pair}.missing > 0) AS missing_keys,"
            f" min({pair}.oldest) AS oldest_missing)"
        )
    per_key_df = changes_df.groupBy(KEY).agg(*map(expr, per_key_aggs))
    return per_key_df.agg(array(*map(expr, total_aggs)).alias("pairs")).select(
        inline("pairs")
    )


def summarize_log_runs(log: DataFrame) -> DataFrame:
    """Split each store's log into runs wherever ``op_id`` decreases, and count the anomalies in each run.

    ``repeats`` counts duplicate IDs, ``lost`` counts skipped IDs, and ``late`` counts out-of-order entries, whose
    timestamp is older than that of a preceding entry in the run.
    """
    entries = Sequences.of(
        log.select("store", "entry_id", "op_id", "ts"), ["store"], ["entry_id"]
    )
    entries = entries.scan(last_op_id=lag(col("op_id")))
    entries = entries.scan(
        run_no=running_count(expr("last_op_id IS NULL OR op_id < last_op_id"))
    )
    # run_no never decreases, so the running max of (run_no, ts) holds the current run's latest timestamp, if any.
    run_and_ts = when(col("ts").isNotNull(), struct("run_no", "ts"))
    duplicate_count = count_if(col("op_id") == col("last_op_id"))
    return (
        entries.scan(newest=max_before(run_and_ts))
        .rows.groupBy("store", "run_no")
        .agg(
            F.min("entry_id").alias("first_entry_id"),
            count("*").alias("entries"),
            duplicate_count.alias("repeats"),
            (F.max("op_id") - F.min("op_id") + 1 - count("*") + duplicate_count).alias(
                "lost"
            ),
            count_if(run_and_ts < col("newest")).alias("late"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )


def count_hourly_activity(log: DataFrame) -> DataFrame:
    """Count ``sets``, ``gets``, ``deletes`` and ``other_ops`` per store and hour, excluding null timestamps."""
    # Unlike date_trunc, this does not convert through the session time zone.
    hour_start = expr(
        "CAST(CAST(ts AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(ts))"
    )
    op_by_column = {"sets": "SET", "gets": "GET", "deletes": "DELETE"}
    return (
        log.where("ts IS NOT NULL")
        .groupBy("store", hour_start.alias("hour_start"))
        .agg(
            *[
                count_if(col("op") == op).alias(name)
                for name, op in op_by_column.items()
            ],
            count_if(~col("op").isin(*op_by_column.values())).alias("other_ops"),
        )
    )
