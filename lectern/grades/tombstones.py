"""Garbage collection of tombstones.

A DELETE must stay in the logs as a *tombstone* while an older SET could still arrive and resurrect the key.
It can be purged once no store holds the key and every store has logged a write after the deletion, so that all
future writes are newer. The *low watermark*, the minimum of the stores' latest write times, marks that cutoff.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    size,
    struct,
    when,
)

from lectern.functions.values import local_time
from lectern.grades.model import (
    KEY,
    PRECEDENCE_ORDER,
    STORES,
    to_clock,
    is_write,
    select_writes,
)
from lectern.grades.reconcile import max_for_store
from lectern.operators.joins import lookup_join
from lectern.sources.outputs import publish_table, publishing


def get_low_watermark(log: DataFrame) -> datetime | None:
    """Return the minimum of the stores' latest write times, or None if any store has no writes."""
    latest_clocks = (
        select_writes(log)
        .agg(*[max_for_store(store, col("clock")) for store in STORES])
        .first()
    )
    return None if None in tuple(latest_clocks) else min(latest_clocks)


def find_tombstones(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``sid, course, deleted_at, waiting_for, purged, removed`` for each key whose winning write is a DELETE.

    ``waiting_for`` lists the stores whose last logged write of the key is a SET, or whose row predates the deletion.
    A key is ``purged`` if that list is empty and it was deleted before the low watermark. All its writes then count
    as ``removed``.
    """
    write = struct(*PRECEDENCE_ORDER, "op", "ts")
    watermark = get_low_watermark(log)
    last_writes = [max_for_store(store, write) for store in STORES]
    by_key = (
        select_writes(log)
        .groupBy(KEY)
        .agg(F.max(write).alias("winner"), count("*").alias("writes"), *last_writes)
    )
    row_clocks = [
        F.min(when(col("store") == store, to_clock())).alias(f"{store}_row")
        for store in STORES
    ]
    deleted = by_key.where("winner.op = 'DELETE'").join(
        rows.groupBy(KEY).agg(*row_clocks), KEY, "left"
    )

    def flag_if_lagging(store: str) -> Column:
        return when(expr(f"{store}.op = 'SET' OR {store}_row < winner.clock"), store)

    lagging_stores = array_compact(array(*map(flag_if_lagging, sorted(STORES))))
    is_before_watermark = (
        lit(False) if watermark is None else col("winner.clock") < local_time(watermark)
    )
    is_purgeable = is_before_watermark & (size(lagging_stores) == 0)
    return deleted.select(
        *KEY,
        col("winner.ts").alias("deleted_at"),
        lagging_stores.alias("waiting_for"),
        is_purgeable.alias("purged"),
        when(is_purgeable, col("writes")).otherwise(0).alias("removed"),
    )


def drop_purged_writes(log: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Drop the writes of the keys marked as purged in a materialized ``find_tombstones`` result. GETs are kept."""
    flagged = lookup_join(
        log, tombstones.where("purged").select(*KEY, "purged"), KEY, "left"
    )
    return flagged.where(~(col("purged") & is_write()).eqNullSafe(True)).select(
        log.columns
    )


def purge(log: DataFrame, rows: DataFrame, output_path: str) -> DataFrame:
    """Publish ``tombstones`` and ``logs.parquet`` (partitioned by store) to ``output_path``; return the tombstones.

    All logs are published in one atomic rename, and the inputs are not modified. A failure therefore cannot leave
    only some of the logs purged, which would let a merge resurrect a deleted key.
    """
    spark = log.sparkSession
    with publishing(spark, output_path) as staging_path:
        tombstones = publish_table(
            find_tombstones(log, rows), f"{staging_path}/tombstones"
        )
        drop_purged_writes(log, tombstones).write.parquet(
            f"{staging_path}/logs.parquet", partitionBy="store"
        )
    return spark.read.parquet(f"{output_path}/tombstones")
