"""Streaming tables maintained from the stores' operation logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from lectern.grades import audits, reconcile
from lectern.grades.log_text import ENTRY_FIELDS, parse_log
from lectern.grades.model import KEY, PRECEDENCE_ORDER, ROW_COLUMNS, to_clock, of_store
from lectern.operators.picks import last_per_key
from lectern.sources.scratch import materialized
from lectern.sources.tables import SCHEMAS
from lectern.streaming.live_table import LayeredAggregate, LiveAggregate, LiveTable


class LiveGrades(LayeredAggregate):
    """The last-writer-wins grade for each key, maintained from a stream of all stores' log entries.

    A winning DELETE is retained as a hidden tombstone, so that an older, late-arriving SET cannot restore the row.
    """

    schema = SCHEMAS["oplog"]
    key = KEY

    def summarise(self, batch: DataFrame) -> DataFrame:
        return reconcile.get_winning_writes(batch)

    def combine(self, rows: DataFrame) -> DataFrame:
        return reconcile.get_winning_writes(rows)

    def read(self) -> DataFrame:
        return super().read().where("op = 'SET'").select(*ROW_COLUMNS, "store")


class LiveStore(LiveGrades):
    """A store initialized from ``rows`` that applies other stores' writes only if they are strictly newer."""

    def __init__(self, spark: SparkSession, path: str, store: str, rows: DataFrame):
        super().__init__(spark, path)
        self._own = col("store") == store
        null_id = lit(None).cast("bigint")
        seed_entries = of_store(rows, store).withColumns(
            {"op": lit("SET"), "op_id": null_id, "entry_id": null_id}
        )
        self.table.create_if_absent(seed_entries)

    def summarise(self, batch: DataFrame) -> DataFrame:
        return reconcile.get_winning_writes(batch.where(~self._own))

    def combine(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, KEY, [to_clock(), self._own, *PRECEDENCE_ORDER[1:]])

    def read(self) -> DataFrame:
        return super().read().drop("store")


class LiveActivity(LiveAggregate):
    """Hourly operation counts per store. Entries are counted by event time, no matter how late they arrive."""

    schema = "store string, hour_start timestamp_ntz, sets bigint, gets bigint, deletes bigint, other_ops bigint"
    key = ["store", "hour_start"]

    def summarise(self, batch: DataFrame) -> DataFrame:
        return audits.count_hourly_activity(batch)

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(
            *[F.sum(name).alias(name) for name in rows.columns if name not in self.key]
        )


class LiveLog(LiveTable):
    """Entries parsed from a stream of ``store, line`` log rows, deduplicated across all batches with no watermark."""

    schema = "store string, op_id bigint, op string, sid string, course string, grade string, ts string"
    key = ["store", *ENTRY_FIELDS]

    def quarantine(self) -> DataFrame:
        """Return malformed lines and lines from files with no known store, with their reject reasons."""
        return self.table.journal(
            "quarantine", "store string, line string, reject_reason string"
        )

    def commit(self, batch: DataFrame, marks: dict) -> None:
        reason = when(col("store").isNull(), "unknown_store").otherwise(
            col("reject_reason")
        )
        with materialized(
            parse_log(batch).withColumn("reject_reason", reason)
        ) as parsed:
            entries = parsed.where("reject_reason IS NULL").select(self.key)
            rejected = parsed.where("reject_reason IS NOT NULL").select(
                "store", "line", "reject_reason"
            )
            self.table.insert_new(
                entries.distinct(),
                {"quarantine": rejected},
                marks,
                among=_timestamp_pruning_filter(entries),
            )


def _timestamp_pruning_filter(entries: DataFrame) -> Column:
    """Build a filter on the entries' time range. Duplicates share a timestamp, so Parquet can skip files outside it."""
    ts = col("ts")
    min_ts, max_ts, has_null_ts = entries.agg(
        F.min(ts), F.max(ts), bool_or(ts.isNull())
    ).first()
    return ts.between(min_ts, max_ts) | (ts.isNull() & lit(has_null_ts))
