"""Change data feeds of the reconciled grades for downstream systems, driven by the stores' operation logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from lectern.grades.model import KEY, PRECEDENCE_ORDER, ROW_COLUMNS, select_writes
from lectern.grades.replay import build_replay_steps
from lectern.operators.picks import last_per_key
from lectern.operators.sequences import Sequences, max_before
from lectern.session import session_settings
from lectern.sources.locations import Location
from lectern.sources.lookups import found
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import materialized
from lectern.sources.tables import SCHEMAS, empty_table
from lectern.streaming.live_table import LiveTable, StreamJob

_CHANGES_SCHEMA = (
    "entry_id bigint, store string, sid string, course string, action string, "
    "old_grade string, new_grade string, ts timestamp_ntz"
)
_UPDATES_SCHEMA = SCHEMAS["oplog"] + ", batch bigint"
# The state holds a row for every key ever written, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class GradeChanges(LiveTable):
    """A CDC feed with the old and new grade for every write that changes its key's last-writer-wins grade.

    Entries must arrive in ascending ``entry_id`` order, which makes the feed independent of batch boundaries. The table
    holds the winning write per key, including tombstones, and each batch appends to the feed in the same commit.
    """

    schema = SCHEMAS["oplog"]
    key = KEY

    def read(self) -> DataFrame:
        """Return ``entry_id, store, sid, course, action, old_grade, new_grade, ts`` per insert, update and delete."""
        return self.table.journal("feed", _CHANGES_SCHEMA)

    def commit(self, batch_df: DataFrame, marks: dict) -> None:
        write_struct = struct(*PRECEDENCE_ORDER, "grade")
        old_grade = col("beaten.grade")
        new_grade = col("grade")
        action = (
            when(old_grade.isNull(), "insert")
            .when(new_grade.isNull(), "delete")
            .otherwise("update")
        )
        change_columns = {
            "action": action,
            "old_grade": old_grade,
            "new_grade": new_grade,
        }
        with found(self.table, select_writes(batch_df)) as existing_df:
            write_sequences = Sequences.of(
                build_replay_steps(select_writes(existing_df), select_writes(batch_df)),
                KEY,
                ["replayed", "entry_id"],
            )
            winning_writes_df = write_sequences.scan(
                beaten=max_before(write_struct)
            ).rows.where(greatest("beaten", write_struct) == write_struct)
            with materialized(winning_writes_df.where("replayed")) as applied_writes_df:
                changes_df = (
                    applied_writes_df.where(~old_grade.eqNullSafe(new_grade))
                    .withColumns(change_columns)
                    .select(self.read().columns)
                )
                updates_df = last_per_key(
                    applied_writes_df.select(self.table.schema.names), KEY, ["entry_id"]
                )
                self.table.merge(updates_df, _upsert_rows, {"feed": changes_df}, marks)


class GradeUpdates(StreamJob):
    """Emits the current winning write for each key written in a micro-batch. Entries may arrive out of order.

    Winning writes are kept in Spark's state store by a streaming aggregation in update mode. The cost of a batch
    therefore depends only on its own keys, not on the total state size, and partial aggregation reduces a hot key to
    one row per task. The feed is a plain Parquet table partitioned by ``batch``; each partition is written atomically.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._feed = Location(spark, path)

    def read(self) -> DataFrame:
        """Return the emitted log entries, each with the ``batch`` after which it was the winning write for its key."""
        spark, path = self._feed.spark, self._feed.path
        return (
            spark.read.schema(_UPDATES_SCHEMA).parquet(path)
            if self._feed.exists()
            else empty_table(spark, _UPDATES_SCHEMA)
        )

    def grades(self) -> DataFrame:
        """Return the ``sid, course, grade, ts, store`` snapshot that a consumer gets by applying the whole feed."""
        return (
            last_per_key(self.read(), KEY, ["batch"])
            .where("op = 'SET'")
            .select(*ROW_COLUMNS, "store")
        )

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        winning_write = F.max(struct(*PRECEDENCE_ORDER, "op", "grade", "ts")).alias(
            "winner"
        )
        winning_writes_df = (
            select_writes(stream_df)
            .groupBy(KEY)
            .agg(winning_write)
            .select(*KEY, "winner.*")
            .drop("clock")
        )
        with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
            return super().follow(winning_writes_df, trigger_interval)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partition = self._feed / f"batch={batch_id}"
        if partition.exists():
            # The state store only advances if the batch is evaluated, so run it against the noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish_table(batch_df, partition.path)


def _upsert_rows(rows: DataFrame, news: DataFrame) -> DataFrame:
    return rows.join(news.select(KEY).hint("merge"), KEY, "left_anti").unionByName(news)
