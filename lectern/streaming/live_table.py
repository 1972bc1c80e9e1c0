"""Base classes for streaming jobs that merge micro-batches into a keyed table exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lectern.sources.keyed import KeyedTable
from lectern.sources.locations import Location
from lectern.sources.scratch import materialized

# Readers of a live table must finish within this many batches, after which their snapshot's files are deleted.
RETAINED_VERSIONS = 10


class StreamJob(ABC):
    """A streaming job that stores both its result and its checkpoint under ``path``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = Location(spark, path) / "_checkpoint"

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all input processed so far."""

    @abstractmethod
    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the result. Spark may redeliver the last batch after a restart."""

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if no interval is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.take_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self._checkpoint.path).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        # With a single-batch source, a run that recovers an interrupted batch stops there, so a second run is needed.
        planned, committed = (
            (self._checkpoint / log).names() for log in ("offsets", "commits")
        )
        for _ in range(1 if planned == committed else 2):
            self.follow(stream).awaitTermination()
        return self.read()


class LiveTable(StreamJob):
    """A keyed table that is updated incrementally from a stream.

    The batch ID is committed atomically with the batch's changes, so a redelivered batch is detected and skipped.
    """

    schema: str
    key: list[str]
    # Compact the table once appends have produced more than this many layers.
    max_layers = 16

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, path, self.schema, self.key, buckets)

    def read(self) -> DataFrame:
        return self.table.read()

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.marks.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"got batch {batch_id} after batch {last_batch_id}: the checkpoint is not this table's"
            )
        if batch_id > last_batch_id:
            self.commit(batch, {"batch": batch_id})
        if self.table.layers > self.max_layers:
            self.table.compact(self.combine)
        self.after_commit()
        self.table.folder.expire(RETAINED_VERSIONS)

    @abstractmethod
    def commit(self, batch: DataFrame, marks: dict) -> None:
        """Apply one batch to the table in a single commit that also records the ``marks`` metadata."""

    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple layers into one row per key."""
        return rows

    def after_commit(self) -> None:
        """Publish outputs derived from the table. Must be idempotent, as it may run twice for one batch."""


class LiveAggregate(LiveTable):
    """A live table whose partial aggregates can be merged into the aggregate of the whole input."""

    @abstractmethod
    def summarise(self, batch: DataFrame) -> DataFrame:
        """Compute the partial aggregate of a single batch."""

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def commit(self, batch: DataFrame, marks: dict) -> None:
        with materialized(
            self.summarise(batch).select(self.table.schema.names)
        ) as changes:
            self.table.merge(changes, self._fold, marks=marks)

    def _fold(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return self.combine(self.table.bucketing.dealt(existing.unionByName(changes)))


class LayeredAggregate(LiveAggregate):
    """A merge-on-read aggregate, for large tables where each batch touches too many keys to merge on write.

    Each batch only appends its partial aggregate as a layer. Layers are merged on read and compacted periodically.
    """

    def read(self) -> DataFrame:
        return (
            self.combine(self.table.read())
            if self.table.layers > 1
            else self.table.read()
        )

    def commit(self, batch: DataFrame, marks: dict) -> None:
        self.table.append(self.summarise(batch), marks=marks)
