"""CLI commands that keep streaming tables, change feeds and standby replicas up to date."""

from typing import Literal

from pyspark.sql import SparkSession

from lectern.cli import inputs
from lectern.cli.grades import Store
from lectern.sources.outputs import publish_table
from lectern.streaming import readers, standby
from lectern.streaming.corpus import LiveCooccurrence, LiveLatestWords, LiveWordCounts
from lectern.streaming.enrollment import LivePassRates
from lectern.streaming.feeds import GradeChanges, GradeUpdates
from lectern.streaming.grades import LiveActivity, LiveGrades, LiveLog, LiveStore

# Maps each stream type to its live table class and source reader.
_STREAM_TYPES = {
    "word-counts": (LiveWordCounts, readers.document_stream),
    "latest-words": (LiveLatestWords, readers.document_stream),
    "cooccurrence": (LiveCooccurrence, readers.document_stream),
    "pass-rates": (LivePassRates, readers.line_stream),
    "grades": (LiveGrades, readers.log_stream),
    "grade-changes": (GradeChanges, readers.log_stream),
    "grade-updates": (GradeUpdates, readers.log_stream),
    "store": (LiveStore, readers.log_stream),
    "activity": (LiveActivity, readers.log_stream),
    "log-lines": (LiveLog, readers.log_line_stream),
    "closed-logs": (LiveLog, readers.closed_log_stream),
}
StreamType = Literal[*_STREAM_TYPES]


def follow(
    spark: SparkSession,
    kind: StreamType,
    inbox: str,
    table: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    snapshot: str | None = None,
    stop_words: str | None = None,
    store: Store = "MONGO",
    rows: str | None = None,
) -> None:
    """Stream incoming files into a table every INTERVAL, or run until caught up and optionally copy it to SNAPSHOT."""
    table_cls, read_stream = _STREAM_TYPES[kind]
    extra_args = {
        LiveWordCounts: [inputs.load_analyzer(spark, stop_words)],
        LiveStore: [store, inputs.grade_rows(spark, rows)],
    }
    live_table = table_cls(spark, table, *extra_args.get(table_cls, []))
    paths = inputs.parse_log_paths(inbox) if table_cls is LiveLog else inbox
    stream_df = (
        read_stream(spark, paths)
        if read_stream is readers.log_line_stream
        else read_stream(spark, paths, files_per_batch)
    )
    if interval:
        live_table.follow(stream_df, interval).awaitTermination()
    else:
        live_table.catch_up(stream_df)
    if snapshot:
        publish_table(live_table.read(), snapshot)


def ship_logs(
    spark: SparkSession, routes: list[str], interval: str | None = None
) -> None:
    """Ship new text log entries to standbys, once or every INTERVAL. Each route is STORE=LOG,TABLE,STANDBY_LOG."""
    route_specs = dict(route.partition("=")[::2] for route in routes)
    routes_by_store = {
        store: standby.ShippingRoute(*spec.split(","))
        for store, spec in route_specs.items()
    }
    if interval:
        standby.start_log_shipping(spark, routes_by_store, interval)
        spark.streams.awaitAnyTermination()
    else:
        standby.ship_logs(spark, routes_by_store)
