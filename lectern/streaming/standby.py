"""Log shipping: maintain a standby replica for failover by tailing a store's text log across rotations."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from lectern.grades.commands import apply_changes
from lectern.grades.log_text import format_log_line, parse_log
from lectern.grades.model import EPOCH, KEY, ROW_COLUMNS, validate_stores, select_writes
from lectern.grades.replay import build_replay_steps, replay_newer_wins
from lectern.operators.joins import union_all
from lectern.operators.picks import last_per_key
from lectern.operators.sequences import Sequences, row_number
from lectern.session import run_concurrently
from lectern.sources.growing_text import AppendOnlyText
from lectern.sources.lookups import found
from lectern.sources.scratch import materialized
from lectern.streaming.live_table import LiveTable
from lectern.streaming.tail import tail

_POSITION_COLUMNS = ["path", "position"]
_FILE_ORDER = ["generation", *_POSITION_COLUMNS]
_ROW_SCHEMA = "sid string, course string, grade string, ts string"
_ENTRY_SCHEMA = f"op_id bigint, op string, {_ROW_SCHEMA}, applied boolean, path string, position bigint"
_REJECTED_SCHEMA = "path string, position bigint, line string, reject_reason string"


class Standby(LiveTable):
    """An initially empty replica that replays writes from a ``tail`` stream in file order, applying only newer ones.

    Timestamps are stored and compared as strings. A DELETE leaves no tombstone. Every write, applied or not, gets the
    next ``op_id`` and is appended to the standby's own text log at ``log_path``, which another standby can tail.
    """

    schema = _ROW_SCHEMA
    key = KEY

    def __init__(self, spark: SparkSession, path: str, log_path: str):
        super().__init__(spark, path)
        self._text = AppendOnlyText(spark, log_path)

    def entries(self) -> DataFrame:
        """Return all replayed writes with their new ``op_id``, ``applied`` flag and source file position."""
        return self.table.journal("log", _ENTRY_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return malformed lines with their file positions and reject reasons."""
        return self.table.journal("quarantine", _REJECTED_SCHEMA)

    def commit(self, batch: DataFrame, marks: dict) -> None:
        clock = coalesce("ts", lit(EPOCH.isoformat()))
        is_rejected = col("reject_reason").isNotNull()
        with materialized(
            parse_log(batch).withColumn("line", when(is_rejected, col("line")))
        ) as parsed:
            writes = select_writes(
                parsed.select(*_FILE_ORDER, "op", *ROW_COLUMNS), clock
            )
            rejected = parsed.where(is_rejected).select(
                *_POSITION_COLUMNS, "line", "reject_reason"
            )
            with found(self.table, writes) as existing:
                history = replay_newer_wins(
                    build_replay_steps(existing.withColumn("clock", clock), writes),
                    KEY,
                    ["replayed", *_FILE_ORDER],
                )
                with materialized(history.where("replayed")) as replayed:
                    self._apply(replayed, rejected, marks)

    def after_commit(self) -> None:
        # The text log lags by at most one batch, unless it was lost and must be rebuilt from all batches.
        batches = self.table.folder.parts.get("log", [])
        folder = self.table.folder
        pending = (
            batches[-1:]
            if self._text.length >= self.table.marks["earlier_entries"]
            else batches
        )
        line = format_log_line(col("ts")).alias("line")
        self._text.extend(
            folder.read_folders(pending, _ENTRY_SCHEMA).select(
                col("op_id").alias("line_no"), line
            )
        )

    def _apply(self, replayed: DataFrame, rejected: DataFrame, marks: dict) -> None:
        last_op_id = self.table.marks.get("entries", 0)
        numbered = Sequences.of(replayed, ["replayed"], _FILE_ORDER).scan(
            number=row_number()
        )
        entries = numbered.rows.selectExpr(
            f"{last_op_id} + number AS op_id",
            "op",
            *ROW_COLUMNS,
            "applied",
            *_POSITION_COLUMNS,
        )
        changes = last_per_key(replayed.where("applied"), KEY, _FILE_ORDER)
        counts = {"earlier_entries": last_op_id, "entries": last_op_id + numbered.size}
        self.table.merge(
            changes,
            apply_changes,
            {"log": entries, "quarantine": rejected},
            marks | counts,
        )


class ShippingRoute(NamedTuple):
    """The paths of a store's source log and of its standby's table and output log."""

    log: str
    standby_table: str
    standby_log: str


def ship_logs(spark: SparkSession, routes: Mapping[str, ShippingRoute]) -> DataFrame:
    """Replay each store's log into its standby up to the last complete line, and return all their ``entries``."""
    standbys = _open_standbys(spark, routes)
    run_concurrently(
        spark,
        *[
            partial(standbys[store].catch_up, tail(spark, route.log))
            for store, route in routes.items()
        ],
    )
    return union_all(
        standby.entries().select(lit(store).alias("store"), "*")
        for store, standby in standbys.items()
    )


def start_log_shipping(
    spark: SparkSession, routes: Mapping[str, ShippingRoute], interval: str
) -> list[StreamingQuery]:
    """Start one streaming query per store that ships new log lines every ``interval``."""
    standbys = _open_standbys(spark, routes)
    return [
        standbys[store].follow(tail(spark, route.log), interval)
        for store, route in routes.items()
    ]


def _open_standbys(
    spark: SparkSession, routes: Mapping[str, ShippingRoute]
) -> dict[str, Standby]:
    validate_stores(*routes)
    return {
        store: Standby(spark, route.standby_table, route.standby_log)
        for store, route in routes.items()
    }
