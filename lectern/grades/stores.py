"""Storage for the tables and operation logs of the three grade stores."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lectern.functions.values import content_digest
from lectern.grades.commands import apply_changes
from lectern.grades.model import (
    KEY,
    ROW_COLUMNS,
    ROW_SCHEMA,
    STORES,
    validate_stores,
    of_store,
)
from lectern.operators.joins import union_all
from lectern.operators.sequences import Sequences, row_number
from lectern.session import run_concurrently
from lectern.sources.keyed import Journals, KeyedTable
from lectern.sources.lookups import found
from lectern.sources.scratch import materialized
from lectern.sources.tables import SCHEMAS, empty_table

# Appended entries also record the commit that added them and, for merges, the source entry that was replayed.
_APPENDED_ENTRIES_SCHEMA = SCHEMAS["oplog"] + ", commit_no int, source_entry_id bigint"


class LogSummary(NamedTuple):
    size: int
    digest: str


_EMPTY_LOG_SUMMARY = LogSummary(0, "0")


class GradeStores:
    """One ``KeyedTable`` per store under ``path``, each with a journal of the entries appended to the store's log.

    ``rows`` and ``log`` are the initial state. They are never modified, and the log is never copied:
    a store's full log is its initial entries followed by its journal.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rows: DataFrame | None = None,
        log: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self._given_logs: dict[str, LogSummary] = {}
        self._given_rows = (
            empty_table(spark, SCHEMAS["grade_rows"]) if rows is None else rows
        )
        self._given_log = empty_table(spark, SCHEMAS["oplog"]) if log is None else log
        self._tables = {
            store: KeyedTable(spark, f"{path}/{store}", ROW_SCHEMA, KEY)
            for store in STORES
        }

    def table(self, store: str) -> KeyedTable:
        validate_stores(store)
        return self._tables[store]

    def loaded_table(self, store: str) -> KeyedTable:
        """Return the store's table, creating it from the initial rows if it does not exist yet."""
        return self.table(store).create_if_absent(self._starting_rows(store))

    def rows(self, store: str) -> DataFrame:
        table = self.table(store)
        return table.read() if table.exists else self._starting_rows(store)

    def rows_for(
        self, store: str, writes: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        """Look up the rows to replay ``writes`` on: those with matching keys, or all rows if there is no table yet."""
        table = self.table(store)
        return found(table, writes) if table.exists else nullcontext(self.rows(store))

    def all_rows(self) -> DataFrame:
        return union_all(
            self.rows(store).select(lit(store).alias("store"), "*") for store in STORES
        )

    def appended_entries(self, store: str) -> DataFrame:
        return self.table(store).journal("log", _APPENDED_ENTRIES_SCHEMA)

    def log(self, *stores: str) -> DataFrame:
        """Return the full logs of one or more stores, scanning the initial entries only once.

        ``commit_no`` is 0 for initial entries and increases with each commit.
        """
        validate_stores(*stores)
        initial_log = self._given_log.where(col("store").isin(*stores)).withColumn(
            "commit_no", lit(0)
        )
        return union_all(
            [
                initial_log,
                *[
                    self.appended_entries(store).drop("source_entry_id")
                    for store in stores
                ],
            ]
        )

    def all_logs(self) -> DataFrame:
        appended_logs = [
            self.appended_entries(store).select(self._given_log.columns)
            for store in STORES
        ]
        return union_all([self._given_log, *appended_logs])

    def given_log(self, store: str) -> LogSummary:
        validate_stores(store)
        if not self._given_logs:
            self._summarize_given_logs()
        return self._given_logs[store]

    def log_version(self, store: str) -> list:
        """Return a version that changes with the log: the initial entries' digest and the appended entry count."""
        return [self.given_log(store).digest, self._appended(store)]

    def log_size(self, store: str) -> int:
        return self.given_log(store).size + self._appended(store)

    def has_mark(self, store: str, marker: dict) -> bool:
        return marker.items() <= self.table(store).marks.items()

    def commit(
        self,
        store: str,
        final_steps: DataFrame,
        num_keys: int,
        batch: Sequences,
        marker: dict,
        journals: Journals | None = None,
        session: str | None = None,
    ) -> None:
        """Atomically update a store's rows, set a commit marker, and append a batch of entries to its log.

        ``final_steps`` holds the last applied step per key, for about ``num_keys`` keys, from a replay on ``rows_for``.
        Operations are numbered from 1, unless the store's previous commit belongs to the same ``session``.
        """
        table = self.table(store)
        # Each store's entry ids have a distinct remainder modulo the stride, so stores can commit concurrently.
        stride = len(STORES)
        max_entry_id = max(map(self._last_entry_id, STORES))
        offset = max_entry_id - max_entry_id % stride + STORES.index(store)
        op_offset = (
            table.marks["ops"]
            if session and session == table.marks.get("session")
            else 0
        )
        entries = batch.scan(number=row_number()).rows.selectExpr(
            f"{offset} + {stride} * number AS entry_id",
            f"'{store}' AS store",
            f"{op_offset} + number AS op_id",
            *["op", *ROW_COLUMNS, "source_entry_id"],
            f"{table.folder.version + 1} AS commit_no",
        )
        journals = {"log": entries} | (journals or {})
        markers = marker | {"session": session, "ops": op_offset + batch.size}
        markers |= {
            "last_entry_id": offset + stride * batch.size,
            "entries": self._appended(store) + batch.size,
        }
        if table.exists:
            with materialized(
                final_steps.where("replayed").select("op", *ROW_COLUMNS)
            ) as changes:
                table.merge(changes, apply_changes, journals, markers)
        else:
            table.replace(final_steps.where("op = 'SET'"), journals, markers, num_keys)

    def replace_tables(self, get_rows: Callable[[str], DataFrame]) -> None:
        """Overwrite every store's rows. Readers see a store's old rows until its commit completes."""
        run_concurrently(
            self.spark,
            *[partial(self.table(store).replace, get_rows(store)) for store in STORES],
        )

    def _summarize_given_logs(self) -> None:
        """Summarize all initial logs in one pass, and cache the max entry id for the commit that usually follows."""
        known_store = when(col("store").isin(STORES), col("store")).alias("owner")
        digest = content_digest(*self._given_log.columns).alias("digest")
        totals = self._given_log.groupBy(known_store).agg(
            count("*").alias("size"), digest, F.max("entry_id").alias("last")
        )
        rows = totals.collect()
        self._last_given_id = max(
            (row.last for row in rows if row.last is not None), default=0
        )
        summaries = {row.owner: LogSummary(row.size, row.digest) for row in rows}
        self._given_logs = {
            store: summaries.get(store, _EMPTY_LOG_SUMMARY) for store in STORES
        }

    def _starting_rows(self, store: str) -> DataFrame:
        return of_store(self._given_rows, store).select(ROW_COLUMNS)

    def _appended(self, store: str) -> int:
        return self.table(store).marks.get("entries", 0)

    def _last_entry_id(self, store: str) -> int:
        return max(self._last_given_id, self.table(store).marks.get("last_entry_id", 0))

    @cached_property
    def _last_given_id(self) -> int:
        return self._given_log.agg(F.max("entry_id")).first()[0] or 0
