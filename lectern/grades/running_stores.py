"""Incrementally apply scripts to three persistent stores, in the order the commands were issued.

A store has its own commands, and a merge replicates to it every command the source store has. A key's value comes
from the latest command its store has. Commands replicate in *step* order, so a store's view of another store is a
single *watermark*: the step up to which it has that store's commands. Watermarks are running maxima over the
merges, so merges are never replayed and the cost is independent of their number.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from lectern.grades.model import KEY, ROW_COLUMNS, STORE_KEY, STORES
from lectern.grades.script_text import parse_script, find_changed_scripts
from lectern.operators.joins import lookup_join
from lectern.operators.picks import last_per_key
from lectern.operators.sequences import Sequences, max_before, with_row_number
from lectern.sources.keyed import KeyedTable
from lectern.sources.scratch import materialize
from lectern.sources.tables import SCHEMAS, empty_table

# Schema of a command or its resulting row. Initial rows have step 0, and DELETEs are kept as tombstones.
_WRITES_SCHEMA = SCHEMAS["grade_rows"] + ", op string, step bigint"
_ANSWERS_SCHEMA = "script_id string, line_no bigint, step bigint, store string, sid string, course string, grade string"
_REJECTED_SCHEMA = "script_id string, line_no bigint, line string, reject_reason string"
_SCRIPT_VERSIONS_SCHEMA = "script_id string, digest string, edition int"
_STORE_PAIRS = list(permutations(STORES, 2))


class RunningStores:
    """Store state persisted at ``path``: rows, watermarks, commands, GET results and rejected lines.

    ``rows`` seeds newly created stores. Seed rows are never replicated by merges.
    """

    def __init__(self, spark: SparkSession, path: str, rows: DataFrame | None = None):
        rows = empty_table(spark, SCHEMAS["grade_rows"]) if rows is None else rows
        initial_rows = rows.withColumns(
            {"op": lit("SET"), "step": lit(0).cast("bigint")}
        )
        self._table = KeyedTable(
            spark, path, _WRITES_SCHEMA, STORE_KEY
        ).create_if_absent(initial_rows)

    def rows(self) -> DataFrame:
        return self._table.read().where("op = 'SET'").select("store", *ROW_COLUMNS)

    def answers(self) -> DataFrame:
        """Return every GET so far, with the grade in its store as of that step."""
        return self._table.journal("answers", _ANSWERS_SCHEMA)

    def rejected(self) -> DataFrame:
        return self._table.journal("rejected", _REJECTED_SCHEMA)

    def apply(self, lines: DataFrame) -> "RunningStores":
        """Apply script lines after all earlier ones, in a single commit that touches only the buckets of changed keys.

        Scripts that were already applied are skipped unless they have since been edited.
        """
        # Script IDs are stored as strings, but ties are broken using the ordering of their original type.
        normalized = lines.withColumns(
            {"given_id": col("script_id"), "script_id": col("script_id").cast("string")}
        )
        new_lines, script_versions = find_changed_scripts(
            normalized, self._table.journal("scripts", _SCRIPT_VERSIONS_SCHEMA)
        )
        parsed = materialize(
            parse_script(new_lines).withColumnRenamed("issued_at", "ts")
        )
        accepted = (
            parsed.where("reject_reason IS NULL")
            .drop("line")
            .withColumn("run", lit(True))
        )
        last_step = self._table.marks.get("last_step", 0)
        watermarks = self._horizons()
        steps = with_row_number(
            accepted, ["run"], ["ts", "given_id", "line_no"], "step"
        )
        steps = materialize(steps.withColumn("step", col("step") + last_step))

        timeline = materialize(_with_watermarks(steps, watermarks))
        maxima = timeline.agg(
            F.max("step").alias("last_step"),
            *[F.max(name).alias(name) for name in watermarks],
        ).first()
        new_marks = (
            {"last_step": last_step} | watermarks
            if maxima.last_step is None
            else maxima.asDict()
        )
        commands = steps.where("op IN ('SET', 'DELETE')").select(
            self._table.schema.names
        )
        pending_commands = (
            self._table.journal("commands", _WRITES_SCHEMA)
            .where(col("step") > min(watermarks.values()))
            .union(commands)
        )
        journals = {
            "scripts": script_versions,
            "commands": commands,
            "answers": _answer_reads(
                timeline.where("op = 'GET'"), pending_commands, self._table.read()
            ),
            "rejected": parsed.where("reject_reason IS NOT NULL").select(
                self.rejected().columns
            ),
        }
        updates = materialize(
            _get_replicated_commands(
                pending_commands, {"last_step": last_step} | watermarks, new_marks
            )
        )
        self._table.merge(updates, _upsert_latest, journals, new_marks)
        return self

    def _horizons(self) -> dict[str, int]:
        return {
            _watermark_column(*pair): self._table.marks.get(_watermark_column(*pair), 0)
            for pair in _STORE_PAIRS
        }


def _upsert_latest(rows: DataFrame, news: DataFrame) -> DataFrame:
    return last_per_key(rows.unionByName(news), STORE_KEY, ["step"])


def _watermark_column(store: str, origin: str) -> str:
    return f"{store}_knows_{origin}"


def _with_watermarks(steps: DataFrame, initial_watermarks: dict[str, int]) -> DataFrame:
    """Add the values of the six watermarks after each step.

    A store receives another store's commands either by merging it directly or by merging the third store after
    that one has merged it. Any longer path visits a store twice and replicates nothing new.
    """

    def when_merge(target: str, source: str, value: Column) -> Column:
        return when((col("store") == target) & (col("other_store") == source), value)

    direct_merges = {
        (store, origin): when_merge(store, origin, col("step"))
        for store, origin in _STORE_PAIRS
    }
    watermark_updates = {}
    for store, origin, relay in permutations(STORES):
        relay_watermark = greatest(
            f"{relay}_merged_{origin}",
            lit(initial_watermarks[_watermark_column(relay, origin)]),
        )
        watermark_updates[_watermark_column(store, origin)] = coalesce(
            direct_merges[store, origin], when_merge(store, relay, relay_watermark)
        )
    sequence = Sequences.of(steps, ["run"], ["step"])
    sequence = sequence.scan(
        **{
            f"{store}_merged_{origin}": max_before(step)
            for (store, origin), step in direct_merges.items()
        }
    )
    scanned = sequence.scan(
        **{name: max_before(step) for name, step in watermark_updates.items()}
    ).rows
    watermarks = [
        greatest(name, step, lit(initial_watermarks[name])).alias(name)
        for name, step in watermark_updates.items()
    ]
    return scanned.select("script_id", "line_no", "step", "op", *STORE_KEY, *watermarks)


def _get_replicated_commands(
    commands: DataFrame, old_marks: dict[str, int], new_marks: dict[str, int]
) -> DataFrame:
    """For each store and key, return the latest command the store received between two sets of watermarks."""

    def store_if_received(store: str, origin: str) -> Column:
        mark = "last_step" if store == origin else _watermark_column(store, origin)
        return when(
            (col("store") == origin)
            & col("step").between(old_marks[mark] + 1, new_marks[mark]),
            store,
        )

    target_stores = array_compact(
        array(
            *[store_if_received(store, origin) for store in STORES for origin in STORES]
        )
    )
    return last_per_key(
        commands.withColumn("store", explode(target_stores)), STORE_KEY, ["step"]
    )


def _answer_reads(reads: DataFrame, commands: DataFrame, rows: DataFrame) -> DataFrame:
    """Resolve each GET to the latest command within any store's watermark, falling back to the stored row."""

    def build_lookup(origin: str) -> Column:
        other_stores = [store for store in STORES if store != origin]
        watermarks = [
            when(col("store") == store, col(_watermark_column(store, origin)))
            for store in other_stores
        ]
        return struct(
            lit(origin).alias("store"), coalesce(*watermarks, "step").alias("step")
        )

    write = struct("step", "grade")
    lookups = reads.select(
        col("step").alias("reader"), *KEY, inline(array(*map(build_lookup, STORES)))
    )
    events = commands.select(*STORE_KEY, "step", write.alias("write")).unionByName(
        lookups, allowMissingColumns=True
    )
    matches = (
        Sequences.of(events, STORE_KEY, ["step", "reader"])
        .scan(reply=max_before(col("write")))
        .rows
    )
    latest = (
        matches.dropna(subset="reader")
        .groupBy(col("reader").alias("step"))
        .agg(F.max("reply").alias("reply"))
    )
    stored = rows.select(*STORE_KEY, write.alias("stored"))
    joined = lookup_join(reads, stored, STORE_KEY, "left").join(latest, "step")
    grade = greatest("reply", "stored")["grade"].alias("grade")
    return joined.select("script_id", "line_no", "step", *STORE_KEY, grade)
