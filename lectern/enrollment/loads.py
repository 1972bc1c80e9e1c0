"""Incremental loading of CSV exports into persistent tables. Inputs are numbered lines, keyed by layout.

A file is identified by its layout, name and content digest. Reloading an unchanged file adds no rows. A changed file
supersedes all rows from its earlier deliveries, so a corrected line is removed from quarantine. Each load is a single
append-only commit: rows are tagged with their load number, and readers filter out superseded ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from lectern.enrollment import exports
from lectern.functions.values import content_digest
from lectern.operators.joins import lookup_join, union_all
from lectern.operators.picks import last_per_key
from lectern.sources.keyed import KeyedTable
from lectern.sources.scratch import materialize
from lectern.sources.tables import SCHEMAS, empty_table
from lectern.sources.versioned import VersionedFolder

ATTEMPT_KEY = ["student_id", "course", "period"]
_FILE_KEY = ["layout", "file_name"]
# One row per file delivery, with the number of the load it supersedes, if any.
_DELIVERIES_SCHEMA = (
    "layout string, file_name string, digest string, load_no int, supersedes int"
)
_QUARANTINE_SCHEMA = (
    "layout string, file_name string, line_no bigint, reject_reason string, line string"
)


def load_exports(
    lines_by_layout: dict[str, DataFrame], table: VersionedFolder
) -> DataFrame:
    """Append the lines of new and changed files to the typed table, quarantining malformed ones.

    Returns the full table.
    """
    parsed = union_all(
        exports.parse_typed(lines, layout) for layout, lines in lines_by_layout.items()
    )
    deliveries = _find_new_deliveries(lines_by_layout, table)
    is_rejected = col("reject_reason").isNotNull()
    new_rows = _filter_to_deliveries(parsed, deliveries).withColumn(
        "line", when(is_rejected, col("line"))
    )
    staged = table.stage(new_rows, when(is_rejected, "quarantine").otherwise("rows"))
    table.commit(append=staged | table.stage(deliveries, lit("deliveries")))
    return read_loaded_exports(table)


def read_loaded_exports(table: VersionedFolder) -> DataFrame:
    """Read the typed rows from each file's latest delivery."""
    empty_typed = exports.parse_typed(
        empty_table(table.spark, SCHEMAS["enrollment_lines"]), "current"
    )
    return _read_current_rows(
        table,
        "rows",
        empty_typed.drop("reject_reason", "line").schema.toNullable().toDDL(),
    )


def read_quarantined_exports(table: VersionedFolder) -> DataFrame:
    """Read the quarantined lines from each file's latest delivery, with file name, line number and reject reason."""
    return _read_current_rows(table, "quarantine", _QUARANTINE_SCHEMA)


class Registry:
    """The registry table at ``path``, bucketed by attempt key and seeded from ``enrollments`` if it does not exist."""

    def __init__(
        self, spark: SparkSession, path: str, enrollments: DataFrame | None = None
    ):
        self.table = KeyedTable(spark, path, SCHEMAS["enrollments"], ATTEMPT_KEY)
        if enrollments is not None:
            self.table.create_if_absent(enrollments)

    def update(self, lines_by_layout: dict[str, DataFrame]) -> DataFrame:
        """Upsert the latest export record for each attempt, and return all rows with an ``action`` column.

        Duplicates are resolved by layout (current over legacy), then greatest file name, then highest line number.
        Lines that are malformed or lack a student, course or period are quarantined.
        """
        string_fields = ["avg_attendance_percent"]
        typed = union_all(
            exports.parse_typed(lines, layout, string_fields)
            for layout, lines in lines_by_layout.items()
        )
        reject_reason = coalesce(
            "reject_reason", when(concat(*ATTEMPT_KEY).isNull(), "no_attempt")
        )
        rejected_line = when(reject_reason.isNotNull(), col("line"))
        parsed = materialize(
            typed.withColumns({"reject_reason": reject_reason, "line": rejected_line})
        )
        precedence = [col("layout") == "current", "file_name", "line_no"]
        latest = last_per_key(
            parsed.where("reject_reason IS NULL"), ATTEMPT_KEY, precedence
        )
        updates = materialize(latest.select(exports.FIELDS))

        deliveries = _find_new_deliveries(lines_by_layout, self.table.folder)
        quarantined = _filter_to_deliveries(
            parsed.where("reject_reason IS NOT NULL").drop(*exports.FIELDS), deliveries
        )
        existing = self.table.read()
        self.table.merge(
            updates,
            _upsert_attempts,
            {"quarantine": quarantined, "deliveries": deliveries},
        )
        return _upsert_attempts(existing, updates)


def _upsert_attempts(rows: DataFrame, winners: DataFrame) -> DataFrame:
    unchanged = lookup_join(
        rows, winners.select(ATTEMPT_KEY), ATTEMPT_KEY, "left_anti"
    ).withColumn("action", lit("kept"))
    existing_keys = (
        rows.select(ATTEMPT_KEY).distinct().withColumn("action", lit("replaced"))
    )
    upserted = winners.join(existing_keys, ATTEMPT_KEY, "left").fillna(
        {"action": "inserted"}
    )
    return unchanged.unionByName(upserted).select(*exports.FIELDS, "action")


def _find_new_deliveries(
    lines_by_layout: dict[str, DataFrame], table: VersionedFolder
) -> DataFrame:
    """Return a materialized DataFrame of the files that are new or have changed since their latest delivery."""
    file_digests = union_all(
        lines.groupBy("file_name").agg(
            lit(layout).alias("layout"),
            content_digest("line_no", "line").alias("digest"),
        )
        for layout, lines in lines_by_layout.items()
    )
    latest = last_per_key(
        table.read(["deliveries"], _DELIVERIES_SCHEMA), _FILE_KEY, ["load_no"]
    )
    joined = file_digests.join(
        latest.selectExpr(*_FILE_KEY, "digest AS known", "load_no AS supersedes"),
        _FILE_KEY,
        "left",
    )
    changed = joined.where("NOT digest <=> known").drop("known")
    return materialize(changed.withColumn("load_no", lit(table.version + 1)))


def _filter_to_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    return lookup_join(lines, deliveries.select(*_FILE_KEY, "load_no"), _FILE_KEY)


def _read_current_rows(
    table: VersionedFolder, partition: str, schema: str
) -> DataFrame:
    superseded = (
        table.read(["deliveries"], _DELIVERIES_SCHEMA)
        .selectExpr(*_FILE_KEY, "supersedes AS load_no")
        .dropna()
    )
    rows = table.read([partition], f"{schema}, load_no int")
    return lookup_join(rows, superseded, superseded.columns, "left_anti").drop(
        "load_no"
    )
