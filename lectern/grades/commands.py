"""Batch SET, UPDATE, GET and DELETE operations that apply log entries to a store's rows.

Commands are deduplicated to one per key before they are joined to the rows, so a hot key does not
skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from lectern.grades.model import (
    KEY,
    NATIVE_RULES,
    ROW_COLUMNS,
    STORE_KEY,
    is_set,
    select_writes,
)
from lectern.grades.replay import build_replay_steps, command_clock, get_surviving_sets
from lectern.operators.joins import lookup_join
from lectern.operators.picks import first_per_key, last_per_key
from lectern.sources.scratch import materialize

# Maximum column lengths in a grade table, in characters.
MAX_KEY_LENGTH = 255
MAX_GRADE_LENGTH = 10


def upsert(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Upsert the last SET for each key, adding an ``action`` column of ``inserted``, ``updated`` or ``kept``."""
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .otherwise("updated")
    )
    joined_df = _pack_version(rows, "old").join(
        _pack_version(_get_last_sets(log), "new"), KEY, "full"
    )
    return _select_version(joined_df, coalesce("new", "old"), action.alias("action"))


def insert_if_absent(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Insert the first SET for each key that has no row, adding ``action`` and an ``ignored_sets`` count."""
    first_sets_df = first_per_key(_select_sets(log), KEY, ["entry_id"], sets=count("*"))
    joined_df = _pack_version(rows, "old").join(
        _pack_version(first_sets_df, "new", "sets"), KEY, "full"
    )
    is_inserted = col("old").isNull()
    action = when(is_inserted, "inserted").otherwise("kept").alias("action")
    ignored_count = (zeroifnull("sets") - is_inserted.cast("int")).alias("ignored_sets")
    return _select_version(joined_df, coalesce("old", "new"), action, ignored_count)


def update_existing(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Update existing rows with the last SET for their key; ``updated`` flags the rows that matched a SET."""
    joined_df = _pack_version(rows, "old").join(
        _pack_version(_get_last_sets(log), "new"), KEY, "left"
    )
    return _select_version(
        joined_df, coalesce("new", "old"), col("new").isNotNull().alias("updated")
    )


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes``, which must have at most one SET or DELETE per key. Co-bucketed inputs are not shuffled."""
    unchanged_df = rows.join(changes.select(KEY).hint("merge"), KEY, "left_anti")
    return unchanged_df.unionByName(changes.where("op = 'SET'").select(rows.columns))


def get_latest_day_changes(log: DataFrame) -> DataFrame:
    """Return the last write per key from the most recent day that has any writes."""
    writes_df = select_writes(log).withColumn("day", col("ts").cast("date"))
    latest_day = writes_df.agg(F.max("day")).first()[0]
    batch_df = writes_df.where(col("day") == lit(latest_day)).select(
        "entry_id", "op", *ROW_COLUMNS
    )
    return last_per_key(batch_df, KEY, ["entry_id"])


def lookup(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Resolve every store's GETs against its current rows. ``grade`` can be null even when ``found`` is true."""
    requests_df = log.where("op = 'GET'").select("entry_id", *STORE_KEY)
    joined_df = lookup_join(
        requests_df,
        rows.select(*STORE_KEY, lit(True).alias("found"), "grade"),
        STORE_KEY,
        "left",
    )
    return joined_df.select(
        "entry_id", *STORE_KEY, col("found").isNotNull().alias("found"), "grade"
    )


def delete(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Remove the rows whose key has a DELETE in the log."""
    return rows.join(
        log.where("op = 'DELETE'").select(KEY).distinct(), KEY, "left_anti"
    )


def recover_rows(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows of all stores after replaying each store's own writes as direct commands, in append order."""
    steps_df = build_replay_steps(
        rows, select_writes(log).select("entry_id", "op", "store", *ROW_COLUMNS)
    )
    steps_df = steps_df.withColumn(
        "clock", command_clock(NATIVE_RULES, col("entry_id"))
    )
    return get_surviving_sets(steps_df, STORE_KEY, ["replayed", "entry_id"]).select(
        "store", *ROW_COLUMNS
    )


def validate_load_candidates(enrollments: DataFrame) -> DataFrame:
    """Return distinct ``sid, course, grade`` enrollments with a ``status``: ``loaded`` or the violated constraint."""
    distinct_df = enrollments.selectExpr(
        "student_id AS sid", "course", "obtained_marks_grade AS grade"
    ).distinct()
    is_too_long = (greatest(*map(length, KEY)) > MAX_KEY_LENGTH) | (
        length("grade") > MAX_GRADE_LENGTH
    )
    violation = when(col("sid").isNull() | col("course").isNull(), "null_key").when(
        is_too_long, "too_long"
    )
    candidates_df = materialize(distinct_df.withColumn("fault", violation))
    duplicate_keys_df = materialize(
        candidates_df.where("fault IS NULL").groupBy(KEY).count().where("count > 1")
    )
    status = coalesce(
        "fault", when(col("count").isNotNull(), "duplicate_key"), lit("loaded")
    )
    return lookup_join(candidates_df, duplicate_keys_df, KEY, "left").select(
        *KEY, "grade", status.alias("status")
    )


def _select_sets(log: DataFrame) -> DataFrame:
    return log.where(is_set()).select("entry_id", *ROW_COLUMNS)


def _get_last_sets(log: DataFrame) -> DataFrame:
    return last_per_key(_select_sets(log), KEY, ["entry_id"])


def _pack_version(rows: DataFrame, struct_name: str, *extra_cols: str) -> DataFrame:
    """Pack ``grade`` and ``ts`` into a struct, which is null after an outer join only if the row is missing."""
    return rows.select(*KEY, struct("grade", "ts").alias(struct_name), *extra_cols)


def _select_version(
    joined_df: DataFrame, version: Column, *extra_cols: Column
) -> DataFrame:
    return joined_df.select(
        *KEY, version["grade"].alias("grade"), version["ts"].alias("ts"), *extra_cols
    )
