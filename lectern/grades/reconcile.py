"""Last-writer-wins reconciliation of any number of logs, and the reports derived from it.

Unlike a replay, this does not depend on the order of the entries: each key's *winning write* is its maximum by
``PRECEDENCE_ORDER``, and a winning DELETE supersedes every older SET. The maximum supports partial aggregation, so
each task reduces its rows for a hot key to a single row before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from lectern.functions.text import substring_before
from lectern.functions.values import local_time, percent
from lectern.grades.model import (
    KEY,
    PRECEDENCE_ORDER,
    ROW_COLUMNS,
    STORE_KEY,
    STORES,
    to_clock,
    select_writes,
)
from lectern.operators.joins import lookup_join
from lectern.operators.picks import last_per_key
from lectern.operators.sequences import Sequences, lead, lag
from lectern.sources.scratch import materialize


def get_winning_writes(log: DataFrame) -> DataFrame:
    """Return each key's winning write, including DELETEs. The result is itself a log and can be combined with others."""
    return last_per_key(select_writes(log), KEY, PRECEDENCE_ORDER)


def get_current_grades(log: DataFrame) -> DataFrame:
    """Return ``sid, course, grade, ts, store`` for the keys whose winning write is a SET."""
    return get_winning_writes(log).where("op = 'SET'").select(*ROW_COLUMNS, "store")


def compact(log: DataFrame) -> DataFrame:
    """Return each store's latest write per key, with DELETEs as tombstones and a count of ``superseded`` writes."""
    latest = last_per_key(
        select_writes(log), STORE_KEY, PRECEDENCE_ORDER, superseded=count("*") - 1
    )
    return latest.select(
        *STORE_KEY, "entry_id", "op_id", "op", "grade", "ts", "superseded"
    )


def get_grades_as_of(log: DataFrame, cutoffs: list[datetime]) -> DataFrame:
    """Return a point-in-time snapshot ``as_of, sid, course, grade, ts`` for each cutoff, using a single aggregation."""
    write_struct = struct(*PRECEDENCE_ORDER, "grade", "ts")
    snapshots = [
        struct(
            cutoff.alias("as_of"),
            F.max(when(col("clock") <= cutoff, write_struct)).alias("winner"),
        )
        for cutoff in map(local_time, sorted(set(cutoffs)))
    ]
    writes_in_range = select_writes(log).where(col("clock") <= local_time(max(cutoffs)))
    by_key = (
        writes_in_range.groupBy(KEY)
        .agg(array(*snapshots).alias("states"))
        .select(*KEY, inline("states"))
    )
    return by_key.where("winner.grade IS NOT NULL").select(
        "as_of", *KEY, "winner.grade", "winner.ts"
    )


def build_grade_history(log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history ``sid, course, valid_from, valid_to, grade``; current rows have a null ``valid_to``."""
    timeline = Sequences.of(
        select_writes(log).select(*KEY, *PRECEDENCE_ORDER, "grade"),
        KEY,
        PRECEDENCE_ORDER,
    )
    last_per_clock = timeline.scan(next_clock=lead(col("clock"))).where(
        expr("NOT clock <=> next_clock")
    )
    changes = last_per_clock.scan(old_grade=lag(col("grade"))).where(
        expr("NOT grade <=> old_grade")
    )
    versions = changes.scan(valid_to=lead(col("clock"))).rows.where("grade IS NOT NULL")
    return versions.select(*KEY, col("clock").alias("valid_from"), "valid_to", "grade")


def compute_grade_distribution(log: DataFrame) -> DataFrame:
    """Return the distribution of current grades per course as ``course, grade, students, share``."""
    counts = materialize(
        get_current_grades(log)
        .groupBy("course", "grade")
        .agg(count("*").alias("students"))
    )
    totals = counts.groupBy("course").agg(F.sum("students").alias("total"))
    share = percent(col("students"), col("total")).alias("share")
    return lookup_join(counts, totals, ["course"]).select(
        "course", "grade", "students", share
    )


def find_enrollment_mismatches(log: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return the keys on which logs and registry differ, labeled ``not_enrolled``, ``not_logged`` or ``differs``."""
    registry = (
        enrollments.dropna(subset=["student_id", "course"])
        .groupBy(
            col("student_id").alias("sid"),
            substring_before("course", " / ").alias("course"),
        )
        .agg(
            sort_array(collect_set(nullif("obtained_marks_grade", lit("")))).alias(
                "grades"
            )
        )
    )
    logged_grade = col("grade")
    registry_grades = col("grades")
    mismatch_type = (
        when(registry_grades.isNull(), "not_enrolled")
        .when(logged_grade.isNull() & (size(registry_grades) > 0), "not_logged")
        .when(~array_contains(registry_grades, logged_grade), "differs")
    )
    mismatches = (
        get_current_grades(log)
        .join(registry, KEY, "full")
        .withColumn("finding", mismatch_type)
        .dropna(subset="finding")
    )
    grades_or_empty = coalesce(registry_grades, array())
    return mismatches.select(
        *KEY,
        "finding",
        logged_grade.alias("logged_grade"),
        grades_or_empty.alias("registry_grades"),
    )


def find_store_mismatches(rows: DataFrame) -> DataFrame:
    """Return the keys that are missing from a store or whose grade differs between stores, with each store's grade."""
    pivoted = rows.groupBy(KEY).agg(
        *[max_for_store(store, struct("grade")) for store in STORES]
    )
    is_consistent = size(array_distinct(array(*STORES))) == 1
    missing_in = array_compact(
        array(*[when(col(store).isNull(), store) for store in sorted(STORES)])
    )
    grade_cols = [
        col(store)["grade"].alias(f"{store.lower()}_grade")
        for store in ("MONGO", "SQL", "HIVE")
    ]
    return pivoted.where(~is_consistent).select(
        *KEY, *grade_cols, missing_in.alias("missing_in")
    )


def plan_repair_actions(rows: DataFrame, winning_writes: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` actions each store needs to catch up with ``winning_writes``."""
    expected = winning_writes.select(
        explode(lit(STORES)).alias("store"), *KEY, col("grade").alias("new_grade"), "ts"
    )
    actual = rows.select(
        *STORE_KEY, col("grade").alias("old_grade"), to_clock().alias("old_clock")
    )
    has_new_grade = col("new_grade").isNotNull()
    action = when(col("old_clock").isNull() & has_new_grade, "insert").when(
        col("old_clock") < to_clock(), when(has_new_grade, "update").otherwise("delete")
    )
    joined = expected.join(actual, STORE_KEY, "left")
    return joined.select(
        *STORE_KEY, action.alias("action"), "old_grade", "new_grade", "ts"
    ).dropna(subset="action")


def actions_to_changes(actions: DataFrame) -> DataFrame:
    """Convert the output of ``plan_repair_actions`` to SET and DELETE changes."""
    op = when(col("action") == "delete", "DELETE").otherwise("SET").alias("op")
    return actions.select(*STORE_KEY, op, col("new_grade").alias("grade"), "ts")


def max_for_store(store: str, value: Column) -> Column:
    """Return the maximum of ``value`` over one store's rows, as an aggregate aliased to the store name."""
    return F.max(when(col("store") == store, value)).alias(store)
