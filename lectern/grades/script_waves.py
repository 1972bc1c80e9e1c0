"""Replay histories of any length by storing their logs as tables.

*Wave* ``n`` runs the ``n``-th merge of every script as one bulk merge that splits hot keys into segments, and
materializes the resulting log entries. No task has to hold an entire log, however large the merges make it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from lectern.grades.model import KEY, StoreRules, has_rule
from lectern.grades.replay import replay_merge, replay_newer_wins, get_surviving_sets
from lectern.grades.script_history import LINE_FIELDS
from lectern.operators.joins import lookup_join, union_all
from lectern.operators.sequences import Sequences, max_before, with_row_number
from lectern.sources.scratch import materialize, materialized

HISTORY_KEY = ["script_id", *KEY]
ENTRY_COLUMNS = [*HISTORY_KEY, *LINE_FIELDS, "applied"]


def replay_in_waves(
    writes: DataFrame, merges: DataFrame, rules: dict[str, StoreRules], abridge: bool
) -> DataFrame:
    """Return the entries logged by a materialized table of SET and DELETE commands and by their scripts' merges."""
    # For a SET in a first-writer-wins store, ``applied`` stays null until the preceding merges have run.
    always_applies = has_rule(col("store"), rules, "overwrites") | (
        col("op") == "DELETE"
    )
    logs = [
        writes.withColumn("applied", when(always_applies, True)).select(ENTRY_COLUMNS)
    ]
    merges = lookup_join(
        merges, writes.select("script_id").distinct(), ["script_id"], "left_semi"
    )
    merges = with_row_number(materialize(merges), ["script_id"], ["position"], "wave")
    merges = materialize(
        merges.select(
            "script_id", "wave", struct(*LINE_FIELDS, "other_store").alias("merge")
        )
    )
    waves = merges.groupBy("wave").agg(collect_set("merge.store")).orderBy("wave")
    for wave, targets in waves.collect():
        merge_inputs = lookup_join(
            union_all(logs),
            merges.where(col("wave") == wave).drop("wave"),
            ["script_id"],
        )
        with materialized(
            merge_inputs.where(
                "position < merge.position AND store IN (merge.store, merge.other_store)"
            )
        ) as merge_inputs:
            row_count = merge_inputs.count()
            entries_per_target = (
                _get_merge_entries(
                    merge_inputs.where(col("merge.store") == target),
                    rules[target],
                    row_count,
                )
                for target in targets
            )
            new_entries = materialize(union_all(entries_per_target))
        logs_skipped = any(rules[target].logs_skipped for target in targets)
        logs.append(
            materialize(_compact_entries(new_entries, row_count))
            if abridge and logs_skipped
            else new_entries
        )
    entries = union_all(logs)
    resolved = replay_newer_wins(
        _entries_to_steps(entries), [*HISTORY_KEY, "store"], ["position"]
    )
    return _steps_to_entries(resolved).unionByName(entries.where("NOT applied"))


def _get_merge_entries(
    merge_inputs: DataFrame, rules: StoreRules, row_count: int
) -> DataFrame:
    """Return the entries logged by each history's ``merge``, given its source and target logs."""
    target_rows = materialize(
        _steps_to_entries(
            get_surviving_sets(
                _entries_to_steps(merge_inputs.where("store = merge.store")),
                HISTORY_KEY,
                ["position"],
            )
        )
    )
    source_writes = merge_inputs.where("store = merge.other_store").drop("applied")
    history = replay_merge(
        target_rows.drop("applied"),
        source_writes,
        HISTORY_KEY,
        ["position"],
        rules,
        col("merge.clock"),
        row_count,
    )
    return history.where("replayed").selectExpr(
        *HISTORY_KEY,
        "merge.position || position || int(original) AS position",
        "merge.store",
        "op",
        "grade",
        "if(original, ts, merge.ts) AS ts",
        "if(original, clock, merge.position || position) AS clock",
        "if(original, origin, merge.origin) AS origin",
        "applied",
    )


def _entries_to_steps(entries: DataFrame) -> DataFrame:
    """Convert entries to steps whose clocks reapply applied entries, and apply unresolved ones only if no row exists."""
    clocks = {"own_clock": col("clock"), "clock": expr("if(applied, position, '')")}
    return entries.where("applied IS NOT FALSE").withColumns(clocks).drop("applied")


def _steps_to_entries(steps: DataFrame) -> DataFrame:
    return steps.drop("clock").withColumnRenamed("own_clock", "clock")


def _compact_entries(entries: DataFrame, row_count: int) -> DataFrame:
    """Compact entries as ``script_history`` does, except that consecutive DELETEs are distinguished by origin."""
    steps = entries.select(
        *HISTORY_KEY,
        "position",
        "op",
        col("origin").alias("clock"),
        struct("*").alias("entry"),
    )
    steps = materialize(replay_newer_wins(steps, HISTORY_KEY, ["position"], row_count))
    run_start = when(col("applied"), struct("position", "op", "clock"))
    steps = (
        Sequences.of(steps, HISTORY_KEY, ["position"], row_count)
        .scan(opener=max_before(run_start))
        .rows
    )
    group_clock = expr("if(opener.op = 'SET' AND clock < opener.clock, NULL, clock)")
    grouped = steps.withColumn("opener", coalesce(run_start, "opener")).groupBy(
        *HISTORY_KEY, "opener", "entry.grade", group_clock
    )
    last_applied = max_by("entry", struct("entry.applied", "position"))
    retained = grouped.agg(
        array(
            min_by("entry", "position"), max_by("entry", "position"), last_applied
        ).alias("ends")
    )
    return retained.select(inline(array_distinct("ends")))
