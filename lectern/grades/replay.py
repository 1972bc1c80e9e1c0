"""Replay ordered writes for all keys in parallel, splitting hot keys across tasks to avoid skew.

Under the *newer wins* rule, a SET applies if the key has no row or a strictly older one, and a DELETE removes a
strictly older row without leaving a tombstone. The result depends on write order, but it can be computed from
partial results because any contiguous range of writes has two properties:

* Replayed on an empty table, it leaves its first SET for which no later write is strictly newer.
* A row that is at least as new as every write in the range is unchanged. Any other row is overwritten or
  deleted at some point, after which the replay proceeds as it would have from an empty table.

The *effect* of a range can therefore be summarized by two clocks: its maximum clock and the clock of the resulting
row. Hot keys are split into segments, and segments into chunks. Each chunk is folded in a single SQL expression,
starting from the combined effect of all preceding writes.

Most writes do not need the fold: if a SET has the maximum clock so far, the row has that clock, so a running
maximum is enough. Only writes that follow a DELETE newer than every SET have to be folded.

*Steps* are rows with a key, ordering columns, ``op`` (SET or DELETE) and a non-null ``clock``, which may be a
timestamp, a number or a string.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lectern.grades.model import StoreRules
from lectern.operators.picks import last_per_key
from lectern.operators.sequences import (
    IS_HOT_KEY,
    SEGMENT,
    Sequences,
    max_before,
    min_before,
    lag,
)

# Maximum number of steps collected into a single array.
_CHUNK_STEPS = 512


def build_replay_steps(rows: DataFrame, writes: DataFrame) -> DataFrame:
    """Union the writes with the stored rows as SETs. Sort by ``replayed`` first: it is false for stored rows."""
    stored_steps = rows.withColumns({"op": lit("SET"), "replayed": lit(False)})
    return writes.withColumn("replayed", lit(True)).unionByName(
        stored_steps, allowMissingColumns=True
    )


def command_clock(rules: dict[str, StoreRules], position: Column) -> Column:
    """Return a clock that makes *newer wins* execute steps as direct commands, regardless of their timestamps.

    In stores where SETs overwrite, each command is newer than all preceding ones; ``position`` is its 64-bit
    sequence number, or null for a stored row. In other stores, all SETs share one clock and all DELETEs are newer.
    """
    overwrites = col("store").isin(
        [store for store, rule in rules.items() if rule.overwrites]
    )
    return when(overwrites, coalesce(position, lit(-(2**63)))).otherwise(
        (col("op") == "DELETE").cast("int")
    )


def get_surviving_sets(steps: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Return each key's surviving SET under *newer wins*. Cheaper than ``replay_newer_wins`` for the final state."""
    sequences = Sequences.of(steps, key, order)
    if sequences.any_hot:
        compacted = _compact_steps(
            sequences.segmented.where(IS_HOT_KEY), [*key, SEGMENT], order
        )
        steps = (
            sequences.segmented.where(f"NOT {IS_HOT_KEY}")
            .unionByName(compacted)
            .drop(IS_HOT_KEY, SEGMENT)
        )
    return _compact_steps(steps, key, order).where("op = 'SET'")


def replay_newer_wins(
    steps: DataFrame, key: list[str], order: list[str], size: int | None = None
) -> DataFrame:
    """Add ``applied``: whether the step changes its key's row under *newer wins*. A ``size`` estimate skips a count."""
    sequences = Sequences.of(steps, key, order, size)
    # Lead with a hash so that the sort avoids expensive comparisons between similar keys.
    segment_window = Window.partitionBy("_hash", *key, IS_HOT_KEY, SEGMENT).orderBy(
        *order
    )
    preceding = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    set_clock = expr("if(op = 'SET', clock, NULL)")
    annotated = sequences.segmented.withColumn("_hash", xxhash64(*key))
    annotated = annotated.withColumns(
        {
            "_newest": F.max("clock").over(preceding),
            "_set": F.max(set_clock).over(preceding),
        }
    )
    # A hot key's segment may start from an even newer row, so only its skipped writes can be resolved here.
    is_resolved = expr(
        f"_set <=> _newest AND (NOT {IS_HOT_KEY} OR (clock <= _set) IS TRUE)"
    )
    resolved = annotated.where(is_resolved).select(
        *steps.columns, _is_applied(col("_set"))
    )
    # Each DELETE that is newer than all preceding steps starts an independent range from an empty table.
    unresolved = (
        annotated.where(~is_resolved)
        .withColumn("_stretch", when(~col(IS_HOT_KEY), col("_newest")))
        .drop("_newest", "_set")
    )
    folded = _fold_sequences(
        replace(sequences, segmented=unresolved, key=["_hash", *key, "_stretch"])
    )
    return resolved.unionByName(folded.select(resolved.columns))


def replay_with_restamping(
    steps: DataFrame,
    key: list[str],
    order: list[str],
    new_clock: Column,
    size: int | None = None,
) -> DataFrame:
    """Add ``applied`` under the restamping rule to steps from ``build_replay_steps``.

    A DELETE always applies. A SET applies if the row is missing, has a different grade or is strictly older, and
    the row then takes ``new_clock``. The row has a SET's grade afterwards whether or not the SET applied, so the
    previous step determines the current grade. The row keeps its stored clock as long as all steps match its
    grade and none is newer.
    """
    resulting_grade = coalesce(when(col("op") == "SET", col("grade")), lit(""))
    scans = {
        "_last": lag(resulting_grade),
        "_lowest": min_before(resulting_grade),
        "_highest": max_before(resulting_grade),
        "_newest": max_before(col("clock")),
        "_stored": max_before(when(~col("replayed"), col("clock"))),
    }
    is_unchanged = expr("_lowest = _highest AND _newest = _stored")
    row_clock = when(is_unchanged, col("_stored")).otherwise(new_clock)
    applied = (
        (col("op") == "DELETE")
        | ~resulting_grade.eqNullSafe(col("_last"))
        | (row_clock < col("clock"))
    )
    return (
        Sequences.of(steps, key, order, size)
        .scan(**scans)
        .rows.withColumn("applied", applied)
        .drop(*scans)
    )


def replay_merge(
    rows: DataFrame,
    writes: DataFrame,
    key: list[str],
    order: list[str],
    rules: StoreRules,
    now: Column,
    size: int,
) -> DataFrame:
    """Replay about ``size`` writes onto ``rows`` under a store's rules; return the stored rows and new log entries.

    Log entries are flagged ``replayed`` and ordered by ``order``, then ``original``. A restamping store logs an
    applied SET twice: first with the timestamp ``now``, as the change to its row, and then as the ``original``.
    """
    steps = build_replay_steps(rows, writes)
    full_order = ["replayed", *order]
    if rules.restamps:
        is_restamped = expr("replayed AND applied AND op = 'SET'")
        is_original = col("original")
        original_flags = explode(
            when(is_restamped, lit([False, True])).otherwise(lit([True]))
        )
        history = replay_with_restamping(steps, key, full_order, now, size).withColumn(
            "original", original_flags
        )
        history = history.withColumn("ts", when(is_original, col("ts")).otherwise(now))
        history = history.withColumn(
            "applied", col("applied") & ~(is_restamped & is_original)
        )
    else:
        history = replay_newer_wins(steps, key, full_order, size).withColumn(
            "original", lit(True)
        )
    return history if rules.logs_skipped else history.where("applied")


def get_final_rows(history: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Return the last ``applied`` step for each key, if that step is a SET."""
    return last_per_key(history.where("applied"), key, order).where("op = 'SET'")


def answer_reads(events: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Given GETs and applied writes, return each GET with the ``grade`` of the latest preceding write."""
    change = when(col("op") != "GET", struct(*order, "grade"))
    reads = (
        Sequences.of(events, key, order)
        .scan(_change=max_before(change))
        .rows.where("op = 'GET'")
    )
    return reads.withColumn("grade", col("_change.grade")).drop("_change")


def _compact_steps(steps: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Reduce each group to the first SET and DELETE with no newer step after them, which preserves its effect."""
    reverse_window = Window.partitionBy(*group).orderBy(*[desc(name) for name in order])
    max_remaining_clock = F.max("clock").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidates = steps.withColumn("_newest_ahead", max_remaining_clock).where(
        "clock = _newest_ahead"
    )
    value_columns = [name for name in steps.columns if name not in (*group, "op")]
    first_per_op = candidates.groupBy(*group, "op").agg(
        min_by(struct(*value_columns), struct(*order)).alias("_first")
    )
    return first_per_op.select(*group, "op", "_first.*")


def _fold_sequences(sequences: Sequences) -> DataFrame:
    """Replay each sequence on an empty table and return its steps with an ``applied`` flag."""
    key = sequences.key
    no_row = lit(None).cast(sequences.segmented.schema["clock"].dataType)
    chunks = _chunks(sequences, no_row)
    initial_clock = no_row
    if sequences.any_hot:
        segments = (
            chunks.where(IS_HOT_KEY)
            .groupBy(*key, SEGMENT)
            .agg(_collect_sorted("_chunk", "_effect").alias("_chunks"))
        )
        segments = segments.select(
            *key, SEGMENT, _combine_effects(col("_chunks._effect"), no_row)
        )
        chunks = sequences.attach(
            chunks,
            segments.select(*key, SEGMENT, _row_clock_before(key, SEGMENT, no_row)),
        )
        initial_clock = col("_held")
    seeded_chunks = chunks.select(
        *key,
        "_steps",
        _row_clock_before([*key, IS_HOT_KEY, SEGMENT], "_chunk", initial_clock),
    )

    def append_row_clock(held: Column, effect: Column) -> Column:
        return array_append(held, _row_clock_after(element_at(held, -1), effect))

    prior_clocks = F.slice(
        aggregate("_steps._effect", array("_held"), append_row_clock),
        1,
        F.size("_steps"),
    )
    exploded = seeded_chunks.select(
        *key,
        inline(arrays_zip(col("_steps.rest"), prior_clocks)).alias("_rest", "_held"),
    )
    return exploded.select(*key, "_rest.*", "_held").select(
        "*", _is_applied(col("_held"))
    )


def _is_applied(held: Column) -> Column:
    return coalesce(held < col("clock"), col("op") == "SET").alias("applied")


def _chunks(steps: Sequences, no_row: Column) -> DataFrame:
    """Return one row per ``_chunk`` of a segment, with its ordered ``_steps`` and their combined ``_effect``."""
    segment_key = [*steps.key, IS_HOT_KEY, SEGMENT]
    row_number = F.row_number().over(
        Window.partitionBy(*segment_key).orderBy(*steps.order)
    )
    effect = _effect(col("clock"), when(col("op") == "SET", col("clock")))
    payload = struct(
        *[name for name in steps.rows.columns if name not in steps.key]
    ).alias("rest")
    numbered = steps.segmented.withColumn("_place", row_number).withColumn(
        "_chunk", expr(f"_place div {_CHUNK_STEPS}")
    )
    chunks = numbered.groupBy(*segment_key, "_chunk").agg(
        _collect_sorted("_place", effect, payload).alias("_steps")
    )
    return chunks.select("*", _combine_effects(col("_steps._effect"), no_row))


def _collect_sorted(place: str, *fields: Column | str) -> Column:
    return sort_array(collect_list(struct(place, *fields)))


def _effect(newest: Column, left: Column) -> Column:
    return struct(newest.alias("newest"), left.alias("left")).alias("_effect")


def _combine_effects(effects: Column, no_row: Column) -> Column:
    return _effect(
        array_max(effects["newest"]), aggregate(effects, no_row, _row_clock_after)
    )


def _row_clock_before(group: list[str], place: str, initial_clock: Column) -> Column:
    """Return ``_held``: the row's clock at the start of a range, after applying the earlier ranges in its group."""
    preceding = (
        Window.partitionBy(*group)
        .orderBy(place)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return aggregate(
        collect_list("_effect").over(preceding), initial_clock, _row_clock_after
    ).alias("_held")


def _row_clock_after(held: Column, effect: Column) -> Column:
    """Return the row's clock after a range of writes, given its prior clock ``held``. Null means there is no row."""
    return when(held >= effect["newest"], held).otherwise(effect["left"])
