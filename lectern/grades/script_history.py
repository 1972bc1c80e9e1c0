"""Replay a short history in a single SQL expression.

The history's lines are an array that is folded into a map from store to log. Among the entries logged by one line,
the last one to change the store's row is flagged ``applied``, so the current row is always the last flagged entry.
The fold returns null when a log exceeds a size limit; ``script_waves`` handles those histories.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    array_size,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    map_from_arrays,
    map_values,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    transform_values,
    try_element_at,
    when,
    zip_with,
)

from lectern.functions.values import let
from lectern.grades.model import StoreRules, has_rule

# String fields shared by script lines and log entries. ``origin`` is the clock of the line that a write's own clock
# derives from: either a command or a merge that restamped it.
LINE_FIELDS = ["position", "store", "op", "grade", "ts", "clock", "origin"]

_ENTRY_TYPE = (
    f"struct<{', '.join(f'{name} string' for name in LINE_FIELDS)}, applied boolean>"
)
# Logs up to this length are not worth compacting.
_COMPACTION_THRESHOLD = 8


def fold_logged_writes(
    lines: Column, rules: dict[str, StoreRules], limit: int, abridge: bool
) -> Column:
    """Return the entries logged by ordered writes and merges, or null if a line uses a log longer than ``limit``.

    With ``abridge``, logs are compacted by dropping entries that can never affect a row.
    """

    def apply_line(logs: Column, line: Column) -> Column:
        def update_log(store: Column, log: Column) -> Column:
            after_merge = concat(
                log, _get_merge_entries(logs[line["other_store"]], log, line, rules)
            )
            if abridge:
                after_merge = let(
                    after_merge,
                    lambda full_log: _compact_log(
                        full_log, has_rule(store, rules, "logs_skipped")
                    ),
                )
            after_command = array_append(log, _execute_command(log, line, rules))
            return (
                when(store != line["store"], log)
                .when(line["op"] == "MERGE", after_merge)
                .otherwise(after_command)
            )

        within_limit = (
            greatest(
                *[array_size(logs[line[name]]) for name in ("store", "other_store")]
            )
            <= limit
        )
        source_is_empty = array_size(logs[line["other_store"]]) == 0
        return when(source_is_empty, logs).when(
            within_limit, transform_values(logs, update_log)
        )

    empty_logs = map_from_arrays(lit(list(rules)), array_repeat(array(), len(rules)))
    return flatten(
        map_values(
            aggregate(
                lines, empty_logs.cast(f"map<string, array<{_ENTRY_TYPE}>>"), apply_line
            )
        )
    )


def _execute_command(
    log: Column, command: Column, rules: dict[str, StoreRules]
) -> Column:
    """Return the log entry for a command.

    A first-writer-wins store also applies every DELETE, so it has a row if and only if its last entry is a SET.
    """
    has_conflict = (command["op"] == "SET") & _last_element(log)["op"].eqNullSafe("SET")
    return _build_entry(
        command, has_rule(command["store"], rules, "overwrites") | ~has_conflict
    )


def _get_merge_entries(
    source: Column, target: Column, merge: Column, rules: dict[str, StoreRules]
) -> Column:
    """Return the entries that a merge appends to the ``target`` log."""
    restamps, logs_skipped = (
        has_rule(merge["store"], rules, name) for name in ("restamps", "logs_skipped")
    )

    def build_state(write: Column, clock: Column, flags: Column) -> Column:
        row_fields = [
            write["grade"].alias("grade"),
            when(write["op"] == "SET", clock).alias("clock"),
        ]
        return struct(*row_fields, flags.alias("verdicts"))

    def apply_write(state: Column, write: Column) -> Column:
        supersedes_row = (state["clock"] < write["clock"]) | (
            restamps & ~state["grade"].eqNullSafe(write["grade"])
        )
        should_apply = when(state["clock"].isNull(), write["op"] == "SET").otherwise(
            supersedes_row
        )
        clock = when(restamps, merge["clock"]).otherwise(write["clock"])
        flags_if_applied, flags_if_skipped = (
            concat(state["verdicts"], lit(flag)) for flag in "+-"
        )
        return when(
            should_apply, build_state(write, clock, flags_if_applied)
        ).otherwise(state.withField("verdicts", flags_if_skipped))

    def build_log_entries(write: Column, flag: Column) -> Column:
        is_applied = flag != "-"
        is_last_applied = flag == "!"
        is_restamped = is_applied & restamps & (write["op"] == "SET")
        base_position = concat(merge["position"], write["position"])
        restamped_position, original_position = (
            concat(base_position, lit(digit)) for digit in "01"
        )
        restamped_entry = _build_entry(
            merge,
            is_last_applied,
            position=restamped_position,
            op=write["op"],
            grade=write["grade"],
            clock=base_position,
        )
        original_entry = _build_entry(
            write,
            is_last_applied & ~is_restamped,
            position=original_position,
            store=merge["store"],
        )
        entries = when(is_restamped, array(restamped_entry, original_entry)).when(
            is_applied | logs_skipped, array(original_entry)
        )
        return entries.otherwise(array())

    # Flags are a string, which is much cheaper to append to than an array: "-" skipped, "+" applied, "!" last applied.
    initial_state = let(
        _last_element(F.filter(target, lambda e: e["applied"])),
        lambda row: build_state(row, row["clock"], lit("")),
    )
    flags = regexp_replace(
        aggregate(source, initial_state, apply_write)["verdicts"], r"\+(?=-*+$)", "!"
    )
    return flatten(
        zip_with(source, regexp_extract_all(flags, lit("(.)")), build_log_entries)
    )


def _compact_log(log: Column, logs_skipped: Column) -> Column:
    """Compact a log that records skipped writes, keeping ``applied`` entries and the first and last of each group.

    Writes that follow a SET and are no newer than it can only apply by having a different grade, and the SETs
    restamped by one merge either all apply or are all skipped. In both cases, the first and last write of each grade
    have the same effect as the whole run. Likewise, a DELETE directly after one that is at least as new is a no-op.
    """

    def append_run_start(run_starts: Column, entry: Column) -> Column:
        start_entry = get(log, _last_element(run_starts))
        continues_run = (entry["origin"] <= start_entry["origin"]) & (
            (start_entry["op"] == "SET") | (entry["op"] == "DELETE")
        )
        return array_append(
            run_starts,
            when(continues_run, _last_element(run_starts)).otherwise(size(run_starts)),
        )

    def build_group_key(entry: Column, run_start: Column) -> Column:
        return concat_ws(
            ":", run_start, entry["origin"] == log[run_start]["origin"], entry["grade"]
        )

    def drop_redundant_entries(group_keys: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            earlier_keys = reverse(F.slice(group_keys, 1, index))
            later_keys = F.slice(group_keys, index + 2, size(group_keys))
            return (
                entry["applied"]
                | ~array_contains(later_keys, group_keys[index])
                | ~array_contains(earlier_keys, group_keys[index])
            )

        return F.filter(log, should_keep)

    group_keys = zip_with(
        log,
        aggregate(log, array().cast("array<int>"), append_run_start),
        build_group_key,
    )
    return when(
        logs_skipped & (size(log) > _COMPACTION_THRESHOLD),
        let(group_keys, drop_redundant_entries),
    ).otherwise(log)


def _build_entry(template: Column, applied: Column, **overrides: Column) -> Column:
    return struct(
        *[overrides.get(name, template[name]).alias(name) for name in LINE_FIELDS],
        applied.alias("applied"),
    )


def _last_element(values: Column) -> Column:
    return try_element_at(values, lit(-1))
