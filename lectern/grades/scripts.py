"""Run command scripts in isolation, each against three initially empty stores.

A run produces one table of the stores' log *entries*, each flagged with whether it determined its store's row.
Final tables, numbered logs and GET results are derived from that table.

Keys are independent, so the unit of work is a *history*: the writes to one key in one script, plus that script's
merges. All short histories are folded in a single pass, regardless of the number of merges. Histories of hot keys,
and those whose logs grow too large through merges, are distributed across tasks one merge at a time. Neither path
uses Python UDFs.

An entry's ``position`` is a string that sorts in log order: a command's line number, or a merge's line number
followed by the position of the entry it replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    col,
    collect_list,
    concat,
    expr,
    inline_outer,
    length,
    lit,
)

from lectern.functions.values import format_iso_timestamp
from lectern.grades.model import KEY, NATIVE_RULES, UNIFORM_RULES
from lectern.grades.replay import answer_reads, get_final_rows
from lectern.grades.script_history import LINE_FIELDS, fold_logged_writes
from lectern.grades.script_text import parse_script
from lectern.grades.script_waves import ENTRY_COLUMNS, HISTORY_KEY, replay_in_waves
from lectern.operators.joins import Lookup, lookup_join
from lectern.operators.sequences import with_row_number
from lectern.session import Setting, run_concurrently, get_task_count
from lectern.sources.scratch import materialize

# Histories whose write count or log length exceeds this limit are replayed in waves.
MAX_FOLD_ENTRIES = Setting("spark.lectern.foldEntries", 4096)

_ROW_KEY = ["script_id", "store", *KEY]
_LINE_STRUCT = f"struct({', '.join(LINE_FIELDS)}, other_store)"


def run_scripts(parsed: DataFrame, uniform: bool = False) -> DataFrame:
    """Run materialized ``parse_script`` output and return the log entries as a view over materialized tables.

    By default, each store follows its own rules and every write is newer than all preceding ones. With ``uniform``,
    all stores overwrite, merge only writes that are newer by ``issued_at``, and log only applied writes.
    """
    return _replay(parsed, uniform, only_reads=False)


def build_final_tables(entries: DataFrame) -> DataFrame:
    """Return the final rows for each script and store as ``script_id, store, sid, course, grade, ts``."""
    return get_final_rows(entries, _ROW_KEY, ["position"]).select(
        *_ROW_KEY, "grade", "ts"
    )


def build_operation_logs(entries: DataFrame) -> DataFrame:
    """Return the logs, including GETs and merged entries: ``script_id, store, op_id, op, sid, course, grade, ts``."""
    logs = with_row_number(
        entries.drop("applied"), ["script_id", "store"], ["position"], "op_id"
    )
    return logs.selectExpr(
        "script_id",
        "store",
        "op_id",
        "op",
        *KEY,
        "if(op = 'SET', grade, NULL) AS grade",
        "ts",
    )


def answer_gets(lines: DataFrame, uniform: bool = False) -> DataFrame:
    """Return the point-in-time result of each GET as ``script_id, line_no, store, sid, course, grade``.

    Rejected lines are skipped. The logs can double in size with every merge, so they are never built in full.
    """
    entries = _replay(
        materialize(parse_script(lines).drop("line")), uniform, only_reads=True
    )
    reads = answer_reads(entries.where("applied OR op = 'GET'"), _ROW_KEY, ["position"])
    return reads.selectExpr(
        "script_id", "bigint(substr(position, 2)) AS line_no", "store", *KEY, "grade"
    )


def _replay(parsed: DataFrame, uniform: bool, only_reads: bool) -> DataFrame:
    """Return all log entries or, with ``only_reads``, just enough of them to answer the GETs."""
    spark = parsed.sparkSession
    rules = UNIFORM_RULES if uniform else NATIVE_RULES
    lines = _select_accepted_lines(parsed, uniform)
    limit = MAX_FOLD_ENTRIES.of(spark)
    writes = lines.where("op IN ('SET', 'DELETE')")
    reads = lines.where("op = 'GET'")
    merges = lines.where("op = 'MERGE'").drop(*KEY)

    write_counts = writes.groupBy(HISTORY_KEY).count()
    (total_writes, max_writes), merges_by_script, fold_expr = run_concurrently(
        spark,
        write_counts.selectExpr(
            "zeroifnull(sum(count))", "zeroifnull(max(count))"
        ).first,
        lambda: Lookup.of(
            merges.groupBy("script_id").agg(
                expr(f"collect_list({_LINE_STRUCT}) AS merges")
            )
        ),
        lambda: fold_logged_writes(col("lines"), rules, limit, abridge=only_reads),
    )
    hot_keys = write_counts.where(col("count") > limit).select(HISTORY_KEY)
    hot_keys = materialize(hot_keys) if max_writes > limit else hot_keys.limit(0)
    foldable_writes = (
        lookup_join(writes, hot_keys, HISTORY_KEY, "left_anti")
        if max_writes > limit
        else writes
    )
    histories = _collect_key_histories(
        foldable_writes,
        merges_by_script,
        reads if only_reads else None,
        get_task_count(spark, total_writes),
    )
    folded = materialize(histories.select(*HISTORY_KEY, inline_outer(fold_expr)))

    entries = folded.where("position IS NOT NULL")
    oversized_keys = hot_keys.unionByName(
        folded.where("position IS NULL").select(HISTORY_KEY)
    )
    if not oversized_keys.isEmpty():
        oversized_writes = materialize(
            lookup_join(writes, oversized_keys, HISTORY_KEY, "left_semi")
        )
        entries = entries.unionByName(
            materialize(
                replay_in_waves(oversized_writes, merges, rules, abridge=only_reads)
            )
        )
    entries = entries.unionByName(
        reads.withColumn("applied", lit(False)).select(ENTRY_COLUMNS)
    )
    return entries.withColumn("ts", col("ts").cast("timestamp_ntz")).drop(
        "clock", "origin"
    )


def _select_accepted_lines(parsed: DataFrame, uniform: bool) -> DataFrame:
    # Prefix line numbers with a letter encoding their digit count so that they sort correctly as strings: b9, c10.
    digits = col("line_no").cast("string")
    position = concat(char(length(digits) + ord("a")), digits)
    ts = format_iso_timestamp(col("issued_at"))
    ordering_columns = {"position": position, "ts": ts} | dict.fromkeys(
        ["clock", "origin"], ts if uniform else position
    )
    return (
        parsed.where("reject_reason IS NULL")
        .withColumns(ordering_columns)
        .select(*HISTORY_KEY, *LINE_FIELDS, "other_store")
    )


def _collect_key_histories(
    writes: DataFrame, merges: Lookup, reads: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Collect each key's ordered ``lines``, starting at its first write. With ``reads``, stop at its last GET."""
    rows = writes.selectExpr(*HISTORY_KEY, f"{_LINE_STRUCT} AS line")
    line_filter = "line.position >= first_write"
    aggregations = [
        collect_list("line").alias("writes"),
        F.min("line.position").alias("first_write"),
    ]
    if reads is not None:
        last_reads = reads.groupBy(HISTORY_KEY).agg(
            F.max("position").alias("last_read")
        )
        rows = rows.unionByName(last_reads, True)
        line_filter = f"{line_filter} AND line.position < last_read"
        aggregations.append(F.max("last_read").alias("last_read"))
    # Fix the partition count so that Spark does not size this stage by its input, which the merges multiply.
    histories = (
        rows.repartition(num_partitions, *HISTORY_KEY)
        .groupBy(HISTORY_KEY)
        .agg(*aggregations)
    )
    histories = (
        histories if reads is None else histories.where("first_write < last_read")
    )
    lines_expr = f"sort_array(filter(writes || coalesce(merges, array()), line -> {line_filter})) AS lines"
    return merges.join(histories, ["script_id"], "left").selectExpr(
        *HISTORY_KEY, lines_expr
    )
