"""Export the stores' full logs in the text format that other stores read."""

from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from lectern.functions.values import format_iso_timestamp
from lectern.grades.log_text import format_log_line
from lectern.grades.model import KEY, STORES, validate_stores, of_store
from lectern.grades.script_text import COMMANDS
from lectern.grades.stores import GradeStores
from lectern.operators.joins import materialize_and_broadcast
from lectern.operators.sequences import Sequences, row_number
from lectern.session import run_concurrently
from lectern.sources.buckets import Bucketing
from lectern.sources.growing_text import LINES_PER_FILE, AppendOnlyText
from lectern.sources.locations import Location
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import COMPRESSED_OPTIONS, materialize
from lectern.sources.text_files import files_match_lines

# Use more buckets than files to avoid assigning two files to the same task.
_BUCKETS_PER_FILE = 4
_COMMIT_KEY = ["store", "commit_no"]


def export_logs(stores: GradeStores, paths: dict[str, str]) -> DataFrame:
    """Write the log of each given store to its path, and return the lines as ``store, line_no, file_name, log_line``.

    Each path is an ``AppendOnlyText`` directory. Only missing lines are appended, so exports are incremental and resume
    after an interruption. Entries that cannot be serialized as a line go to its ``_quarantine`` table. Every log is
    read back and verified. If a directory's content is not a prefix of its log, it is left unchanged and the job fails.
    """
    validate_stores(*paths)
    reason = when(~coalesce("op", lit("")).isin(COMMANDS), "unknown_op")
    fields = concat_ws("", *KEY, "grade")
    reason = reason.when(fields.contains("\r") | fields.contains("\n"), "line_break")
    entries = stores.log(*paths).withColumn("reject_reason", reason)
    commits = _summarize_commits(entries)
    commit_has_rejects = _in_commits(
        [commit for commit in commits.collect() if commit.rejected]
    )
    rejected = materialize(
        entries.where(commit_has_rejects).where("reject_reason IS NOT NULL")
    )
    targets = {
        store: AppendOnlyText(stores.spark, path) for store, path in paths.items()
    }
    numbered_lines = _number_lines(entries.where("reject_reason IS NULL"), commits)
    file_col = coalesce(
        *[
            when(col("store") == store, target.file_of(col("line_no")))
            for store, target in targets.items()
        ]
    )
    num_files = max(map(stores.log_size, paths)) // LINES_PER_FILE.of(stores.spark) + 1
    lines = Bucketing(["file"], _BUCKETS_PER_FILE * num_files).materialize(
        numbered_lines.withColumn("file", file_col), **COMPRESSED_OPTIONS
    )

    def export_store(store: str) -> None:
        target = targets[store]
        store_lines = of_store(lines, store)
        if target.folder.exists():
            _verify_export(
                store_lines.where(col("line_no") <= target.length), store, paths[store]
            )
        _quarantine(of_store(rejected, store), target.folder / "_quarantine")
        target.extend(
            store_lines.select("file", "line_no", col("log_line").alias("line"))
        )

    run_concurrently(stores.spark, *[partial(export_store, store) for store in paths])
    run_concurrently(
        stores.spark,
        *[partial(_verify_export, lines, store, path) for store, path in paths.items()],
    )
    file_name = coalesce(
        *[
            when(col("store") == store, PurePosixPath(path).name)
            for store, path in paths.items()
        ]
    )
    return lines.select("store", "line_no", file_name.alias("file_name"), "log_line")


def _summarize_commits(entries: DataFrame) -> DataFrame:
    """Return each commit's line count (``size``), line offset in its store's log (``before``) and ``rejected`` count.

    Operation ids are consecutive within a commit, so they are ``gapless`` from ``first_op`` unless one was rejected.
    """
    is_accepted = col("reject_reason").isNull()
    size = count_if(is_accepted)
    op_id = when(is_accepted, col("op_id"))
    commit_stats = entries.groupBy(_COMMIT_KEY).agg(
        size.alias("size"),
        count("reject_reason").alias("rejected"),
        F.min(op_id).alias("first_op"),
        ((col("commit_no") > 0) & (size == F.max(op_id) - F.min(op_id) + 1)).alias(
            "gapless"
        ),
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("store").orderBy("commit_no")
    ) - col("size")
    return materialize_and_broadcast(commit_stats.withColumn("before", line_offset))


def _in_commits(commits: list[Row]) -> Column:
    """Build a predicate matching entries of the given commits. Unlike a join, it lets scans skip all other commits."""
    predicate = lit(False)
    for store in STORES:
        commit_numbers = [
            commit.commit_no for commit in commits if commit.store == store
        ]
        predicate |= (col("store") == store) & col("commit_no").isin(commit_numbers)
    return predicate


def _number_lines(entries: DataFrame, commits: DataFrame) -> DataFrame:
    """Return ``store, line_no, log_line``, numbered by commit and then by entry id.

    Gapless commits need no sort, because their line numbers are derived from ``op_id``.
    """
    commit_rows = commits.collect()
    gapless = [row for row in commit_rows if row.gapless]
    to_sort = [row for row in commit_rows if not row.gapless]
    formatted = entries.withColumn(
        "log_line", format_log_line(format_iso_timestamp(col("ts")))
    )
    gapless_lines = formatted.where(_in_commits(gapless)).selectExpr(
        *_COMMIT_KEY, "log_line", "op_id AS place"
    )
    unsorted_lines = formatted.where(_in_commits(to_sort)).select(
        *_COMMIT_KEY, "entry_id", "log_line"
    )
    ranked = Sequences.of(
        unsorted_lines, _COMMIT_KEY, ["entry_id"], sum(row.size for row in to_sort)
    ).scan(place=row_number())
    with_offsets = gapless_lines.unionByName(ranked.rows.drop("entry_id")).join(
        commits, _COMMIT_KEY
    )
    return with_offsets.selectExpr(
        "store",
        "before + if(gapless, place - first_op + 1, place) AS line_no",
        "log_line",
    )


def _quarantine(entries: DataFrame, table: Location) -> None:
    """Append the entries not already in the quarantine table as a new partition."""
    partitions = [name for name in table.names() if name.startswith("export=")]
    if partitions:
        entries = entries.join(
            table.spark.read.parquet(table.path), "entry_id", "left_anti"
        ).select(entries.columns)
    if not partitions or not entries.isEmpty():
        publish_table(entries, (table / f"export={len(partitions) + 1}").path)


def _verify_export(lines: DataFrame, store: str, path: str) -> None:
    """Raise unless the files at ``path`` match the store's lines in count, order and content."""
    if not files_match_lines(
        path, of_store(lines, store).select("line_no", col("log_line").alias("line"))
    ):
        raise RuntimeError(f"{path} does not hold the current log of {store}")
