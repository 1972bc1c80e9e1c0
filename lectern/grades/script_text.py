"""Read and parse command scripts, whose lines are ``n, STORE.OP(sid, course[, grade])`` or ``STORE.MERGE(OTHER)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    ltrim,
    split,
    struct,
    upper,
    when,
)

from lectern.functions.text import WHITE_SPACE, substring_after, substring_before, strip
from lectern.functions.values import content_digest, format_iso_timestamp
from lectern.grades.log_text import format_log_line
from lectern.grades.model import STORES
from lectern.operators.joins import lookup_join
from lectern.operators.sequences import with_row_number
from lectern.sources.scratch import materialize
from lectern.sources.text_files import read_numbered_lines

COMMANDS = ["SET", "GET", "DELETE"]
PARSED_FIELDS = [
    "store",
    "op",
    "sid",
    "course",
    "grade",
    "other_store",
    "reject_reason",
]

_STORE_PATTERN = "|".join(STORES)
_OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"
_MERGE_PATTERN = rf"^(?:{_STORE_PATTERN}){_OPTIONAL_WHITESPACE}\.{_OPTIONAL_WHITESPACE}MERGE\({_OPTIONAL_WHITESPACE}(?i:{_STORE_PATTERN}){_OPTIONAL_WHITESPACE}\)"


def read_script_files(spark: SparkSession, path: str) -> DataFrame:
    """Read script files as ``script_id, line_no, issued_at, line``. A script's ID is its path relative to ``path``.

    Files have no per-line timestamps, so ``issued_at`` is the file's modification time plus one microsecond
    per line. This preserves line order and is deterministic across runs.
    """
    issued_at = expr("modified_at + line_no * INTERVAL '0.000001' SECOND").alias(
        "issued_at"
    )
    return read_numbered_lines(spark, path).select(
        col("source").alias("script_id"), "line_no", issued_at, "line"
    )


def script_digest() -> Column:
    """Return an aggregate digest of a script's lines, used to detect edits."""
    return content_digest("line_no", "line").alias("digest")


def find_changed_scripts(
    lines: DataFrame, known_versions: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of new or edited scripts, and their ``script_id, digest, edition`` for ``known_versions``.

    Each script is compared with its latest version only, so reverting to earlier content also counts as an edit.
    """
    digests = lines.groupBy("script_id").agg(script_digest())
    if known_versions is None:
        return lines, digests.withColumn("edition", lit(1))
    latest = known_versions.groupBy("script_id").agg(
        F.max(struct("edition", "digest")).alias("latest")
    )
    changed = digests.join(latest, "script_id", "left").where(
        "NOT digest <=> latest.digest"
    )
    new_versions = materialize(
        changed.selectExpr(
            "script_id", "digest", "zeroifnull(latest.edition) + 1 AS edition"
        )
    )
    return lookup_join(lines, new_versions, ["script_id"], "left_semi"), new_versions


def parse_script(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into ``PARSED_FIELDS``. For rejected lines, only ``reject_reason`` is set."""
    text = col("_text")
    trimmed = lines.withColumn("_text", strip("line")).where(text != "")
    is_merge = text.rlike(f"^(?:{_STORE_PATTERN})")
    tokenized = trimmed.withColumns(
        {
            "_store": strip(
                substring_before(
                    when(is_merge, text).otherwise(substring_after(text, ",")), "."
                )
            ),
            "_op": substring_before(
                ltrim(substring_after(text, "."), lit(WHITE_SPACE)), "("
            ),
            "_arguments": split(substring_before(substring_after(text, "("), ")"), ","),
        }
    )
    op = col("_op")
    first_arg, second_arg, third_arg = (strip(get("_arguments", i)) for i in range(3))
    validated = tokenized.withColumn(
        "reject_reason",
        when(is_merge, when(~text.rlike(_MERGE_PATTERN), "bad_merge"))
        .when(~text.rlike(f"^[0-9]++{_OPTIONAL_WHITESPACE},"), "bad_number")
        .when(~text.rlike(r"^[^.]*+\.[^.]*+\z"), "bad_format")
        .when(~col("_store").isin(STORES), "bad_store")
        .when(~op.isin(COMMANDS), "bad_op")
        .when(~(text.contains("(") & text.contains(")")), "bad_format")
        .when(second_arg.isNull(), "few_arguments")
        .when((op == "SET") & (coalesce(third_arg, lit("")) == ""), "no_grade"),
    )
    is_accepted = col("reject_reason").isNull()
    has_key = is_accepted & (op != "MERGE")
    return validated.select(
        *lines.columns,
        when(is_accepted, col("_store")).alias("store"),
        when(is_accepted, op).alias("op"),
        when(has_key, first_arg).alias("sid"),
        when(has_key, second_arg).alias("course"),
        when(is_accepted & (op == "SET"), third_arg).alias("grade"),
        when(is_accepted & (op == "MERGE"), upper(first_arg)).alias("other_store"),
        "reject_reason",
    )


def build_command_log(parsed: DataFrame) -> DataFrame:
    """Return accepted commands as ``script_id, line_no, store, op_id, log_line``, numbered per script and store.

    The number written in the script is ignored, and merges are not assigned an ``op_id``.
    """
    commands = with_row_number(
        parsed.where(col("op").isin(COMMANDS)),
        ["script_id", "store"],
        ["line_no"],
        "op_id",
    )
    log_line = format_log_line(format_iso_timestamp(col("issued_at"))).alias("log_line")
    return commands.select("script_id", "line_no", "store", "op_id", log_line)
