"""Read, parse and format text operation logs, with lines of the form ``op_id, OP (sid,course, grade, ts)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from lectern.functions.text import (
    substring_after,
    substring_after_last,
    substring_before,
    substring_before_last,
    strip,
)
from lectern.functions.values import serial_number
from lectern.grades.model import STORES, validate_stores
from lectern.operators.joins import union_all
from lectern.sources.locations import Location
from lectern.sources.tables import SCHEMAS, empty_table
from lectern.sources.text_files import file_path, read_numbered_lines

ENTRY_FIELDS = ["op_id", "op", "sid", "course", "grade", "ts"]
# Text representation of a null grade.
NULL_GRADE_TEXT = "None"
_COMPLETE_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\z"
# File name tokens that identify each store.
_STORE_ALIASES = {
    "HIVE": ["hive"],
    "MONGO": ["mongo", "mongodb"],
    "SQL": ["sql", "mysql", "mariadb", "postgres", "postgresql"],
}

# Either a directory whose file paths identify their stores, or a mapping from store to file or directory.
LogPaths = str | dict[str, str]


def infer_store_from_path(path: Column) -> Column:
    """Infer the store from a log file's path; null if the path matches no store or more than one.

    The store comes from the partition directory, as in ``store=SQL/part-0.txt``, or else from a token of the file name
    without its extension, as in ``sql.log``, ``oplog_mysql.log`` and ``2026.mongodb.3.log``.
    """
    from_partition = regexp_extract(path, rf"/store=({'|'.join(STORES)})/[^/]*\z", 1)
    tokens = split(
        regexp_replace(lower(substring_after_last(path, "/")), r"\.[^.]*\z", ""),
        "[^a-z]+",
    )
    matches = [
        when(arrays_overlap(tokens, lit(aliases)), store)
        for store, aliases in _STORE_ALIASES.items()
    ]
    from_file_name = when(size(array_compact(array(*matches))) == 1, coalesce(*matches))
    return when(from_partition != "", from_partition).otherwise(from_file_name)


def read_log_files(spark: SparkSession, log_paths: LogPaths) -> DataFrame:
    """Read text logs as ``line_id, store, line``, with ``line_id`` numbered per store.

    A missing log is treated as empty. A file with no identifiable store is an error, because its writes would be lost.
    """
    if isinstance(log_paths, dict):
        validate_stores(*log_paths)
        sources = [(path, lit(store)) for store, path in log_paths.items()]
    else:
        sources = [
            (
                log_paths,
                coalesce(infer_store_from_path(file_path()), "_metadata.file_path"),
            )
        ]
    raw_logs = [
        read_numbered_lines(spark, path, store_col)
        for path, store_col in sources
        if Location(spark, path).exists()
    ]
    logs = [
        log.selectExpr("line_no AS line_id", "source AS store", "line")
        for log in raw_logs
    ]
    lines = union_all([empty_table(spark, SCHEMAS["oplog_lines"]), *logs])
    for (path,) in lines.where(~col("store").isin(STORES)).select("store").take(1):
        raise ValueError(
            f"cannot tell whose log {path} is; rename it, or give each store's path"
        )
    return lines


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``ENTRY_FIELDS``, or nulls and a ``reject_reason``. ``ts`` stays an unvalidated string."""
    with_fields = lines.withColumn("_fields", split(strip("line"), ", "))
    op_id_text, command, grade, ts = (get("_fields", i) for i in range(4))
    trimmed_command = when(
        command.contains(")"), substring_before_last(command, ")")
    ).otherwise(command)
    # The key is empty if the only opening parenthesis comes after the last closing one.
    key_text = when(
        trimmed_command.contains("(") == command.contains("("),
        substring_after(trimmed_command, "("),
    ).otherwise("")
    with_key = with_fields.withColumns(
        {"_number": serial_number(strip(op_id_text)), "_key": split(key_text, ",")}
    )
    validated = with_key.withColumn(
        "reject_reason",
        when(size("_fields") < 2, "few_fields")
        .when(col("_number").isNull(), "bad_number")
        .when(size("_key") != 2, "bad_key"),
    )
    values = [
        col("_number"),
        substring_before(command, " "),
        strip(get("_key", 0)),
        strip(get("_key", 1)),
        nullif(strip(grade), lit(NULL_GRADE_TEXT)),
        nullif(regexp_replace(strip(ts), r"\)\z", ""), lit("")),
    ]
    is_accepted = col("reject_reason").isNull()
    fields = [
        when(is_accepted, value).alias(name)
        for name, value in zip(ENTRY_FIELDS, values)
    ]
    return validated.select(*lines.columns, *fields, "reject_reason")


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse ``line_id, store, line`` into the log schema used by all log jobs, dropping malformed lines.

    Truncated or invalid timestamps become null. Entry ids preserve each store's order and are globally unique.
    """
    entry_id = col("line_id") * len(STORES) + array_position(lit(STORES), col("store"))
    ts = when(
        col("ts").rlike(_COMPLETE_TIMESTAMP_PATTERN),
        col("ts").try_cast("timestamp_ntz"),
    )
    accepted = parse_log(lines).where("reject_reason IS NULL").withColumn("ts", ts)
    return accepted.select(entry_id.alias("entry_id"), "store", *ENTRY_FIELDS)


def format_log_line(ts_text: Column) -> Column:
    """Format an entry as a text log line."""
    grade = coalesce("grade", lit(NULL_GRADE_TEXT))
    ts = coalesce(ts_text, lit(""))
    command = concat("op", lit(" ("), "sid", lit(","), "course")
    return concat(
        concat_ws(", ", col("op_id").cast("string"), command, grade, ts), lit(")")
    )
