"""Parsers for the registry's CSV exports, given as DataFrames with a ``line`` column.

There are two parsers. The *naive* one ignores quoting and splits on every comma; the standard reports are
defined on its output. The *typed* one respects quoting and flags malformed lines for quarantine.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from lectern.functions.text import substring_before
from lectern.functions.values import plain_decimal, whole_number

# Export fields in file order. In legacy exports, period is the sixth field instead of the last.
FIELDS = [
    "student_id",
    "student_name",
    "course",
    "program",
    "batch",
    "faculty_name",
    "course_type",
    "classes_attended",
    "classes_absent",
    "avg_attendance_percent",
    "enrollment_date",
    "course_credit",
    "obtained_marks_grade",
    "exam_result",
    "period",
]
LAYOUTS = {"current": FIELDS, "legacy": [*FIELDS[:5], "period", *FIELDS[5:-1]]}
HEADER_FIRST_FIELD = FIELDS[0]

# Possessive quantifiers keep the regex engine from recursing on very long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_fields(lines: DataFrame, layout: str = "current") -> DataFrame:
    """Split each line on every comma into string columns. Empty and missing fields are null."""
    split_lines = lines.select(split("line", ",").alias("fields"))
    return split_lines.selectExpr(
        *[
            f"nullif(get(fields, {i}), '') AS {name}"
            for i, name in enumerate(LAYOUTS[layout])
        ]
    )


def parse_student_records(lines: DataFrame) -> DataFrame:
    """Apply ``split_fields`` after dropping header lines and lines without a student id."""
    return split_fields(
        lines.where(~substring_before("line", ",").isin("", HEADER_FIRST_FIELD))
    )


def parse_typed(
    lines: DataFrame, layout: str, string_fields: Collection[str] = ()
) -> DataFrame:
    """Parse non-header lines into ``layout, file_name, line_no``, the typed fields, ``reject_reason`` and ``line``.

    A valid field is either enclosed in double quotes, with inner quotes doubled, or contains no quotes or commas.
    Fields listed in ``string_fields`` are not cast to numbers.
    """
    raw_fields = regexp_extract_all(
        concat("line", lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    unquoted = when(
        col("line").contains('"'), transform(raw_fields, _unquote)
    ).otherwise(split("line", ","))
    data_lines = lines.where(
        ~lower(substring_before("line", ",")).isin(
            HEADER_FIRST_FIELD, f'"{HEADER_FIRST_FIELD}"'
        )
    ).withColumn("fields", unquoted)
    string_cols = {
        name: expr(f"nullif(get(fields, {i}), '')")
        for i, name in enumerate(LAYOUTS[layout])
    }
    typed_cols = string_cols | {
        name: whole_number(string_cols[name])
        for name in ("classes_attended", "classes_absent")
    }
    typed_cols |= {
        name: plain_decimal(string_cols[name], "float")
        for name in ("avg_attendance_percent", "course_credit")
    }
    reject_reason = (
        when(
            col("line").contains('"')
            & ~col("line").rlike(
                rf"^(?:(?:{_FIELD_PATTERN}),)*+(?:{_FIELD_PATTERN})\z"
            ),
            "bad_quotes",
        )
        .when(size("fields") < len(FIELDS), "too_few_fields")
        .when(size("fields") > len(FIELDS), "too_many_fields")
        .when(string_cols["student_id"].isNull(), "no_student_id")
    )
    columns = [
        (string_cols if name in string_fields else typed_cols)[name].alias(name)
        for name in FIELDS
    ]
    return data_lines.select(
        lit(layout).alias("layout"),
        "file_name",
        "line_no",
        *columns,
        reject_reason.alias("reject_reason"),
        "line",
    )


def audit(lines: DataFrame) -> DataFrame:
    """Count, per file, the duplicate lines and the lines that the naive parser drops, misaligns or misparses."""
    line_counts = (
        lines.groupBy("file_name", "line")
        .count()
        .withColumn("fields", split("line", ","))
    )
    first_field = col("fields")[0]
    field_count = size("fields")
    attendance = get("fields", FIELDS.index("avg_attendance_percent"))
    checks = {
        "n_lines": lit(True),
        "headers": first_field == HEADER_FIRST_FIELD,
        "leaked_headers": (first_field != HEADER_FIRST_FIELD)
        & (lower(first_field) == HEADER_FIRST_FIELD),
        "no_id": first_field == "",
        "too_few": field_count < len(FIELDS),
        "too_many": field_count > len(FIELDS),
        "bad_attendance": (attendance != "") & plain_decimal(attendance).isNull(),
    }
    return line_counts.groupBy("file_name").agg(
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ],
        F.sum(col("count") - 1).alias("repeats"),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
