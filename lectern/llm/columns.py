"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

ROW = "row"


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack each input row into a single ``ROW`` struct, alongside the operator's working columns."""
    return df.select(
        struct("*").alias(ROW),
        *[value.alias(name) for name, value in working_cols.items()]
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append the result columns, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*[col(ROW)[name].alias(name) for name in input_cols], *result_cols)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def identity_key(*cols: Column | str) -> Column:
    """Build the ``identity`` key from ``cols`` and the hash of ``text``, for joining narrow results back to documents.

    The key is a string because a materialized struct is cast before a join, which would shuffle the texts again.
    """
    return to_json(struct(*cols, xxhash64("text").alias("text"))).alias("identity")


def deduplicate_by_identity(docs: DataFrame, *cols: Column | str) -> DataFrame:
    """Return one row per ``identity`` key, packed by ``wrap_rows``."""
    return wrap_rows(docs, identity=identity_key(*cols)).dropDuplicates(["identity"])
