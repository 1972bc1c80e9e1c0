"""Atomic writes for job outputs.

Output is written to a hidden staging directory and renamed on success, so the final path always holds complete
output and an interrupted job can safely be rerun. Existing outputs are never overwritten.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import TextIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from lectern.sources.locations import Location, OwnedFolder


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds."""
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} already exists")
    staging_dir = OwnedFolder(target.parent, "_draft")
    try:
        yield staging_dir.path
        staging_dir.rename_to(target)
    except Exception:
        staging_dir.remove()
        raise


def is_published(output: Location) -> bool:
    """Return whether ``publish_table`` or ``publish_lines`` completed at ``output``. A partial copy does not count."""
    return (output / "_SUCCESS").exists()


def publish_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write the rows as a Parquet table and return that table."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


def publish_lines(rows: DataFrame, line_expr: Column, path: str) -> None:
    """Write one text line per row. Sort order is preserved across the part files when they are read in name order."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.select(line_expr).write.text(staging_path)


def to_delimited_line(columns: list[str], separator: str) -> Column:
    """Concatenate the columns into a delimited line without quoting. Nulls become empty fields."""
    return concat_ws(
        separator, *[coalesce(col(name).cast("string"), lit("")) for name in columns]
    )


def print_rows(rows: DataFrame, out: TextIO | None = None) -> None:
    """Print every row as ``(a,b,c)``, fetching one partition at a time."""
    for (line,) in rows.select(to_delimited_line(rows.columns, ",")).toLocalIterator():
        print(f"({line})", file=out)
