"""CLI commands that run named queries and import their input tables."""

from typing import Literal

from pyspark.sql import SparkSession

from lectern.cli import inputs
from lectern.cli.inputs import get_public_functions
from lectern.plans import corpus, enrollment, grades, learning
from lectern.sources.outputs import print_rows, publish_table

QUERIES = get_public_functions(corpus, enrollment, grades, learning)
# Maps each input table that can be imported from text files to its reader.
_TEXT_READERS = {
    "articles": inputs.articles,
    "focus_articles": inputs.articles,
    "stop_lines": inputs.stop_lines,
    "search_phrases": inputs.phrases,
    "enrollment_lines": inputs.numbered_export_lines,
    "legacy_enrollment_lines": inputs.numbered_export_lines,
    "oplog_lines": inputs.log_lines,
    "oplog": inputs.log,
}
TextTable = Literal[*_TEXT_READERS]


def import_table(
    spark: SparkSession, table: TextTable, files: str, data_dir: str
) -> None:
    """Import text files as an input table for the named queries."""
    publish_table(_TEXT_READERS[table](spark, files), f"{data_dir}/{table}.parquet")


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a directory of input tables, and print the result or write it as Parquet."""
    if name not in QUERIES:
        raise SystemExit(
            f"unknown query {name!r}; the queries are {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    if output:
        publish_table(result_df, output)
    else:
        print_rows(result_df)
