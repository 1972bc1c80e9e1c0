"""Input loaders shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from lectern.functions.terms import Analyzer
from lectern.sources.tables import load_table, repartition_small_scan


def load_articles(
    spark: SparkSession, data_dir: str, table: str = "articles"
) -> DataFrame:
    return repartition_small_scan(
        load_table(spark, data_dir, table).select("file_name", "body")
    )


def load_analyzer(
    spark: SparkSession, data_dir: str, caseless: bool = False
) -> Analyzer:
    return Analyzer.from_lines(load_table(spark, data_dir, "stop_lines"), caseless)
