"""Run a named corpus query or job: ``python -m lectern.llm NAME DATA_DIR OUTPUT``."""

import argparse

from pyspark.sql import SparkSession

from lectern.cli.inputs import get_public_functions
from lectern.llm import jobs, queries
from lectern.llm.quality import LabelModel
from lectern.llm.tables import load_conversations, load_documents
from lectern.session import build_session
from lectern.sources.outputs import publish_table
from lectern.sources.tables import repartition_small_scan

_QUERIES = get_public_functions(queries)
# Job name -> (job function, input table loader).
_JOBS = {
    "repair-conversations": (jobs.write_repaired_conversations, load_conversations),
    "audit-sources": (jobs.write_source_audit, load_documents),
    "filter-quality": (jobs.write_quality_filter, load_documents),
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lectern.llm", description="A query writes one table, and a job several."
    )
    parser.add_argument("name", choices=[*_QUERIES, *_JOBS])
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, embeddings.parquet or conversations.parquet",
    )
    parser.add_argument("output", help="the folder to write; must not exist")
    parser.add_argument(
        "--model", help="for filter-quality: the model.json of an earlier run"
    )
    args = parser.parse_args(argv)
    if args.model and args.name != "filter-quality":
        parser.error("only filter-quality takes a model")
    spark = spark or build_session(args.name)
    if args.name in _QUERIES:
        publish_table(_QUERIES[args.name](spark, args.data_dir), args.output)
    else:
        job, loader = _JOBS[args.name]
        options = {"model": LabelModel.load(spark, args.model)} if args.model else {}
        job(
            repartition_small_scan(loader(spark, args.data_dir)), args.output, **options
        )
