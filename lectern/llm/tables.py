"""Schemas and loaders for the input tables of the corpus operators."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load embeddings with an inferred schema, since vectors may be stored in single or double precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
