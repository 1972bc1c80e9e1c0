"""Convert raw documents to training token IDs: language filtering, deduplication, PII masking, mixing and encoding.

Every stage takes ``(spark, docs, sf_dir)``, processes all rows of ``docs`` and fits only on those rows. All stages but
the last preserve their input columns, whatever their names. Texts are never truncated, and empty input produces
empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from lectern.llm import bpe, language, pii, recipe, simhash
from lectern.llm.ordering import with_stored_position
from lectern.llm.tables import load_documents
from lectern.session import build_session
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import materialize
from lectern.sources.tables import repartition_small_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts confidently identified as one labelled language. Drop null, empty, letterless and evenly mixed texts.

    A document is classified by its text, not its own label. If no document is labelled, none is identified. Long texts
    are classified in full, duplicate rows get the same result, and extra columns pass through unchanged.
    """
    docs = repartition_small_scan(docs)
    profiles = language.LanguageProfiles.learn(docs)
    return language.filter_identified(
        docs, profiles, recipe.MIN_LANGUAGE_SCORE, recipe.MIN_LANGUAGE_MARGIN
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, including repeated rows, keeping the smallest ID per group (nulls last).

    Null and empty texts are duplicates of each other. Long texts are hashed in full, and extra columns pass through
    unchanged.
    """
    return simhash.drop_near_duplicates(
        repartition_small_scan(docs), recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped, and null text stays null.

    Long texts are scanned in full, duplicate rows are masked identically, and extra columns pass through unchanged.
    """
    return pii.redact_pii(repartition_small_scan(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to meet each source's target. Documents with no words are dropped.

    Rows are returned in schedule order. A null source counts as a separate source, duplicate rows count as separate
    documents, long texts are never truncated, and extra columns are preserved.
    """
    return recipe.build_mixture(docs).documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's full text with ``token_ids`` and ``n_tokens``; null and empty texts have no tokens.

    ``position`` numbers the rows in storage order, so a trainer can sort by it to follow the mixing schedule. No rows
    are dropped. Extra columns pass through unchanged unless they collide with one of these three output columns.
    """
    encoded_df = bpe.encode_documents(
        repartition_small_scan(with_stored_position(docs, "position")),
        recipe.load_encoding(),
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each reads the table that the one before has written."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="where to write the encoded documents; must not exist"
    )
    arguments = parser.parse_args()
    publish_table(
        run(build_session("corpus-pipeline"), arguments.data_dir), arguments.output_dir
    )
