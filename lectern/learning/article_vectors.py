"""Sparse, L2-normalized TF-IDF vectors of articles, in long format: ``file_name, term, weight``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from lectern.corpus.counts import compute_document_frequency, materialize_term_frequency
from lectern.corpus.tfidf import idf
from lectern.functions.terms import Analyzer
from lectern.operators.joins import lookup_join
from lectern.sources.scratch import materialize


@dataclass(frozen=True)
class VectorSpace:
    """A corpus's positive IDF weights (``term, idf``) and its article vectors, both materialized."""

    weights: DataFrame
    vectors: DataFrame

    @classmethod
    def of(cls, articles: DataFrame, analyzer: Analyzer) -> "VectorSpace":
        term_counts = materialize_term_frequency(articles, analyzer)
        idf_weights = (
            compute_document_frequency(term_counts)
            .select("term", idf(articles.count()).alias("idf"))
            .where("idf > 0")
        )
        idf_weights = materialize(idf_weights)
        return cls(idf_weights, _build_unit_vectors(term_counts, idf_weights))


def embed_articles(
    articles: DataFrame, analyzer: Analyzer, idf_weights: DataFrame
) -> DataFrame:
    """Materialize vectors for new articles, dropping out-of-vocabulary terms and articles with no known terms."""
    return _build_unit_vectors(
        materialize_term_frequency(articles, analyzer), idf_weights
    )


def _build_unit_vectors(term_counts: DataFrame, idf_weights: DataFrame) -> DataFrame:
    tfidf = col("tf") * col("idf")
    norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("file_name")))
    weighted = lookup_join(term_counts, idf_weights, ["term"])
    return materialize(
        weighted.select("file_name", "term", (tfidf / norm).alias("weight"))
    )
