"""TF-IDF scores: ``tf * log10(N / (df + 1))`` for a corpus of N articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, log10

from lectern.corpus.counts import compute_document_frequency, materialize_term_frequency
from lectern.functions.terms import Analyzer
from lectern.operators.joins import lookup_join
from lectern.operators.picks import top_per_key
from lectern.sources.scratch import materialize


def idf(corpus_size: int) -> Column:
    """Compute inverse document frequency from the ``df`` column; negative if a term occurs in every article."""
    return log10(lit(corpus_size) / (col("df") + 1))


def select_terms(doc_freqs: DataFrame, k: int = 100, rarest: bool = True) -> DataFrame:
    """Return the ``k`` rarest or most common terms from ``term, df``, breaking ties by ascending term."""
    return doc_freqs.orderBy(asc("df") if rarest else desc("df"), "term").limit(k)


def score(term_freqs: DataFrame, doc_freqs: DataFrame, corpus_size: int) -> DataFrame:
    """Return ``file_name, term, tf, df, score`` for the rows of ``term_freqs`` whose term is in ``doc_freqs``."""
    joined = lookup_join(term_freqs, doc_freqs, ["term"])
    return joined.select(
        "file_name", "term", "tf", "df", (col("tf") * idf(corpus_size)).alias("score")
    )


def compute_tfidf_matrix(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute ``score`` for every article and term, tokenizing the corpus only once."""
    term_freqs = materialize_term_frequency(articles, analyzer)
    return score(
        term_freqs,
        materialize(compute_document_frequency(term_freqs)),
        articles.count(),
    )


def extract_keywords(articles: DataFrame, analyzer: Analyzer, k: int = 10) -> DataFrame:
    """Return each article's top ``k`` terms, considering only alphabetic terms with a positive score."""
    term_freqs = materialize_term_frequency(articles, analyzer)
    alpha_doc_freqs = materialize(
        compute_document_frequency(term_freqs).where(col("term").rlike(r"^\p{L}+\z"))
    )
    candidates = score(term_freqs, alpha_doc_freqs, articles.count()).where("score > 0")
    top_terms = top_per_key(
        candidates, ["file_name"], [F.round("score", 9).desc(), "term"], k
    )
    return top_terms.select("file_name", "place", "term", "score")
