"""Article search: a persisted inverted index, exact phrase matching and ranked retrieval.

Phrases are passed as ``phrase_id, phrase`` DataFrames of any size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    size,
)

from lectern.corpus.cooccurrence import line_words
from lectern.corpus.counts import (
    compute_document_frequency,
    explode_distinct_terms,
    term_frequency,
    term_positions,
)
from lectern.corpus.tfidf import idf
from lectern.functions.terms import Analyzer
from lectern.functions.text import words
from lectern.operators.joins import lookup_join
from lectern.operators.picks import top_per_key
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import materialize

# Number of hash buckets used to group phrases by their first word.
_FIRST_WORD_BUCKETS = 1 << 16


def build_inverted_index(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``term, file_name, df, positions`` with one row per posting, so no posting list has to fit in memory."""
    postings = materialize(term_positions(articles, analyzer))
    index = lookup_join(
        postings, materialize(compute_document_frequency(postings)), ["term"]
    )
    return index.select("term", "file_name", "df", "positions")


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Write an inverted index sorted by term and file name.

    A frequent term can span multiple files, and Parquet statistics let readers skip the row groups that do not
    contain a given term.
    """
    return publish_table(index.orderBy("term", "file_name"), path)


def read_postings(spark: SparkSession, path: str, terms: list[str]) -> DataFrame:
    """Read the postings for ``terms`` from a stored index. The filter is pushed down to the scan."""
    return spark.read.parquet(path).where(col("term").isin(terms))


def count_phrase_hits(articles: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``phrase_id, file_name, hits``, counting exact, case-insensitive phrase matches within a line.

    A small lookup table maps each word's hash bucket to the lengths of the phrases that may start with it. Only
    those candidate n-grams are extracted, counted and joined with the phrases.
    """
    tokenized_phrases = phrases.select(
        "phrase_id", words(lower("phrase")).alias("words")
    ).where("size(words) > 0")
    lengths_by_bucket = tokenized_phrases.groupBy(
        _hash_bucket(col("words")[0]).alias("slot")
    ).agg(collect_set(size("words")).alias("lengths"))
    tokens = line_words(articles).select("*", posexplode("words").alias("at", "word"))
    candidates = lookup_join(
        tokens.withColumn("slot", _hash_bucket(col("word"))),
        lengths_by_bucket,
        ["slot"],
    )
    ngram = array_join(F.slice("words", col("at") + 1, col("length")), " ")
    in_bounds = candidates.withColumn("length", explode("lengths")).where(
        "at + length <= size(words)"
    )
    ngram_counts = in_bounds.groupBy("file_name", ngram.alias("text")).agg(
        count("*").alias("hits")
    )
    phrase_texts = tokenized_phrases.select(
        "phrase_id", array_join("words", " ").alias("text")
    )
    return lookup_join(ngram_counts, phrase_texts, ["text"]).select(
        "phrase_id", "file_name", "hits"
    )


def rank_search_hits(
    articles: DataFrame, phrases: DataFrame, analyzer: Analyzer, k: int = 10
) -> DataFrame:
    """Return ``phrase_id, place, file_name, score``: the top ``k`` articles by TF-IDF summed over a phrase's terms."""
    query_terms = materialize(explode_distinct_terms(phrases, analyzer, "phrase"))
    postings = materialize(
        lookup_join(
            term_frequency(articles, analyzer), query_terms, ["term"], "left_semi"
        )
    )
    query_doc_freqs = materialize(
        query_terms.join(compute_document_frequency(postings), "term")
    )
    scores = (
        lookup_join(postings, query_doc_freqs, ["term"])
        .groupBy("phrase_id", "file_name")
        .agg(F.sum(col("tf") * idf(articles.count())).alias("score"))
    )
    top_hits = top_per_key(
        scores, ["phrase_id"], [F.round("score", 9).desc(), "file_name"], k
    )
    return top_hits.select("phrase_id", "place", "file_name", "score")


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_FIRST_WORD_BUCKETS))
