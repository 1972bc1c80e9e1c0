"""Token and term counts, per article and across the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lower,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lectern.functions.porter_sql import stem
from lectern.functions.terms import Analyzer, parse_stop_words
from lectern.functions.text import tokens
from lectern.operators.joins import lookup_join
from lectern.session import session_settings
from lectern.sources.scratch import materialize

# HyperLogLog with 2**14 four-bit registers: at most 8 KB per term, with a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Spark's default allows 10,000 full articles per Arrow batch, and a Python worker holds several copies of each batch.
_BATCH_BYTES = 4 << 20


def count_tokens(articles: DataFrame) -> DataFrame:
    """Return ``token, n`` for each distinct token, without normalization."""
    return (
        articles.select(explode(tokens("body")).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("n"))
    )


def word_counts(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``term, n`` for each term. Tokens are aggregated first, so only distinct tokens are stemmed."""
    return (
        analyzer.with_term(count_tokens(articles))
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )


def top_words(counts_df: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most frequent terms from ``term, n``, breaking ties by term in ascending order."""
    return counts_df.orderBy(desc("n"), "term").limit(k)


def top_words_per_count(counts_df: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` highest distinct counts, each with the lexicographically smallest term that has that count."""
    return top_words(counts_df.groupBy("n").agg(F.min("term").alias("term")), k)


def build_stem_dictionary(articles: DataFrame) -> DataFrame:
    """Return ``token, stem, n`` for each distinct lowercased token, including stop words."""
    lowercase_counts_df = (
        count_tokens(articles)
        .groupBy(lower("token").alias("token"))
        .agg(F.sum("n").alias("n"))
    )
    return lowercase_counts_df.select("token", stem("token").alias("stem"), "n")


def count_stop_word_hits(articles: DataFrame, stop_lines_df: DataFrame) -> DataFrame:
    """Count, per stop word, the times ``listed``, tokens ``dropped`` and tokens ``missed`` due to letter case."""
    stop_words_df = parse_stop_words(stop_lines_df)
    case_variants = array_distinct(array("token", lower("token")))
    hits_df = lookup_join(
        count_tokens(articles).withColumn("word", explode(case_variants)),
        stop_words_df,
        ["word"],
        "left_semi",
    )
    is_exact_match = col("token") == col("word")
    return (
        hits_df.unionByName(stop_words_df, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            count_if(col("token").isNull()).alias("listed"),
            F.sum(when(is_exact_match, col("n")).otherwise(0)).alias("dropped"),
            F.sum(when(~is_exact_match, col("n")).otherwise(0)).alias("missed"),
        )
    )


def term_frequency(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``file_name, term, tf``. Each article is one row, so terms are counted within it, without a shuffle."""
    sorted_terms_df = _terms(articles, analyzer).select(
        "file_name", sort_array(array_compact("terms")).alias("ordered")
    )
    return _aggregate_term_runs(
        sorted_terms_df,
        lambda term: term,
        lambda start, stop: (stop - start).cast("bigint").alias("tf"),
    )


def materialize_term_frequency(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Materialize ``term_frequency``, limiting the Arrow batches sent to the stemmer to a few megabytes each."""
    with session_settings(
        articles.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES},
    ):
        return materialize(term_frequency(articles, analyzer))


def term_positions(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``file_name, term, positions`` without a shuffle. Removed stop words leave gaps in the positions."""

    def to_occurrence(term: Column, position: Column) -> Column:
        return when(term.isNotNull(), struct(term.alias("term"), position.alias("at")))

    def collect_positions(start: Column, stop: Column) -> Column:
        return transform(
            sequence(start, stop - 1), lambda i: get("ordered", i)["at"]
        ).alias("positions")

    occurrences = array_compact(transform("terms", to_occurrence))
    sorted_occurrences_df = _terms(articles, analyzer).select(
        "file_name", sort_array(occurrences).alias("ordered")
    )
    return _aggregate_term_runs(
        sorted_occurrences_df, lambda occurrence: occurrence["term"], collect_positions
    )


def explode_distinct_terms(
    df: DataFrame, analyzer: Analyzer, text_col: str = "body"
) -> DataFrame:
    """Replace the text column with ``term``, producing one row per distinct term in each text."""
    terms_df = analyzer.with_terms(
        df.withColumn("tokens", array_distinct(tokens(text_col))).drop(text_col)
    )
    return (
        terms_df.withColumn("term", explode(array_distinct("terms")))
        .drop("terms")
        .where("term IS NOT NULL")
    )


def document_frequency(
    articles: DataFrame, analyzer: Analyzer, by_line: bool = False
) -> DataFrame:
    """Return ``term, df``. Terms are deduplicated within each article, so only a simple count needs a shuffle.

    With ``by_line``, the input has multiple rows per file, and an extra shuffle deduplicates terms across those rows.
    """
    if by_line:
        return compute_document_frequency(
            explode_distinct_terms(
                articles.select("file_name", "body"), analyzer
            ).distinct()
        )
    return compute_document_frequency(
        explode_distinct_terms(articles.select("body"), analyzer)
    )


def compute_document_frequency(postings_df: DataFrame) -> DataFrame:
    """Compute ``term, df`` from any DataFrame with one row per article and term."""
    return postings_df.groupBy("term").agg(count("*").alias("df"))


def build_document_sketches(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``term, sketch``, with a HyperLogLog sketch of the names of the files that contain each term.

    Unlike counts, sketches from overlapping batches can be merged without double-counting a file.
    """
    postings_df = explode_distinct_terms(
        articles.select(xxhash64("file_name").alias("file"), "body"), analyzer
    )
    return postings_df.groupBy("term").agg(
        hll_sketch_agg("file", _SKETCH_PRECISION).alias("sketch")
    )


def estimate_document_frequency(sketches_df: DataFrame) -> DataFrame:
    """Return ``term, df_estimate`` by merging the ``build_document_sketches`` output of one or more batches."""
    return sketches_df.groupBy("term").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("df_estimate")
    )


def _terms(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    return analyzer.with_terms(
        articles.select("file_name", tokens("body").alias("tokens"))
    )


def _aggregate_term_runs(
    articles: DataFrame,
    get_term: Callable[[Column], Column],
    aggregate_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per run of equal terms in the sorted array ``ordered``, aggregated from its start and stop index.

    The lambdas only index into precomputed array columns. Slicing or building an array inside one would cost O(n)
    per element.
    """

    def get_term_at(i: Column) -> Column:
        return get_term(get("ordered", i))

    def get_stop_index(item: Column, i: Column) -> Column:
        return when(~get_term(item).eqNullSafe(get_term_at(i + 1)), i + 1)

    def build_run_struct(stop: Column, run_index: Column) -> Column:
        return struct(
            get_term_at(stop - 1).alias("term"),
            aggregate_run(zeroifnull(get("stops", run_index - 1)), stop),
        )

    runs_df = articles.withColumn(
        "stops", array_compact(transform("ordered", get_stop_index))
    )
    return runs_df.select("file_name", inline(transform("stops", build_run_struct)))
