"""The seven corpus jobs that write text output directories, and the pipeline that runs them all.

Each job publishes its output atomically and returns the rows it wrote. The ``file_name, body`` input may have one
row per line instead of one per file; only document frequency needs to know this, via ``by_line``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, isnull, lit, zeroifnull

from lectern.corpus import cooccurrence, counts, formats, positions, tfidf
from lectern.functions.terms import Analyzer
from lectern.operators.joins import union_all
from lectern.session import INDEX_FILES, run_concurrently
from lectern.sources.locations import Location
from lectern.sources.outputs import (
    to_delimited_line,
    is_published,
    publish_lines,
    publishing,
)
from lectern.sources.scratch import materialize

NOMINAL_CORPUS_SIZE = 10_000


def write_article_lines(articles: DataFrame, output: str) -> DataFrame:
    """Write article lines to ``output/lines``, and file names without a document id to ``output/unnumbered``."""
    spark = articles.sparkSession
    lines = positions.split_article_lines(articles)
    with publishing(spark, output) as staging_path:
        lines.write.parquet(f"{staging_path}/lines")
        articles.where(positions.doc_id().isNull()).select("file_name").write.text(
            f"{staging_path}/unnumbered"
        )
    return spark.read.schema(lines.schema).parquet(f"{output}/lines")


def write_positional_index(
    articles: DataFrame, output: str, files: int | None = None
) -> DataFrame:
    """Write ``pos<TAB>(doc, word)`` to ``files`` files, each containing complete documents in text order.

    ``files`` defaults to the ``spark.lectern.indexFiles`` setting, which is 5. Articles are repartitioned and sorted
    before tokenization, so the index itself is never shuffled.
    """
    files = files or INDEX_FILES.of(articles.sparkSession)
    partitioned = articles.repartition(files, positions.parse_doc_name())
    index = positions.build_positional_index(
        partitioned.sortWithinPartitions(positions.parse_doc_name())
    )
    publish_lines(index, formats.format_index_line(), output)
    return formats.read_index(articles.sparkSession, output).select(index.columns)


def write_latest_words(
    spark: SparkSession, index: str, output: str, sizes: dict[str, int] | None = None
) -> DataFrame:
    """Read a stored positional index and write ``pos<TAB>( doc_id,word)`` sorted by position.

    Index lines with a missing field or a non-numeric doc go to the ``output/_quarantine`` table; the index is only
    read a second time if there are any. The index's line count is recorded in ``sizes``, keyed by its path.
    """
    entries, rejected = formats.read_numbered_index(spark, index)
    with publishing(spark, output) as staging_path:
        latest = materialize(positions.latest_word_by_position(entries, counted=True))
        line_count, has_rejected = latest.agg(
            zeroifnull(F.sum("entries")), bool_or(isnull("pos"))
        ).first()
        latest.where("word IS NOT NULL").orderBy("pos").select(
            formats.format_latest_word_line()
        ).write.text(staging_path)
        (rejected if has_rejected else rejected.limit(0)).write.parquet(
            f"{staging_path}/_quarantine"
        )
    if sizes is not None:
        sizes[index] = line_count
    return formats.read_latest_words(spark, output)


def write_top_words(
    articles: DataFrame, analyzer: Analyzer, output: str, k: int = 50
) -> DataFrame:
    """Write ``term<TAB>n`` for the ``k`` most frequent terms, most frequent first."""
    top_terms = counts.top_words(counts.word_counts(articles, analyzer), k)
    publish_lines(top_terms, to_delimited_line(top_terms.columns, "\t"), output)
    return formats.read_word_counts(articles.sparkSession, output)


def write_pairs(
    articles: DataFrame, top_words: str, output: str, distance: int = 1
) -> DataFrame:
    """Write ``w1,w2<TAB>n`` for the vocabulary that ``write_top_words`` wrote to the ``top_words`` directory."""
    vocabulary = formats.read_word_counts(articles.sparkSession, top_words)
    # A comma is also a valid term, so the output lines cannot be parsed back unambiguously.
    pairs = materialize(cooccurrence.pair_counts(articles, vocabulary, distance))
    publish_lines(pairs, formats.format_pair_line(), output)
    return pairs


def publish_stripes(
    articles: DataFrame, output: str, distance: int = 2, split_above: int | None = None
) -> None:
    """Write one line per word: the word, a tab and its co-occurrence counts."""
    publish_lines(
        cooccurrence.stripe_cells(articles, distance, split_above),
        formats.format_stripe_line(),
        output,
    )


def write_stripes(
    articles: DataFrame, output: str, distance: int = 2, split_above: int | None = None
) -> DataFrame:
    """Like ``publish_stripes``, but also return the stripes as maps, at the cost of an extra materialization."""
    # The full vocabulary overflows Parquet's dictionaries, so dictionary encoding would only add overhead.
    write_options = {"parquet.enable.dictionary": "false"}
    cells = materialize(
        cooccurrence.stripe_cells(articles, distance, split_above), **write_options
    )
    publish_lines(cells, formats.format_stripe_line(), output)
    return cooccurrence.as_maps(cells)


def write_document_frequency(
    articles: DataFrame, analyzer: Analyzer, output: str, by_line: bool = False
) -> DataFrame:
    """Write ``term<TAB>df`` sorted by term."""
    frequencies = counts.document_frequency(articles, analyzer, by_line).orderBy("term")
    publish_lines(frequencies, to_delimited_line(frequencies.columns, "\t"), output)
    return formats.read_document_frequencies(articles.sparkSession, output)


def write_tfidf(
    focus: DataFrame,
    analyzer: Analyzer,
    frequencies: str,
    output: str,
    k: int = 100,
    rarest: bool = True,
    corpus_size: int = NOMINAL_CORPUS_SIZE,
) -> DataFrame:
    """Write ``file_name<TAB>term<TAB>score`` for ``k`` terms selected from the stored document frequencies."""
    doc_freqs = formats.read_document_frequencies(focus.sparkSession, frequencies)
    scored = tfidf.score(
        counts.term_frequency(focus, analyzer),
        tfidf.select_terms(doc_freqs, k, rarest),
        corpus_size,
    )
    scores = materialize(scored.select("file_name", "term", "score"))
    publish_lines(scores, to_delimited_line(scores.columns, "\t"), output)
    return scores


def run_pairs(
    articles: DataFrame, analyzer: Analyzer, output: str, distance: int = 1
) -> DataFrame:
    """Write the top words to ``output/top_words``, then their co-occurrence pairs to ``output/pairs``."""
    with publishing(articles.sparkSession, output) as staging_path:
        write_top_words(articles, analyzer, f"{staging_path}/top_words")
        return write_pairs(
            articles, f"{staging_path}/top_words", f"{staging_path}/pairs", distance
        )


def run_tfidf(
    articles: DataFrame,
    focus: DataFrame,
    analyzer: Analyzer,
    output: str,
    by_line: bool = False,
    **tfidf_options,
) -> DataFrame:
    """Write the corpus's document frequencies to ``output/df``, then the ``focus`` scores to ``output/scores``.

    ``tfidf_options`` are forwarded to ``write_tfidf``.
    """
    with publishing(articles.sparkSession, output) as staging_path:
        write_document_frequency(articles, analyzer, f"{staging_path}/df", by_line)
        return write_tfidf(
            focus,
            analyzer,
            f"{staging_path}/df",
            f"{staging_path}/scores",
            **tfidf_options,
        )


def run_chain(
    articles: DataFrame,
    focus: DataFrame,
    analyzer: Analyzer,
    output: str,
    files: int | None = None,
    by_line: bool = False,
) -> DataFrame:
    """Run all seven jobs, each writing to its own subdirectory of ``output``, and return ``job, n_rows``.

    Jobs whose output is already published are skipped, so an interrupted run resumes where it stopped. Independent
    branches run concurrently. The row count of the index, by far the largest output, comes from the downstream job
    that reads it, unless that job is skipped.
    """
    spark, row_counts = articles.sparkSession, {}
    branches = [
        {
            "positional_index": partial(write_positional_index, articles, files=files),
            "latest_word_by_position": partial(
                write_latest_words,
                spark,
                f"{output}/positional_index",
                sizes=row_counts,
            ),
        },
        {
            "top_words": partial(write_top_words, articles, analyzer),
            "cooccurrence_pairs": partial(write_pairs, articles, f"{output}/top_words"),
        },
        {"cooccurrence_stripes": partial(publish_stripes, articles)},
        {
            "document_frequency": partial(
                write_document_frequency, articles, analyzer, by_line=by_line
            ),
            "tfidf_rarest_terms": partial(
                write_tfidf, focus, analyzer, f"{output}/document_frequency"
            ),
        },
    ]
    run_concurrently(
        spark,
        *[
            partial(_run_pending_jobs, Location(spark, output), branch)
            for branch in branches
        ],
    )
    return union_all(
        _count_lines(spark, f"{output}/{job}", row_counts).select(
            lit(job).alias("job"), "n_rows"
        )
        for branch in branches
        for job in branch
    )


def _count_lines(spark: SparkSession, path: str, known: dict[str, int]) -> DataFrame:
    if path in known:
        return spark.range(1, numPartitions=1).select(
            lit(known[path]).cast("bigint").alias("n_rows")
        )
    return spark.read.text(path).agg(count("*").alias("n_rows"))


def _run_pending_jobs(
    output: Location, jobs: dict[str, Callable[[str], object]]
) -> None:
    for name, job in jobs.items():
        if not is_published(output / name):
            job((output / name).path)
