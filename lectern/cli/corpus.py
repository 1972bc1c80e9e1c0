"""CLI commands that process a directory of article files."""

from pyspark.sql import SparkSession

from lectern.cli import inputs
from lectern.corpus import counts, jobs, search
from lectern.corpus.frequency_table import FrequencyTable
from lectern.learning.clusters import ClusterModel, write_cluster_model
from lectern.sources.outputs import print_rows, publish_table


def article_lines(spark: SparkSession, articles: str, output: str) -> None:
    """Convert article files to one table of lines, and list the files whose name has no valid document ID."""
    jobs.write_article_lines(inputs.articles(spark, articles), output)


def positional_index(
    spark: SparkSession, articles: str, output: str, files: int | None = None
) -> None:
    """Write a positional index of every word, its position and its document to FILES output files (default 5)."""
    jobs.write_positional_index(
        inputs.load_article_lines(spark, articles), output, files
    )


def latest_words(spark: SparkSession, index: str, output: str) -> None:
    """Read a saved positional index and write the latest document's word for each position."""
    jobs.write_latest_words(spark, index, output)


def top_words(
    spark: SparkSession,
    articles: str,
    output: str,
    stop_words: str | None = None,
    k: int = 50,
) -> None:
    """Write the most frequent terms."""
    jobs.write_top_words(
        inputs.load_article_lines(spark, articles),
        inputs.load_analyzer(spark, stop_words),
        output,
        k,
    )


def stop_word_hits(spark: SparkSession, articles: str, stop_words: str) -> None:
    """Print how often each stop word is listed, how many tokens it drops and how many it misses due to letter case."""
    hits_df = counts.count_stop_word_hits(
        inputs.articles(spark, articles), inputs.stop_lines(spark, stop_words)
    )
    print_rows(hits_df.orderBy(["dropped", "word"], ascending=[False, True]))


def pairs(
    spark: SparkSession,
    articles: str,
    output: str,
    stop_words: str | None = None,
    distance: int = 1,
) -> None:
    """Write the 50 most frequent terms to OUTPUT/top_words and their co-occurrence pairs to OUTPUT/pairs."""
    lines_df = inputs.load_article_lines(spark, articles, distance)
    jobs.run_pairs(lines_df, inputs.load_analyzer(spark, stop_words), output, distance)


def stripes(
    spark: SparkSession,
    articles: str,
    output: str,
    distance: int = 2,
    split_above: int | None = None,
) -> None:
    """Write each word's co-occurrence stripe, split across lines if it has more than SPLIT_ABOVE neighbours."""
    jobs.publish_stripes(
        inputs.load_article_lines(spark, articles, distance),
        output,
        distance,
        split_above,
    )


def document_frequency(
    spark: SparkSession, articles: str, output: str, stop_words: str | None = None
) -> None:
    """Write the number of articles that contain each term."""
    lines_df = inputs.load_article_lines(spark, articles)
    jobs.write_document_frequency(
        lines_df, inputs.load_analyzer(spark, stop_words), output, by_line=True
    )


def tfidf(
    spark: SparkSession,
    articles: str,
    focus: str,
    output: str,
    stop_words: str | None = None,
    k: int = 100,
    commonest: bool = False,
    corpus_size: int = jobs.NOMINAL_CORPUS_SIZE,
) -> None:
    """Write the corpus document frequencies to OUTPUT/df and the focus articles' TF-IDF scores to OUTPUT/scores."""
    corpus_df = inputs.load_article_lines(spark, articles)
    focus_df = inputs.articles(spark, focus)
    analyzer = inputs.load_analyzer(spark, stop_words)
    jobs.run_tfidf(
        corpus_df,
        focus_df,
        analyzer,
        output,
        by_line=True,
        k=k,
        rarest=not commonest,
        corpus_size=corpus_size,
    )


def corpus_chain(
    spark: SparkSession,
    articles: str,
    focus: str,
    output: str,
    stop_words: str | None = None,
    files: int | None = None,
) -> None:
    """Run the seven text jobs, skipping any that a previous run completed, and print their record counts."""
    corpus_df = inputs.load_article_lines(spark, articles)
    focus_df = inputs.articles(spark, focus)
    print_rows(
        jobs.run_chain(
            corpus_df,
            focus_df,
            inputs.load_analyzer(spark, stop_words),
            output,
            files,
            by_line=True,
        )
    )


def inverted_index(
    spark: SparkSession, articles: str, output: str, stop_words: str | None = None
) -> None:
    """Build and write the inverted index used for search."""
    index = search.build_inverted_index(
        inputs.articles(spark, articles), inputs.load_analyzer(spark, stop_words)
    )
    search.write_index(index, output)


def postings(spark: SparkSession, index: str, terms: list[str]) -> None:
    """Print the postings (articles and positions) of the given terms from a saved inverted index."""
    print_rows(search.read_postings(spark, index, terms))


def update_frequencies(
    spark: SparkSession,
    articles: str,
    batch: str,
    table: str,
    stop_words: str | None = None,
) -> None:
    """Apply a batch of new and changed articles to the document frequency table, building the table if missing."""
    frequency_table = FrequencyTable(
        table, inputs.articles(spark, articles), inputs.load_analyzer(spark, stop_words)
    )
    frequency_table.apply(inputs.articles(spark, batch))


def cluster_articles(
    spark: SparkSession,
    articles: str,
    model: str,
    output: str,
    stop_words: str | None = None,
    k: int = 10,
) -> None:
    """Fit topic clusters, save their centroids, and write each article's cluster assignment."""
    assignments_df = write_cluster_model(
        inputs.articles(spark, articles),
        inputs.load_analyzer(spark, stop_words),
        model,
        k,
    )
    publish_table(assignments_df, output)


def assign_clusters(
    spark: SparkSession,
    articles: str,
    model: str,
    output: str,
    stop_words: str | None = None,
) -> None:
    """Assign new articles to the nearest cluster of a saved model and write the assignments."""
    cluster_model = ClusterModel.load(spark, model)
    publish_table(
        cluster_model.assign(
            inputs.articles(spark, articles), inputs.load_analyzer(spark, stop_words)
        ),
        output,
    )
