"""Queries over the tables ``articles``, ``focus_articles``, ``stop_lines`` and ``search_phrases``."""

from pyspark.sql import DataFrame, SparkSession

from lectern.corpus import cooccurrence, counts, jobs, positions, search, tfidf
from lectern.corpus.frequency_table import FrequencyTable
from lectern.plans.inputs import load_analyzer, load_articles
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import materialize, new_scratch_path
from lectern.sources.tables import load_table


def article_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the articles into a table with one row per line, including the document ID."""
    return jobs.write_article_lines(
        load_table(spark, data_dir, "articles"), new_scratch_path(spark, "lines")
    )


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every word by its document and its position within the line."""
    return _write_index(spark, data_dir, new_scratch_path(spark, "index"))


def latest_word_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the positional index, then query it for the latest document's word at each position within a line."""
    index_path = new_scratch_path(spark, "index")
    _write_index(spark, data_dir, index_path)
    return jobs.write_latest_words(spark, index_path, new_scratch_path(spark, "latest"))


def latest_word_by_document_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document's word at each position, counting from the start of the document."""
    return positions.latest_word_by_document_position(load_articles(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in the corpus."""
    return counts.word_counts(
        load_articles(spark, data_dir), load_analyzer(spark, data_dir)
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent terms."""
    articles = load_articles(spark, data_dir)
    analyzer = load_analyzer(spark, data_dir)
    return jobs.write_top_words(articles, analyzer, new_scratch_path(spark, "top"))


def top_words_per_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest distinct counts, with one term per count."""
    return counts.top_words_per_count(word_counts(spark, data_dir))


def top_words_caseless_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent terms after case-insensitive stop word removal."""
    analyzer = load_analyzer(spark, data_dir, caseless=True)
    return counts.top_words(
        counts.word_counts(load_articles(spark, data_dir), analyzer)
    )


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that each stop word removes and those it misses because of a case mismatch."""
    return counts.count_stop_word_hits(
        load_articles(spark, data_dir), load_table(spark, data_dir, "stop_lines")
    )


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct lowercased token to its stem."""
    return counts.build_stem_dictionary(load_articles(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each article."""
    return counts.term_frequency(
        load_articles(spark, data_dir), load_analyzer(spark, data_dir)
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that contain each term."""
    articles = load_articles(spark, data_dir)
    analyzer = load_analyzer(spark, data_dir)
    return jobs.write_document_frequency(
        articles, analyzer, new_scratch_path(spark, "df")
    )


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's document frequency from a bounded-size sketch."""
    sketches = counts.build_document_sketches(
        load_articles(spark, data_dir), load_analyzer(spark, data_dir)
    )
    return counts.estimate_document_frequency(sketches)


def document_frequency_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the focus articles as a batch of upserts and return the document frequencies that changed."""
    table = FrequencyTable(
        new_scratch_path(spark, "df"),
        load_articles(spark, data_dir),
        load_analyzer(spark, data_dir),
    )
    return table.apply(load_table(spark, data_dir, "focus_articles"))


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pairs of adjacent words among the 50 most frequent terms."""
    return jobs.run_pairs(
        load_articles(spark, data_dir),
        load_analyzer(spark, data_dir),
        new_scratch_path(spark, "pairs"),
    )


def cooccurrence_pairs_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adjacent pairs of the 50 most frequent terms, including their inflected forms."""
    return cooccurrence.pair_counts(
        load_articles(spark, data_dir), _build_vocabulary(spark, data_dir), stemmed=True
    )


def cooccurrence_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of the 50 most frequent terms for window sizes 1 to 4."""
    return cooccurrence.window_sweep(
        load_articles(spark, data_dir), _build_vocabulary(spark, data_dir)
    )


def cooccurrence_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map of co-occurrence counts for each word, covering neighbors up to two positions away."""
    return jobs.write_stripes(
        load_articles(spark, data_dir), new_scratch_path(spark, "stripes")
    )


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top five neighbors by pointwise mutual information (PMI)."""
    return cooccurrence.associations(load_articles(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sketches to find the adjacent word pairs that make up at least 0.02% of all pairs."""
    return cooccurrence.frequent_pairs(load_articles(spark, data_dir))


def tfidf_rarest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the focus articles on the corpus's 100 rarest terms, using two jobs and an intermediate text file."""
    articles = load_articles(spark, data_dir)
    focus_articles = load_articles(spark, data_dir, "focus_articles")
    return jobs.run_tfidf(
        articles,
        focus_articles,
        load_analyzer(spark, data_dir),
        new_scratch_path(spark, "tfidf"),
    )


def tfidf_commonest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the focus articles on the top 100 terms by document frequency, using the actual corpus size."""
    articles = load_articles(spark, data_dir)
    analyzer = load_analyzer(spark, data_dir)
    selected_terms = materialize(
        tfidf.select_terms(counts.document_frequency(articles, analyzer), rarest=False)
    )
    focus_tf = counts.term_frequency(
        load_articles(spark, data_dir, "focus_articles"), analyzer
    )
    return tfidf.score(focus_tf, selected_terms, articles.count()).drop("df")


def tfidf_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full TF-IDF matrix of the corpus."""
    matrix = tfidf.compute_tfidf_matrix(
        load_articles(spark, data_dir), load_analyzer(spark, data_dir)
    )
    return publish_table(matrix, new_scratch_path(spark, "tfidf"))


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's top ten keywords by TF-IDF."""
    return tfidf.extract_keywords(
        load_articles(spark, data_dir), load_analyzer(spark, data_dir)
    )


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, which maps each term to its articles and its positions in them."""
    index = search.build_inverted_index(
        load_articles(spark, data_dir), load_analyzer(spark, data_dir)
    )
    return search.write_index(index, new_scratch_path(spark, "postings"))


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact phrase matches per search phrase and article."""
    return search.count_phrase_hits(
        load_articles(spark, data_dir), load_table(spark, data_dir, "search_phrases")
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring articles for each search phrase."""
    phrases = load_table(spark, data_dir, "search_phrases")
    return search.rank_search_hits(
        load_articles(spark, data_dir), phrases, load_analyzer(spark, data_dir)
    )


def corpus_job_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven text jobs as one batch and return each job's output record count."""
    articles = load_articles(spark, data_dir)
    focus_articles = load_articles(spark, data_dir, "focus_articles")
    analyzer = load_analyzer(spark, data_dir)
    return jobs.run_chain(
        articles, focus_articles, analyzer, new_scratch_path(spark, "chain")
    )


def _write_index(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    return jobs.write_positional_index(load_table(spark, data_dir, "articles"), output)


def _build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(counts.top_words(word_counts(spark, data_dir)))
