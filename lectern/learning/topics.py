"""Latent Dirichlet allocation (LDA) topic model, fitted by expectation maximisation over all terms of all articles.

The vocabulary grows with the corpus, so the model is a table ``term, weights`` with one probability per topic. In each
iteration, a block of articles is joined with the model rows for its terms, infers its articles' topic mixtures, and
returns the expected count of each term in each topic.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from lectern.corpus.counts import materialize_term_frequency
from lectern.functions.terms import Analyzer
from lectern.operators.joins import lookup_join
from lectern.operators.picks import top_per_key
from lectern.session import get_parallelism
from lectern.sources.scratch import IterationCheckpointer, materialize
from lectern.sources.tables import empty_table

_RESULT_SCHEMA = "file_name string, topic int, share double, words array<string>"
_COUNTS_PER_BLOCK = 250_000
# Number of candidate articles sampled per topic. The most dissimilar candidates seed the topics.
_SEED_CANDIDATES = 8
# An article's topic mixture has converged when no share changes by more than this.
_CONVERGENCE_TOLERANCE = 5e-3


@dataclass(frozen=True)
class TopicSettings:
    topics: int = 12
    words_per_topic: int = 10
    # Dirichlet priors, as pseudocounts for each topic in an article and each term in a topic.
    article_prior: float = 0.1
    term_prior: float = 0.01
    # Converged when an iteration gains less than this log-likelihood per token. Failing to converge raises an error.
    tolerance: float = 0.005
    max_passes: int = 200


def compute_article_topics(
    articles: DataFrame, analyzer: Analyzer, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return ``file_name, topic, share, words``: each article's topic distribution and each topic's top terms.

    The shares sum to 1 for every article with at least one term.
    """
    counts = materialize_term_frequency(articles, analyzer)
    num_rows, num_tokens = counts.agg(count("*"), F.sum("tf")).first()
    if not num_rows:
        return empty_table(articles.sparkSession, _RESULT_SCHEMA)
    num_blocks = max(
        math.ceil(num_rows / _COUNTS_PER_BLOCK), get_parallelism(articles.sparkSession)
    )
    counts = counts.withColumn("block", pmod(F.hash("file_name"), lit(num_blocks)))
    block_terms = materialize(counts.select("block", "term").distinct())

    def apply_per_block(
        model: DataFrame, func: Callable[[_Block], pa.Table], schema: str
    ) -> DataFrame:
        weights = lookup_join(block_terms, model, ["term"]).groupBy("block")
        cogrouped = counts.groupBy("block").cogroup(weights)
        return cogrouped.applyInArrow(
            lambda tf_table, model_table: func(_Block(tf_table, model_table, settings)),
            schema,
        )

    model, checkpointer, prev_log_likelihood = (
        _init_model(counts, num_tokens, settings.topics),
        IterationCheckpointer(),
        -math.inf,
    )
    for _ in range(settings.max_passes):
        block_stats = apply_per_block(
            model, _Block.credits, "term string, credits array<double>, fit double"
        )
        term_stats = checkpointer.advance(
            block_stats.groupBy("term").agg(*_sum_aggregates(settings.topics))
        )
        totals, log_likelihood, vocab_size = term_stats.agg(
            *_sum_aggregates(settings.topics), count("*")
        ).first()
        prior, expected_counts = settings.term_prior, col("credits")
        weights = [
            (expected_counts[topic] + prior) / (total + prior * vocab_size)
            for topic, total in enumerate(totals)
        ]
        model = term_stats.select("term", array(*weights).alias("weights"))
        if log_likelihood - prev_log_likelihood <= settings.tolerance * num_tokens:
            mixtures = apply_per_block(
                model, _Block.mixtures, "file_name string, shares array<double>"
            )
            shares = mixtures.select(
                "file_name", posexplode("shares").alias("topic", "share")
            )
            return shares.withColumn(
                "words", lit(_get_top_topic_terms(model, settings))[col("topic")]
            )
        prev_log_likelihood = log_likelihood
    raise RuntimeError(f"the topics did not converge in {settings.max_passes} passes")


class _Block:
    """E-step for one block of articles: infers their topic mixtures from term counts, with the term weights fixed."""

    def __init__(self, counts: pa.Table, model: pa.Table, settings: TopicSettings):
        names = counts["file_name"].combine_chunks().dictionary_encode()
        self._names = names.dictionary
        self._terms = model["term"]
        self._term = pc.index_in(counts["term"], self._terms).to_numpy()
        self._tf = counts["tf"].to_numpy()
        article_idx = names.indices.to_numpy()
        # All matrices have one row per topic.
        weights = (
            pc.list_flatten(model["weights"])
            .to_numpy()
            .reshape(-1, settings.topics)
            .T.take(self._term, axis=1)
        )
        self._shares = np.full((settings.topics, len(self._names)), 1 / settings.topics)
        max_delta = math.inf
        while max_delta > _CONVERGENCE_TOLERANCE:
            joint = self._shares.take(article_idx, axis=1) * weights
            self._likelihoods = joint.sum(axis=0)
            self._credits = joint * (self._tf / self._likelihoods)
            totals = (
                np.array([np.bincount(article_idx, row) for row in self._credits])
                + settings.article_prior
            )
            shares = totals / totals.sum(axis=0)
            self._shares, max_delta = shares, np.abs(shares - self._shares).max()

    def credits(self) -> pa.Table:
        expected_counts = np.array(
            [np.bincount(self._term, row) for row in self._credits]
        )
        log_likelihood = np.bincount(self._term, self._tf * np.log(self._likelihoods))
        return pa.table(
            {
                "term": self._terms,
                "credits": _columns_as_lists(expected_counts),
                "fit": log_likelihood,
            }
        )

    def mixtures(self) -> pa.Table:
        return pa.table(
            {"file_name": self._names, "shares": _columns_as_lists(self._shares)}
        )


def _columns_as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.T.ravel(), len(matrix)).cast(
        pa.list_(pa.float64())
    )


def _sum_aggregates(num_topics: int) -> list[Column]:
    expected_counts = array(
        *[F.sum(col("credits")[topic]) for topic in range(num_topics)]
    )
    return [expected_counts.alias("credits"), F.sum("fit").alias("fit")]


def _init_model(counts: DataFrame, num_tokens: int, num_topics: int) -> DataFrame:
    """Initialise each topic as the mean of the corpus and seed article term distributions, with jitter to break ties."""
    seeds = _select_seed_articles(counts, num_topics)
    lengths = dict(
        counts.where(col("file_name").isin(seeds))
        .groupBy("file_name")
        .sum("tf")
        .collect()
    )
    weights = []
    for topic, seed in enumerate(seeds):
        seed_freq = (
            F.sum(when(col("file_name") == seed, col("tf")).otherwise(0))
            / lengths[seed]
        )
        weights.append(
            (F.sum("tf") / num_tokens + seed_freq)
            / 2
            * (1 + F.hash("term", lit(topic)) / 2**38)
        )
    return materialize(counts.groupBy("term").agg(array(*weights).alias("weights")))


def _select_seed_articles(counts: DataFrame, num_seeds: int) -> list[str]:
    """Sample candidates, favouring those with many terms, then greedily select the least similar to the seeds so far."""
    uniform = (pmod(xxhash64("file_name"), lit(2**52)) + 1) / 2**52
    sample_order = (
        counts.groupBy("file_name")
        .count()
        .orderBy(-log(uniform) / sqrt("count"), "file_name")
    )
    sizes = dict(sample_order.take(_SEED_CANDIDATES * num_seeds))
    candidate_counts = counts.where(col("file_name").isin(list(sizes)))
    postings = candidate_counts.groupBy("term").agg(
        collect_list("file_name").alias("names")
    )
    pairs = postings.select("names", explode("names").alias("a")).select(
        "a", explode("names").alias("b")
    )
    overlap = defaultdict(float)
    for a, b, num_shared in pairs.groupBy("a", "b").count().collect():
        overlap[a, b] = num_shared / min(sizes[a], sizes[b])
    seeds = []
    for _ in range(num_seeds):
        seeds.append(
            min(
                sizes,
                key=lambda name: (
                    seeds.count(name),
                    max([0, *(overlap[name, s] for s in seeds)]),
                ),
            )
        )
    return seeds


def _get_top_topic_terms(model: DataFrame, settings: TopicSettings) -> list[list[str]]:
    """Return each topic's top terms, scored by their probability and their lift over the mean across topics."""
    average = aggregate(
        "weights", lit(0.0), lambda acc, weight: acc + weight / settings.topics
    )
    exploded = model.withColumn("average", average).select(
        "*", posexplode("weights").alias("topic", "weight")
    )
    scored = exploded.selectExpr(
        "topic", "term", "weight * ln(weight / average) AS score"
    )
    top_terms = top_per_key(
        scored, ["topic"], [desc("score"), "term"], settings.words_per_topic
    )
    ranked = sorted(top_terms.select("place", "topic", "term").collect())
    return [
        [row.term for row in ranked if row.topic == topic]
        for topic in range(settings.topics)
    ]
