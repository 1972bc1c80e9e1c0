"""Quality filtering with weak supervision: labeling rules vote, and an unsupervised model learns their accuracies.

Each rule labels a text good or bad, or abstains. The label model (Dawid and Skene, 1979) treats the true label as
latent and uses expectation-maximisation (EM) to estimate each rule's accuracy on good and on bad texts from the
agreement between rules. The quality score is the posterior probability that a text is good. Unlike a filter that
requires every rule to pass, this keeps one unreliable rule from rejecting a text that all the others accept.

The corpus is scanned once and aggregated into counts per distinct vote pattern. EM iterates over those counts.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    exists,
    exp,
    expr,
    lit,
    posexplode,
    transform,
    try_add,
    when,
    zip_with,
)

from lectern.llm.columns import wrap_rows, unwrap_rows
from lectern.llm.text_stats import text_stats
from lectern.sources.locations import Location
from lectern.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: most texts are good, and each rule detects only some kinds of bad text.
_FIRST_SHARE_GOOD = 0.8
_FIRST_ON_GOOD = 0.95
_FIRST_ON_BAD = 0.6
# Weight of the priors as a pseudo-count of texts. Keeps small or imbalanced corpora from overriding the rules.
_PRIOR_STRENGTH = 10.0


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates over ``TextStats`` fields. Abstains if neither holds or ``n_words < min_words``."""

    name: str
    good: str
    bad: str
    min_words: int = 20

    @property
    def vote(self) -> Column:
        abstain_or_bad = when(col("n_words") < self.min_words, ABSTAIN).when(
            expr(self.bad), BAD
        )
        return abstain_or_bad.when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule(
        "symbols", good="n_symbols <= 0.02 * n_words", bad="n_symbols >= 0.1 * n_words"
    ),
    LabelingRule(
        "plain_words",
        good="n_plain_words >= 0.8 * n_words",
        bad="n_plain_words <= 0.65 * n_words",
    ),
    LabelingRule(
        "shouting",
        good="n_upper_words < 0.1 * n_plain_words",
        bad="n_upper_words > 0.3 * n_plain_words",
    ),
    LabelingRule(
        "function_words",
        good="n_short_words >= 0.15 * n_words",
        bad="n_short_words <= 0.08 * n_words",
    ),
    LabelingRule(
        "word_length",
        good="word_chars BETWEEN 3.5 * n_words AND 7.5 * n_words",
        bad="word_chars NOT BETWEEN 2.5 * n_words AND 10 * n_words",
    ),
    LabelingRule(
        "sentence_length",
        good="n_words BETWEEN 4 * n_sentence_ends AND 50 * n_sentence_ends",
        bad="n_words NOT BETWEEN 2 * n_sentence_ends AND 100 * (n_sentence_ends + 1)",
    ),
    LabelingRule(
        "repeated_lines",
        good="n_lines > 3 AND n_dup_lines <= 0.1 * n_lines",
        bad="n_dup_lines > 0.3 * n_lines",
    ),
    LabelingRule(
        "repeated_phrases",
        good="n_repeat_words <= 0.2 * n_words",
        bad="n_repeat_words >= 0.4 * n_words",
    ),
    LabelingRule(
        "keyword_stuffing",
        good="n_top_word <= 0.12 * n_words",
        bad="n_top_word >= 0.25 * n_words",
    ),
    LabelingRule(
        "vocabulary",
        good="n_distinct_words >= 4 * sqrt(n_words)",
        bad="n_distinct_words <= 2.5 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model holding the proportion of good texts and each rule's accuracy on good and bad texts."""

    rules: Sequence[LabelingRule]
    share_good: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        rules: Sequence[LabelingRule] = RULES,
        tolerance: float = 1e-4,
        max_iterations: int = 100,
    ) -> Self:
        """Run EM on ``votes`` until all estimates change by less than ``tolerance``, up to ``max_iterations`` times."""
        vote_counts_df = materialize(
            votes_df.groupBy("votes")
            .count()
            .where(exists("votes", lambda vote: vote != ABSTAIN))
        )
        model = cls(
            rules,
            _FIRST_SHARE_GOOD,
            (_FIRST_ON_GOOD,) * len(rules),
            (_FIRST_ON_BAD,) * len(rules),
        )
        for _ in range(max_iterations):
            model, previous_model = model._improved(vote_counts_df), model
            if np.abs(model._estimates - previous_model._estimates).max() < tolerance:
                break
        return model

    def quality(self, votes: Column | str = "votes") -> Column:
        """Return the posterior probability that a text is good, which is ``share_good`` if all rules abstain."""
        # Pass all estimates as one array literal so that every iteration can reuse the same compiled plan.
        log_ratios = [math.log(self.share_good / (1 - self.share_good))]
        for on_good, on_bad in zip(self.on_good, self.on_bad):
            log_ratios += [
                math.log((1 - on_good) / on_bad),
                0.0,
                math.log(on_good / (1 - on_bad)),
            ]
        lookup = lit(np.array(log_ratios))
        log_odds = aggregate(
            transform(
                votes, lambda vote, rule_index: lookup[3 * rule_index + 2 + vote]
            ),
            lookup[0],
            try_add,
        )
        return 1 / (1 + exp(-log_odds))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Apply ``with_votes`` and add each text's ``quality`` score."""
        return with_votes(docs, self.rules, text).withColumn("quality", self.quality())

    def objections(self, votes: Column | str = "votes") -> Column:
        """Return the names of the rules that voted ``BAD``."""
        rule_names = lit([rule.name for rule in self.rules])
        return array_compact(
            zip_with(votes, rule_names, lambda vote, name: when(vote == BAD, name))
        )

    def rule_report(self, votes_df: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Return per-rule vote counts and accuracies as ``rule, good, bad, abstained, overruled, on_good, on_bad``.

        A vote is ``overruled`` if it contradicts the label predicted at ``min_quality``. Empty input yields no rows.
        """
        predicted_label = (
            when(self.quality() >= min_quality, GOOD).otherwise(BAD).alias("verdict")
        )
        vote_counts_df = votes_df.groupBy("votes").count().select("*", predicted_label)
        exploded_df = vote_counts_df.select(
            "*", posexplode("votes").alias("at", "vote")
        )
        vote = col("vote")
        rule_index = col("at")
        vote_values = {
            "good": GOOD,
            "bad": BAD,
            "abstained": ABSTAIN,
            "overruled": -col("verdict"),
        }
        counts = [
            F.sum(when(vote == value, col("count")).otherwise(0)).alias(name)
            for name, value in vote_values.items()
        ]
        accuracies = [
            lit(list(getattr(self, name)))[rule_index].alias(name)
            for name in ("on_good", "on_bad")
        ]
        rule_name = lit([rule.name for rule in self.rules])[rule_index].alias("rule")
        return (
            exploded_df.groupBy("at")
            .agg(*counts)
            .select(rule_name, *vote_values, *accuracies)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules and estimates to a single JSON file, which must not already exist."""
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. Its rules are executed as SQL, so the file must come from a trusted source."""
        payload = json.loads(Location(spark, path).read_text())
        rules = tuple(LabelingRule(**rule) for rule in payload["rules"])
        return cls(
            rules,
            payload["share_good"],
            tuple(payload["on_good"]),
            tuple(payload["on_bad"]),
        )

    @property
    def _estimates(self) -> np.ndarray:
        return np.array([self.share_good, *self.on_good, *self.on_bad])

    def _improved(self, vote_counts_df: DataFrame) -> Self:
        """Run one EM step: compute expected good and bad counts per vote pattern, then re-estimate the parameters."""
        expected_good = (col("count") * self.quality()).alias("good")
        exploded_df = vote_counts_df.select("count", expected_good, "votes").select(
            "*", posexplode("votes").alias("rule", "vote")
        )
        # Expected counts of good and bad texts per rule and vote. BAD is -1, so it indexes the last column.
        good_counts, bad_counts = np.zeros((2, len(self.rules), 3))
        for rule_index, vote, num_texts, num_good in (
            exploded_df.groupBy("rule", "vote").sum("count", "good").collect()
        ):
            good_counts[rule_index, vote], bad_counts[rule_index, vote] = num_good, max(
                num_texts - num_good, 0.0
            )
        # Clamp the accuracies so that a rule can become uninformative but never inverted.
        on_good = np.maximum(
            _smoothed_proportion(
                good_counts[:, GOOD], good_counts[:, BAD], _FIRST_ON_GOOD
            ),
            0.5,
        )
        on_bad = np.maximum(
            _smoothed_proportion(
                bad_counts[:, BAD], bad_counts[:, GOOD], _FIRST_ON_BAD
            ),
            1 - on_good,
        )
        share_good = float(
            _smoothed_proportion(
                good_counts[0].sum(), bad_counts[0].sum(), _FIRST_SHARE_GOOD
            )
        )
        return LabelModel(
            self.rules, share_good, tuple(on_good.tolist()), tuple(on_bad.tolist())
        )


def with_votes(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add or replace the ``stats`` and ``votes`` columns with each full text's statistics and rule votes.

    For null and empty texts, all counts are 0 and every rule abstains. Rows are processed independently, so duplicates
    are preserved and each counts toward a fit. Empty input yields empty output, and a model fit on it keeps its priors.
    """
    stats_df = wrap_rows(docs, stats=text_stats(text)).select("*", "stats.*")
    votes = array(*[rule.vote for rule in rules]).cast("array<tinyint>")
    return unwrap_rows(stats_df.withColumn("votes", votes), "stats", "votes")


def fails_basic_checks(min_words: int, max_repeated_percent: int) -> Column:
    """Return whether a row's ``stats`` show a text too short or repetitive to keep, regardless of the rule votes."""
    num_words = col("stats.n_words")
    return (num_words < min_words) | (
        100 * col("stats.n_repeat_words") > max_repeated_percent * num_words
    )


def filter_by_quality(
    docs: DataFrame, model: LabelModel, min_quality: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows with a quality score of at least ``min_quality``, keeping the input schema."""
    scored_df = model.score(wrap_rows(docs, text=col(text)))
    return unwrap_rows(scored_df.where(col("quality") >= min_quality))


def _smoothed_proportion(
    successes: np.ndarray, failures: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_STRENGTH * prior) / (
        successes + failures + _PRIOR_STRENGTH
    )
