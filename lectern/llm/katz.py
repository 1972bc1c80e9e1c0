"""Score texts with a Katz backoff n-gram model (Katz, 1987) whose tables may be as large as the corpus.

    P(w | h) = (c(h w) - discount(c(h w))) / total(h)    if ``h w`` was seen,
               backoff(h) * P(w | h without its first word)    otherwise.

Counts up to 5 use Good-Turing discounting. ``backoff(h)`` redistributes exactly the discounted mass to the words not
seen after ``h``, so each context's probabilities sum to 1. A context with no discounted mass has its total incremented
by one instead, so no text has zero probability. The discounted unigram mass is spread uniformly over out-of-vocabulary
words, whose number is assumed to be the vocabulary size plus one.

All n-grams are counted, without pruning. The tables are never broadcast: each block of text looks up its own distinct
n-grams and contexts, then applies the recursion to each token.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, lit

from lectern.llm.parcels import TokenBlocks, distinct, decode_responses, decode_varints
from lectern.llm.vectorized import lengths_to_offsets
from lectern.llm.vocabulary import (
    BLOCK_BYTES,
    START,
    Vocabulary,
    get_document_values,
    tokenized,
    training_token_mask,
)
from lectern.operators.joins import lookup_join, union_all
from lectern.session import session_settings
from lectern.sources.locations import Location
from lectern.sources.outputs import publishing
from lectern.sources.scratch import materialize

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, unigram_score double, score double"
)


def good_turing_discounts(count_frequencies: dict[int, int]) -> list[float]:
    """Return the discount for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``, given the n-grams per count.

    A count is not discounted unless its estimate is strictly between 0 and the count, which can fail in tiny corpora.
    """
    n = [count_frequencies.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    discounts = [0.0] * len(n)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * n[-1]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[count] and n[1] > cutoff_mass:
            discount = (count - (count + 1) * n[count + 1] / n[count]) / (
                1 - cutoff_mass / n[1]
            )
            discounts[count] = discount if 0 < discount < count else 0.0
    return discounts


class UnigramModel:
    """The unigram level of the model, computed from the vocabulary's frequency classes alone."""

    def __init__(self, frequency_classes: np.ndarray):
        self._first_ids, counts, class_sizes = frequency_classes
        self.tokens = int(counts @ class_sizes)
        self.words = int(class_sizes.sum())
        discounts = np.take(
            good_turing_discounts(dict(zip(counts.tolist(), class_sizes.tolist()))),
            counts,
            mode="clip",
        )
        discounted_mass = discounts @ class_sizes
        total = self.tokens + (not discounted_mass)
        # Class 0 is reserved for out-of-vocabulary words.
        self.counts = np.append(0, counts)
        self.probabilities = (
            np.append((discounted_mass or 1) / (self.words + 1), counts - discounts)
            / total
        )

    def classes_of(self, word_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_ids, word_ids, side="right")


@dataclass(frozen=True)
class NgramLevel:
    """The materialized tables for one order ``n > 1``: ``w1..wn, count`` and ``w1..w(n-1), total, backoff``."""

    grams: DataFrame
    contexts: DataFrame
    discounts: list[float]

    def probabilities(self) -> DataFrame:
        """Return ``w1..wn, probability`` for the observed n-grams."""
        word_cols = self.grams.columns[:-1]
        probability = (col("count") - _lookup_discount(self.discounts)) / col("total")
        return lookup_join(self.grams, self.contexts, word_cols[:-1]).select(
            *word_cols, probability.alias("probability")
        )


@dataclass(frozen=True)
class KatzModel:
    vocabulary: Vocabulary
    # The vocabulary's frequency classes.
    classes: Broadcast
    # One level per n-gram order, starting with bigrams.
    levels: list[NgramLevel]

    @classmethod
    def train(cls, docs: DataFrame, order: int = 2) -> "KatzModel":
        """Train on the full text of every row in a DataFrame with ``doc_id`` and ``text``."""
        with _small_batch_settings(docs.sparkSession):
            return _train(docs, lit(True), order)[0]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, train_tokens, unigram_score, score`` for each ``doc_id, text`` row.

        ``score`` is the text's log10 probability, and ``unigram_score`` is the same under an add-one smoothed unigram
        baseline. Texts are never truncated; a null or empty text consists of just the end token. Duplicate rows and
        rows with a null id are each scored. Extra columns are ignored, and empty input gives empty output. A model
        trained on no data scores every text 0.
        """
        with _small_batch_settings(docs.sparkSession):
            with tokenized(docs, lit(False)) as blocks:
                encoded = self.vocabulary.encode(blocks)
            return _score(self, encoded)

    def save(self, path: str) -> None:
        """Write the model as a directory of Parquet tables."""
        with publishing(self.vocabulary.words.sparkSession, path) as staging_path:
            self.vocabulary.words.write.parquet(f"{staging_path}/words")
            for order, level in enumerate(self.levels, 2):
                level.grams.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(
                    f"{staging_path}/grams/{order}"
                )
                level.contexts.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(
                    f"{staging_path}/contexts/{order}"
                )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        levels = []
        for order in sorted(Location(spark, f"{path}/grams").names(), key=int):
            ngrams, contexts = (
                spark.read.parquet(f"{path}/{table}/{order}")
                for table in ("grams", "contexts")
            )
            levels.append(NgramLevel(ngrams, contexts, _estimate_discounts(ngrams)))
        vocabulary = Vocabulary(spark.read.parquet(f"{path}/words"))
        return cls(
            vocabulary,
            spark.sparkContext.broadcast(vocabulary.frequency_classes()),
            levels,
        )


def train_and_score(docs: DataFrame, is_training: Column, order: int = 2) -> DataFrame:
    """Compute ``KatzModel.train(docs.where(is_training), order).score(docs)``, reading and encoding the texts once."""
    with _small_batch_settings(docs.sparkSession):
        return _score(*_train(docs, is_training, order))


@contextmanager
def _small_batch_settings(spark: SparkSession) -> Iterator[None]:
    """Limit batch sizes for steps where each row is a whole block, since Spark would otherwise buffer dozens."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": BLOCK_BYTES.of(spark),
        "parquet.page.size.row.check.min": 1,
        # Every step materializes its output, so its shuffle files can be deleted immediately instead of accumulating.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    with session_settings(spark, settings):
        yield


def _train(
    docs: DataFrame, is_training: Column, order: int
) -> tuple[KatzModel, TokenBlocks]:
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    with tokenized(docs, is_training) as blocks:
        vocabulary = Vocabulary.of(blocks)
        encoded = vocabulary.encode(blocks)
    frequency_classes = docs.sparkSession.sparkContext.broadcast(
        vocabulary.frequency_classes()
    )

    @arrow_udf("double")
    def unigram_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        unigrams = UnigramModel(frequency_classes.value)
        return (
            pa.array(unigrams.probabilities[unigrams.classes_of(word_ids.to_numpy())])
            for word_ids in batches
        )

    levels = []
    for length in range(2, order + 1):
        word_cols = [f"w{n}" for n in range(1, length + 1)]
        ngrams = materialize(
            _count_ngrams(encoded, word_cols), **_COMPACT_PARQUET_OPTIONS
        )
        discounts = _estimate_discounts(ngrams)
        if levels:
            lower_order_probs = materialize(
                levels[-1].probabilities().toDF(*word_cols[1:], "lower")
            )
            with_lower_order = lookup_join(ngrams, lower_order_probs, word_cols[1:])
        else:
            with_lower_order = ngrams.withColumn("lower", unigram_probability("w2"))
        levels.append(
            NgramLevel(
                ngrams,
                materialize(
                    _compute_backoff_weights(
                        with_lower_order, word_cols[:-1], discounts
                    ),
                    **_COMPACT_PARQUET_OPTIONS,
                ),
                discounts,
            )
        )
    return KatzModel(vocabulary, frequency_classes, levels), encoded


def _count_ngrams(encoded: TokenBlocks, word_cols: list[str]) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> np.ndarray:
        ngrams, inverse = distinct(
            _extract_ngrams(block, len(word_cols)).compress(
                training_token_mask(block), axis=0
            )
        )
        return np.column_stack([ngrams, np.bincount(inverse)])

    return encoded.count(count_block, word_cols)


def _estimate_discounts(ngrams: DataFrame) -> list[float]:
    rare_ngrams = ngrams.where(col("count") <= MAX_DISCOUNTED_COUNT + 1)
    return good_turing_discounts(
        dict(rare_ngrams.groupBy("count").agg(F.count("*")).collect())
    )


def _lookup_discount(discounts: list[float]) -> Column:
    return lit(discounts)[least("count", lit(len(discounts) - 1))]


def _compute_backoff_weights(
    ngrams: DataFrame, context_cols: list[str], discounts: list[float]
) -> DataFrame:
    """Compute each context's ``total`` and ``backoff`` from n-gram counts and lower-order probabilities (``lower``)."""
    context_sums = ngrams.groupBy(context_cols).agg(
        F.sum("count").alias("seen"),
        F.sum(_lookup_discount(discounts)).alias("freed"),
        F.sum("lower").alias("covered"),
    )
    pseudocount = (col("freed") == 0).cast("long")
    total = col("seen") + pseudocount
    backoff = (col("freed") + pseudocount) / total / (1 - col("covered"))
    return context_sums.select(
        *context_cols, total.alias("total"), backoff.alias("backoff")
    )


def _extract_ngrams(block: pa.RecordBatch | pa.Table, length: int) -> np.ndarray:
    """Return the n-gram ending at each token, one per row, left-padded with ``START`` at the start of each text."""
    tokens = decode_varints(block["tokens"])[0]
    doc_lengths = get_document_values(block, "lengths")
    ngrams = np.empty((len(tokens), length), np.int64)
    for column in reversed(range(length)):
        ngrams[:, column] = tokens
        tokens = np.roll(tokens, 1)
        tokens[lengths_to_offsets(doc_lengths)[:-1]] = START
    return ngrams


def _score(model: KatzModel, encoded: TokenBlocks) -> DataFrame:
    frequency_classes = model.classes
    discounts_by_level = [level.discounts for level in model.levels]

    def lookup_ngrams(table: DataFrame, length: int, key_width: int) -> DataFrame:
        results = encoded.look_up(
            lambda block: distinct(_extract_ngrams(block, length)[:, :key_width])[0],
            table,
            key_width,
        )
        return materialize(
            results.withColumns({"length": lit(length), "key_width": lit(key_width)})
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        max_order_ngrams = _extract_ngrams(block, len(discounts_by_level) + 1)

        def get_token_values(
            length: int, key_width: int, value_width: int
        ) -> np.ndarray:
            mask = (responses["length"].to_numpy() == length) & (
                responses["key_width"].to_numpy() == key_width
            )
            _, inverse = distinct(max_order_ngrams[:, -length:][:, :key_width])
            return (
                decode_responses(responses.filter(mask), value_width)
                .take(inverse, axis=0)
                .T
            )

        unigrams = UnigramModel(frequency_classes.value)
        word_classes = unigrams.classes_of(max_order_ngrams[:, -1])
        probability = unigrams.probabilities[word_classes]
        word_counts = unigrams.counts[word_classes]
        for length, discounts in enumerate(discounts_by_level, 2):
            (count,), (total, backoff) = get_token_values(
                length, length, 1
            ), get_token_values(length, length - 1, 2)
            backoff_probability = probability * np.where(
                total > 0, backoff.view(np.float64), 1.0
            )
            discounted_count = count - np.take(discounts, count, mode="clip")
            probability = np.where(
                count > 0, discounted_count / np.maximum(total, 1), backoff_probability
            )

        doc_lengths = get_document_values(block, "lengths").astype(np.int64)
        doc_offsets = lengths_to_offsets(doc_lengths)[:-1]
        add_one_probability = (word_counts + 1) / (unigrams.tokens + unigrams.words + 1)
        return pa.table(
            {
                "doc_id": block["docs"][0].values,
                "n_tokens": doc_lengths,
                "n_known": np.add.reduceat(
                    word_counts > 0, doc_offsets, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_lengths), unigrams.tokens),
                "unigram_score": np.add.reduceat(
                    np.log10(add_one_probability), doc_offsets
                ),
                "score": np.add.reduceat(np.log10(probability), doc_offsets),
            }
        )

    responses = union_all(
        lookup_ngrams(table, length, key_width)
        for length, level in enumerate(model.levels, 2)
        for table, key_width in ((level.grams, length), (level.contexts, length - 1))
    )
    schema = f"doc_id {encoded.rows.schema['docs'].dataType.elementType.simpleString()}, {_SCORES_SCHEMA}"
    return (
        encoded.rows.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
