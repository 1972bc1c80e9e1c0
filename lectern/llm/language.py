"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language in descending order of frequency. A text is
assigned the language whose profile has the smallest out-of-place distance to its own.

N-grams are sequences of one to three characters from each lowercased word, padded with a space on both sides. Each
n-gram is packed losslessly into one integer, using 21 bits per character.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from lectern.functions.batches import iter_batch_rows
from lectern.llm.columns import ROW, wrap_rows, unwrap_rows
from lectern.llm.vectorized import run_starts, rebatch_by_text_bytes
from lectern.operators.picks import top_per_key
from lectern.session import Setting
from lectern.sources.scratch import IterationCheckpointer, materialize

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Profiles are serialized with the tasks in batches of this size. Each extra batch costs another pass over the texts.
LANGUAGES_PER_PASS = Setting("spark.lectern.llm.languagesAtOnce", 256)

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_BLOCK_BYTES = 2 << 20
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("next_score", pa.float64())]
)


def build_letter_table() -> np.ndarray:
    """Return a boolean lookup table indicating whether each code point is a letter."""
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, along with their counts."""
    code_points = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), np.uint32)
    code_points = np.where(is_letter[code_points], code_points, _SPACE).astype(np.int64)
    # One sort covers all lengths, because unigrams and bigrams are prefixes of the trigrams.
    ngrams, counts = np.unique(
        (code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]) << _CODE_POINT_BITS
        | code_points[2:],
        return_counts=True,
    )
    trigrams = (
        ngrams,
        counts,
        (ngrams >> _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS) != _SPACE,
    )
    ngrams, counts = _aggregate_prefix_counts(ngrams, counts)
    bigrams = (ngrams, counts, ngrams != _SPACE << _CODE_POINT_BITS | _SPACE)
    ngrams, counts = _aggregate_prefix_counts(ngrams, counts)
    unigrams = (ngrams, counts, ngrams != _SPACE)
    ngrams, counts, is_within_word = map(
        np.concatenate, zip(unigrams, bigrams, trigrams)
    )
    return ngrams[is_within_word], counts[is_within_word]


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` of each language's most frequent n-grams. Ties are broken by length, then by code point."""

    # Materialized table with columns: lang, grams.
    profiles: DataFrame
    size: int

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        size: int = PROFILE_SIZE,
    ) -> Self:
        """Build profiles from the full text of every labeled document. Texts without letters contribute nothing."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            is_letter = build_letter_table()
            for block in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
                texts_by_language = {}
                for language, text in iter_batch_rows(block, ["lang", "text"]):
                    texts_by_language.setdefault(language, []).append(text)
                for language, texts in texts_by_language.items():
                    ngrams, counts = count_ngrams(" ".join(texts), is_letter)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

        labeled_docs = docs.select(label_col, text_col).toDF("lang", "text").dropna()
        partial_counts = labeled_docs.mapInArrow(
            count_partition, "lang string, gram long, count long"
        )
        total_counts = partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        top_ngrams = top_per_key(total_counts, ["lang"], [desc("count"), "gram"], size)
        ranked_ngrams = sort_array(collect_list(struct("place", "gram")))["gram"]
        return cls(
            materialize(top_ngrams.groupBy("lang").agg(ranked_ngrams.alias("grams"))),
            size,
        )

    def slices(self) -> Iterator[dict[str, list[int]]]:
        """Yield the profiles in bounded batches, sorted by language. Yield one empty batch if there are none."""
        batch_size = LANGUAGES_PER_PASS.of(self.profiles.sparkSession)
        remaining = self.profiles
        while len(batch := remaining.orderBy("lang").take(batch_size + 1)) > batch_size:
            yield dict(batch[:-1])
            remaining = self.profiles.where(col("lang") >= batch[-1].lang)
        yield dict(batch)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``language``, a struct of the ``lang``, ``score`` and ``lead`` predicted from each full text.

    The score is 1 minus the distance divided by the maximum possible distance, and the lead is its margin over the
    runner-up's score. Ties between any number of languages go to the first by name. A text that is null or has no
    letters gets ``und`` with score and lead 0, as does every text if there are no profiles. Rows are classified
    independently, so duplicates are preserved and empty input gives empty output.
    """
    return unwrap_rows(_with_predictions(docs, profiles, text_col), "language")


def filter_identified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float,
    min_lead: float,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents whose prediction exceeds both thresholds. Tied predictions and texts without letters never do."""
    is_confident = (col("language.score") > min_score) & (
        col("language.lead") > min_lead
    )
    return unwrap_rows(_with_predictions(docs, profiles, text_col).where(is_confident))


def _with_predictions(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str
) -> DataFrame:
    """Wrap the rows and add ``language``, checkpointing between profile batches so each plan holds at most one."""
    profile_batches = profiles.slices()
    checkpointer = IterationCheckpointer()
    rows = wrap_rows(
        docs,
        best=_predict_language(next(profile_batches), profiles.size, col(text_col)),
    )
    best, candidate = col("best"), col("rival")
    runner_up_score = greatest(
        best["next_score"],
        candidate["next_score"],
        least(best["score"], candidate["score"]),
    )
    new_best = (
        when(candidate["score"] > best["score"], candidate)
        .otherwise(best)
        .withField("next_score", runner_up_score)
    )
    for batch in profile_batches:
        rows = checkpointer.advance(rows).withColumn(
            "rival", _predict_language(batch, profiles.size, col(ROW)[text_col])
        )
        rows = rows.select(ROW, new_best.alias("best"))
    lang = coalesce(best["lang"], lit(UNDETERMINED))
    margin = best["score"] - best["next_score"]
    return rows.withColumn(
        "language",
        struct(lang.alias("lang"), best["score"].alias("score"), margin.alias("lead")),
    )


def _predict_language(
    profiles: dict[str, list[int]], size: int, text_col: Column
) -> Column:
    @arrow_udf("lang string, score double, next_score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles, size)
        for texts in batches:
            yield pa.array(
                [matcher.nearest(text.as_py() or "") for text in texts],
                _PREDICTION_TYPE,
            )

    return predict(text_col)


class _ProfileMatcher:
    """Matches texts against a rank matrix with one row per n-gram and one column per language."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self._size = size
        self._languages = sorted(profiles)
        self._is_letter = build_letter_table()
        # The last row is a sentinel, greater than every n-gram, for n-grams that are not in any profile.
        self._grams = np.unique(
            np.concatenate([*profiles.values(), [np.iinfo(np.int64).max]])
        )
        # Missing n-grams get a rank large enough to always incur the maximum penalty.
        self._ranks = np.full(
            (len(self._grams), len(self._languages)), 2 * self._size, np.int32
        )
        for column, language in enumerate(self._languages):
            profile = profiles[language]
            self._ranks[np.searchsorted(self._grams, profile), column] = np.arange(
                len(profile)
            )

    def nearest(self, text: str) -> tuple[str | None, float, float]:
        ngrams, counts = count_ngrams(text, self._is_letter)
        if not len(ngrams) or not self._languages:
            return None, 0.0, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        row_indices = np.searchsorted(self._grams, profile)
        ranks = self._ranks[
            np.where(self._grams[row_indices] == profile, row_indices, -1)
        ]
        distances = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self._size
        ).sum(axis=0)
        *_, runner_up_score, best_score = sorted(
            [0.0, *1 - distances / (len(profile) * self._size)]
        )
        return self._languages[distances.argmin()], best_score, runner_up_score


def _aggregate_prefix_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the last character of each sorted n-gram and sum the counts per prefix."""
    prefixes = ngrams >> _CODE_POINT_BITS
    starts = run_starts(prefixes)
    return prefixes[starts], np.add.reduceat(counts, starts)
