"""Convert tokens to *terms* by removing stop words, lowercasing and stemming.

Data with one token per row, such as a vocabulary, is processed entirely in the JVM. Full articles repeat tokens often
enough that an Arrow UDF is cheaper: it stems each distinct token once per batch and, if the stop list is small enough
to broadcast, filters stop words in the same pass. A larger list is applied with a join that salts frequent words.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from lectern.functions import porter
from lectern.functions.batches import python_values
from lectern.functions.porter_sql import stem
from lectern.functions.text import strip
from lectern.operators.joins import Lookup
from lectern.session import BROADCAST_BYTES
from lectern.sources.scratch import materialize

# Maps distinct tokens to their terms.
TermRule = Callable[[list[str]], list[str | None]]
# Memory overhead of a Python set entry, excluding its characters.
_ENTRY_OVERHEAD_BYTES = 80
# Maximum number of tokens from an Arrow batch held as Python objects at once.
_TOKEN_BATCH_SIZE = 1 << 14


def parse_stop_words(stop_lines: DataFrame) -> DataFrame:
    """Return the trimmed, non-blank lines of a stop-word file as ``word``, without deduplicating."""
    return stop_lines.select(strip("line").alias("word")).where("word != ''")


@dataclass(frozen=True)
class Analyzer:
    """Converts tokens to terms.

    Stop-word matching is case-sensitive by default, so a capitalised stop word is not removed.
    With ``caseless``, tokens are lowercased first. In both modes, matching happens before stemming.
    """

    # The stop list is a broadcast set, or a materialized ``word, is_stop`` table if it is too large to broadcast.
    stop_set: Broadcast | None = None
    stop_table: Lookup | None = None
    caseless: bool = False
    # The stop list as a lookup with join key ``word``; set in both cases.
    stop_words: Lookup | None = None

    @classmethod
    def from_lines(cls, stop_lines: DataFrame, caseless: bool = False) -> "Analyzer":
        """Build an analyzer from a stop-word file of any size, with its lines in the ``line`` column."""
        spark = stop_lines.sparkSession
        words_df = parse_stop_words(stop_lines).select(
            _stop_word_join_key("word", caseless)
        )
        max_bytes = max(BROADCAST_BYTES.of(spark), 0)
        words = [
            word for (word,) in words_df.take(max_bytes // _ENTRY_OVERHEAD_BYTES + 1)
        ]
        if sum(len(word) + _ENTRY_OVERHEAD_BYTES for word in words) <= max_bytes:
            stop_set = spark.sparkContext.broadcast(frozenset(words))
            return cls(
                stop_set=stop_set,
                caseless=caseless,
                stop_words=Lookup(words_df, fits_broadcast=True),
            )
        stop_table = Lookup(
            materialize(words_df.distinct().withColumn("is_stop", lit(True))),
            fits_broadcast=False,
        )
        return cls(stop_table=stop_table, caseless=caseless, stop_words=stop_table)

    def with_term(self, rows: DataFrame) -> DataFrame:
        """Filter out stop-word rows and replace the ``token`` column with ``term``."""
        if self.stop_words:
            keyed_df = rows.select("*", _stop_word_join_key("token", self.caseless))
            keyed_df = (
                keyed_df if self.stop_words.fits_broadcast else materialize(keyed_df)
            )
            rows = self.stop_words.join(keyed_df, ["word"], "left_anti").drop("word")
        return (
            rows.withColumn("token", lower("token"))
            .withColumn("term", stem("token"))
            .drop("token")
        )

    def with_terms(self, rows: DataFrame) -> DataFrame:
        """Replace the ``tokens`` array column with ``terms``, mapping stop words to null."""
        if self.stop_table:
            rows = self._without_listed_tokens(rows)
        return rows.withColumn("terms", _map_elements("tokens", self._rule())).drop(
            "tokens"
        )

    def _without_listed_tokens(self, rows: DataFrame) -> DataFrame:
        indexed_df = materialize(rows.withColumn("_row", monotonically_increasing_id()))
        exploded_df = indexed_df.select(
            "_row", posexplode("tokens").alias("at", "token")
        )
        flagged_df = self.stop_table.join(
            exploded_df.select("*", _stop_word_join_key("token", self.caseless)),
            ["word"],
            "left",
        )
        token_with_pos = struct(
            "at", when(col("is_stop").isNull(), col("token")).alias("token")
        )
        masked_df = flagged_df.groupBy("_row").agg(
            sort_array(collect_list(token_with_pos))["token"].alias("tokens")
        )
        return indexed_df.drop("tokens").join(masked_df, "_row", "left").drop("_row")

    def _rule(self) -> TermRule:
        stop_set, caseless = self.stop_set, self.caseless

        def tokens_to_terms(tokens: list[str]) -> list[str | None]:
            stop_words = stop_set.value if stop_set else ()
            lowercased = [token.lower() for token in tokens]
            lookup_keys = lowercased if caseless else tokens
            return [
                None if key in stop_words else porter.stem(word)
                for key, word in zip(lookup_keys, lowercased)
            ]

        return tokens_to_terms


def _stop_word_join_key(token_col: str, caseless: bool) -> Column:
    return (lower(token_col) if caseless else col(token_col)).alias("word")


def _map_elements(column: Column | str, rule: TermRule) -> Column:
    @arrow_udf(ArrayType(StringType()))
    def stem_tokens(arrays: pa.Array) -> pa.Array:
        values = _once_per_value(arrays.values, rule)
        return pa.ListArray.from_arrays(arrays.offsets, values, mask=arrays.is_null())

    return stem_tokens(column)


def _once_per_value(strings: pa.Array, rule: TermRule) -> pa.Array:
    encoded = strings.dictionary_encode()
    # Arrow's memory pool would otherwise retain memory from the encoding's hash table and from earlier batches.
    pa.default_memory_pool().release_unused()
    offsets = range(0, max(len(encoded.dictionary), 1), _TOKEN_BATCH_SIZE)
    terms = [
        pa.array(
            rule(python_values(encoded.dictionary.slice(offset, _TOKEN_BATCH_SIZE))),
            pa.string(),
        )
        for offset in offsets
    ]
    return pa.concat_arrays(terms).take(encoded.indices)
