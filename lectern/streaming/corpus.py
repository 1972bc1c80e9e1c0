"""Corpus statistics maintained incrementally from a stream of ``file_name, body`` articles."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lectern.corpus import cooccurrence, counts, positions
from lectern.functions.terms import Analyzer
from lectern.sources.keyed import KeyedTable
from lectern.sources.scratch import materialized
from lectern.streaming.live_table import (
    RETAINED_VERSIONS,
    LayeredAggregate,
    LiveAggregate,
)

# Number of candidate terms tracked per top-k entry.
_TOP_K_CANDIDATE_FACTOR = 10


class LiveWordCounts(LayeredAggregate):
    """Maintains each term's count ``n`` and document frequency ``df``, and publishes the top ``k`` terms per batch.

    The top-k list is updated incrementally. Each commit records exact counts for a set of candidate terms (``leaders``)
    and an upper bound on the count of every other term (``ceiling``). A full table scan is needed only when fewer than
    ``k`` candidates exceed that bound.
    """

    schema = "term string, n bigint, df bigint"
    key = ["term"]

    def __init__(self, spark: SparkSession, path: str, analyzer: Analyzer, k: int = 50):
        super().__init__(spark, path)
        self._analyzer, self._k = analyzer, k
        self._top = KeyedTable(spark, f"{path}/top", self.schema, self.key, buckets=1)

    def top_words(self) -> DataFrame:
        """Return the most recently published top-k terms, most frequent first."""
        return counts.top_words(self._top.read(), self._k)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        term_freq_df = counts.term_frequency(batch_df, self._analyzer)
        return term_freq_df.groupBy("term").agg(
            F.sum("tf").alias("n"), count("*").alias("df")
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("df").alias("df")
        )

    def commit(self, batch_df: DataFrame, marks: dict) -> None:
        with materialized(self.summarise(batch_df)) as batch_counts_df:
            candidates, upper_bound = self._followed_leaders(batch_counts_df)
            if sum(n > upper_bound for n, _ in candidates.values()) < self._k:
                candidates, upper_bound = self._recounted_leaders(batch_counts_df)
            self.table.append(
                batch_counts_df,
                marks=marks | {"leaders": candidates, "ceiling": upper_bound},
            )

    def after_commit(self) -> None:
        candidates = [
            (term, *totals) for term, totals in self.table.marks["leaders"].items()
        ]
        columns = {
            name: [candidate[i] for candidate in candidates]
            for i, name in enumerate(self._top.schema.names)
        }
        top_k_df = counts.top_words(
            self.table.folder.spark.createDataFrame(pa.table(columns), self.schema),
            self._k,
        )
        self._top.replace(top_k_df, size=self._k)
        self._top.folder.expire(RETAINED_VERSIONS)

    def _followed_leaders(self, batch_counts_df: DataFrame) -> tuple[dict, int]:
        candidates = dict(self.table.marks.get("leaders", {}))
        upper_bound = self.table.marks.get("ceiling", 0)
        candidate_term = when(col("term").isin(list(candidates)), col("term"))
        for term, n, doc_freq in (
            batch_counts_df.groupBy(candidate_term).max("n", "df").collect()
        ):
            if term is None:
                upper_bound += n
            else:
                candidates[term] = [
                    candidates[term][0] + n,
                    candidates[term][1] + doc_freq,
                ]
        return candidates, upper_bound

    def _recounted_leaders(self, batch_counts_df: DataFrame) -> tuple[dict, int]:
        num_candidates = _TOP_K_CANDIDATE_FACTOR * self._k
        top_rows = counts.top_words(
            self.combine(self.table.read().unionByName(batch_counts_df)), num_candidates
        ).collect()
        return {term: [n, doc_freq] for term, n, doc_freq in top_rows}, (
            top_rows[-1].n if len(top_rows) == num_candidates else 0
        )


class LiveLatestWords(LiveAggregate):
    """Maintains the word from the latest document at each position in a line, regardless of arrival order."""

    schema = "pos int, doc_id bigint, word string"
    key = ["pos"]

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return positions.latest_word_by_line_position(batch_df)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return positions.get_latest_per_position(partials_df)


class LiveCooccurrence(LayeredAggregate):
    """Maintains the symmetric co-occurrence matrix of words one or two positions apart."""

    schema = "word string, neighbor string, n bigint"
    key = ["word", "neighbor"]

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return cooccurrence.neighbor_counts(batch_df)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(self.key).agg(F.sum("n").alias("n"))
