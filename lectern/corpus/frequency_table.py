"""A persistent document frequency table, updated incrementally as the corpus changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from lectern.corpus.counts import explode_distinct_terms, document_frequency
from lectern.functions.terms import Analyzer
from lectern.operators.joins import lookup_join
from lectern.operators.picks import last_per_key
from lectern.sources.keyed import KeyedTable
from lectern.sources.scratch import materialize, materialized

_REVISIONS_SCHEMA = "file_name string, body string, revision int"


class FrequencyTable:
    """A ``term, df`` table stored at ``path``, initialized from ``corpus_df`` if it does not exist.

    Each batch is journaled in the same commit that applies it. The table therefore tracks the current text of each
    article, and applying a batch is idempotent.
    """

    def __init__(self, path: str, corpus_df: DataFrame, analyzer: Analyzer):
        self._table = KeyedTable(
            corpus_df.sparkSession, path, "term string, df bigint", ["term"]
        )
        if not self._table.exists:
            with materialized(
                document_frequency(corpus_df, analyzer)
            ) as frequencies_df:
                self._table.replace(frequencies_df)
        self._corpus = corpus_df.select("file_name", "body", lit(0).alias("revision"))
        self._analyzer = analyzer

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, batch_df: DataFrame) -> DataFrame:
        """Upsert the batch's articles and return ``term, old_df, new_df`` for the frequencies that changed."""
        previous_df = self.read()
        deltas = materialize(self._deltas(batch_df))
        revisions_df = batch_df.select(
            "file_name", "body", lit(self._table.folder.version).alias("revision")
        )
        self._table.merge(deltas, _apply_deltas, journals={"revisions": revisions_df})
        old_frequency = zeroifnull("df")
        return deltas.join(previous_df, "term", "left").select(
            "term",
            old_frequency.alias("old_df"),
            (old_frequency + col("delta")).alias("new_df"),
        )

    def _deltas(self, batch_df: DataFrame) -> DataFrame:
        history_df = self._corpus.unionByName(
            self._table.journal("revisions", _REVISIONS_SCHEMA)
        )
        matched_df = lookup_join(
            history_df, batch_df.select("file_name"), ["file_name"], "left_semi"
        )
        retractions_df = last_per_key(matched_df, ["file_name"], ["revision"]).select(
            "body", lit(-1).alias("delta")
        )
        additions_df = batch_df.select("body", lit(1).alias("delta"))
        term_deltas_df = explode_distinct_terms(
            retractions_df.unionByName(additions_df), self._analyzer
        )
        return (
            term_deltas_df.groupBy("term")
            .agg(F.sum("delta").alias("delta"))
            .where("delta != 0")
        )


def _apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    combined_df = stored.unionByName(deltas.withColumnRenamed("delta", "df"))
    return combined_df.groupBy("term").agg(F.sum("df").alias("df")).where("df > 0")
