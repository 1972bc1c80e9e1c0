"""Vocabulary divergence between the sources of a language, as a chi-square distance in exact integer arithmetic.

A *group* is one source within one language. Each of the language's ``V`` vocabulary terms gets a smoothed probability
normalised by the group's *mass* ``N + V``, where ``N`` is the group's total count of those terms. See ``sparse_merge``
for how the probabilities and distances are defined.

Groups are never expanded to dense vectors. Each is stored as sorted sparse arrays of term ids and counts, one array
per vocabulary block. Each unordered pair of groups is co-grouped by block, and one task computes both directions.
This keeps task size bounded even with a skewed source or a very large vocabulary.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lectern.llm import sparse_merge
from lectern.llm.columns import null_to_empty
from lectern.llm.sparse_merge import SCALE, SparseCounts
from lectern.llm.vectorized import run_starts, rebatch_by_text_bytes
from lectern.operators.joins import lookup_join
from lectern.operators.picks import top_per_key
from lectern.operators.sequences import with_row_number
from lectern.session import Setting
from lectern.sources.outputs import publishing
from lectern.sources.scratch import materialize

# Approximate number of terms per vocabulary block, which also bounds the size of each sparse array.
TERMS_PER_BLOCK = Setting("spark.lectern.llm.blockTerms", 1 << 15)

_GROUP_KEY = ["lang", "source"]
_PAIR_TASK_KEY = ["lang", "low", "high", "block"]
_TEXT_BLOCK_BYTES = 4 << 20
# Byte translation table that lowercases ASCII letters and maps all other ASCII characters to spaces.
_TERM_BYTES = bytes(
    (
        byte
        if byte > 0x7F
        else ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class SourceProfiles:
    """Per-group term counts, stored as two materialized tables."""

    # lang, term, lang_count, source, count: one row per vocabulary term that occurs in a group
    counts: DataFrame
    # lang, source, number, mass; plus the language-level totals: sources, terms, lang_mass
    groups: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 3) -> Self:
        """Build profiles from full texts, keeping terms found in at least ``min_documents`` documents of a language.

        A term is a run of lowercased ASCII letters and non-ASCII characters. A null ``text``, ``lang`` or ``source`` is
        treated as an empty string. Every group in the input is included, even if it has no terms. Duplicate rows count
        as separate documents. Extra columns are ignored, and empty input produces empty output.
        """
        docs = docs.select(
            [null_to_empty(name).alias(name) for name in (*_GROUP_KEY, "text")]
        )
        counts = materialize(_count_frequent_terms(docs, min_documents))
        # is_first is set in exactly one group per term, so each term counts once towards the vocabulary size.
        totals = counts.select(*_GROUP_KEY, "count", "is_first").unionByName(
            docs.select(_GROUP_KEY), allowMissingColumns=True
        )
        totals = totals.groupBy(_GROUP_KEY).agg(
            expr("zeroifnull(sum(count)) AS total"), count_if("is_first")
        )
        totals = materialize(totals.toDF(*_GROUP_KEY, "total", "firsts"))
        lang_totals = totals.groupBy("lang").agg(
            expr("count(*) AS sources"),
            expr("sum(firsts) AS terms"),
            expr("sum(total + firsts) AS lang_mass"),
        )
        groups = with_row_number(
            lookup_join(totals, lang_totals, ["lang"]), ["lang"], ["source"], "number"
        )
        groups = groups.withColumn("mass", expr("total + terms")).drop(
            "total", "firsts"
        )
        return cls(counts.drop("is_first"), materialize(groups))

    def save(self, path: str) -> None:
        """Write the profiles to a directory as two Parquet tables."""
        with publishing(self.groups.sparkSession, path) as staging_dir:
            self.counts.write.parquet(f"{staging_dir}/counts")
            self.groups.write.parquet(f"{staging_dir}/groups")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.parquet(f"{path}/counts"), spark.read.parquet(f"{path}/groups")
        )

    def distances(self) -> DataFrame:
        """Compute the distance from each group to every other group of its language, over the full vocabulary.

        Returns ``lang, source, other, value, rank``. The value is 0 if the language's vocabulary is empty. Rank 1 is
        the most distant, and ties are broken by source name.
        """
        partner = explode(sequence(lit(1), "sources")).alias("partner")
        pair_key = {
            "low": least("number", "partner"),
            "high": greatest("number", "partner"),
        }
        replicated = self._arrays().select("*", partner).withColumns(pair_key)
        columns = [*_PAIR_TASK_KEY, "source", "mass", "width", "packed"]
        low, high = (
            replicated.where(f"number {op} partner").select(columns).toDF(*columns)
            for op in "<>"
        )
        cogrouped = low.groupBy(_PAIR_TASK_KEY).cogroup(high.groupBy(_PAIR_TASK_KEY))
        per_block = cogrouped.applyInArrow(
            _compute_block_divergence,
            "lang string, source string, other string, value long",
        )
        totals = per_block.groupBy(*_GROUP_KEY, "other").agg(
            F.sum("value").alias("value")
        )
        rank_window = Window.partitionBy(_GROUP_KEY).orderBy(desc("value"), "other")
        return totals.withColumn("rank", row_number().over(rank_window))

    def telling_terms(self, k: int) -> DataFrame:
        """Return each group's ``k`` most overrepresented terms as ``lang, source, term, value, rank``.

        Only terms that occur in the group, with a higher probability than in its language overall, are ranked. Ties
        are broken by term.
        """
        df = lookup_join(
            self.counts,
            self.groups.select(*_GROUP_KEY, "mass", "lang_mass"),
            _GROUP_KEY,
        )
        df = df.withColumns(
            {
                "p": _smoothed_probability("count", "mass"),
                "q": _smoothed_probability("lang_count", "lang_mass"),
            }
        ).where("p > q")
        scored = df.select(
            *_GROUP_KEY, "term", expr("(p - q) * (p - q) div q").alias("value")
        )
        return top_per_key(
            scored, _GROUP_KEY, [desc("value"), "term"], k
        ).withColumnRenamed("place", "rank")

    def overview(self, distances: DataFrame) -> DataFrame:
        """Summarise ``distances`` per group as ``lang, source, occurrences, nearest, nearest_value, mean_value``.

        A very low ``nearest_value`` suggests a mirror of another source, and a high ``mean_value`` a mislabelled or
        junk source. Ties are broken by source name. The distance columns are null for a language's only source.
        """
        nearest = F.min(struct("value", "other"))
        summary = distances.groupBy(_GROUP_KEY).agg(
            nearest["other"].alias("nearest"),
            F.min("value").alias("nearest_value"),
            avg("value").alias("mean_value"),
        )
        return self.groups.selectExpr(*_GROUP_KEY, "mass - terms AS occurrences").join(
            summary, _GROUP_KEY, "left"
        )

    def _arrays(self) -> DataFrame:
        """Build a ``packed`` sparse array, possibly empty, for every group and ``block``, with the block's width."""
        num_blocks = expr(
            f"terms div {TERMS_PER_BLOCK.of(self.groups.sparkSession)} + 1"
        )
        with_vocab_size = lookup_join(
            self.counts,
            self.groups.where("number = 1").select("lang", "terms"),
            ["lang"],
        )
        entries = with_vocab_size.select(
            *_GROUP_KEY,
            pmod(xxhash64("term"), num_blocks).alias("block"),
            "term",
            "count",
        )
        # Header rows have a null term, so they sort first and get id 0.
        block = explode(sequence(lit(0), num_blocks - 1)).alias("block")
        headers = self.groups.select(
            *_GROUP_KEY, block, struct("number", "sources", "mass").alias("header")
        )
        block_window = Window.partitionBy("lang", "block")
        df = entries.unionByName(headers, allowMissingColumns=True)
        df = df.withColumn("id", dense_rank().over(block_window.orderBy("term")) - 1)
        term_counts = sort_array(
            collect_list(when(col("id") > 0, struct("id", "count")))
        ).alias("held")
        arrays = df.groupBy(*_GROUP_KEY, "block").agg(
            term_counts, F.max("id").alias("last_id"), F.max("header").alias("header")
        )
        packed = arrays.select(
            *_GROUP_KEY,
            "block",
            "header.*",
            "last_id",
            _pack_term_counts("held.id", "held.count"),
        )
        return materialize(
            packed.withColumn("width", F.max("last_id").over(block_window))
        )


def _count_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    partial_counts = docs.mapInArrow(
        _count_terms,
        "lang string, source string, term string, count long, documents long",
    )
    counts = partial_counts.groupBy("term", *_GROUP_KEY).agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    # After aggregation, each window partition has at most one row per source.
    term_window = Window.partitionBy("term", "lang")
    flagged = counts.select(
        *_GROUP_KEY,
        "term",
        "count",
        F.sum("count").over(term_window).alias("lang_count"),
        (col("source") == F.min("source").over(term_window)).alias("is_first"),
        (F.sum("documents").over(term_window) >= min_documents).alias("kept"),
    )
    return flagged.where("kept").drop("kept")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each group's term and document frequencies for each batch of texts."""
    for batch in rebatch_by_text_bytes(batches, _TEXT_BLOCK_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEY])
        validity, offsets, data = batch["text"].buffers()
        normalized = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES))
        tokens = pc.ascii_split_whitespace(
            pa.Array.from_buffers(
                pa.string(), len(batch), [validity, offsets, normalized]
            )
        )
        terms = tokens.flatten().dictionary_encode()
        term_row_keys = (
            terms.indices.to_numpy().astype(np.int64) << 32
            | tokens.value_parent_indices().to_numpy()
        )
        term_row_keys, occurrences = np.unique(term_row_keys, return_counts=True)
        term_ids, row_ids = term_row_keys >> 32, term_row_keys & 0xFFFFFFFF
        lang_ids, source_ids = (
            batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEY
        )
        group_ids = np.unique(lang_ids << 32 | source_ids, return_inverse=True)[1]
        starts = run_starts(term_ids << 32 | group_ids[row_ids])
        columns = {name: batch[name].take(row_ids[starts]) for name in _GROUP_KEY}
        columns["term"] = terms.dictionary.take(term_ids[starts])
        columns["count"] = np.add.reduceat(occurrences, starts)
        columns["documents"] = np.diff(starts, append=len(term_row_keys))
        yield pa.record_batch(columns).filter(pc.not_equal(columns["term"], ""))


def _pack_term_counts(ids_col: str, counts_col: str) -> Column:
    @arrow_udf("binary")
    def pack(*columns: pa.Array) -> pa.Array:
        arrays = (
            SparseCounts(*(values.values.to_numpy() for values in row))
            for row in zip(*columns)
        )
        return pa.array([array.packed() for array in arrays], pa.binary())

    return pack(ids_col, counts_col).alias("packed")


def _compute_block_divergence(low: pa.Table, high: pa.Table) -> pa.Table:
    [left], [right] = low.to_pylist(), high.to_pylist()
    arrays = [SparseCounts.unpacked(group["packed"]) for group in (left, right)]
    values = sparse_merge.distances(
        arrays[0], left["mass"], arrays[1], right["mass"], left["width"]
    )
    sources = [left["source"], right["source"]]
    return pa.table(
        {
            "lang": [left["lang"]] * 2,
            "source": sources,
            "other": sources[::-1],
            "value": values,
        }
    )


def _smoothed_probability(count_col: str, mass_col: str) -> Column:
    return expr(f"1 + CAST({count_col} + 1 AS DECIMAL(20, 0)) * {SCALE} div {mass_col}")
