"""Exact top-k cosine similarity search of the corpus for each focus (query) article.

Joining all articles that share a term is quadratic, since common terms occur in most of them. But common terms have
low weights. Sort each vector from its rarest term to its most common, and store the suffix norm at each term as
``rest``. The dot product of two articles from a term onward is at most the product of those norms (Cauchy-Schwarz).

1. Score a few likely candidates to give each focus article a threshold (``floor``) that its top ``k`` must reach.
2. Multiply a term's weights only where the product of the suffix norms is at least half the threshold. A pair's pruned
   terms are a suffix of its shared terms, so they contribute less than half the threshold.
3. Fully score only the pairs whose partial score is within that margin of the threshold.

The work left after pruning still grows with the number of pairs, so it must never be materialized as rows. Both sides
are stored in blocks of complete articles, and steps 2 and 3 run on one *tile* (a pair of blocks) at a time, which
returns only its top pairs. Tiles are read from the block files without a shuffle.

Nothing is sampled or capped. Tied articles, such as duplicates, are all scored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    rint,
    sqrt,
    struct,
    xxhash64,
)

from lectern.learning.cosine_tiles import BLOCK_SCHEMA, TIE_SCALE, Block, Tile, packed
from lectern.operators.joins import Lookup, lookup_join
from lectern.operators.picks import top_per_key
from lectern.session import Setting, get_parallelism
from lectern.sources.scratch import LARGE_ROW_OPTIONS, materialize
from lectern.sources.tables import repartition_small_scan

# Target number of postings (article-term pairs) per block.
POSTINGS_PER_BLOCK = Setting("spark.lectern.blockPostings", 1 << 20)


@dataclass(frozen=True)
class CosineIndex:
    """A reusable similarity search index over a corpus's unit vectors."""

    # file_name, term, weight
    postings: DataFrame
    # term, df
    terms: Lookup
    # The postings with their suffix norms, packed into blocks.
    blocks: DataFrame

    @classmethod
    def of(cls, corpus: DataFrame) -> Self:
        """Index a materialized table of unit vectors (``file_name, term, weight``) with positive weights."""
        doc_freqs = Lookup.of(
            materialize(corpus.groupBy("term").agg(count("*").alias("df")))
        )
        return cls(
            corpus,
            doc_freqs,
            _build_blocks(
                doc_freqs.join(corpus, ["term"]).withColumn("floor", lit(0.0)),
                corpus.count(),
            ),
        )

    def nearest(self, focus: DataFrame, k: int) -> DataFrame:
        """Return ``focus_name, file_name, similarity`` for the ``k`` nearest neighbors of each focus article.

        Same-name matches are excluded and ties are broken by name. An article gets fewer than ``k`` results only if
        fewer articles share a term with it.
        """
        return _top_k_pairs(self.candidates(self.queries(focus, k), k), k).drop("place")

    def queries(self, focus: DataFrame, k: int) -> DataFrame:
        """Return ``focus_name, term, focus_weight, df, floor`` for the focus terms that occur in the corpus."""
        column_mapping = {"file_name": "focus_name", "weight": "focus_weight"}
        queries = materialize(
            self.terms.join(focus, ["term"]).withColumnsRenamed(column_mapping)
        )
        # Keep k + 1 postings per term, since one may have the focus article's name and be excluded.
        top_postings = top_per_key(
            self.postings, ["term"], [desc("weight"), "file_name"], k + 1
        )
        seed_pairs = _top_k_pairs(
            _sum_similarities(
                lookup_join(
                    repartition_small_scan(queries),
                    materialize(top_postings.drop("place")),
                    ["term"],
                )
            ),
            2 * k,
        )
        thresholds = _get_kth_similarity(
            self._scored(materialize(seed_pairs), queries), k
        )
        return materialize(
            queries.join(thresholds, "focus_name", "left").fillna({"floor": 0.0})
        )

    def matches(self, queries: DataFrame) -> DataFrame:
        """Return one row per article pair and unpruned shared term, with its contribution to ``similarity``.

        This exposes the products a search has to compute. The search itself sums them within each tile.
        """
        return self._per_tile(queries, Tile.matches)

    def candidates(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``focus_name, file_name, similarity`` for the candidates: at most ``k`` per query and corpus block."""
        return self._per_tile(queries, lambda tile: tile.nearest(k))

    def _per_tile(
        self, queries: DataFrame, score_tile: Callable[[Tile], Iterator[pa.RecordBatch]]
    ) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_pair in zip(*batch.columns):
                    yield from score_tile(Tile(*map(Block, block_pair)))

        vectors = queries.withColumnsRenamed(
            {"focus_name": "file_name", "focus_weight": "weight"}
        )
        focus, corpus = (
            blocks.select(struct("*"))
            for blocks in (_build_blocks(vectors, queries.count()), self.blocks)
        )
        tiles = focus.toDF("focus").crossJoin(
            corpus.toDF("corpus").hint("shuffle_replicate_nl")
        )
        return tiles.mapInArrow(
            score_batches, "focus_name string, file_name string, similarity double"
        )

    def _scored(self, pairs: DataFrame, queries: DataFrame) -> DataFrame:
        postings = self.postings.select("file_name", "term", "weight")
        candidate_postings = lookup_join(
            repartition_small_scan(pairs.select("focus_name", "file_name")),
            postings,
            ["file_name"],
        )
        return _sum_similarities(
            candidate_postings.join(queries, ["focus_name", "term"])
        )


def find_related_articles(focus: DataFrame, corpus: DataFrame, k: int = 5) -> DataFrame:
    """Run ``CosineIndex.nearest`` on two materialized tables of unit vectors."""
    return CosineIndex.of(corpus).nearest(focus, k)


def _build_blocks(vectors: DataFrame, num_rows: int) -> DataFrame:
    """Pack and materialize ``file_name, term, weight, df, floor`` rows in enough blocks to give every core a tile."""
    spark = vectors.sparkSession
    num_blocks = math.ceil(
        max(num_rows / POSTINGS_PER_BLOCK.of(spark), math.sqrt(get_parallelism(spark)))
    )
    partitioned = vectors.withColumn(
        "block", pmod(xxhash64("file_name"), lit(num_blocks))
    ).repartition(4 * num_blocks, "block")
    doc_freq_window = Window.partitionBy("block", "file_name").orderBy(
        desc("df"), "term"
    )
    cumulative_window = doc_freq_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_suffix_norms = partitioned.withColumn(
        "rest", sqrt(F.sum(col("weight") * col("weight")).over(cumulative_window))
    )
    blocks = (
        with_suffix_norms.drop("df").groupBy("block").applyInArrow(packed, BLOCK_SCHEMA)
    )
    return materialize(blocks, maxRecordsPerFile="1", **LARGE_ROW_OPTIONS)


def _sum_similarities(shared_terms: DataFrame, *extra_keys: str) -> DataFrame:
    pairs = shared_terms.where("focus_name != file_name").groupBy(
        "focus_name", "file_name", *extra_keys
    )
    return pairs.agg(expr("sum(focus_weight * weight) AS similarity"))


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        pairs,
        ["focus_name"],
        [desc(rint(col("similarity") * TIE_SCALE)), "file_name"],
        k,
    )


def _get_kth_similarity(pairs: DataFrame, k: int) -> DataFrame:
    return (
        _top_k_pairs(pairs, k)
        .where(col("place") == k)
        .selectExpr("focus_name", "similarity AS floor")
    )
