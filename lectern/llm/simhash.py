"""Near-duplicate text detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

A covering family is a set of bit masks such that any set of up to ``radius`` bits is masked out by at least one of
them. Fingerprints within the Hamming radius therefore collide under some mask, so there are no false negatives.

Identical fingerprints are deduplicated first. A bucket that is still oversized is neither compared exhaustively nor
truncated: it is split by another covering family over its masked-out bits, which again preserves every close pair.
"""

from collections.abc import Iterator
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, isnull, lit, struct

from lectern.functions.batches import python_values
from lectern.llm.columns import (
    deduplicate_by_identity,
    identity_key,
    null_to_empty,
    unwrap_rows,
)
from lectern.llm.components import find_local_roots, with_components
from lectern.llm.vectorized import text_udf
from lectern.operators.joins import union_all
from lectern.session import Setting
from lectern.sources.scratch import materialize

# Maximum number of fingerprints compared pairwise in one bucket; larger buckets are split.
BUCKET_SIZE = Setting("spark.lectern.llm.bucketSize", 256)

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BUCKETS_PER_BATCH = 512


def compute_simhash(text: bytes, shingle_size: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_size`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Apply ``compute_simhash`` to a text column, treating null as an empty string."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(value, shingle_size) for value in python_values(texts)],
            pa.int64(),
        )

    return text_udf(compute_fingerprints, "long")(null_to_empty(text).cast("binary"))


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending ``base_mask``, such that any ``radius`` other bits are unset in one of them.

    Each remaining bit is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` sets the bits whose vector
    has an odd dot product with ``v``. Any ``radius`` vectors are orthogonal to some non-zero ``v``. Unit vectors are
    assigned first, so every mask sets a new bit as long as more than ``radius`` bits remain.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    unset_bits = [
        bit for bit in [*(1 << n for n in range(63)), -(1 << 63)] if not base_mask & bit
    ]
    assignments = list(zip(unset_bits, cycle(vectors)))
    return sorted(
        {
            base_mask
            | sum(bit for bit, vector in assignments if (vector & v).bit_count() % 2)
            for v in vectors
        }
    )


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values, with the same connectivity as all pairs within ``radius``."""
    max_bucket_size = max(BUCKET_SIZE.of(fingerprints.sparkSession), 1 << radius)
    bucket_key = ["mask", "key"]
    pending, pending_masks = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ), [0]
    bucketed_dfs = []
    while pending_masks:
        # Bounded by 2 ** (radius + 1) masks per mask of the previous level, regardless of the data.
        splits = [
            (mask, child_mask)
            for mask in pending_masks
            for child_mask in covering_masks(radius, mask)
        ]
        splits = fingerprints.sparkSession.createDataFrame(
            pa.table(list(zip(*splits)), ["mask", "finer"])
        )
        entries = materialize(pending.distinct()).join(broadcast(splits), "mask")
        entries = entries.selectExpr(
            "fingerprint", "finer AS mask", "fingerprint & finer AS key"
        )
        if bucketed_dfs:
            # Deduplicate, since two oversized buckets can produce the same child bucket.
            entries = materialize(entries.distinct())
        bucket_sizes = materialize(
            entries.groupBy(bucket_key).count().where("count > 1")
        )
        oversized = bucket_sizes.where(col("count") > max_bucket_size)
        bucketed_dfs.append(
            entries.join(
                bucket_sizes.where(col("count") <= max_bucket_size),
                bucket_key,
                "left_semi",
            )
        )
        pending = entries.join(oversized, bucket_key, "left_semi").drop("key")
        pending_masks = [
            mask for (mask,) in oversized.select("mask").distinct().collect()
        ]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BUCKETS_PER_BATCH):
                nodes, roots = find_local_roots(
                    *_find_close_pairs(
                        batch[0][start : start + _BUCKETS_PER_BATCH], radius
                    )
                )
                yield pa.record_batch(
                    {"left": nodes[nodes != roots], "right": roots[nodes != roots]}
                )

    buckets = (
        union_all(bucketed_dfs)
        .groupBy(bucket_key)
        .agg(collect_list("fingerprint").alias("members"))
    )
    return buckets.select("members").mapInArrow(build_edges, "left long, right long")


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of a DataFrame with ``doc_id`` and ``text``.

    Fingerprints that differ in at most ``radius`` bits are connected, and each component is labeled with its smallest
    id. Texts are never truncated. Null and empty texts have fingerprint 0, which is matched like any other. Duplicate
    rows each produce an output row. Rows with a null id are matched normally but never supply the component label.
    Extra columns are ignored, and empty input gives empty output.
    """
    return _cluster_by_simhash(docs, shingle_size, radius).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each ``find_near_duplicates`` component.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    first_identity = F.min(struct(isnull("doc_id"), "doc_id", "identity"))[
        "identity"
    ].alias("identity")
    representatives = (
        _cluster_by_simhash(docs, shingle_size, radius)
        .groupBy("root")
        .agg(first_identity)
    )
    return unwrap_rows(
        deduplicate_by_identity(docs, "doc_id").join(
            representatives, "identity", "left_semi"
        )
    )


def _cluster_by_simhash(docs: DataFrame, shingle_size: int, radius: int) -> DataFrame:
    node = simhash("text", shingle_size).alias("node")
    hashed = materialize(docs.select("doc_id", identity_key("doc_id"), node))
    return with_components(
        hashed,
        find_hamming_edges(hashed.select(col("node").alias("fingerprint")), radius),
        "doc_id",
    )


def _find_close_pairs(buckets: pa.ListArray, radius: int) -> np.ndarray:
    """Return a 2 x N array of all fingerprint pairs that share a bucket and are within the Hamming radius."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    positions, pairs = np.arange(len(members)), []
    for offset in range(1, sizes.max()):
        positions = positions[positions + offset < bucket_end[positions]]
        candidates = members[[positions, positions + offset]]
        pairs.append(
            candidates[
                :,
                np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
                <= radius,
            ]
        )
    return np.hstack(pairs)
