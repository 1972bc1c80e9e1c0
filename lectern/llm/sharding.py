"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so no hash ring or lookup table is needed. Growing from
``n`` to ``n + 1`` shards moves about ``1 / (n + 1)`` of the keys, all of them to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from lectern.llm.columns import wrap_rows, unwrap_rows
from lectern.llm.ordering import with_exclusive_prefix_sum
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import materialize

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. Each key jumps forward until its next shard would be out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while active_indices.size:
        state = state * _LCG_MULTIPLIER + 1
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> 33) + 1)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null keys are hashed like any other value."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf(IntegerType())
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard, ordered by key hash.

    Rows with equal keys, including null, share a shard and are ordered by content hash. Duplicate rows get distinct
    slots. Existing ``shard`` and ``slot`` columns are replaced and others pass through. Empty input yields no rows.
    """
    sharded_df = wrap_rows(
        df,
        shard=shard_for_key(key, num_shards),
        key_hash=xxhash64(key),
        content_hash=xxhash64(to_json(struct("*"))),
        repeat=monotonically_increasing_id(),
    )
    sort_columns = ["key_hash", "content_hash", "repeat"]
    return unwrap_rows(
        with_exclusive_prefix_sum(
            materialize(sharded_df), "slot", lit(1), ["shard"], sort_columns
        ),
        "shard",
        "slot",
    )


def find_moved_rows(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their ``shard`` and ``new_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.where("shard != new_shard")


def write_shards(df: DataFrame, key: str, num_shards: int, path: str) -> DataFrame:
    """Write the rows partitioned by ``shard`` and sorted by ``slot``, and return the written table."""
    return publish_table(
        assign_shards(df, key, num_shards).orderBy("shard", "slot"),
        path,
        partition_by="shard",
    )
