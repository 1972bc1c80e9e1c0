"""Count and look up millions of keys in batches, for when one Spark row per key would be larger than the corpus.

A key is a row of integers, such as the word ids of an n-gram. Each block of text deduplicates its keys, so a frequent
key costs no more than a rare one. Keys are hash-partitioned into shards, and all of a block's keys for one shard are
packed into a single varint-encoded payload (the ``parcel`` column). Spark shuffles and groups these payloads. The
number of shards is chosen so that each fits in a task's memory.

Hot keys occur in every block, so their shards would still grow with the number of blocks. To limit this skew, large
inputs use tree aggregation: blocks are divided into groups (*cohorts*), each with its own shards. These shards combine
their input and forward each key once, acting as the blocks of the next stage, until one cohort remains. Lookup
responses follow the same path in reverse.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lectern.llm.vectorized import (
    lengths_to_offsets,
    rebatch_by_rows,
    run_starts,
    scrambled,
)
from lectern.session import Setting, get_shuffle_partitions
from lectern.sources.scratch import materialize

# Number of keys a task processes at a time.
KEYS_PER_SHARD = Setting("spark.lectern.llm.keysPerShard", 400_000)
# Approximate fan-in: blocks or upstream cohorts per cohort. Roughly bounds how often a shard receives the same key.
COHORT_SIZE = Setting("spark.lectern.llm.cohortSize", 16_384)

_PAYLOAD_SCHEMA = "shard long, parcel binary, block long"


def encode_varints(numbers: np.ndarray, starts: np.ndarray | list[int]) -> pa.Array:
    """Split an array at rows ``starts`` and varint-encode each part: 7 bits per byte, the high bit ending a number."""
    remaining = numbers.astype(np.int64, copy=False).ravel().view(np.uint64)
    byte_lengths = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_lengths += remaining >= 1 << shift
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    cursor = offsets[:-1]
    while len(remaining):
        data[cursor] = remaining.astype(np.uint8) & 127
        pending = np.flatnonzero(remaining > 127)
        remaining = remaining[pending] >> 7
        cursor = cursor[pending] + 1
    data[offsets[1:] - 1] |= 128
    part_offsets = offsets[
        np.append(starts, len(numbers)) * math.prod(numbers.shape[1:])
    ].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(part_offsets), pa.py_buffer(data)]
    )


def decode_varints(parts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint-encoded parts into one flat array, and return it with the start offset of each part."""
    chunks = parts.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(chunks), np.uint8)
    end_positions = np.flatnonzero(data > 127)
    numbers = (data[end_positions] & 127).astype(np.int64)
    # Decode each number backwards from its last byte. The first one stops at index -1, which wraps to a terminator.
    pending = np.arange(len(end_positions))
    cursor = end_positions - 1
    while (continuing := np.flatnonzero(data[cursor] < 128)).size:
        pending = pending[continuing]
        cursor = cursor[continuing]
        numbers[pending] = numbers[pending] << 7 | data[cursor]
        cursor -= 1
    return numbers, np.searchsorted(
        end_positions, lengths_to_offsets([len(chunk) for chunk in chunks])[:-1]
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix in hash order, and the inverse indices mapping each input row to them."""
    hashes = _hash_keys(keys)
    index_bits = len(keys).bit_length()
    # A plain sort is much faster than argsort, so pack the row index into the low bits of the hash. The result is
    # nearly sorted, which makes the second, exact sort cheap.
    order = (
        np.sort(
            hashes >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
        ).view(np.int64)
        & (1 << index_bits) - 1
    )
    order = order[np.argsort(hashes[order], kind="stable")]
    sorted_keys = keys.take(order, axis=0)
    is_new_key = _key_change_mask(sorted_keys)
    if len(run_starts(hashes[order[is_new_key]])) < is_new_key.sum():
        # Hash collision: equal keys may not be adjacent yet, so sort by the key columns as well.
        order = np.lexsort((*keys.T, hashes))
        sorted_keys = keys.take(order, axis=0)
        is_new_key = _key_change_mask(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_new_key, dtype=np.int32) - 1
    return sorted_keys.compress(is_new_key, axis=0), inverse


class ShuffleStage(NamedTuple):
    """One shuffle of payloads. Shard ids are numbered consecutively across its cohorts."""

    cohorts: int
    # Shards per cohort.
    shards: int
    # Shards per cohort in the previous stage, or None if the senders are blocks of text.
    shards_before: int | None

    def send(
        self, sender_id: int, entries: np.ndarray, key_width: int
    ) -> pa.RecordBatch:
        """Pack one sender's hash-ordered entries into ``shard, parcel, block`` rows; ``block`` is the sender id."""
        routing_key = (
            sender_id // self.shards_before
            if self.shards_before
            else int(scrambled(np.array([sender_id]))[0])
        )
        payloads = _pack_shard_payloads(
            entries,
            key_width,
            self.shards,
            first=routing_key % self.cohorts * self.shards,
        )
        return payloads.append_column(
            "block", pa.array(np.full(len(payloads), sender_id))
        )

    def relay(
        self,
        payloads: DataFrame,
        combine: Callable[[pa.Table], np.ndarray],
        key_width: int,
    ) -> DataFrame:
        """Apply ``combine`` to the payloads of each shard in the previous stage, and route the result to this stage."""

        def combine_and_forward(shard_payloads: pa.Table) -> pa.Table:
            return pa.table(
                self.send(
                    shard_payloads["shard"][0].as_py(),
                    combine(shard_payloads),
                    key_width,
                )
            )

        return payloads.groupBy("shard").applyInArrow(
            combine_and_forward, _PAYLOAD_SCHEMA
        )


@dataclass(frozen=True)
class TokenBlocks:
    """A materialized table with one row per ``block`` of text, along with its total token and block counts."""

    rows: DataFrame
    tokens: int
    size: int

    def tiers(self, num_stored_keys: int = 0) -> list[ShuffleStage]:
        """Plan the shuffle stages that co-locate equal keys. The last is sized for ``num_stored_keys`` extra keys."""
        spark = self.rows.sparkSession
        keys_per_shard = KEYS_PER_SHARD.of(spark)
        cohort_size = max(COHORT_SIZE.of(spark), 2)
        stages = []
        num_cohorts = self.size
        previous_shards = None
        while (num_cohorts := math.ceil(num_cohorts / cohort_size)) > 1:
            stages.append(
                ShuffleStage(
                    num_cohorts,
                    math.ceil(self.tokens / num_cohorts / keys_per_shard),
                    previous_shards,
                )
            )
            previous_shards = stages[-1].shards
        # Use several shards per partition to balance partition sizes.
        num_shards = max(
            math.ceil((self.tokens + num_stored_keys) / keys_per_shard),
            4 * get_shuffle_partitions(spark),
        )
        return [*stages, ShuffleStage(1, num_shards, previous_shards)]

    def count(
        self, count_block: Callable[[pa.RecordBatch], np.ndarray], columns: list[str]
    ) -> DataFrame:
        """Sum ``count`` by key. ``count_block`` returns a block's ``distinct`` keys, each followed by its count."""
        first_stage, *later_stages = self.tiers()

        def pack_counts(block: pa.RecordBatch) -> pa.RecordBatch:
            entries = count_block(block)
            return first_stage.send(
                block["block"][0].as_py(), entries[entries[:, -1] > 0], len(columns)
            )

        def sum_counts(payloads: pa.Table) -> np.ndarray:
            entries = decode_varints(payloads["parcel"])[0].reshape(
                -1, len(columns) + 1
            )
            keys, inverse = distinct(entries[:, :-1])
            return np.column_stack(
                [keys, np.bincount(inverse, entries[:, -1]).astype(np.int64)]
            )

        def finalize_counts(payloads: pa.Table) -> pa.Table:
            entries = sum_counts(payloads)
            # Sorted keys compress better.
            order = np.argsort(entries[:, 0])
            return pa.table(
                [column[order] for column in entries.T], [*columns, "count"]
            )

        payloads = self._each(pack_counts)
        for stage in later_stages:
            payloads = stage.relay(payloads.drop("block"), sum_counts, len(columns))
        schema = ", ".join(f"{name} long" for name in [*columns, "count"])
        return (
            payloads.drop("block")
            .groupBy("shard")
            .applyInArrow(finalize_counts, schema)
        )

    def look_up(
        self,
        get_keys: Callable[[pa.RecordBatch], np.ndarray],
        table: DataFrame,
        key_width: int,
    ) -> DataFrame:
        """Look up the ``distinct`` keys that ``get_keys`` returns for each block, as ``shard, parcel, block`` rows.

        The materialized ``table`` must have its key columns first and then its value columns, all of type long or
        double. Use ``decode_responses`` to read the values.
        """
        stages = self.tiers(table.count())
        num_columns = len(table.columns)
        num_shards = stages[-1].shards
        keys_per_shard = KEYS_PER_SHARD.of(table.sparkSession)

        def pack_requests(block: pa.RecordBatch) -> pa.RecordBatch:
            return stages[0].send(block["block"][0].as_py(), get_keys(block), key_width)

        def deduplicate_requests(requests: pa.Table) -> np.ndarray:
            return distinct(
                decode_varints(requests["parcel"])[0].reshape(-1, key_width)
            )[0]

        def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_rows(batches, keys_per_shard):
                entries = np.column_stack(
                    [column.to_numpy().view(np.int64) for column in batch.columns]
                )
                shard_order = np.argsort(
                    _compute_shard_ids(entries[:, :key_width], num_shards),
                    kind="stable",
                )
                yield _pack_shard_payloads(
                    entries.take(shard_order, axis=0), key_width, num_shards
                )

        def resolve_requests(requests: pa.Table, payloads: pa.Table) -> pa.Table:
            requested_keys, starts = decode_varints(requests["parcel"])
            entries = decode_varints(payloads["parcel"])[0].reshape(-1, num_columns)
            keys, inverse = distinct(
                np.vstack(
                    [entries[:, :key_width], requested_keys.reshape(-1, key_width)]
                )
            )
            values = np.zeros((len(keys), num_columns - key_width), np.int64)
            values[inverse[: len(entries)]] = entries[:, key_width:]
            return _build_responses(
                requests,
                values.take(inverse[len(entries) :], axis=0),
                starts // key_width,
            )

        def fan_out_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
            requested_keys, starts = decode_varints(requests["parcel"])
            _, inverse = distinct(requested_keys.reshape(-1, key_width))
            values = decode_responses(answers, num_columns - key_width)
            return _build_responses(
                requests, values.take(inverse, axis=0), starts // key_width
            )

        requests, pending_requests = self._each(pack_requests), []
        for stage in stages[1:]:
            pending_requests.append(materialize(requests))
            requests = stage.relay(
                pending_requests[-1], deduplicate_requests, key_width
            )
        entries = table.mapInArrow(pack_entries, "shard long, parcel binary").groupBy(
            "shard"
        )
        responses = (
            requests.groupBy("shard")
            .cogroup(entries)
            .applyInArrow(resolve_requests, _PAYLOAD_SCHEMA)
        )
        for requests in reversed(pending_requests):
            responses_by_sender = materialize(responses).groupBy("block")
            responses = (
                requests.groupBy("shard")
                .cogroup(responses_by_sender)
                .applyInArrow(fan_out_responses, _PAYLOAD_SCHEMA)
            )
        return responses

    def _each(
        self, pack_block: Callable[[pa.RecordBatch], pa.RecordBatch]
    ) -> DataFrame:
        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pack_block(batch.slice(i, 1))
                for batch in batches
                for i in range(len(batch))
            )

        return self.rows.mapInArrow(map_blocks, _PAYLOAD_SCHEMA)


def decode_responses(answers: pa.Table, values: int) -> np.ndarray:
    """Decode one block's responses, one row per key in request order. Missing keys give zeros; doubles are raw bits."""
    return decode_varints(answers.sort_by("shard")["parcel"])[0].reshape(-1, values)


def _build_responses(
    requests: pa.Table, values: np.ndarray, starts: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "shard": requests["shard"],
            "parcel": encode_varints(values, starts),
            "block": requests["block"],
        }
    )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(keys), np.uint64)
    for column in keys.T:
        hashes = scrambled(hashes + column.view(np.uint64))
    return hashes


def _key_change_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that differ from the preceding key."""
    mask = np.zeros(len(keys), bool)
    mask[:1] = True
    for column in keys.T:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def _compute_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign keys to shards by hash range, so keys sorted by hash are also sorted by shard for any shard count."""
    return ((_hash_keys(keys) >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def _pack_shard_payloads(
    entries: np.ndarray, key_width: int, num_shards: int, first: int = 0
) -> pa.RecordBatch:
    """Pack entries that are sorted by shard into ``shard, parcel`` rows. Shard ids start at ``first``."""
    shard_ids = _compute_shard_ids(entries[:, :key_width], num_shards)
    starts = run_starts(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int64) + first,
            "parcel": encode_varints(entries, starts),
        }
    )
