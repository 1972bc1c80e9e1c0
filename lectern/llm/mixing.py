"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source forms a stream: its shuffled documents, repeated over epochs until its target is reached, and split into
fixed-size blocks. Slot ``i`` of the schedule is assigned to the source whose cumulative weight interval contains the
``i``-th van der Corput point. A source's ``n``-th slot holds its ``n``-th block. As a result, every contiguous range
of the schedule, not just the whole, is within a few blocks of the target weights.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    lpad,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lectern.llm.columns import (
    deduplicate_by_identity,
    identity_key,
    null_to_empty,
    unwrap_rows,
)
from lectern.llm.ordering import with_exclusive_prefix_sum
from lectern.session import get_shuffle_partitions
from lectern.sources.scratch import materialize

# Takes a materialized table of sources and adds a non-negative ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: dict[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including null, get the default."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(default))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign the weights round-robin to the sources, sorted by code point with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed_sources = with_exclusive_prefix_sum(
            sources, "turn", lit(1), [], ["stream"]
        )
        weight_array = lit([float(weight) for weight in weights])
        return indexed_sources.withColumn(
            "weight", weight_array[col("turn") % len(weights)]
        ).drop("turn")

    return add_weights


def word_count(text_col: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text_col), lit(r"[^\x20\x09-\x0D]+")).cast("long")


@dataclass(frozen=True)
class Mixture:
    """The three tables describing a mixture. ``stream`` is the key of a source, and ``member`` that of an input row."""

    # member, doc_id, source, identity, stream, size
    members: DataFrame
    # stream, source, source_size, weight, target
    sources: DataFrame
    # slot, place, member, epoch, first_word, words: the document spans that make up each slot's block
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, first_slot`` per input row; ``taken`` sums all epochs."""
        member_usage = self.pieces.groupBy("member").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        rows = self.members.join(member_usage, "member", "left").join(
            self.sources, "stream"
        )
        words_taken = zeroifnull("taken").alias("taken")
        return rows.select(
            "doc_id", "size", "source_size", "target", words_taken, "first_slot"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows in schedule order, once for each epoch that includes them.

        Texts are never truncated: the document in which a source's stream ends is included if at least half of it was
        sampled. ``docs`` must be the rows that were mixed, with the same columns.
        """
        first_position = F.min(struct("slot", "place")).alias("opening")
        samples = self.pieces.groupBy("member", "epoch").agg(
            F.sum("words").alias("words"), first_position
        )
        samples = (
            samples.join(self.members, "member")
            .where("2 * words >= size")
            .select("identity", "opening")
        )
        unique_docs = deduplicate_by_identity(docs, "doc_id", _hash_non_text_columns())
        return unwrap_rows(
            unique_docs.join(materialize(samples), "identity").orderBy("opening")
        )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_size: int = 1024,
    size_col: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample documents with ``doc_id``, ``text`` and ``source`` into a mixture of ``budget`` times their total size.

    No source, and therefore no document, is sampled more than ``max_epochs`` times; any shortfall is redistributed to
    the other sources by weight. Each source meets its target to the nearest word. ``size_col`` defaults to the word
    count.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled, and long texts span
    multiple blocks. Duplicate rows and rows with a null id are treated as ordinary documents. Extra columns are used
    only to distinguish rows, and empty input gives an empty mixture. The result is deterministic for the same rows and
    seed on any cluster.
    """
    members = docs.select(
        monotonically_increasing_id().alias("member"),
        "doc_id",
        "source",
        identity_key("doc_id", _hash_non_text_columns()),
        # A non-null join key that sorts in source order with null last.
        coalesce(concat(lit("="), "source"), lit("null")).alias("stream"),
        zeroifnull(word_count("text") if size_col is None else size_col)
        .cast("long")
        .alias("size"),
        struct(
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
            _hash_non_text_columns(),
        ).alias("lot"),
    )
    members = materialize(members)
    sources = members.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = compute_source_targets(
        materialize(weighting(materialize(sources))), budget, max_epochs
    )
    quota = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "long"
    )
    quotas = sources.select("stream", "source_size", quota.alias("quota")).where(
        "quota > 0"
    )
    slots = schedule_blocks(
        quotas.select(
            "stream", expr(f"(quota - 1) div {block_size} + 1").alias("blocks")
        )
    )
    spans = _split_into_blocks(members, quotas, math.ceil(max_epochs), block_size).join(
        slots, ["stream", "block"]
    )
    return Mixture(members.drop("lot"), sources, spans.drop("stream", "block"))


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to ``source_size, weight``: split the budget by weight, redistributing any excess over a cap."""
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        remaining_budget = F.sum("source_size") * float(budget) - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        [(next_scale,)] = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).collect()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(col("weight") * scale, cap))
        scale = next_scale


def schedule_blocks(allocations: DataFrame) -> DataFrame:
    """Return ``slot, stream, block``, assigning a slot to each of the ``blocks`` of every ``stream``.

    The first ``2 ** bits`` points hit each of ``2 ** bits`` equal bins of the unit interval exactly once. A stream is
    allocated one bin per block, so it gets exactly the number of slots it needs. Slots in unallocated bins are dropped.
    """
    spark = allocations.sparkSession
    allocations = materialize(
        with_exclusive_prefix_sum(
            allocations, "first_part", col("blocks"), [], ["stream"]
        )
    )
    [(num_streams, num_blocks)] = allocations.agg(
        count("*"), zeroifnull(F.sum("blocks"))
    ).collect()
    bits = max(num_blocks - 1, 1).bit_length()
    bit_reversed_id = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = spark.range(1 << bits).select(
        col("id").alias("slot"), bit_reversed_id.alias("part")
    )

    # Bucketing into a grid with about one stream per cell turns the range join into an equi-join.
    cell_size = num_blocks // max(num_streams, 16 * get_shuffle_partitions(spark)) + 1
    covered_cells = expr(
        f"explode(sequence(first_part div {cell_size}, (first_part + blocks - 1) div {cell_size}))"
    )
    slots = points.withColumn("cell", expr(f"part div {cell_size}")).join(
        allocations.withColumn("cell", covered_cells), "cell"
    )
    slots = materialize(
        slots.where("part >= first_part AND part < first_part + blocks").select(
            "slot", "stream"
        )
    )
    return with_exclusive_prefix_sum(slots, "block", lit(1), ["stream"], ["slot"])


def _hash_non_text_columns() -> Column:
    return xxhash64(to_json(struct("*").dropFields("text"))).alias("others")


def _split_into_blocks(
    members: DataFrame, quotas: DataFrame, num_epochs: int, block_size: int
) -> DataFrame:
    """Concatenate each stream's shuffled documents up to its quota, splitting them at block boundaries."""
    non_empty_members = members.where("size > 0").select(
        "member", "stream", "size", "lot"
    )
    with_offsets = with_exclusive_prefix_sum(
        non_empty_members, "offset", col("size"), ["stream"], ["lot", "member"]
    )
    return (
        with_offsets.join(quotas, "stream")
        .withColumn("epoch", explode(lit(list(range(num_epochs)))))
        .withColumn("start", expr("epoch * source_size + offset"))
        .where("start < quota")
        .withColumn("end", expr("least(start + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_size}, (end - 1) div {block_size}))"
            ),
        )
        .withColumn("cut", expr(f"greatest(start, block * {block_size})"))
        .selectExpr(
            "stream",
            "block",
            f"cut % {block_size} AS place",
            "member",
            "epoch",
            "cut - start AS first_word",
            f"least(end, (block + 1) * {block_size}) - cut AS words",
        )
    )
