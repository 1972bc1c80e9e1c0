"""Repair chat transcripts into an optional system turn followed by pairs of user and assistant turns.

The repair is a minimum-cost sequence of edits that keep, relabel or delete turns and insert empty ones; see ``role_edits``.

The texts are shuffled once, into *segments* of a bounded number of turns, identified by the ``stretch`` column. Nearly
every conversation fits in one segment and is repaired locally. A longer one is distributed across tasks: each task
computes the cost of every state transition through its segments, a pass over these costs resolves the state at each
segment boundary, and the segments are then repaired independently. Both approaches give the same result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    right,
    row_number,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_add,
    try_sum,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lectern.functions.batches import python_values
from lectern.llm import role_edits
from lectern.llm.arrays import let
from lectern.llm.columns import null_to_empty
from lectern.llm.role_edits import (
    BLANK,
    DUPLICATE,
    SOUND,
    START_STATE,
    STATES,
    TRUNCATED,
)
from lectern.operators.sequences import IS_HOT_KEY, SEGMENT, Sequences
from lectern.session import Setting
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import materialize, new_scratch_path

# Maximum number of turns stored and repaired as one segment.
TURNS_PER_SEGMENT = Setting("spark.lectern.llm.stretchTurns", 256)

_WHITE_SPACE = " \t\n\v\f\r"
_PATH_SCHEMA = "struct<cost long, audit string, steps array<struct<edit string, at int, role string>>>"
_TRANSITIONS_SCHEMA = "array<struct<entry string, end string, price long, length int>>"
_PATH_CACHE_SIZE = 256


@dataclass(frozen=True)
class RepairResult:
    """The result of repairing a table of conversations."""

    # One row per segment: conv_id, place, whole, turns, initials, faults, first_position, path
    stretches: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns as ``conv_id, position, role, text, edit, turn``, numbered consecutively from 0.

        ``edit`` is K, R or I for a kept, relabeled or inserted turn, and ``turn`` is the original turn number.
        """
        exploded = self.stretches.select(
            "conv_id",
            "first_position",
            posexplode(_build_repaired_turns()).alias("at", "new"),
        )
        return exploded.select(
            "conv_id", (col("first_position") + col("at")).alias("position"), "new.*"
        )

    def transcripts(self) -> DataFrame:
        """Return ``conv_id, place, whole, text``: the repaired turns as ``role:text`` lines, one row per segment.

        To reassemble a conversation that is not ``whole``, join its segments with newlines in ``place`` order. The text
        is null for a segment with no turns.
        """
        lines = transform(
            _build_repaired_turns(),
            lambda turn: concat(turn["role"], lit(":"), turn["text"]),
        )
        text = when(size("path.steps") > 0, array_join(lines, "\n"))
        return self.stretches.select("conv_id", "place", "whole", text.alias("text"))

    def report(self) -> DataFrame:
        """Summarise defects and edits as ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns.
        ``audit`` has the first letter of each edit: Delete, Insert, Keep or Rerole (relabel).
        """
        fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        turn_numbers = col("turns.turn")
        bounds = array_min(turn_numbers).alias("low"), array_max(turn_numbers).alias(
            "high"
        )
        totals = self.stretches.groupBy("conv_id").agg(
            try_sum(
                let(
                    turn_numbers,
                    lambda numbers: _count_missing_between(numbers, numbers),
                )
            ).alias("gaps"),
            *[
                F.sum(regexp_count("faults", lit(code))).alias(name)
                for name, code in fault_codes.items()
            ],
            F.sum("path.cost").alias("cost"),
            sort_array(
                collect_list(struct("place", "path.audit", "initials", *bounds))
            ).alias("pieces"),
        )
        illegal_count = regexp_count(
            array_join("pieces.initials", ""), lit("(?!su|ua|au).(?=.)")
        ).cast("long")
        return totals.select(
            "conv_id",
            try_add(
                "gaps", _count_missing_between(col("pieces.low"), col("pieces.high"))
            ).alias("gaps"),
            *fault_codes,
            illegal_count.alias("illegal"),
            "cost",
            array_join("pieces.audit", "").alias("audit"),
        )


def repair_conversations(turns: DataFrame) -> RepairResult:
    """Repair a table of ``conv_id, turn, role, text``. Roles are classified by first letter: s, u, a or other.

    A turn is always deleted if it is blank or repeats the role and text of an earlier turn in its conversation. A turn
    that does not end in ``.``, ``!`` or ``?`` is considered truncated and costs 1 to retain. A role change or insertion
    costs 2 and a deletion costs 3. Ties between repairs are broken by the ASCII order of their audit strings.

    Turns are ordered by number (nulls first), then role, then text, so a repeated row counts as a duplicate. A null role
    or text is treated as empty, and rows with a null id form one conversation. There is no length limit on texts or
    conversations. Extra columns are ignored, and empty input produces empty output.
    """
    segments = publish_table(
        _split_into_segments(turns),
        new_scratch_path(turns.sparkSession, "stretches"),
        partition_by="whole",
    )
    default_plan = {
        "entry": lit(START_STATE),
        "end": lit(None).cast("string"),
        "first_position": lit(0).cast("long"),
    }
    planned = segments.where("whole").withColumns(default_plan)
    partial_segments = segments.where("NOT whole")
    if not partial_segments.isEmpty():
        flagged = materialize(_flag_cross_segment_duplicates(partial_segments))
        plans = materialize(
            flagged.select("stretch", "faults").join(
                _resolve_segment_states(flagged), "stretch"
            )
        )
        planned = planned.unionByName(
            partial_segments.drop("faults").join(plans, "stretch")
        )
    path = _cached_segment_udf(role_edits.cheapest_path, _PATH_SCHEMA)(
        "initials", "faults", "entry", "end"
    )
    return RepairResult(
        planned.withColumn("path", path).drop("stretch", "entry", "end")
    )


def build_training_examples(repaired: DataFrame, max_pairs: int) -> DataFrame:
    """Group ``RepairResult.turns`` rows into ``conv_id, part, messages`` chats of at most ``max_pairs`` exchanges.

    Longer conversations are split into parts numbered from 0, and only the first includes the system turn. Each message
    is ``role, content, train``, where ``train`` is true only for assistant turns that were not inserted.
    """
    if max_pairs < 1:
        raise ValueError("an example needs at least one exchange")
    role = expr(
        "CASE left(role, 1) WHEN 's' THEN 'system' WHEN 'u' THEN 'user' ELSE 'assistant' END"
    )
    part = expr(f"(position - int(role = 'assistant')) div {2 * max_pairs}").alias(
        "part"
    )
    message = expr(
        "struct(role, text AS content, role = 'assistant' AND edit != 'I' AS train)"
    ).alias("message")
    ordered = sort_array(collect_list(struct("position", message)))
    return (
        repaired.withColumn("role", role)
        .groupBy("conv_id", part)
        .agg(ordered["message"].alias("messages"))
    )


def _split_into_segments(turns: DataFrame) -> DataFrame:
    """Return ``stretch, conv_id, place, whole, turns, initials, faults``, with faults detected within each segment only.

    A conversation with a hot key is distributed across many tasks, even if all its rows are identical.
    """
    segment_size = TURNS_PER_SEGMENT.of(turns.sparkSession)
    sort_cols = ["turn", "role", "text"]
    message_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    normalized = turns.select(
        "conv_id",
        col("turn").cast("long"),
        *message_cols,
        spark_partition_id().alias("origin"),
    )
    window = Window.partitionBy("conv_id", IS_HOT_KEY, SEGMENT).orderBy(*sort_cols)
    numbered = Sequences.of(
        normalized, ["conv_id"], [*sort_cols, "origin"]
    ).segmented.withColumns(
        {
            "at": row_number().over(window) - 1,
            "is_last": lead(lit(True)).over(window).isNull(),
        }
    )
    grouped = numbered.groupBy(
        "conv_id", IS_HOT_KEY, SEGMENT, expr(f"at div {segment_size}").alias("chunk")
    ).agg(
        sort_array(collect_list(struct(*sort_cols))).alias("turns"),
        bool_or("is_last").alias("is_last"),
    )
    initials = transform("turns.role", lambda role: rpad(role, 1, "?"))
    return grouped.select(
        monotonically_increasing_id().alias("stretch"),
        "conv_id",
        struct(SEGMENT, "chunk").alias("place"),
        expr(f"chunk = 0 AND is_last AND NOT {IS_HOT_KEY}").alias("whole"),
        "turns",
        regexp_replace(array_join(initials, ""), "[^sua]", "?").alias("initials"),
        let(arrays_zip("turns.role", "turns.text"), _flag_invalid_turns).alias(
            "faults"
        ),
    )


def _flag_invalid_turns(sayings: Column) -> Column:
    def classify_turn(message: Column, index: Column) -> Column:
        last_char = right(rtrim(message["text"], lit(_WHITE_SPACE)), lit(1))
        deletion_code = when(last_char == "", BLANK).when(
            array_position(sayings, message) <= index, DUPLICATE
        )
        return deletion_code.when(last_char.isin(*".!?"), SOUND).otherwise(TRUNCATED)

    return array_join(transform(sayings, classify_turn), "")


def _flag_cross_segment_duplicates(segments: DataFrame) -> DataFrame:
    """Flag turns that repeat a message from an earlier segment as duplicates, and drop the ``turns`` column."""
    exploded = segments.select(
        "conv_id", "place", "stretch", posexplode("turns").alias("at", "said")
    )
    by_message = exploded.groupBy("conv_id", "said.role", unhex(sha2("said.text", 256)))
    first_seen = by_message.agg(
        F.min(struct("place", "at", "stretch")).alias("first")
    ).select("first.*")
    first_seen = first_seen.groupBy("stretch").agg(collect_list("at").alias("firsts"))

    def update_fault(local_fault: Column, index: Column) -> Column:
        return when(
            (local_fault == BLANK) | array_contains("firsts", index), local_fault
        ).otherwise(DUPLICATE)

    faults = array_join(transform(split("faults", ""), update_fault), "")
    return (
        segments.join(first_seen, "stretch", "left")
        .withColumn("faults", faults)
        .drop("turns", "firsts")
    )


def _resolve_segment_states(segments: DataFrame) -> DataFrame:
    """Compute ``stretch, entry, end, first_position`` in two streaming passes over each segment's transition costs."""

    def backward_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each entry state, keep the transition that minimises the cost to the end of the conversation."""
        current_id, cost_to_go = object(), {}
        for batch in batches:
            best_transitions = []
            for conv_id, transitions in zip(
                batch["conv_id"].to_pylist(), batch["crossings"]
            ):
                if conv_id != current_id:
                    current_id, cost_to_go = conv_id, {None: 0}
                candidates = [t for t in transitions.as_py() if t["end"] in cost_to_go]
                candidates = [
                    t | {"price": t["price"] + cost_to_go[t["end"]]} for t in candidates
                ]
                best_by_entry = {
                    t["entry"]: t for t in sorted(candidates, key=lambda t: -t["price"])
                }
                cost_to_go = {
                    entry: t["price"] - t["price"] % len(STATES)
                    for entry, t in best_by_entry.items()
                }
                best_transitions.append(list(best_by_entry.values()))
            yield batch.set_column(
                3, "crossings", pa.array(best_transitions, batch["crossings"].type)
            )

    def forward_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id, state, position = object(), START_STATE, 0
        for batch in batches:
            plans = []
            for conv_id, transitions in zip(
                batch["conv_id"].to_pylist(), batch["crossings"]
            ):
                if conv_id != current_id:
                    current_id, state, position = conv_id, START_STATE, 0
                [transition] = [t for t in transitions.as_py() if t["entry"] == state]
                plans.append((state, transition["end"], position))
                state, position = transition["end"], position + transition["length"]
            entry_states, end_states, offsets = zip(*plans)
            columns = [
                batch["stretch"],
                pa.array(entry_states),
                pa.array(end_states, pa.string()),
                pa.array(offsets),
            ]
            yield pa.record_batch(
                columns, names=["stretch", "entry", "end", "first_position"]
            )

    transitions = _cached_segment_udf(role_edits.crossings, _TRANSITIONS_SCHEMA)(
        "initials", "faults"
    ).alias("crossings")
    transition_costs = materialize(
        segments.select("conv_id", "place", "stretch", transitions)
    )
    ordered = transition_costs.repartition("conv_id").sortWithinPartitions(
        "conv_id", desc("place")
    )
    ordered = ordered.mapInArrow(
        backward_pass, transition_costs.schema
    ).sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(
        forward_pass, "stretch long, entry string, end string, first_position long"
    )


def _cached_segment_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF over strings, with an LRU cache because short conversations share a few patterns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def solve(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(lru_cache(_PATH_CACHE_SIZE)(func), *map(python_values, columns)),
            arrow_type,
        )

    return solve


def _build_repaired_turns() -> Column:
    def build_turn(step: Column) -> Column:
        source = get("turns", step["at"])
        role = coalesce(step["role"], source["role"])
        text = null_to_empty(source["text"])
        return struct(
            role.alias("role"),
            text.alias("text"),
            step["edit"].alias("edit"),
            source["turn"].alias("turn"),
        )

    return transform("path.steps", build_turn)


def _count_missing_between(lows: Column, highs: Column) -> Column:
    """Count the integers in the gaps between ascending ranges. Return null on 64-bit overflow."""

    def gap_size(low: Column, prev_high: Column) -> Column:
        return greatest(low.cast("decimal(20, 0)") - prev_high - 1, lit(0)).try_cast(
            "long"
        )

    gaps = zip_with(F.slice(lows, 2, size(lows)), highs, gap_size)
    return aggregate(gaps, lit(0).cast("long"), lambda acc, gap: try_add(acc, gap))
