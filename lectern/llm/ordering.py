"""Distributed prefix sums over ordered data of any size, using only DataFrame operations.

Rows are range-partitioned at boundaries sampled by hash. A window function runs within each range, offset by the total
of the preceding ranges, so no task processes more than a small part of any key. The choice of boundaries never affects
the result.
"""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_set,
    from_json,
    get,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from lectern.llm.columns import wrap_rows, unwrap_rows
from lectern.operators.joins import lookup_join
from lectern.session import MIN_SPLIT_ROWS, get_shuffle_partitions
from lectern.sources.scratch import materialize

RANGE_ID = "_range"
_RANGES_PER_PARTITION = 16


def with_range_id(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``RANGE``, which ascends with ``order``. The rows are read more than once, so pass a table."""
    return _RangeBounds(
        rows, order, rows.count(), get_shuffle_partitions(rows.sparkSession)
    ).assign(rows)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    key_cols: list[str],
    order: list[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows with the same key. A value of 1 gives a 0-based row number."""
    spark, num_rows = rows.sparkSession, rows.count()
    preceding_window = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Each boundary is embedded as a literal in several plans, so use only as many as the row count requires.
    num_tasks = min(get_shuffle_partitions(spark), num_rows // MIN_SPLIT_ROWS.of(spark))
    if not num_tasks:
        return rows.select(
            "*",
            zeroifnull(
                F.sum(value).over(preceding_window.partitionBy(*key_cols))
            ).alias(output_col),
        )
    bounds = _RangeBounds(rows, [*key_cols, *order], num_rows, num_tasks)
    ranged_rows = bounds.assign(rows)

    def matches_bound_key(bound_index: Column) -> Column:
        return struct(*key_cols) == struct(
            *[
                get(bounds.places, bound_index)[column].alias(column)
                for column in key_cols
            ]
        )

    # Only the key that spans a boundary carries a sum into the next range. It may span the previous boundary as well.
    matches_upper = matches_bound_key(col(RANGE_ID))
    matches_lower = matches_bound_key(col(RANGE_ID) - 1)
    boundary_sums = ranged_rows.groupBy(RANGE_ID).agg(
        zeroifnull(F.sum(when(matches_upper, value))),
        bool_or(matches_upper & matches_lower),
    )
    carry_in = [0] * (bounds.count + 2)
    for range_id, trailing_sum, spans_range in sorted(boundary_sums.collect()):
        carry_in[range_id + 1] = trailing_sum + (
            carry_in[range_id] if spans_range else 0
        )

    local_sum = zeroifnull(
        F.sum(value).over(preceding_window.partitionBy(*key_cols, RANGE_ID))
    )
    range_offset = when(
        matches_lower,
        from_json(lit(json.dumps(carry_in)), "array<long>")[col(RANGE_ID)],
    ).otherwise(0)
    return ranged_rows.select(
        *rows.columns, (range_offset + local_sum).alias(output_col)
    )


def with_stored_position(table: DataFrame, output_col: str) -> DataFrame:
    """Add or replace ``output_col`` with each row's 0-based position in a Parquet table that was written in order.

    A scan may assign files to partitions in any order, but file names and row indexes recover the original order
    without shuffling the rows. Input that is not read from a single table is materialized first.
    """
    try:
        metadata = table.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_position(materialize(table), output_col)
    rows = wrap_rows(table, file=metadata["file_path"], at=metadata["row_index"])
    # Sort by path length first, because a longer file name contains a part number with more digits.
    files = materialize(
        rows.groupBy("file", length("file").alias("digits")).agg(
            F.max("at").alias("last")
        )
    )
    file_offsets = materialize(
        with_exclusive_prefix_sum(
            files, "start", col("last") + 1, [], ["digits", "file"]
        )
    )
    return unwrap_rows(
        lookup_join(rows, file_offsets, ["file"]).withColumn(
            output_col, col("start") + col("at")
        ),
        output_col,
    )


class _RangeBounds:
    """Range boundaries, a few per task regardless of the row count ``size``, embedded in plans as one literal array."""

    def __init__(self, rows: DataFrame, order: list[str], size: int, num_tasks: int):
        target_ranges = _RANGES_PER_PARTITION * num_tasks
        self._place = struct(*order)
        is_sampled = pmod(xxhash64(self._place), lit(size // target_ranges + 1)) == 0
        bounds = rows.where(is_sampled).agg(
            F.slice(sort_array(collect_set(self._place)), 1, 2 * target_ranges).alias(
                "cuts"
            )
        )
        [(self.count, bounds_json)] = bounds.select(
            F.size("cuts"), to_json("cuts")
        ).collect()
        self.places = from_json(lit(bounds_json), bounds.schema["cuts"].dataType)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``RANGE_ID``, the number of boundaries at or before each row, using binary search."""

        def search_step(index: Column, step: Column) -> Column:
            return when(
                get(self.places, index + step - 1) <= self._place, index + step
            ).otherwise(index)

        step_sizes = lit(
            [1 << bit for bit in reversed(range(max(self.count, 1).bit_length()))]
        )
        return rows.withColumn(RANGE_ID, aggregate(step_sizes, lit(0), search_step))
