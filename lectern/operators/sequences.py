"""Window functions over sequences of any length.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here a long sequence is cut into consecutive
*segments* at points drawn from a sample. The window runs inside each segment, and what it needs to know of the
other segments is worked out from one summary row per segment. The cuts decide only where work runs: results are
the same for any cuts, and without hot keys the plan is an ordinary window.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lectern.operators.joins import (
    SAMPLES_PER_SPLIT,
    null_safe_join,
    materialize_and_broadcast,
)
from lectern.session import get_split_size

SEGMENT = "_segment"
IS_HOT_KEY = "_hot"


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated segment by segment."""

    value: Column
    # The function itself. It is applied to the rows of a segment and to the summaries of a sequence.
    over: Callable[[Column, WindowSpec], Column]
    # The one value that stands for a whole segment, given the values and their positions.
    summary: Callable[[Column, Column], Column]
    # The final result, given the result inside the segment and the one from the other segments.
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> Scan:
    """The value in the row before, null in the first row."""
    return Scan(
        struct(value.alias("value")),
        lambda v, w: F.lag(v).over(w),
        max_by,
        _coalesce_value,
    )


def lead(value: Column) -> Scan:
    """The value in the row after, null in the last row."""
    return Scan(
        struct(value.alias("value")),
        lambda v, w: F.lead(v).over(w),
        min_by,
        _coalesce_value,
    )


def max_before(value: Column) -> Scan:
    """The greatest non-null value in earlier rows, null if there is none."""
    return _cumulative_scan(value, F.max, greatest)


def min_before(value: Column) -> Scan:
    """The smallest non-null value in earlier rows, null if there is none."""
    return _cumulative_scan(value, F.min, least)


def running_sum(value: Column) -> Scan:
    """The sum of a value that is never null, up to and including this row."""
    return _cumulative_scan(
        value,
        F.sum,
        lambda inside, outside: value + zeroifnull(inside) + zeroifnull(outside),
    )


def running_count(condition: Column) -> Scan:
    """The number of rows up to and including this one in which the condition holds."""
    return running_sum(when(condition, 1).otherwise(0).cast("bigint"))


def row_number() -> Scan:
    """The row's place in its sequence, from 1, as a 64-bit number."""
    return running_count(lit(True))


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``key`` and ascending in ``order``, which must tell the rows of a key apart.

    Scans and filters can be chained on one shuffle. Only the hot keys' rows are read again, for each scan's summaries.
    """

    # The rows with two more columns: whether their key is ``HOT``, and their ``SEGMENT`` within it.
    segmented: DataFrame
    key: list[str]
    order: list[str]
    # The number of rows that the sequences were made of.
    size: int
    any_hot: bool

    @classmethod
    def of(
        cls, rows: DataFrame, key: list[str], order: list[str], size: int | None = None
    ) -> "Sequences":
        """Sample ``rows``, a table or a cheap view of one, to find the cuts. A known ``size`` saves counting them."""
        size = rows.count() if size is None else size
        segment_size = get_split_size(rows.sparkSession, size)
        cuts = (
            _sample_segment_bounds(rows, key, order, segment_size)
            if size > 2 * segment_size
            else None
        )
        if cuts is None or cuts.isEmpty():
            return cls(
                rows.withColumns({IS_HOT_KEY: lit(False), SEGMENT: lit(0)}),
                key,
                order,
                size,
                False,
            )
        return cls(_with_segment(rows, key, order, cuts), key, order, size, True)

    @property
    def rows(self) -> DataFrame:
        return self.segmented.drop(IS_HOT_KEY, SEGMENT)

    def where(self, condition: Column) -> "Sequences":
        return replace(self, segmented=self.segmented.where(condition))

    def scan(self, **scans: Scan) -> "Sequences":
        """Add one column per scan."""
        # Naming HOT here lets a later scan's filter on it pass below this window.
        segment = Window.partitionBy(*self.key, IS_HOT_KEY, SEGMENT).orderBy(
            *self.order
        )
        rows = self.segmented.withColumns(
            {name: s.over(s.value, segment) for name, s in scans.items()}
        )
        if self.any_hot:
            rows = self.attach(rows, self._from_other_segments(scans))
            results = {
                name: s.combine(col(name), col("_outside")[name])
                for name, s in scans.items()
            }
        else:
            results = {
                name: s.combine(col(name), lit(None)) for name, s in scans.items()
            }
        return replace(self, segmented=rows.withColumns(results).drop("_outside"))

    def attach(self, rows: DataFrame, facts: DataFrame) -> DataFrame:
        """Add the columns of ``facts``, one row per segment of a hot key, to the rows of these segments."""
        return null_safe_join(
            rows, materialize_and_broadcast(facts), [*self.key, SEGMENT], "left"
        )

    def _from_other_segments(self, scans: dict[str, Scan]) -> DataFrame:
        position = struct(*self.order)
        by_segment = self.segmented.where(IS_HOT_KEY).groupBy(SEGMENT, *self.key)
        summaries = by_segment.agg(
            *[s.summary(s.value, position).alias(name) for name, s in scans.items()]
        )
        sequence = Window.partitionBy(*self.key).orderBy(SEGMENT)
        outside = struct(
            *[s.over(col(name), sequence).alias(name) for name, s in scans.items()]
        )
        return summaries.select(*self.key, SEGMENT, outside.alias("_outside"))


def with_row_number(
    rows: DataFrame, key: list[str], order: list[str], name: str
) -> DataFrame:
    """Number the rows of each key from 1, without gaps."""
    return Sequences.of(rows, key, order).scan(**{name: row_number()}).rows


def _coalesce_value(inside: Column, outside: Column) -> Column:
    return coalesce(inside, outside)["value"]


def _cumulative_scan(
    value: Column, aggregate: Callable[[Column], Column], combine: Callable[..., Column]
) -> Scan:
    def over_earlier_rows(values: Column, window: WindowSpec) -> Column:
        return aggregate(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return Scan(value, over_earlier_rows, lambda values, _: aggregate(values), combine)


def _sample_segment_bounds(
    rows: DataFrame, key: list[str], order: list[str], segment_size: int
) -> DataFrame:
    """The hot keys with their ascending ``_cuts``: one per ``segment_size`` rows, so a few per shuffle partition."""
    stride = min(SAMPLES_PER_SPLIT, segment_size)
    sample = rows.select(*key, struct(*order).alias("_cut")).sample(
        stride / segment_size, seed=0
    )
    ranked = sample.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*key).orderBy("_cut"))
    )
    cuts = ranked.where(col("_rank") % stride == 0)
    return materialize_and_broadcast(
        cuts.groupBy(key).agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )


def _with_segment(
    rows: DataFrame, key: list[str], order: list[str], cuts: DataFrame
) -> DataFrame:
    """Count the cuts at or before each row, by binary search.

    The search is unrolled into one projection per step. That keeps it in the join's generated code, where a row
    only points at its key's cuts instead of carrying a copy.
    """
    most_cuts = max(count for (count,) in cuts.select(F.size("_cuts")).collect())
    rows = null_safe_join(rows, cuts, key, "left").withColumns(
        {IS_HOT_KEY: isnotnull("_cuts"), SEGMENT: lit(0)}
    )
    for bit in reversed(range(most_cuts.bit_length())):
        further = f"{SEGMENT} + {1 << bit}"
        reached = f"try_element_at(_cuts, {further}) <= struct({', '.join(order)})"
        rows = rows.withColumn(SEGMENT, expr(f"if({reached}, {further}, {SEGMENT})"))
    return rows.drop("_cuts")
