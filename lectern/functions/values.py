"""Strict numeric parsers for dirty text, and helpers for time-zone-naive timestamps. Invalid values become null."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    lit,
    rpad,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)


def plain_decimal(text: Column, kind: str = "double") -> Column:
    """Parse optionally signed ASCII digits with at most one decimal point; ``87%``, ``1e2`` and ``NaN`` yield null."""
    return when(
        text.rlike(r"^ *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+) *\z"), text.try_cast(kind)
    )


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null on overflow."""
    return when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def serial_number(text: Column) -> Column:
    """Parse a string consisting solely of 1 to 18 ASCII digits as a 64-bit integer."""
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


def local_time(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def format_iso_timestamp(ts: Column) -> Column:
    """Format a ``timestamp_ntz`` as an ISO-8601 string, with six fractional digits unless the fraction is zero.

    ``date_format`` would convert through the session time zone and shift timestamps in a daylight-saving gap.
    """
    text = translate(ts.cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def content_digest(*columns: Column | str) -> Column:
    """Aggregate rows into an order-independent checksum. Different row sets match only on a 64-bit hash collision."""
    return concat_ws(":", count("*"), F.sum(xxhash64(*columns).cast("decimal(28, 0)")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]
