"""Select the first, last or top-k rows per key. Map-side reduction limits the rows shuffled for a hot key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

Order = list[Column | str]


def last_per_key(
    df: DataFrame,
    key: list[str],
    order_by: Order,
    value_columns: list[str] | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each key's last row by ``order_by``, optionally projected to ``value_columns``, plus extra aggregates."""
    return _select_per_key(df, key, order_by, max_by, extra_aggs, value_columns)


def first_per_key(
    df: DataFrame, key: list[str], order_by: Order, **extra_aggs: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus any extra aggregates over the key's rows."""
    return _select_per_key(df, key, order_by, min_by, extra_aggs)


def top_per_key(df: DataFrame, key: list[str], order_by: Order, k: int) -> DataFrame:
    """Return each key's first ``k`` rows, with their 1-based row number in ``place``."""

    def take_top_k(candidates: DataFrame, partition_columns: list[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).where(col("place") <= k)

    # Up to this threshold, Spark already applies the limit in each task before the shuffle.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df.withColumn("_task", spark_partition_id()), [*key, "_task"]
        ).drop("_task", "place")
    return take_top_k(df, key)


def _select_per_key(
    df: DataFrame,
    key: list[str],
    order_by: Order,
    agg_func: Callable[..., Column],
    extra_aggs: dict[str, Column],
    value_columns: list[str] | None = None,
) -> DataFrame:
    columns = [*key, *value_columns] if value_columns else df.columns
    value_struct = struct(*[name for name in columns if name not in key])
    # The aggregate sorts by its grouping columns; a leading hash avoids costly comparisons of ids with common prefixes.
    aggregated = df.groupBy(xxhash64(*key), *key).agg(
        agg_func(value_struct, struct(*order_by)).alias("_chosen"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    return aggregated.select(
        *[name if name in key else f"_chosen.{name}" for name in columns], *extra_aggs
    )
