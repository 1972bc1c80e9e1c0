"""Key lookups on a keyed table, at a cost proportional to the number of keys.

Small key sets are pushed down to the scan as a filter. Only their buckets are opened, and min/max statistics and
Bloom filters on the sorted row groups skip nearly all other data, so a missing key reads no rows. Large key sets are
repartitioned by bucket and joined. Neither strategy shuffles the stored rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from lectern.session import Setting
from lectern.sources.keyed import KeyedTable
from lectern.sources.scratch import materialized

# Maximum number of keys to look up with a pushed-down filter instead of a join.
MAX_FILTER_KEYS = Setting("spark.lectern.filterKeys", 256)

_PREVIEW_FACTOR = 8


@contextmanager
def finding(table: KeyedTable, requests: DataFrame) -> Iterator[DataFrame]:
    """Yield a lazy DataFrame of the rows whose key is in ``requests``. Keys may repeat; keys with nulls never match."""
    bucketing = table.bucketing
    max_keys = MAX_FILTER_KEYS.of(table.folder.spark)
    keys_df = requests.select(
        [col(name).cast(table.schema[name].dataType) for name in table.key]
    ).dropna()
    # The first rows are usually enough to detect a large key set, which avoids computing the distinct keys twice.
    exceeds_limit = len(set(keys_df.take(_PREVIEW_FACTOR * (max_keys + 1)))) > max_keys
    filter_keys = (
        None
        if exceeds_limit
        else keys_df.distinct()
        .withColumn("_bucket", bucketing.bucket)
        .limit(max_keys + 1)
        .toArrow()
    )
    if exceeds_limit or len(filter_keys) > max_keys:
        with table.scan(bucketing.rows_per_bucket(keys_df)) as table_df:
            yield table_df.join(
                bucketing.dealt(keys_df.distinct()).hint("merge"),
                table.key,
                "left_semi",
            )
    else:
        table_df = table.read(set(filter_keys["_bucket"].to_pylist()))
        for name in table.key:
            table_df = table_df.where(
                col(name).isin(set(filter_keys[name].to_pylist()))
            )
        # The per-column filters accept any combination of composite key values, so semi-join on the exact keys.
        yield table_df.join(
            broadcast(table.folder.spark.createDataFrame(filter_keys)),
            table.key,
            "left_semi",
        )


@contextmanager
def found(table: KeyedTable, requests: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of ``finding``, materialized for the duration of the context."""
    with finding(table, requests) as lookup_df, materialized(lookup_df) as matched_df:
        yield matched_df
