"""Joins that choose their strategy from measured input sizes."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from lectern.session import BROADCAST_BYTES, get_split_size

# Rows sampled per task-sized split of a group; enough to detect hot keys.
SAMPLES_PER_SPLIT = 16
SALT = "_salt"
_ROW_OVERHEAD_BYTES = 32


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, with ``lookup``, which has few rows per key.

    The lookup is broadcast if its measured size is small enough. Otherwise both sides are shuffled, and the hot keys
    of ``rows`` are salted across several tasks. ``how`` is inner, left, left_semi or left_anti. Both inputs are
    scanned more than once, so they should be tables or cheap views of them.
    """
    return Lookup.of(lookup).join(rows, key, how)


@dataclass(frozen=True)
class Lookup:
    """The smaller side of ``lookup_join``, measured once and reusable across joins."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Build a lookup by measuring the table's uncompressed size, since Spark's estimate uses compressed file sizes."""
        variable_width_types = (StringType, ArrayType, MapType, StructType)
        size_exprs = [
            (
                f"zeroifnull(octet_length(string(`{field.name}`))) + 8"
                if isinstance(field.dataType, variable_width_types)
                else "8"
            )
            for field in table.schema
        ]
        [(size_bytes,)] = table.selectExpr(
            f"zeroifnull(sum({_ROW_OVERHEAD_BYTES} + {' + '.join(size_exprs)}))"
        ).collect()
        return cls(table, size_bytes <= BROADCAST_BYTES.of(table.sparkSession))

    def named(self, *columns: str) -> "Lookup":
        return Lookup(self.table.toDF(*columns), self.fits_broadcast)

    def join(self, rows: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), key, how)
        salting = Salting(rows, key)
        return (
            salting.scatter(rows)
            .join(salting.copy(self.table).hint("merge"), [*key, SALT], how)
            .drop(SALT)
        )


def null_safe_join(
    rows: DataFrame, other: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Perform a left, left_semi, left_anti or inner join in which null keys match each other."""
    aliases = {name: f"_other_{name}" for name in key}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def materialize_and_broadcast(rows: DataFrame) -> DataFrame:
    """Collect a DataFrame once and mark it for broadcast. It should have at most a few rows per shuffle partition."""
    # Arrow rejects a null struct whose fields are declared non-nullable.
    nullable_df = rows.select(
        [col(field.name).cast(field.dataType) for field in rows.schema.toNullable()]
    )
    return broadcast(
        rows.sparkSession.createDataFrame(nullable_df.toArrow(), nullable_df.schema)
    )


class Salting:
    """Detects hot keys by sampling and spreads each over one ``SALT`` value per task it needs."""

    def __init__(self, rows: DataFrame, key: list[str]):
        split_size = get_split_size(rows.sparkSession, rows.count())
        samples_per_task = min(SAMPLES_PER_SPLIT, split_size)
        sampled = (
            rows.select(key).sample(samples_per_task / split_size, seed=0).groupBy(key)
        )
        self._hot = materialize_and_broadcast(
            sampled.agg(ceil(count("*") / samples_per_task).alias("_salts")).where(
                "_salts > 1"
            )
        )
        self._key = key

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt by hashing its content, so the result is deterministic across task retries."""
        hashable_columns = [
            field.name
            for field in rows.schema
            if not isinstance(field.dataType, MapType)
        ]
        return self._with_salt(
            rows, lambda num_salts: pmod(xxhash64(*hashable_columns), num_salts)
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_salt(
            lookup, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def _with_salt(
        self, rows: DataFrame, salt_func: Callable[[Column], Column]
    ) -> DataFrame:
        salt = salt_func(coalesce("_salts", lit(1)))
        return (
            null_safe_join(rows, self._hot, self._key, "left")
            .withColumn(SALT, salt)
            .drop("_salts")
        )
