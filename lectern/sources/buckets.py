"""Access Parquet directories as bucketed tables, which Spark can join and group by key without a shuffle.

Spark tracks bucketing only in its catalog, so each write or scan registers a temporary table under a unique name.
The table is external, so dropping it does not delete its files. Its path is made absolute first, because the catalog
would resolve a relative path against the warehouse directory.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from lectern.session import Setting
from lectern.sources.locations import Location
from lectern.sources.scratch import new_scratch_path

# Maximum rows per Parquet row group, which is the unit that a lookup reads or skips.
ROW_GROUP_ROWS = Setting("spark.lectern.rowGroupRows", 1 << 17)

_FALSE_POSITIVE_RATE = 1e-4


@dataclass(frozen=True)
class Bucketing:
    """A bucket spec that assigns rows to ``count`` buckets by ``key``, matching Spark's hash partitioning."""

    key: list[str]
    count: int

    @property
    def bucket(self) -> Column:
        return pmod(F.hash(*self.key), lit(self.count))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self.count, *self.key)

    def rows_per_bucket(self, rows: DataFrame) -> dict[int, int]:
        return dict(rows.groupBy(self.bucket).count().collect())

    def save(
        self, spark: SparkSession, size: int, writer: DataFrameWriter, path: str
    ) -> None:
        """Write buckets of a table of about ``size`` rows, sorted by key and with Bloom filters on the key columns."""
        row_group_rows = ROW_GROUP_ROWS.of(spark)
        options = {
            "path": Location(spark, path).absolute,
            "parquet.block.row.count.limit": row_group_rows,
        }
        for name in self.key:
            options[f"parquet.bloom.filter.expected.ndv#{name}"] = min(
                row_group_rows, 2 * size // self.count + 1
            )
            options[f"parquet.bloom.filter.fpp#{name}"] = _FALSE_POSITIVE_RATE
        with _temp_table_name(spark) as table:
            writer.bucketBy(self.count, *self.key).sortBy(*self.key).saveAsTable(
                table, "parquet", **options
            )

    def materialize(self, rows: DataFrame, **parquet_options: str) -> DataFrame:
        """Materialize the rows as a scratch table that joins identically bucketed tables without a shuffle."""
        spark = rows.sparkSession
        path = Location(spark, new_scratch_path(spark, "buckets")).absolute
        with _temp_table_name(spark) as table:
            rows.write.bucketBy(self.count, *self.key).saveAsTable(
                table, "parquet", path=path, **parquet_options
            )
            # An unpartitioned table is resolved to its files here, so its catalog entry is safe to drop.
            return spark.table(table)

    @contextmanager
    def scan(
        self, schema: StructType, root: Location, subdirs: list[str]
    ) -> Iterator[DataFrame]:
        """Yield saved subdirectories of ``root`` as one bucketed table, readable only inside the ``with`` block."""
        spark = root.spark
        path = root.absolute
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        with _temp_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet PARTITIONED BY (_folder int) "
                f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.count} BUCKETS LOCATION {_quote_sql_string(path)}"
            )
            partition_specs = [
                f"PARTITION (_folder = {i}) LOCATION {_quote_sql_string(f'{path}/{subdir}')}"
                for i, subdir in enumerate(subdirs)
            ]
            if partition_specs:
                spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            yield spark.table(table).drop("_folder")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"lectern_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
