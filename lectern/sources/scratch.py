"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from lectern.session import session_settings
from lectern.sources.locations import Location, OwnedFolder

# Parquet options for megabyte-sized rows. By default, sizes are checked only every 100 rows, and readers hold a
# whole row group in memory.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
# Parquet options for tables with as many rows as a full log.
COMPRESSED_OPTIONS = {"compression": "zstd"}

# Dense floating-point data does not compress, so compression and dictionary encoding would only add overhead.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_scratch_roots: dict[tuple[str, str | None], OwnedFolder] = {}
_scratch_roots_lock = Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors. It is deleted when the application exits."""
    return _create_scratch_folder(spark, prefix).path


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Write the rows to temporary Parquet files and read them back, so they are computed once and survive executor loss."""
    return _materialize_parquet(
        rows, new_scratch_path(rows.sparkSession, "rows"), **parquet_options
    )


@contextmanager
def materialized(rows: DataFrame, **parquet_options: str) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes the files on exit."""
    folder = _create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _materialize_parquet(rows, folder.path, **parquet_options)
    finally:
        folder.remove()


@contextmanager
def materialized_by(rows: DataFrame, column: str, values: int) -> Iterator[DataFrame]:
    """Like ``materialized``, but partitioned by ``column`` to allow partition pruning. ``values`` is its (low) cardinality."""
    spark = rows.sparkSession
    folder = _create_scratch_folder(spark, "rows")
    try:
        # Avoid a sort: a task only sorts by the partition column once its open writers reach this limit.
        with session_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": values + 1}
        ):
            rows.write.parquet(folder.path, partitionBy=column)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints the state of an iterative numerical algorithm, deleting each checkpoint once the next is written."""

    def __init__(self):
        self._folder: OwnedFolder | None = None

    def advance(self, rows: DataFrame, **parquet_options: str) -> DataFrame:
        previous_folder, self._folder = self._folder, _create_scratch_folder(
            rows.sparkSession, "state"
        )
        checkpoint_df = _materialize_parquet(
            rows, self._folder.path, **(_UNCOMPRESSED_OPTIONS | parquet_options)
        )
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df


def _materialize_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_roots_lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = OwnedFolder(
                Location(spark, checkpoint_dir or _get_local_temp_dir(spark)), "lectern"
            )
            _scratch_roots[cache_key].remove_on_exit()
    return OwnedFolder(_scratch_roots[cache_key], prefix)


def _get_local_temp_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
