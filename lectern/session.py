"""Spark session setup and the configuration settings used by the library."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
_ROWS_PER_EXTRA_TASK = 500_000


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the Spark config. Settings affect query plans, never results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size in bytes for a lookup table to be broadcast.
BROADCAST_BYTES = Setting("spark.lectern.broadcastBytes", 64 << 20)
# Minimum number of rows for a group to be worth splitting across tasks.
MIN_SPLIT_ROWS = Setting("spark.lectern.minSplitRows", 50_000)
# Number of files in a positional index. Each is written by one task, so a large corpus needs many more.
INDEX_FILES = Setting("spark.lectern.indexFiles", 5)


def build_session(
    name: str = "lectern", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Master, memory and partition counts are left to ``spark-submit``."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        # The jobs add no session-scoped classes, and looking them up slows down every plan compilation.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )


def get_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for a stage that Spark must not resize: one per core, or more for large inputs."""
    return min(
        get_shuffle_partitions(spark),
        max(get_parallelism(spark), num_rows // _ROWS_PER_EXTRA_TASK),
    )


def get_split_size(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per split of a skewed group: a quarter of an average shuffle partition."""
    return max(
        MIN_SPLIT_ROWS.of(spark), total_rows // (4 * get_shuffle_partitions(spark))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that one job's stragglers overlap with the other jobs."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
