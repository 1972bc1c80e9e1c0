"""Versioned Parquet directories with atomic commits, for jobs that must update several datasets in one transaction.

Data files are immutable. Each commit is a small JSON manifest containing ``parts``, the directories that make up each
named partition, and ``marks``, metadata such as the last micro-batch applied. A job that fails before committing has
no visible effect, and a job restarted after committing can detect that from the metadata.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lectern.sources.locations import Location, OwnedFolder
from lectern.sources.tables import empty_table

Parts = dict[str, list[str]]
SaveFn = Callable[[DataFrameWriter, str], None]
_STATE_FILE = "state.json"


class VersionedFolder:
    """A snapshot of a directory as of when it was opened, plus any commits made through this instance.

    DataFrames stay pinned to the version they were read from. Concurrency is optimistic: if two writers
    open the same version, the second to commit fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self.version = self._latest_version()
        state = (
            json.loads((self._commit_folder(self.version) / _STATE_FILE).read_text())
            if self.version
            else {}
        )
        self.parts: Parts = state.get("parts", {})
        self.marks: dict = state.get("marks", {})
        self._last_listed: dict[OwnedFolder, int] = {}

    def read(self, parts: Iterable[str], schema: StructType | str) -> DataFrame:
        return self.read_folders(
            [folder for part in parts for folder in self.parts.get(part, [])], schema
        )

    def read_folders(self, folders: list[str], schema: StructType | str) -> DataFrame:
        paths = [(self.root / folder).path for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def stage(
        self,
        df: DataFrame,
        partition_expr: Column,
        save_fn: SaveFn = DataFrameWriter.parquet,
    ) -> Parts:
        """Write ``df`` partitioned by ``partition_expr``. The data is not visible to readers until it is committed."""
        folder = OwnedFolder(self.root, "data")
        self._last_listed[folder] = self.version + 1
        save_fn(
            df.withColumn("part", partition_expr).write.partitionBy("part"), folder.path
        )
        partition_dirs = [name for name in folder.names() if name.startswith("part=")]
        return {
            name.removeprefix("part="): [f"{folder.name}/{name}"]
            for name in partition_dirs
        }

    def commit(
        self,
        replace: Parts | None = None,
        append: Parts | None = None,
        marks: dict | None = None,
    ) -> None:
        """Atomically replace partitions, append to partitions and update the commit metadata."""
        parts = self.parts | (replace or {})
        parts |= {
            name: parts.get(name, []) + folders
            for name, folders in (append or {}).items()
        }
        marks = self.marks | (marks or {})
        # Wrap the manifest in a directory: a rename can overwrite a file on some file systems, but never a directory.
        staging_dir = OwnedFolder(self.root / "_commits", "_draft")
        (staging_dir / _STATE_FILE).write_text(
            json.dumps({"parts": parts, "marks": marks})
        )
        staging_dir.rename_to(self._commit_folder(self.version + 1))
        self.version, self.parts, self.marks = self.version + 1, parts, marks
        referenced_folders = self._listed_folders()
        self._last_listed |= {
            folder: self.version
            for folder in self._last_listed
            if folder.name in referenced_folders
        }

    def expire(self, keep_versions: int) -> None:
        """Delete data written by this instance that none of the last ``keep_versions`` versions references."""
        for folder, version in list(self._last_listed.items()):
            if version <= self.version - max(keep_versions, 1):
                folder.remove()
                del self._last_listed[folder]

    def unlisted_folders(self) -> list[str]:
        """Return orphaned data directories from older versions and failed jobs. Safe to delete once no reader or writer is active."""
        referenced_folders = self._listed_folders()
        return [
            (self.root / n).path
            for n in self.root.names()
            if n.startswith("data-") and n not in referenced_folders
        ]

    def _listed_folders(self) -> set[str]:
        return {
            folder.partition("/")[0]
            for folders in self.parts.values()
            for folder in folders
        }

    def _commit_folder(self, version: int) -> Location:
        return self.root / "_commits" / f"{version:012d}"

    def _latest_version(self) -> int:
        names = (self.root / "_commits").names()
        return max((int(name) for name in names if name[0].isdigit()), default=0)
