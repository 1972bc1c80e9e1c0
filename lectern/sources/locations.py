"""Path utilities for any file system that Spark is configured to use."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark,
            self._files.makeQualified(self._hadoop_path).getParent().toString(),
        )

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._files.makeQualified(self._hadoop_path).depth()

    @property
    def absolute(self) -> str:
        return self._files.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_file_to(self, target: "Location") -> None:
        """Move this file to ``target``, which must not exist, creating parent directories as needed."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def rename_to(self, target: "Location") -> None:
        """Rename this directory to ``target``, which must not exist. If two renames race, only one succeeds."""
        renamed = not target.exists() and self._files.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If the target was created after the check, the rename moves this directory inside it instead of replacing it.
        nested_dir = target / self._hadoop_path.getName()
        if renamed and nested_dir.exists():
            self._files.rename(nested_dir._hadoop_path, self._hadoop_path)
        elif renamed:
            return
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        raise OSError(f"could not rename {self.path} to {target.path}")


class OwnedFolder(Location):
    """A uniquely named directory created by this process. Only these directories are ever deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).path)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)
