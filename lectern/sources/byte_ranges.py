"""Read byte ranges of text files in Python tasks, for input splits that Spark's text reader does not support.

Files are accessed through Arrow's file systems, which cover local and mounted directories, HDFS, S3, GCS and Azure.
"""

import re

import pyarrow as pa
from pyarrow.fs import FileSystem

from lectern.session import Setting

# Approximate number of bytes of a file that each task reads.
RANGE_BYTES = Setting("spark.lectern.rangeBytes", 16 << 20)

PROBE_BYTES = 1 << 14
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def find_split_boundary(
    file: pa.NativeFile, offset: int, separator: re.Pattern[bytes]
) -> int:
    """Return the first offset at or after ``offset`` that follows a one-byte separator or is the file's start or end.

    Adjacent ranges compute the same boundary, so each record between separators is read exactly once.
    """
    if offset == 0:
        return 0
    for start in range(offset - 1, file.size(), PROBE_BYTES):
        if match := separator.search(file.read_at(PROBE_BYTES, start)):
            return start + match.end()
    return file.size()
