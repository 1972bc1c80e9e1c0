"""Hash texts that may be too large to fit in a single column value."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2
from pyspark.sql.pandas.types import to_arrow_schema

from lectern.functions.batches import iter_batch_rows
from lectern.llm.columns import null_to_empty


def concat_sha256_by_key(segments: DataFrame, key: str) -> DataFrame:
    """Return ``key, sha256``, hashing each key's non-null ``text`` segments joined with newlines in ``place`` order.

    A segment marked ``whole`` is the only one for its key and is hashed without a shuffle. Partial SHA-256 digests cannot
    be merged, so every other key's segments are streamed through a single task, which holds one batch at a time.
    """
    whole_digests = segments.where("whole").select(
        key, sha2(null_to_empty("text"), 256).alias("sha256")
    )
    schema = to_arrow_schema(whole_digests.schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in iter_batch_rows(batch, [key, "text"])
        )
        for key_value, group in groupby(rows, itemgetter(0)):
            digest = sha256()
            for index, text in enumerate(text for _, text in group if text is not None):
                digest.update((f"\n{text}" if index else text).encode())
            yield pa.record_batch([[key_value], [digest.hexdigest()]], schema)

    parts = (
        segments.where("NOT whole")
        .select(key, "place", "text")
        .repartition(key)
        .sortWithinPartitions(key, "place")
    )
    return whole_digests.unionByName(
        parts.mapInArrow(hash_partition, whole_digests.schema)
    )
