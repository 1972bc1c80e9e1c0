"""Reading Arrow batches inside tasks."""

from collections.abc import Iterator

import pyarrow as pa


def iter_batch_rows(batch: pa.RecordBatch, columns: list[str]) -> Iterator[tuple]:
    """Some columns of a batch as plain tuples."""
    return zip(*(python_values(batch[name]) for name in columns))


def python_values(column: pa.Array) -> list:
    """The way through NumPy is several times faster, but would turn whole numbers among nulls into floats."""
    if column.null_count and pa.types.is_integer(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
