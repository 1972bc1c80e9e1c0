"""Distributed linear algebra for a large sparse square matrix and tall dense matrices with one row per ``id``.

Both are partitioned into *blocks* of consecutive ids, each packed into a few DataFrame rows. Ids come from
``monotonically_increasing_id``: within a block, they are contiguous from the block's start.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from lectern.session import Setting, get_parallelism
from lectern.sources.scratch import LARGE_ROW_OPTIONS, materialize

# Maximum ids per block. Offsets within a block are stored in 16 bits, so the value is capped at 65,536.
IDS_PER_BLOCK = Setting("spark.lectern.blockIds", 1 << 15)

# Approximate number of cells packed into one tile.
_TILE_CELLS = 1 << 19
# Per-task limits: bytes of the dense operand streamed against the tiles, and blocks of partial sums held in memory.
_STREAMED_BYTES = 512 << 20
_MAX_ACCUMULATORS = 16
_BLOCK_SCHEMA = "block long, numbers binary"
_TILE_SCHEMA = "row_block long, block long, rows binary, cols binary, values binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class DenseMatrix:
    """``block, numbers``: each block's columns one after the other, so concatenation sets matrices side by side."""

    blocks: DataFrame
    width: int
    # The number of ids in each block.
    heights: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, vector: Column, width: int) -> Self:
        """Build a matrix from a materialized DataFrame with one array of ``width`` values per ``id``."""

        def pack_block(table: pa.Table) -> pa.Table:
            vectors = (
                table.sort_by("id")["vector"].combine_chunks().flatten().to_numpy()
            )
            return pa.table(
                _make_block_row(table["block"][0].as_py(), vectors.reshape(-1, width).T)
            )

        rows = rows.withColumn("block", expr(f"id div {_get_ids_per_block(rows)}"))
        heights = dict(rows.groupBy("block").count().collect())
        partitioned = rows.repartition(_num_partitions(heights), "block").select(
            "block", "id", vector.cast("array<double>")
        )
        return cls(
            partitioned.toDF("block", "id", "vector")
            .groupBy("block")
            .applyInArrow(pack_block, _BLOCK_SCHEMA),
            width,
            heights,
        )

    @property
    def partitions(self) -> int:
        return _num_partitions(self.heights)

    def stored(self, store: Callable[..., DataFrame] = materialize) -> Self:
        """Return this matrix backed by a table written by ``store``, which takes the blocks and Parquet options."""
        return replace(self, blocks=store(self.blocks, **LARGE_ROW_OPTIONS))

    def beside(self, other: Self) -> Self:
        """Stack horizontally, appending the columns of ``other`` to this matrix."""
        joined = self.blocks.join(
            other.blocks.toDF("block", "more").hint("merge"), "block"
        )
        blocks = joined.select("block", concat("numbers", "more").alias("numbers"))
        return replace(self, blocks=blocks, width=self.width + other.width)

    def column(self, index: int) -> Self:
        column_bytes = f"int(octet_length(numbers) div {self.width})"
        column_data = expr(
            f"substring(numbers, {index} * {column_bytes} + 1, {column_bytes})"
        )
        return replace(
            self, blocks=self.blocks.withColumn("numbers", column_data), width=1
        )

    def transformed(self, matrix: np.ndarray) -> Self:
        """Right-multiply this matrix by a small local matrix."""
        blocks = self.per_block(
            lambda block, columns: _make_block_row(block, matrix.T @ columns),
            _BLOCK_SCHEMA,
        )
        return replace(self, blocks=blocks, width=matrix.shape[1])

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix of column inner products, which is ``width`` x ``width`` regardless of height."""

        def compute_block_gram(_: int, columns: np.ndarray) -> dict:
            return {
                "cell": np.arange(len(columns) ** 2),
                "sum": (columns @ columns.T).ravel(),
            }

        sums = (
            self.per_block(compute_block_gram, "cell long, sum double")
            .groupBy("cell")
            .sum("sum")
        )
        return (
            sums.toArrow()
            .sort_by("cell")
            .column(1)
            .to_numpy()
            .reshape(self.width, self.width)
        )

    def rows(self) -> DataFrame:
        """Unpack the matrix into a DataFrame of ``id, vector``."""
        ids_per_block = _get_ids_per_block(self.blocks)

        def unpack_block(block: int, columns: np.ndarray) -> dict:
            width, height = columns.shape
            vectors = pa.ListArray.from_arrays(
                np.arange(height + 1, dtype=np.int32) * width, columns.T.ravel()
            )
            return {"id": block * ids_per_block + np.arange(height), "vector": vectors}

        return self.per_block(unpack_block, "id long, vector array<double>")

    def per_block(
        self, func: Callable[[int, np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's id and columns, and return the resulting rows."""
        width = self.width

        def map_blocks(batches: Batches) -> Batches:
            for block, data in _iter_rows_zero_copy(batches):
                yield pa.record_batch(
                    func(block, np.frombuffer(data).reshape(width, -1))
                )

        return self.blocks.mapInArrow(map_blocks, schema)


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix materialized once for repeated multiplication, as *tiles* of one row block and one column block.

    Each task holds one split of the tiles, covering few row blocks, and streams the operand's blocks from their files.
    Multiplication therefore shuffles neither the cells nor the operand, only fully or mostly aggregated sums.
    """

    tiles: DataFrame

    @classmethod
    def of(cls, cells: DataFrame, size: int) -> Self:
        """Build a matrix over ``size`` ids from ``row, col, value`` cells, scanned once and packed before the shuffle."""
        ids_per_block = _get_ids_per_block(cells)

        def pack_fragments(batches: Batches) -> Batches:
            for chunk in _group_into_tiles(batches, len):
                row, col, value = (
                    column.to_numpy() for column in pa.Table.from_batches(chunk).columns
                )
                (row_block, row), (block, col) = np.divmod(
                    row, ids_per_block
                ), np.divmod(col, ids_per_block)
                order = np.lexsort((block, row_block))
                boundaries = (
                    np.flatnonzero(np.diff(row_block[order]) | np.diff(block[order]))
                    + 1
                )
                first_indices, arrays = order[np.r_[0, boundaries]], (
                    row.astype(np.uint16),
                    col.astype(np.uint16),
                    value,
                )
                packed = [
                    [
                        segment.tobytes()
                        for segment in np.split(array[order], boundaries)
                    ]
                    for array in arrays
                ]
                yield _make_tile_batch(
                    row_block[first_indices], block[first_indices], *packed
                )

        def merge_fragments(batches: Batches) -> Batches:
            for (row_block, block), fragments in groupby(
                _iter_rows_zero_copy(batches), lambda fragment: fragment[:2]
            ):
                for chunk in _group_into_tiles(
                    (fragment[2:] for fragment in fragments),
                    lambda buffers: len(buffers[-1]) // 8,
                ):
                    yield _make_tile_batch(
                        [row_block],
                        [block],
                        *[[b"".join(buffers)] for buffers in zip(*chunk)],
                    )

        fragments = cells.selectExpr(
            "bigint(row)", "bigint(col)", "double(value)"
        ).mapInArrow(pack_fragments, _TILE_SCHEMA)
        estimated_row_blocks = math.ceil(size / ids_per_block) + get_parallelism(
            cells.sparkSession
        )
        partitioned = fragments.repartition(
            2 * estimated_row_blocks, "row_block"
        ).sortWithinPartitions("row_block", "block")
        return cls(
            materialize(
                partitioned.mapInArrow(merge_fragments, _TILE_SCHEMA),
                **LARGE_ROW_OPTIONS,
            )
        )

    def times(self, operand: DenseMatrix, power: int = 1) -> DenseMatrix:
        """Multiply this matrix, raised element-wise to ``power``, by a materialized dense matrix or one of its columns."""
        width, heights = operand.width, operand.heights

        def compute_partial_sums(batches: Batches) -> Batches:
            sums = {}
            for row_block, rows, cols, values, operand_data in _iter_rows_zero_copy(
                batches
            ):
                if row_block not in sums:
                    if len(sums) == _MAX_ACCUMULATORS:
                        yield pa.record_batch(_make_block_row(*sums.popitem()))
                    sums[row_block] = np.zeros((width, heights[row_block]))
                rows, cols = (
                    np.frombuffer(offsets, np.uint16).astype(np.intp)
                    for offsets in (rows, cols)
                )
                values = np.frombuffer(values) ** power
                for total, column in zip(
                    sums[row_block], np.frombuffer(operand_data).reshape(width, -1)
                ):
                    total += np.bincount(rows, values * column.take(cols), len(total))
            for block, total in sums.items():
                yield pa.record_batch(_make_block_row(block, total))

        def merge_partial_sums(batches: Batches) -> Batches:
            for block, partial_sums in groupby(
                _iter_rows_zero_copy(batches), lambda row: row[0]
            ):
                total = np.zeros(width * heights[block])
                for _, data in partial_sums:
                    total += np.frombuffer(data) if len(data) else 0
                yield pa.record_batch(_make_block_row(block, total))

        num_operand_partitions = math.ceil(
            8 * width * sum(heights.values()) / _STREAMED_BYTES
        )
        joined = operand.blocks.coalesce(num_operand_partitions).join(
            self.tiles.hint("shuffle_replicate_nl"), "block"
        )
        partial_sums = joined.select(
            "row_block", "rows", "cols", "values", "numbers"
        ).mapInArrow(compute_partial_sums, _BLOCK_SCHEMA)
        # Add an empty partial sum per block so that blocks with no cells are zero-filled.
        partial_sums = partial_sums.union(operand.blocks.select("block", lit(b"")))
        partitioned = partial_sums.repartition(
            operand.partitions, "block"
        ).sortWithinPartitions("block")
        return replace(
            operand, blocks=partitioned.mapInArrow(merge_partial_sums, _BLOCK_SCHEMA)
        )


def _get_ids_per_block(rows: DataFrame) -> int:
    return min(IDS_PER_BLOCK.of(rows.sparkSession), 1 << 16)


def _num_partitions(heights: dict[int, int]) -> int:
    return max(len(heights), 1)


def _make_block_row(block: int, columns: np.ndarray) -> dict:
    return {"block": [block], "numbers": [columns.tobytes()]}


def _make_tile_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["row_block", "block", "rows", "cols", "values"]
    )


def _iter_rows_zero_copy(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples without copying binary values."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(
                (
                    value.as_buffer()
                    if isinstance(value, pa.BinaryScalar)
                    else value.as_py()
                )
                for value in row
            )


def _group_into_tiles(items: Iterable, count_cells: Callable) -> Iterator[list]:
    """Group consecutive items until they contain enough cells to fill a tile."""
    chunk, num_cells = [], 0
    for item in items:
        chunk.append(item)
        num_cells += count_cells(item)
        if num_cells >= _TILE_CELLS:
            yield chunk
            chunk, num_cells = [], 0
    if num_cells:
        yield chunk
