"""Co-locate inverted list members with the query vectors that probe them, in groups of bounded size.

*Entries* are rows with ``cell``, ``node`` and ``is_member``, which is false for a probe. Initially, each cell is one
inverted list. An oversized cell is split around its own centroids, which are trained on the executors and never
collected, so the number of cells scales with the row count. Vectors that clustering cannot separate, such as a large
group of near-duplicates, are hash-partitioned into tiles.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lectern.llm.quantizer import scalar_dequantize, k_means, assign_and_probe
from lectern.llm.vectorized import binary_to_matrix
from lectern.operators.joins import lookup_join
from lectern.session import Setting
from lectern.sources.scratch import materialize

# Approximate number of a cell's members, and of its probes, per tile.
TILE_SIZE = Setting("spark.lectern.llm.tileSize", 1024)
# Columns that identify a tile.
TILE_KEY = ["cell", "member_part", "query_part"]

# A cell is oversized if its members fill more than this many tiles.
_OVERSIZED_CELL_TILES = 4
_MAX_CHILDREN = 64
_SAMPLES_PER_CELL = 16 * _MAX_CHILDREN
_TILES_PER_ROUTING_TASK = 8


def tiles(entries: DataFrame) -> GroupedData:
    """Hash-partition each cell's members and probes, and replicate each part to every part of the other side."""
    sides = {"member_part": col("is_member"), "query_part": ~col("is_member")}
    tile_size = TILE_SIZE.of(entries.sparkSession)
    part_counts = entries.groupBy("cell").agg(
        *[ceil(count_if(side) / tile_size).alias(name) for name, side in sides.items()]
    )
    entries = lookup_join(
        entries,
        materialize(part_counts.where("member_part > 0 AND query_part > 0")),
        ["cell"],
    )
    for name, side in sides.items():
        entries = entries.withColumn(
            name, explode(when(side, array(_own(name))).otherwise(_part_indices(name)))
        )
    return entries.groupBy(TILE_KEY)


def split_oversized_cells(
    entries: DataFrame, max_cell_size: int, reach: float
) -> DataFrame:
    """Split oversized cells for as many rounds as a cell of ``max_cell_size`` members needs, assuming even splits.

    Entries must include their quantized vectors in ``rounded``. Each member is assigned to its nearest centroid. Each
    probe is routed to every centroid whose side of the bisecting hyperplane is within ``reach``, so no probe-member
    pair is duplicated.
    """
    tile_size = TILE_SIZE.of(entries.sparkSession)
    while max_cell_size > _OVERSIZED_CELL_TILES * tile_size:
        entries = materialize(_split_once(entries, tile_size, reach))
        max_cell_size //= _MAX_CHILDREN
    return entries


def _split_once(entries: DataFrame, tile_size: int, reach: float) -> DataFrame:
    def train_centroids(sample: pa.Table) -> pa.Table:
        num_children = min(
            math.ceil(sample["members"][0].as_py() / tile_size), _MAX_CHILDREN
        )
        centroids = k_means(
            scalar_dequantize(binary_to_matrix(sample.sort_by("draw")["rounded"])),
            num_children,
        )
        return sample.select(["cell", "part"])[:1].append_column(
            "centres", pa.array([centroids.tobytes()])
        )

    def route_to_children(part: pa.Table, centroid_table: pa.Table) -> pa.Table:
        part = part.drop_columns("part")
        if not (len(part) and len(centroid_table)):
            return part
        vectors = scalar_dequantize(binary_to_matrix(part["rounded"]))
        centroids = (
            binary_to_matrix(centroid_table["centres"])
            .view(np.float32)
            .reshape(-1, vectors.shape[1])
        )
        assignments, routing_mask = assign_and_probe(vectors, centroids, reach)
        routing_mask &= ~part["is_member"].to_numpy()[:, None] | (
            assignments[:, None] == np.arange(len(centroids))
        )
        rows, children = routing_mask.nonzero()
        return (
            part.drop_columns("cell")
            .take(rows)
            .append_column("cell", pa.array(part["cell"][0].as_py() + children))
        )

    # Reserve a range of ids for each cell's children.
    entries = entries.withColumn("cell", col("cell") * _MAX_CHILDREN)
    num_parts = ceil(count("*") / (_TILES_PER_ROUTING_TASK * tile_size)).alias("part")
    cell_sizes = entries.groupBy("cell").agg(
        count_if("is_member").alias("members"), num_parts
    )
    with_sizes = lookup_join(
        entries,
        materialize(
            cell_sizes.where(col("members") > _OVERSIZED_CELL_TILES * tile_size)
        ),
        ["cell"],
        "left",
    )
    oversized = with_sizes.where("members IS NOT NULL")
    hashed_members = oversized.where("is_member").withColumn(
        "draw", xxhash64("node", "members")
    )
    samples = hashed_members.where(pmod("draw", "members") < _SAMPLES_PER_CELL).groupBy(
        "cell"
    )
    centroids = materialize(
        samples.applyInArrow(train_centroids, "cell long, part long, centres binary")
    )
    centroids = centroids.withColumn("part", explode(_part_indices("part"))).groupBy(
        "cell", "part"
    )
    partitioned = (
        oversized.drop("members")
        .withColumn("part", _own("part"))
        .groupBy("cell", "part")
    )
    routed = partitioned.cogroup(centroids).applyInArrow(
        route_to_children, entries.schema.toNullable()
    )
    return with_sizes.where("members IS NULL").select(entries.columns).union(routed)


def _own(num_parts_col: str) -> Column:
    return pmod(xxhash64("node"), num_parts_col)


def _part_indices(num_parts_col: str) -> Column:
    return sequence(lit(0), col(num_parts_col) - 1)
