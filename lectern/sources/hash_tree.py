"""Merkle trees over keyed tables, used to find differences between tables without scanning matching data.

A node at level ``n`` covers the keys whose hashes have the same remainder modulo ``16 ** n``. Tables are bucketed by
the same hash, so a node maps to only a small share of a table's buckets, whatever the bucket count. Each node stores
its row count and the XOR of its rows' 64-bit hashes, so it can be computed by aggregating its children.
"""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from lectern.operators.joins import lookup_join, union_all
from lectern.sources.keyed import KeyedTable
from lectern.sources.locations import Location
from lectern.sources.lookups import MAX_FILTER_KEYS
from lectern.sources.outputs import publishing
from lectern.sources.scratch import materialize

FAN_OUT = 16

_LEAF_ROWS = 256
# The depth is limited by the 32-bit key hash.
_MAX_DEPTH = 7
_NODE_SCHEMA = "node int, parent int, rows bigint, digest bigint, level int"
_BASIS_FILE = "_basis.json"


@dataclass(frozen=True)
class HashTree:
    """A persisted Merkle tree for one table version, covering the key and selected value columns."""

    table: KeyedTable
    folder: Location
    depth: int

    @classmethod
    def of(cls, table: KeyedTable, columns: list[str]) -> Self:
        """Return the tree for the table's current version, stored in the table's directory.

        A missing tree is built incrementally where possible, reading only the buckets changed since the previous tree.
        """
        trees_dir = table.folder.root / "_trees" / "-".join(columns)
        min_leaves = max(table.marks.get("rows", 0) // _LEAF_ROWS, table.buckets)
        depth = next(
            (depth for depth in range(_MAX_DEPTH) if FAN_OUT**depth >= min_leaves),
            _MAX_DEPTH,
        )
        tree = cls(table, trees_dir / f"{table.folder.version:012d}", depth)
        if not tree.folder.exists():
            previous_dirs = [
                trees_dir / name for name in trees_dir.names() if name.isdigit()
            ]
            tree._build(columns, previous_dirs[-1] if previous_dirs else None)
        return tree

    def level(self, level: int) -> DataFrame:
        """Return ``node, parent, rows, digest`` for the non-empty nodes at a level. The root is level 0."""
        nodes = self.folder.spark.read.schema(_NODE_SCHEMA).parquet(self.folder.path)
        return nodes.where(col("level") == level).drop("level")

    def rows_below(self, level: int, nodes: DataFrame) -> DataFrame:
        """Return the table rows covered by a materialized DataFrame of ``node`` IDs, pruning unrelated buckets."""
        modulus = math.gcd(self.table.buckets, FAN_OUT**level)
        remainders = {
            remainder
            for (remainder,) in nodes.select(col("node") % modulus).distinct().collect()
        }
        rows = self.table.read(
            [
                bucket
                for bucket in range(self.table.buckets)
                if bucket % modulus in remainders
            ]
        )
        return lookup_join(
            rows.withColumn("node", self._node(level)), nodes, ["node"], "left_semi"
        ).drop("node")

    def _node(self, level: int) -> Column:
        return pmod(F.hash(*self.table.key), lit(FAN_OUT**level))

    def _build(self, columns: list[str], previous_dir: Location | None) -> None:
        table, spark = self.table, self.folder.spark
        metadata = {
            "shape": [self.depth, table.buckets, table.is_bucketed],
            "parts": table.folder.parts,
        }
        stale_buckets = (
            self._changed_buckets(
                json.loads((previous_dir / _BASIS_FILE).read_text()), metadata
            )
            if previous_dir
            else None
        )
        # Spark's hash functions skip nulls, so include a null flag for each column.
        hash_inputs = [
            expr
            for name in (*table.key, *columns)
            for expr in (isnull(name), col(name))
        ]
        leaves = table.read(stale_buckets).groupBy(self._node(self.depth).alias("node"))
        leaves = leaves.agg(
            count("*").alias("rows"), bit_xor(xxhash64(*hash_inputs)).alias("digest")
        )
        if stale_buckets is not None:
            previous_leaves = (
                HashTree(table, previous_dir, self.depth)
                .level(self.depth)
                .drop("parent")
            )
            is_stale = F.expr(
                f"node % {table.buckets} IN ({', '.join(map(str, stale_buckets))})"
                if stale_buckets
                else "false"
            )
            leaves = leaves.unionByName(previous_leaves.where(~is_stale))
        level_widths = lit([FAN_OUT**n for n in range(self.depth + 1)])
        level = col("level")
        exploded_leaves = leaves.select(
            "*", posexplode(level_widths).alias("level", "width")
        )
        nodes = exploded_leaves.groupBy("level", F.expr("node % width AS node"))
        nodes = nodes.agg(
            F.sum("rows").alias("rows"), bit_xor("digest").alias("digest")
        )
        nodes = nodes.withColumn("parent", col("node") % get(level_widths, level - 1))
        with publishing(spark, self.folder.path) as staging_path:
            nodes.orderBy("level", "parent").write.parquet(
                staging_path, partitionBy="level"
            )
            (Location(spark, staging_path) / _BASIS_FILE).write_text(
                json.dumps(metadata)
            )

    def _changed_buckets(self, previous: dict, current: dict) -> list[int] | None:
        """Return the changed buckets, or None if the previous leaves do not map to buckets and a full scan is needed."""
        num_buckets = self.table.buckets
        if (
            previous["shape"] != current["shape"]
            or not self.table.is_bucketed
            or FAN_OUT**self.depth % num_buckets
        ):
            return None
        return [
            n
            for n in range(num_buckets)
            if previous["parts"].get(str(n)) != current["parts"].get(str(n))
        ]


def find_differing_rows(trees: list[HashTree]) -> list[DataFrame]:
    """Return each table's rows in the hash ranges where the tables differ, as one DataFrame per tree.

    The trees are traversed level by level, descending only into mismatched nodes. For identical tables, only the
    roots are compared.
    """
    max_filter_keys = MAX_FILTER_KEYS.of(trees[0].folder.spark)
    nodes = union_all(tree.level(0) for tree in trees)
    depth = min(tree.depth for tree in trees)
    checksum = struct("rows", "digest")
    all_match = (count("*") == len(trees)) & (F.min(checksum) == F.max(checksum))
    for level in range(depth + 1):
        mismatched_nodes = materialize(
            nodes.groupBy("node")
            .agg(all_match.alias("agreed"))
            .where("NOT agreed")
            .select("node")
        )
        node_ids = [node for (node,) in mismatched_nodes.take(max_filter_keys + 1)]
        if not node_ids:
            return [tree.table.read([]).limit(0) for tree in trees]
        nodes = union_all(tree.level(level + 1) for tree in trees)
        if len(node_ids) <= max_filter_keys:
            nodes = nodes.where(col("parent").isin(node_ids))
        else:
            nodes = nodes.join(mismatched_nodes.toDF("parent"), "parent", "left_semi")
    return [tree.rows_below(depth, mismatched_nodes) for tree in trees]
