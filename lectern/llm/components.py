"""Connected components by iterative graph contraction.

Each task contracts its partition of the edges into stars. A node that appears in several stars connects their roots,
and those edges form the next, much smaller graph. Roots are chosen in hash order, so that chains shrink by a constant
factor per iteration even if their ids are ascending.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from lectern.llm.vectorized import rebatch_by_rows, scrambled
from lectern.session import Setting
from lectern.sources.scratch import materialize, materialized
from lectern.sources.tables import empty_table

# Number of edges a task contracts at once.
EDGES_PER_TASK = Setting("spark.lectern.llm.linksPerTask", 500_000)


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the root of each node's component within those edges."""
    endpoints = np.concatenate([left, right])
    _, first_indices, ranks = np.unique(
        scrambled(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    edges = ranks.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for an edge table with two long columns. Connected nodes share a root."""
    parent_levels = []
    edges = materialize(edges.toDF("left", "right"))
    while num_edges := edges.count():
        with materialized(_contract_edges(edges, num_edges)) as local_roots:
            parents = materialize(
                local_roots.groupBy("node").agg(min_by("root", "rank").alias("parent"))
            )
            root_edges = (
                local_roots.join(parents, "node")
                .where("root != parent")
                .select("root", "parent")
                .distinct()
            )
            edges = materialize(root_edges.toDF("left", "right"))
        parent_levels.append(parents)

    roots = empty_table(edges.sparkSession, "node long, root long")
    for parents in reversed(parent_levels):
        resolved = parents.join(
            roots.withColumnRenamed("node", "parent"), "parent", "left"
        )
        roots = resolved.select("node", coalesce("root", "parent").alias("root"))
    return roots


def with_components(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add the ``root`` of each row's ``node`` and its ``component_id``, the minimum id in the component.

    Rows may share a node. A row with a null node is a singleton component, and the minimum ignores null ids.
    """
    nodes = (
        df.dropna(subset="node").groupBy("node").agg(F.min(id_column).alias("smallest"))
    )
    node_roots = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    # Spark can split a huge component's skewed join partitions when the inputs are materialized tables, not aggregates.
    node_roots = materialize(node_roots)
    component_ids = materialize(
        node_roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    )
    labeled = df.join(
        node_roots.drop("smallest").join(component_ids, "root"), "node", "left"
    )
    return labeled.withColumn("component_id", coalesce("component_id", id_column))


def _contract_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    edges_per_task = EDGES_PER_TASK.of(edges.sparkSession)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches, edges_per_task):
            nodes, roots = find_local_roots(
                batch["left"].to_numpy(), batch["right"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": roots,
                    "rank": (scrambled(roots) - 2**63).view(np.int64),
                }
            )

    # Coalesce because larger partitions let more edges be contracted locally.
    return edges.coalesce(math.ceil(num_edges / edges_per_task)).mapInArrow(
        contract, "node long, root long, rank long"
    )
