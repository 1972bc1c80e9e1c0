"""K-means clustering of article TF-IDF vectors, with the centroids stored as a DataFrame.

A centroid has a component for every term, and the vocabulary grows with the corpus. MLlib's k-means would hold all
centroids in one process; here they are ``term, means`` rows with one value per cluster, joined like any other table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    col,
    count,
    expr,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

from lectern.functions.terms import Analyzer
from lectern.learning.article_vectors import VectorSpace, embed_articles
from lectern.operators.joins import lookup_join
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import IterationCheckpointer, materialize

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class ClusterModel:
    """The ``term, idf, means`` table needed to assign new articles to clusters. An empty cluster's means are null."""

    terms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        publish_table(self.terms, path)

    def assign(self, articles: DataFrame, analyzer: Analyzer) -> DataFrame:
        """Assign each article with a known term to its nearest centroid, returning ``file_name, cluster, distance``."""
        k = max((len(row.means) for row in self.terms.take(1)), default=1)
        distances = _compute_distances(
            embed_articles(articles, analyzer, self.terms.select("term", "idf")),
            self.terms.drop("idf"),
            k,
        )
        return _select_assignments(distances.withColumnRenamed("nearest", "cluster"))


def cluster_articles(
    space: VectorSpace, k: int = 10, tolerance: float = 0.02
) -> tuple[DataFrame, ClusterModel]:
    """Return ``file_name, cluster, distance`` (to the assigned centroid) and the model with those centroids.

    Lloyd's algorithm stops when the fraction of articles that would be reassigned is at most ``tolerance``.
    """
    vectors = space.vectors
    assignments = materialize(
        _compute_distances(vectors, _init_centroids(vectors, k), k).selectExpr(
            "file_name", "nearest AS cluster"
        )
    )
    sizes = dict(assignments.groupBy("cluster").count().collect())
    centroid_checkpointer = IterationCheckpointer()
    distance_checkpointer = IterationCheckpointer()
    for _ in range(_MAX_ITERATIONS):
        centroids = centroid_checkpointer.advance(
            _compute_centroids(vectors.join(assignments, "file_name"), sizes, k)
        )
        distances = distance_checkpointer.advance(
            _compute_distances(vectors, centroids, k).join(assignments, "file_name")
        )
        cluster_stats = (
            distances.groupBy("nearest")
            .agg(count("*"), expr("count_if(nearest != cluster)"))
            .collect()
        )
        if sum(
            num_reassigned for _, _, num_reassigned in cluster_stats
        ) <= tolerance * sum(sizes.values()):
            return _select_assignments(distances), ClusterModel(
                space.weights.join(centroids, "term")
            )
        assignments = distances.selectExpr("file_name", "nearest AS cluster")
        sizes = {cluster: size for cluster, size, _ in cluster_stats}
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def write_cluster_model(
    articles: DataFrame, analyzer: Analyzer, path: str, k: int = 10
) -> DataFrame:
    """Cluster a corpus, save the model to ``path``, and return the cluster assignments."""
    assignments, model = cluster_articles(VectorSpace.of(articles, analyzer), k)
    model.save(path)
    return assignments


def _init_centroids(vectors: DataFrame, k: int) -> DataFrame:
    """Initialize the centroids from a weighted random sample of ``k`` distinct articles.

    Very short articles make poor seeds, and a large group of duplicates needs its own seed, so the sampling weight
    increases with both term count and duplicate count.
    """
    fingerprints = vectors.groupBy("file_name").agg(
        bit_xor(xxhash64("term", col("weight").cast("float"))).alias("content"),
        count("*").alias("terms"),
    )
    sampling_weight = count("*") * F.sum(sqrt("terms"))
    deduplicated = fingerprints.groupBy("content").agg(
        F.min("file_name").alias("file_name"), sampling_weight.alias("odds")
    )
    uniform = (pmod(xxhash64("content"), lit(2**52)) + 1) / 2**52
    seed_names = [
        row.file_name
        for row in deduplicated.orderBy(-log(uniform) / col("odds"), "file_name").take(
            k
        )
    ]
    cluster = (
        array_position(lit(seed_names).cast("array<string>"), col("file_name")) - 1
    )
    seed_vectors = vectors.where(col("file_name").isin(seed_names)).withColumn(
        "cluster", cluster
    )
    return materialize(
        _compute_centroids(seed_vectors, dict.fromkeys(range(len(seed_names)), 1), k)
    )


def _compute_centroids(
    assigned_vectors: DataFrame, sizes: dict[int, int], k: int
) -> DataFrame:
    means_sql = ", ".join(
        f"try_divide(sum(if(cluster = {c}, weight, 0)), {sizes.get(c, 0)})"
        for c in range(k)
    )
    return assigned_vectors.groupBy("term").agg(expr(f"array({means_sql}) AS means"))


def _compute_distances(vectors: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
    """Return ``file_name, squares, nearest``. Squared distances are rounded so duplicate articles get equal values."""
    squared_norms = centroids.selectExpr(
        *[f"sum(means[{c}] * means[{c}])" for c in range(k)]
    ).first()
    squared_distances = [
        F.round(
            lit(squared_norm) + expr(f"1 - 2 * zeroifnull(sum(weight * means[{c}]))"),
            12,
        )
        for c, squared_norm in enumerate(squared_norms)
    ]
    by_article = lookup_join(vectors, centroids, ["term"], "left").groupBy("file_name")
    nearest = (array_position("squares", array_min("squares")) - 1).cast("int")
    return by_article.agg(array(*squared_distances).alias("squares")).withColumn(
        "nearest", nearest
    )


def _select_assignments(distances: DataFrame) -> DataFrame:
    return distances.selectExpr(
        "file_name", "cluster", "sqrt(greatest(squares[cluster], 0)) AS distance"
    )
