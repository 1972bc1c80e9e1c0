"""Near-duplicate embedding detection: a cosine self-join over a product-quantised inverted index (IVF-PQ).

Identical vectors are first deduplicated, keeping a copy count. Each vector is then encoded, assigned to one inverted
list, and probes the lists that may contain its neighbours. Distance table lookups prune the members that cannot be
within range, allowing for each code's quantisation error, and the remaining candidates are verified by exact cosine
similarity. There are therefore no false positives, and a link can only be missed if a list is not probed.

Each list is joined with its probes in tiles of bounded size; see ``tiles``. Members are shuffled as PQ codes, and
probes scalar-quantised to one byte per dimension. Full vectors are joined back only for each tile's candidates, for
reranking. The rerank step emits link counts and a spanning forest rather than the individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lectern.llm.components import find_local_roots, with_components
from lectern.llm.quantizer import Quantizer, scalar_dequantize, scalar_quantize
from lectern.llm.tiles import TILE_KEY, split_oversized_cells, tiles
from lectern.llm.vectorized import to_list_array, binary_to_matrix, matrix_to_binary
from lectern.operators.joins import union_all
from lectern.sources.scratch import materialize
from lectern.sources.tables import empty_table

_SAMPLES_PER_LIST = 8
# Allows for rounding error in the single-precision lookup tables.
_LOOKUP_TOLERANCE = 1e-4
_INDEX_SCHEMA = "home long, code binary, error double, rounded binary, rounding double, probes array<long>"
_CANDIDATES_SCHEMA = (
    "cell long, member_part long, query_part long, node long, is_member boolean"
)
_MATCHES_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class IndexOptions:
    # Maximum scalar values in the quantiser's training sample (65,536 vectors of dimension 64). All vectors are indexed.
    sample_values: int = 1 << 22
    # Probe range; see ``Quantizer.route``. Recall is about 97% on clustered data at 3 deviations, and 100% at infinity.
    deviations: float = 3.0


def find_embedding_duplicates(
    df: DataFrame, min_cosine: float = 0.95, options: IndexOptions = IndexOptions()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of a table with ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows with a cosine similarity of at least ``min_cosine``, in double precision. Each
    connected component is identified by its smallest id, and the row with that id is marked ``kept``.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions never link. Duplicate rows count as copies and each appears in the output. A row with a null id links
    normally but never supplies the component id. Extra columns are ignored, and empty input produces empty output.
    """
    digest = when(
        _is_finite_nonzero(col("embedding")),
        struct(*[xxhash64(lit(seed), "embedding") for seed in (1, 2)]),
    )
    df = df.select("vec_id", "embedding", digest.alias("digest"))
    deduplicated = (
        df.dropna(subset="digest").groupBy("digest").agg(first("embedding"), count("*"))
    )
    deduplicated = deduplicated.toDF("digest", "embedding", "copies")
    vectors = materialize(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )

    matches_per_dim = [
        _search_neighbors(
            vectors.where(size("embedding") == dim),
            dim,
            num_vectors,
            min_cosine,
            options,
        )
        for dim, num_vectors in vectors.groupBy(size("embedding")).count().collect()
    ]
    matches = materialize(
        union_all([empty_table(df.sparkSession, _MATCHES_SCHEMA), *matches_per_dim])
    )
    link_counts = vectors.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    degrees = materialize(
        link_counts.selectExpr(
            "digest", "node", "copies - 1 + zeroifnull(links) AS n_links"
        )
    )
    forest = matches.where("node != root").select("node", "root")
    components = with_components(
        df.drop("embedding").join(degrees, "digest", "left"), forest, "vec_id"
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return components.select(
        "vec_id", zeroifnull("n_links").alias("n_links"), "component_id", is_kept
    )


def compute_edge_recall(
    df: DataFrame, results: DataFrame, min_cosine: float = 0.95, every: int = 100
) -> float:
    """Compute the link recall of a ``find_embedding_duplicates`` result on the ids divisible by ``every``.

    Ground truth comes from a tiled brute-force comparison of the sampled rows with all others. Recall is 1 if the
    sampled rows have no true links.
    """
    is_sampled = col("vec_id") % every == 0
    vectors = df.where(_is_finite_nonzero(col("embedding"))).select(
        monotonically_increasing_id().alias("node"),
        "embedding",
        # Put all vectors of the same dimension in a single list.
        size("embedding").alias("cell"),
        when(is_sampled, lit([True, False])).otherwise(lit([True])).alias("is_member"),
    )
    entries = materialize(vectors).withColumn("is_member", explode("is_member"))

    def count_links(tile: pa.Table) -> pa.Table:
        is_member = tile["is_member"].to_numpy()
        node = tile["node"].to_numpy()
        unit_vectors = _to_unit_vectors(
            tile["embedding"].combine_chunks(), tile["cell"][0].as_py()
        )
        is_linked = (
            unit_vectors[is_member] @ unit_vectors[~is_member].T >= min_cosine
        ) & (node[is_member, None] != node[~is_member])
        return pa.table({"links": [int(is_linked.sum())]})

    [(true_links,)] = (
        tiles(entries)
        .applyInArrow(count_links, "links long")
        .agg(F.sum("links"))
        .collect()
    )
    [(found_links,)] = results.where(is_sampled).agg(F.sum("n_links")).collect()
    return found_links / true_links if true_links else 1.0


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    vectors = embeddings.flatten().to_numpy().reshape(-1, dim).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when the values are squared.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_neighbors(
    vectors: DataFrame,
    dim: int,
    num_vectors: int,
    min_cosine: float,
    options: IndexOptions,
) -> DataFrame:
    """Self-join distinct vectors of one dimension, returning ``node, root, links`` per tile and linked vector."""
    quantizer = _fit_quantizer(vectors, dim, num_vectors, options)
    radius = math.sqrt(2 - 2 * min_cosine)
    quantizer_bc = vectors.sparkSession.sparkContext.broadcast(tuple(quantizer))
    index = materialize(
        _build_index(vectors, dim, quantizer_bc, radius, options.deviations)
    )
    list_stats = index.groupBy("home").agg(
        count("*").alias("members"), F.max("rounding").alias("rounding")
    )
    max_list_size, max_scalar_error = list_stats.agg(
        F.max("members"), F.max("rounding")
    ).first()
    entries = split_oversized_cells(
        _explode_index_entries(index),
        max_list_size,
        quantizer.advance(radius + 2 * max_scalar_error, options.deviations),
    )
    full_vectors = index.select("node", "copies", "home", "probes", "embedding")
    return _rerank(
        materialize(_select_candidates(entries, quantizer_bc, radius)).join(
            full_vectors, "node"
        ),
        dim,
        min_cosine,
    )


def _explode_index_entries(index: DataFrame) -> DataFrame:
    """Emit a member row for each vector's own ``list``, and a probe row for every list that it probes."""
    members = index.selectExpr(
        "node", "home AS list", "true AS is_member", "error", "rounded", "code"
    )
    probes = index.selectExpr(
        "node", "explode(probes)", "false", "rounding", "rounded", "NULL"
    )
    return members.union(probes).withColumn("cell", col("list"))


def _select_candidates(
    entries: DataFrame, quantizer_bc: Broadcast, radius: float
) -> DataFrame:
    """Keep the entries that may have a neighbour in their tile, based on lookup-table distance estimates."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        is_member, node, error = (
            tile[name].to_numpy() for name in ("is_member", "node", "error")
        )
        members = np.flatnonzero(is_member)
        queries = np.flatnonzero(~is_member)
        is_candidate = np.zeros(len(tile), bool)
        if len(members) and len(queries):
            pq_codes = binary_to_matrix(tile["code"].take(members))
            scalar_codes = binary_to_matrix(tile["code"].take(queries))
            estimates = Quantizer(*quantizer_bc.value).squared_distances(
                scalar_dequantize(scalar_codes), tile["list"][0].as_py(), pq_codes
            )
            may_match = (
                estimates
                <= (radius + error[members, None] + error[queries]) ** 2
                + _LOOKUP_TOLERANCE
            )
            may_match &= node[members, None] != node[queries]
            is_candidate[members], is_candidate[queries] = may_match.any(
                axis=1
            ), may_match.any(axis=0)
        return tile.select([*TILE_KEY, "node", "is_member"]).filter(is_candidate)

    code = coalesce("code", "rounded").alias("code")
    compact_entries = entries.select(
        "cell", "list", "node", "is_member", col("error").cast("float"), code
    )
    return tiles(compact_entries).applyInArrow(prune_tile, _CANDIDATES_SCHEMA)


def _rerank(candidates: DataFrame, dim: int, min_cosine: float) -> DataFrame:
    def rerank_tile(tile: pa.Table) -> pa.Table:
        is_member, node, home_list, copies = (
            tile[name].to_numpy() for name in ("is_member", "node", "home", "copies")
        )
        members = np.flatnonzero(is_member)
        queries = np.flatnonzero(~is_member)
        unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks(), dim)
        is_linked = unit_vectors[members] @ unit_vectors[queries].T >= min_cosine
        # Two vectors that probe each other's lists are compared twice, so count the pair in one direction only.
        is_linked &= ~_membership_matrix(
            tile["probes"].take(members), home_list[queries]
        ) | (node[members, None] > node[queries])

        link_counts = np.zeros(len(tile), np.int64)
        link_counts[members], link_counts[queries] = (
            is_linked @ copies[queries],
            copies[members] @ is_linked,
        )
        member_idx, query_idx = is_linked.nonzero()
        endpoints, roots = find_local_roots(members[member_idx], queries[query_idx])
        return pa.table(
            {
                "node": node[endpoints],
                "root": node[roots],
                "links": link_counts[endpoints],
            }
        )

    return candidates.groupBy(TILE_KEY).applyInArrow(rerank_tile, _MATCHES_SCHEMA)


def _membership_matrix(lists: pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
    """Return a boolean matrix whose entry ``[i, j]`` is true if ``lists[i]`` contains ``values[j]``."""
    elements = pc.list_flatten(lists).to_numpy()
    uniques, codes = np.unique(np.concatenate([elements, values]), return_inverse=True)
    matrix = np.zeros((len(lists), len(uniques)), bool)
    matrix[pc.list_parent_indices(lists).to_numpy(), codes[: len(elements)]] = True
    return matrix[:, codes[len(elements) :]]


def _fit_quantizer(
    vectors: DataFrame, dim: int, num_vectors: int, options: IndexOptions
) -> Quantizer:
    sample_size = max(options.sample_values // dim, 1)
    prefiltered = vectors.where(
        pmod(xxhash64("digest"), lit(max(num_vectors // (4 * sample_size + 100), 1)))
        == 0
    )
    sample = (
        prefiltered.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    num_lists = min(math.isqrt(num_vectors), len(sample) // _SAMPLES_PER_LIST + 1)
    return Quantizer.fit(_to_unit_vectors(sample, dim), num_lists)


def _build_index(
    vectors: DataFrame,
    dim: int,
    quantizer_bc: Broadcast,
    radius: float,
    deviations: float,
) -> DataFrame:
    """Add each vector's ``home`` list, PQ ``code``, scalar code (``rounded``), their errors, and its ``probes``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = Quantizer(*quantizer_bc.value)
        for batch in batches:
            for offset in range(0, len(batch), quantizer.batch_size):
                chunk = batch.slice(offset, quantizer.batch_size)
                unit_vectors = _to_unit_vectors(chunk["embedding"], dim)
                home_lists, probe_mask = quantizer.route(
                    unit_vectors, radius, deviations
                )
                pq_codes, pq_errors = quantizer.encode(unit_vectors, home_lists)
                scalar_codes, scalar_errors = scalar_quantize(unit_vectors)
                probes = to_list_array(probe_mask.nonzero()[1], probe_mask.sum(axis=1))
                new_columns = {
                    "home": home_lists,
                    "code": matrix_to_binary(pq_codes),
                    "error": pq_errors,
                }
                new_columns |= {
                    "rounded": matrix_to_binary(scalar_codes),
                    "rounding": scalar_errors,
                    "probes": probes,
                }
                yield pa.record_batch(
                    [*chunk.columns, *new_columns.values()],
                    [*chunk.column_names, *new_columns],
                )

    df = vectors.select("node", "copies", "embedding")
    return df.mapInArrow(encode_batches, f"{df.schema.toDDL()}, {_INDEX_SCHEMA}")
