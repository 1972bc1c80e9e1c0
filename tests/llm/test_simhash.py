import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from lectern.llm import queries, simhash
from lectern.llm.components import with_components
from lectern.session import session_settings
from tests.llm.corpus import Doc, create_docs_df, generate_text, add_conflicting_columns
from tests.llm.graphs import min_reachable_ids
from tests.support import assert_same_rows, create_df


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints: list[int], radius: int) -> np.ndarray:
    return np.array(
        [
            [((a ^ b) % 2**64).bit_count() <= radius for b in fingerprints]
            for a in fingerprints
        ]
    )


def test_groups_match_brute_force(spark, docs, write_docs):
    near_duplicates = [
        Doc(n, generate_text(1, 400) + " " + generate_text(n, n % 40))
        for n in range(1000, 1060)
    ]
    rows = docs + near_duplicates
    doc_ids = [doc.doc_id for doc in rows]
    fingerprints = [reference_simhash(doc.text) for doc in rows]
    component_ids = min_reachable_ids(
        hamming_adjacency_matrix(fingerprints, 2), doc_ids
    )
    assert len(set(fingerprints[-60:])) > len(set(component_ids[-60:])) > 1
    assert_same_rows(
        queries.simhash_groups(spark, write_docs(rows)),
        zip(doc_ids, [f"{fp:016x}" for fp in fingerprints], component_ids),
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius_at_every_depth(radius):
    parent_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not parent_mask >> bit & 1])
        > radius
    ):
        masks = simhash.covering_masks(radius, parent_mask)
        assert all(mask & parent_mask == parent_mask != mask for mask in masks)
        for flipped_bits in combinations(free_bits, radius):
            assert any(
                not mask & sum(1 << bit for bit in flipped_bits) for mask in masks
            )
        parent_mask = masks[0]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    bit_values = [-(1 << 63), *(1 << n for n in range(0, 63, 3))]
    fingerprints = list(
        {sum(rng.sample(bit_values, rng.randint(3, 6))) for _ in range(500)}
    )
    nodes_df = create_df(spark, "fingerprint long", zip(fingerprints)).withColumn(
        "node", col("fingerprint")
    )
    with session_settings(spark, {simhash.BUCKET_SIZE.name: 4}):
        components_df = with_components(
            nodes_df, simhash.find_hamming_edges(nodes_df, 2), "fingerprint"
        )
    component_ids = min_reachable_ids(
        hamming_adjacency_matrix(fingerprints, 2), fingerprints
    )
    assert 50 < len(set(component_ids)) < 450
    assert_same_rows(
        components_df.select("fingerprint", "component_id"),
        zip(fingerprints, component_ids),
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    expected_docs = [
        Doc(2, "a b c"),
        Doc(2, "other words"),
        Doc(4, None),
        Doc(None, "no id at all"),
    ]
    duplicates = [Doc(3, "A  b\nc"), Doc(None, "a b c"), Doc(5, ""), *expected_docs]
    df = add_conflicting_columns(
        create_docs_df(spark, duplicates + expected_docs),
        "node",
        "root",
        "identity",
        "row",
    )
    assert_same_rows(
        simhash.drop_near_duplicates(df),
        [(*doc, *["mine"] * 5) for doc in expected_docs],
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicates(create_docs_df(spark, [])).collect() == []
