import random
import re
from collections import Counter

import pytest
import xxhash

from lectern.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    fingerprint_documents,
    version,
)
from tests.llm.corpus import create_docs_df, uses_python_udf, add_conflicting_columns
from tests.support import create_df

PAIR_SCHEMA = "old string, new string"


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def count_lines(text: str | None) -> Counter:
    return Counter(filter(None, re.split("[\r\n]", text or "")))


def hash_lines(lines) -> list[int]:
    return sorted(
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    )


def test_sketch_decoding_recovers_exactly_the_changed_paragraphs(spark):
    rng = random.Random(0)
    pairs = [
        [make_paragraphs(rng.sample(range(2 * size), size)) for _ in range(2)]
        for size in range(0, 200, 4)
    ]
    for old, new, diff in compare_versions(
        create_df(spark, PAIR_SCHEMA, pairs), "old", "new"
    ).collect():
        assert diff.removed == hash_lines(count_lines(old) - count_lines(new))
        assert diff.added == hash_lines(count_lines(new) - count_lines(old))


def test_long_text_retries_with_wider_sketch_only_for_large_edits(spark):
    long_text = make_paragraphs(range(20_000))
    pairs = [
        (long_text, make_paragraphs(range(2, 20_001))),
        (long_text, make_paragraphs(range(1500, 20_000))),
    ]
    small_diff, large_diff = (
        row.difference
        for row in compare_versions(
            create_df(spark, PAIR_SCHEMA, pairs), "old", "new"
        ).collect()
    )
    assert (small_diff.width, len(small_diff.removed), len(small_diff.added)) == (
        DEFAULT_SKETCH_WIDTH,
        2,
        1,
    )
    assert large_diff.width > DEFAULT_SKETCH_WIDTH and (
        len(large_diff.removed),
        large_diff.added,
    ) == (1500, [])


def test_similarity_counts_duplicates_and_ignores_order(spark):
    texts = [
        None,
        "",
        "\n\n",
        "a",
        "a\na",
        "a\nb",
        "b\n\na\n",
        "a\na\na\nb\nb",
        "é\N{GRINNING FACE}",
    ]
    pairs = [(old, new) for old in texts for new in texts] * 2
    result = compare_versions(
        create_df(spark, PAIR_SCHEMA, pairs), "old", "new", width=1
    ).collect()
    assert len(result) == len(pairs)
    for old, new, diff in result:
        union_size = (count_lines(old) | count_lines(new)).total()
        intersection_size = (count_lines(old) & count_lines(new)).total()
        assert diff.likeness == pytest.approx(
            intersection_size / union_size if union_size else 1
        )


def test_fingerprints_are_compact_and_match_iff_paragraphs_match(spark, docs):
    rows = (
        create_docs_df(spark, docs)
        .select("text", fingerprint(version("text")))
        .collect()
    )
    pairs = {
        (frozenset(count_lines(text).items()), doc_fingerprint)
        for text, doc_fingerprint in rows
    }
    assert (
        len(pairs)
        == len({content for content, _ in pairs})
        == len({doc_fingerprint for _, doc_fingerprint in pairs})
    )
    assert all(
        0 < len(doc_fingerprint) < 3 * DEFAULT_SKETCH_WIDTH * 45
        for _, doc_fingerprint in pairs
    )


def test_similarity_ignores_line_endings_and_blank_lines(spark):
    pairs = [("a\r\n\r\nb\r\n", "c\r\n\r\nd\r\n"), ("a\r\n\r\nb\rc", "a\nb\nc\n")]
    result = compare_versions(
        create_df(spark, PAIR_SCHEMA, pairs), "old", "new"
    ).collect()
    assert {(old, new): diff.likeness for old, new, diff in result} == dict(
        zip(pairs, [0, 1])
    )


def test_compare_versions_preserves_extra_columns_and_handles_empty_input(spark):
    df = add_conflicting_columns(
        create_df(spark, PAIR_SCHEMA, [("a", "b")]),
        "difference",
        "cells",
        "digests",
        "x",
    )
    result_df = compare_versions(df, "old", "new")
    assert sorted(result_df.columns) == sorted(df.columns) and not uses_python_udf(
        result_df
    )
    assert result_df.select("cells", "difference.likeness").first() == ("mine", 0)
    assert (
        compare_versions(create_df(spark, PAIR_SCHEMA, []), "old", "new").collect()
        == []
    )


def test_compare_fingerprints_recovers_diff_without_original_texts(spark):
    paragraphs = [f"paragraph {n}" for n in range(500)]
    texts = [
        None,
        "",
        "a\nb\na",
        "a\nc",
        "\n".join(paragraphs),
        "\n".join([*paragraphs[3:], "an afterword"]),
    ]
    df = add_conflicting_columns(
        create_df(spark, "text string", zip(texts)), "fingerprint", "own"
    )
    fingerprints = dict(
        fingerprint_documents(df).select("text", "fingerprint").collect()
    )
    pairs = [
        (texts[old], texts[new])
        for old, new in [(0, 1), (1, 2), (2, 3), (4, 5), (5, 4)]
    ]
    text_diffs = compare_versions(
        create_df(spark, PAIR_SCHEMA, pairs), "old", "new"
    ).collect()
    expected = {
        (fingerprints[old], fingerprints[new]): (diff.removed, diff.added, True)
        for old, new, diff in text_diffs
    }
    narrow_fingerprint = fingerprint_documents(df, width=8).first().fingerprint
    expected |= {
        (fingerprints[texts[4]], fingerprints[""]): ([], [], False),
        (None, fingerprints[""]): None,
        (narrow_fingerprint, fingerprints[""]): None,
    }

    result_df = compare_fingerprints(
        create_df(spark, PAIR_SCHEMA, list(expected)), "old", "new"
    )
    assert {(old, new): diff for old, new, diff in result_df.collect()} == expected
    assert not uses_python_udf(result_df)
    assert (
        compare_fingerprints(
            fingerprint_documents(df.limit(0)), "fingerprint", "fingerprint"
        ).collect()
        == []
    )
