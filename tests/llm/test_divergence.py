import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lectern.llm import queries
from lectern.llm.divergence import TERMS_PER_BLOCK, SourceProfiles
from lectern.llm.sparse_merge import SparseCounts, distances, intersect_sorted
from lectern.session import session_settings
from tests.llm.corpus import Doc, create_docs_df, generate_text, add_conflicting_columns
from tests.support import assert_same_rows

COUNTS = st.dictionaries(
    st.integers(1, 300), st.integers(1, 9) | st.integers(1, 10**13)
)


def smoothed_shares(counts: Counter, vocabulary) -> dict:
    total = sum(counts[term] for term in vocabulary) + len(vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def dense_distance(p: dict, q: dict) -> int:
    return sum((p[term] - q[term]) ** 2 // q[term] for term in p)


def dense_audit(docs: list[Doc], k: int = 200) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    rows = []
    for doc in docs:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
            (doc.text or "").encode().lower().decode(),
        )
        term_counts[doc.lang or ""][doc.source or ""].update(terms)
        doc_freqs[doc.lang or ""].update(set(terms))
    for lang, sources in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]
        lang_shares = smoothed_shares(sum(sources.values(), Counter()), vocabulary)
        source_shares = {
            source: smoothed_shares(counts, vocabulary)
            for source, counts in sources.items()
        }
        for source, p in source_shares.items():
            pairs = [
                (-dense_distance(p, q), other)
                for other, q in source_shares.items()
                if other != source
            ]
            terms = [
                (-((p[t] - q) ** 2 // q), t)
                for t, q in lang_shares.items()
                if sources[source][t] and p[t] > q
            ]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
                rows += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                ]
    return rows


def to_sparse_counts(counts: dict) -> SparseCounts:
    ids = sorted(counts)
    return SparseCounts.unpacked(
        SparseCounts(
            np.array(ids, int), np.array([counts[n] for n in ids], int)
        ).packed()
    )


@given(st.sets(st.integers(0, 3000)), st.sets(st.integers(0, 3000)), st.integers(1, 40))
def test_intersect_sorted_matches_numpy(short_values, long_values, step):
    short = np.array(sorted(short_values), int)
    long = np.array(sorted(long_values | set(range(0, 3000, step))), int)
    for left, right in ((short, long), (long, short)):
        left_idx, right_idx = intersect_sorted(left, right)
        assert (
            left[left_idx].tolist()
            == right[right_idx].tolist()
            == np.intersect1d(left, right).tolist()
        )


@given(COUNTS, COUNTS)
def test_sparse_distances_match_arbitrary_precision_dense_reference(left, right):
    p, q = (smoothed_shares(Counter(counts), range(1, 301)) for counts in (left, right))
    actual = distances(
        to_sparse_counts(left),
        sum(left.values()) + 300,
        to_sparse_counts(right),
        sum(right.values()) + 300,
        300,
    )
    assert actual == (dense_distance(p, q), dense_distance(q, p))


def test_source_divergence_matches_dense_reference(spark, docs, docs_dir):
    assert_same_rows(queries.source_divergence(spark, docs_dir), dense_audit(docs))


@pytest.mark.usefixtures("large_scale_plans")
def test_profiles_handle_many_blocks_skew_ties_and_empty_groups(spark):
    rng = random.Random(0)
    texts = [
        generate_text(n, 40).translate(str.maketrans("0123456789", "abcdÉéXyz語"))
        for n in range(150)
    ]
    docs = [
        Doc(n, text, "en", rng.choice(["hot", "hot", "b", "c", "", None]))
        for n, text in enumerate(texts)
    ]
    docs += [
        Doc(1, "Same-old same_OLD", "tied", source)
        for source in ("é", "z", "\N{GRINNING FACE}", "￿")
    ]
    docs += [
        Doc(2, "rare", "bare", "a"),
        Doc(3, "12 34", "bare", "b"),
        Doc(4, None, "en", "silent"),
        Doc(5, "", None),
    ]
    with session_settings(spark, {TERMS_PER_BLOCK.name: 16}):
        profiles = SourceProfiles.of(
            add_conflicting_columns(
                create_docs_df(spark, docs), "term", "count", "number"
            )
        )
        expected = dense_audit(docs, k=3)
        for part, actual_df in (
            ("pair", profiles.distances()),
            ("term", profiles.telling_terms(3)),
        ):
            assert_same_rows(
                actual_df, [row[:2] + row[3:] for row in expected if row[2] == part]
            )
    assert ("bare", "a", "pair", "b", 0, 1) in expected


@pytest.mark.parametrize(
    "docs", [[], [Doc(1, None), Doc(2, "", source="other")]], ids=["no rows", "no text"]
)
def test_source_divergence_handles_empty_input(spark, write_docs, docs):
    assert_same_rows(
        queries.source_divergence(spark, write_docs(docs)), dense_audit(docs)
    )
