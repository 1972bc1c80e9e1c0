from collections import Counter
from itertools import count, cycle

import pandas as pd
import pytest
from pyspark.sql.functions import lit, xxhash64

from lectern.llm import queries, recipe
from lectern.llm.mixing import mix_sources, weights_by_name
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def size_of(doc: Doc) -> int:
    return len((doc.text or "").encode().split())


def compute_sizes_and_targets(docs: list[Doc]) -> tuple[Counter, dict]:
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += size_of(doc)
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = [
            name
            for name, weight in uncapped_weights.items()
            if weight * words_per_weight > 2 * sizes[name]
        ]
        if not capped:
            return sizes, targets | {
                name: weight * words_per_weight
                for name, weight in uncapped_weights.items()
            }
        for name in capped:
            targets[name] = 2.0 * sizes[name]
            del uncapped_weights[name]


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, docs, docs_dir
):
    sizes, targets = compute_sizes_and_targets(docs)
    usage_df = queries.source_mix(spark, docs_dir)
    rows = collect_sorted_rows(usage_df)
    sampled_words = Counter()
    expected = [
        (doc.doc_id, size_of(doc), sizes[doc.source], targets[doc.source])
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for _, size, source_size, target, words, _ in rows:
        assert 0 <= words <= 2 * size
        sampled_words[source_size, target] += words
    assert all(
        abs(words - target) <= 0.5 for (_, target), words in sampled_words.items()
    ) and not uses_python_udf(usage_df)
    repartitioned_df = add_conflicting_columns(
        create_docs_df(spark, reversed(docs)), "size", "stream", "member", "target"
    ).repartition(7)
    assert collect_sorted_rows(recipe.build_mixture(repartitioned_df).usage()) == rows


def test_blocks_are_full_and_every_schedule_prefix_matches_weights(spark):
    weights = {"hot": 5, "books": 3, "news": 2}
    sources = ["hot"] * 4 + ["books", "news", "unwanted"]
    docs = [
        Doc(n, generate_text(n, 5 + n % 90), source=sources[n % 7]) for n in range(700)
    ]
    mixture = mix_sources(
        create_docs_df(spark, docs),
        weights_by_name(weights),
        budget=1.0,
        max_epochs=2.5,
        block_size=16,
    )
    segments = mixture.pieces.join(mixture.members, "member").select(
        "slot", "source", "words", "place"
    )
    segments = segments.toPandas().sort_values(["slot", "place"])
    assert (
        segments.groupby("slot").words.cumsum() - segments.words == segments.place
    ).all()
    blocks = segments.groupby(["slot", "source"]).words.sum().reset_index()
    assert (
        blocks.slot.is_unique
        and blocks.words.max() == 16
        and (blocks.words < 16).sum() <= len(weights)
    )
    assert set(blocks.source) == set(weights) and blocks.words.sum() == pytest.approx(
        sum(map(size_of, docs)), abs=2
    )
    for name, weight in weights.items():
        expected_counts = pd.Series(range(1, len(blocks) + 1)) * weight / 10
        assert ((blocks.source == name).cumsum() - expected_counts).abs().max() < 5


@pytest.mark.usefixtures("large_scale_plans")
def test_slot_word_counts_match_word_level_reference_schedule(spark):
    docs = [
        Doc(n, generate_text(n, 1 + n % 23), source="aabc"[n % 4]) for n in range(120)
    ]
    df = create_docs_df(spark, docs)
    mixture = mix_sources(
        df,
        weights_by_name({"a": 1, "b": 4, "c": 2}),
        budget=1.2,
        max_epochs=2,
        block_size=8,
    )
    shuffle_keys = dict(
        df.select("doc_id", xxhash64(lit(0), "doc_id", "text")).collect()
    )
    blocks = {}
    for source, target in sorted(mixture.sources.select("source", "target").collect()):
        shuffled = sorted(
            (doc for doc in docs if doc.source == source),
            key=lambda doc: shuffle_keys[doc.doc_id],
        )
        word_doc_ids = (
            [doc.doc_id for doc in shuffled for _ in range(size_of(doc))] * 2
        )[: round(target)]
        blocks[source] = [
            word_doc_ids[start : start + 8] for start in range(0, len(word_doc_ids), 8)
        ]
    block_sources = [source for source in blocks for _ in blocks[source]]
    expected = Counter()
    for slot in count():
        radical_inverse = sum(
            int(bit) / 2**position
            for position, bit in enumerate(reversed(f"{slot:b}"), 1)
        )
        if (
            block_index := int(
                radical_inverse * 2 ** (len(block_sources) - 1).bit_length()
            )
        ) < len(block_sources):
            expected.update(
                (slot, doc_id) for doc_id in blocks[block_sources[block_index]].pop(0)
            )
        if not any(blocks.values()):
            break
    actual_df = (
        mixture.pieces.join(mixture.members, "member")
        .groupBy("slot", "doc_id")
        .sum("words")
    )
    assert_same_rows(
        actual_df, [(*key, word_count) for key, word_count in expected.items()]
    )


def test_preserves_rows_that_differ_only_in_an_extra_column(spark):
    df = create_df(
        spark,
        "doc_id long, text string, source string, url string",
        [(1, "a b", "x", url) for url in "uv"],
    )
    assert_same_rows(
        mix_sources(df, weights_by_name({"x": 1}), budget=2, max_epochs=2).documents(
            df
        ),
        df.union(df),
    )


def test_mixed_documents_keep_all_columns_and_repeat_per_epoch(spark):
    docs = [
        *[Doc(1, "a b", source="x")] * 2,
        Doc(None, "c", source="x"),
        Doc(3, "d", source=None),
        Doc(4, None),
    ]
    df = add_conflicting_columns(
        create_docs_df(spark, docs), "identity", "opening", "row"
    )
    mixed_df = mix_sources(
        df, weights_by_name({"x": 1, "web": 1}), budget=9, max_epochs=2
    ).documents(df)
    assert mixed_df.columns == df.columns
    assert_same_rows(mixed_df, [(*doc, *["mine"] * 4) for doc in docs[:3] * 2])


@pytest.mark.parametrize(
    "docs", [[], [Doc(1, None), Doc(2, " ")]], ids=["no rows", "no words"]
)
def test_mixture_handles_empty_input(spark, docs):
    usage_df = recipe.build_mixture(create_docs_df(spark, docs)).usage()
    assert_same_rows(usage_df, [(doc.doc_id, 0, 0, 0.0, 0, None) for doc in docs])
