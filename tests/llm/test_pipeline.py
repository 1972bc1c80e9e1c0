"""Per-stage and end-to-end tests for the corpus pipeline. All addresses and junk texts are synthetic."""

import random
import string
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from lectern.llm import bpe, pii, recipe
from lectern.llm.disguises import standard_transducers
from lectern.llm.tables import load_documents
from lectern.session import session_settings
from lectern.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    load_sample_docs,
    add_conflicting_columns,
)
from tests.llm.graphs import min_reachable_ids
from tests.llm.test_language import nearest, reference_language_profiles
from tests.llm.test_mixing import size_of, compute_sizes_and_targets
from tests.llm.test_simhash import reference_simhash, hamming_adjacency_matrix
from tests.support import assert_same_rows, collect_sorted_rows


def test_each_stage_transforms_previous_stage_output(spark, docs, small_tables):
    noise = "".join(
        random.Random(0).choices(string.ascii_lowercase[9:] + "äøж語", k=3000)
    )
    junk_docs = [
        Doc(900, "123 456 !!!"),
        Doc(901, "これは日本語の文章です", None),
        Doc(902, noise, None),
    ]
    df = add_conflicting_columns(
        create_docs_df(spark, docs + junk_docs), "language", "node", "size", "token_ids"
    )
    stage_outputs = []
    input_columns = df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_columns
        df = materialize(stage(spark, df, small_tables))
        stage_outputs.append(collect_sorted_rows(df))
    filtered, deduped, masked, mixed = (
        [Doc(*row[:5]) for row in rows] for rows in stage_outputs[:-1]
    )

    profiles = reference_language_profiles(docs + junk_docs)
    language_scores = [
        (doc, *nearest(doc.text, profiles)[1:]) for doc in docs + junk_docs
    ]
    thresholds = recipe.MIN_LANGUAGE_SCORE, recipe.MIN_LANGUAGE_MARGIN
    assert Counter(filtered) == Counter(
        doc
        for doc, score, margin in language_scores
        if score > thresholds[0] and margin > thresholds[1]
    )
    assert (
        not set(junk_docs) & set(filtered)
        and len(set(load_sample_docs(small_tables)) - set(filtered)) <= 2
    )

    component_ids = min_reachable_ids(
        hamming_adjacency_matrix([reference_simhash(doc.text) for doc in filtered], 2),
        list(range(len(filtered))),
    )
    assert sorted(component_ids[filtered.index(doc)] for doc in deduped) == sorted(
        set(component_ids)
    ) and len(deduped) < len(filtered)

    transducers = standard_transducers()
    masked_texts = [
        pii.mask_spans(doc.text, pii.find_spans(doc.text, transducers))
        for doc in deduped
    ]
    assert Counter(masked) == Counter(
        doc._replace(text=text, n_chars=len(text))
        for doc, text in zip(deduped, masked_texts)
    )
    assert any("<EMAIL>" in text for text in masked_texts)

    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 2
    for source, target in compute_sizes_and_targets(masked)[1].items():
        max_doc_size = max(size_of(doc) for doc in masked if doc.source == source)
        assert (
            abs(sum(size_of(doc) for doc in mixed if doc.source == source) - target)
            <= max_doc_size / 2 + 1
        )

    encoded = df.select("token_ids", "n_tokens").toArrow()
    token_ids = encoded["token_ids"].combine_chunks()
    decoded = (
        bpe.Codec(recipe.load_encoding().ranks, bpe.SPLIT_PATTERN)
        .decode(token_ids)
        .cast(pa.string())
    )
    assert Counter(decoded.to_pylist()) == Counter(doc.text for doc in mixed)
    assert encoded["n_tokens"].to_pylist() == token_ids.value_lengths().to_pylist()


def test_pipeline_handles_empty_corpus(spark, write_docs):
    result_df = corpus_pipeline.run(spark, write_docs([]))
    assert result_df.collect() == []
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "position",
        "token_ids",
        "n_tokens",
    ]


def test_encoding_preserves_mixing_schedule_order(spark, docs_dir):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        mixed_df = corpus_pipeline.mix_sources(
            spark, load_documents(spark, docs_dir), docs_dir
        )
        materialized_df = materialize(mixed_df)
    encoded_df = corpus_pipeline.encode_tokens(spark, materialized_df, docs_dir).select(
        "position", "doc_id"
    )
    assert len(materialized_df.inputFiles()) > 1
    assert_same_rows(encoded_df, enumerate(row.doc_id for row in mixed_df.collect()))


def test_each_stage_handles_edge_cases_in_isolation(spark):
    df = add_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_DOCS),
        "row",
        "identity",
        "best",
        "spans",
        "others",
        "file",
        "_metadata",
    )

    def run_stage(stage) -> Counter:
        result_df = stage(spark, df, "")
        assert result_df.columns == df.columns
        return Counter(
            Doc(*row[:5])
            for row in collect_sorted_rows(result_df)
            if set(row[5:]) == {"mine"}
        )

    non_empty_docs = Counter(doc for doc in EDGE_CASE_DOCS if size_of(doc))
    assert run_stage(corpus_pipeline.keep_known_languages) <= non_empty_docs
    assert run_stage(corpus_pipeline.drop_near_duplicates) == Counter(
        [*non_empty_docs, EDGE_CASE_DOCS[2]]
    )
    docs_with_lengths = [
        doc._replace(n_chars=None if doc.text is None else len(doc.text))
        for doc in EDGE_CASE_DOCS
    ]
    assert run_stage(corpus_pipeline.mask_personal_data) == Counter(docs_with_lengths)
    assert (
        non_empty_docs
        <= run_stage(corpus_pipeline.mix_sources)
        <= non_empty_docs + non_empty_docs
    )
    encoded_rows = corpus_pipeline.encode_tokens(spark, df, "").collect()
    assert sorted(row.position for row in encoded_rows) == list(
        range(len(EDGE_CASE_DOCS))
    )
    expected = Counter((doc.doc_id, bool(doc.text), "mine") for doc in EDGE_CASE_DOCS)
    assert (
        Counter((row.doc_id, row.n_tokens > 0, row.file) for row in encoded_rows)
        == expected
    )
