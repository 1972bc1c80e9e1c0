"""Tests for text statistics and quality filtering. All junk texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lectern.llm import queries
from lectern.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    LabelModel,
    filter_by_quality,
    with_votes,
)
from lectern.llm.text_stats import TextStats, compute_text_stats
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    load_sample_docs,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, read_table_rows


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = sum(
        any(trigram_counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(words))
    )
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        base_failed,
    )


def test_counts_match_reference(spark, docs, write_docs):
    rng, fragments = random.Random(0), [
        *"ab é\n\n\r\v#<\x1c\x85",
        "\N{NO-BREAK SPACE}",
        "\N{GRINNING FACE}",
        " a b c ",
    ]
    rows = docs + [
        Doc(n, "".join(rng.choices(fragments, k=n % 400))) for n in range(1000, 1400)
    ]
    verdicts_df = queries.quality_verdicts(spark, write_docs(rows))
    assert_same_rows(
        verdicts_df.drop("kept", "quality"),
        [(doc.doc_id, *reference_counts(doc.text)) for doc in rows],
    )
    assert all(
        row.kept == (not row.base_failed and row.quality >= 0.5)
        for row in verdicts_df.collect()
    )


def test_text_stats_match_known_values():
    stats = compute_text_stats(
        '"Don\'t go," she said. STOP!! NOW (or x2)\n\nyes\nyes'.encode()
    )
    assert stats == TextStats(10, 39, 0, 3, 1, 0, 9, 2, 8, 6, 1, 2)


def test_predictions_agree_with_held_out_labels(spark, medium_tables):
    labels = {
        row.doc_id: row.quality for row in read_table_rows(medium_tables, "labels")
    }
    predictions = (
        queries.quality_verdicts(spark, medium_tables)
        .where("NOT base_failed")
        .collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert confusion[1, True] > 50 * confusion[1, False] and confusion[0, False] > max(
        10 * confusion[0, True], 20
    )


def test_label_model_recovers_true_accuracies_and_beats_voting_baselines(spark):
    rng, n_rows = np.random.default_rng(0), 30_000
    good_accuracies = np.array([0.98, 0.95, 0.6, 0.62, 0.65, 0.9])
    bad_accuracies = np.array([0.9, 0.85, 0.55, 0.5, 0.6, 0.4])
    labels = np.where(rng.random((n_rows, 1)) < 0.7, GOOD, BAD)
    is_correct = rng.random((n_rows, 6)) < np.where(
        labels == GOOD, good_accuracies, bad_accuracies
    )
    votes = np.where(
        rng.random((n_rows, 6)) < np.linspace(0.05, 0.4, 6),
        ABSTAIN,
        np.where(is_correct, labels, -labels),
    )
    votes_df = create_df(
        spark,
        "truth int, votes array<tinyint>",
        zip(labels.ravel().tolist(), votes.tolist()),
    )
    model = LabelModel.fit(votes_df, RULES[:6], tolerance=1e-3)
    assert [model.share_good, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *good_accuracies, *bad_accuracies], abs=0.03
    )

    scored_pdf = votes_df.select("*", model.quality().alias("quality")).toPandas()
    is_good = scored_pdf.truth == GOOD
    vote_matrix = np.stack(scored_pdf.votes)

    def likelihood(label: int, accuracies: tuple) -> np.ndarray:
        probabilities = np.where(
            vote_matrix == label, accuracies, 1 - np.array(accuracies)
        )
        return probabilities.prod(axis=1, where=vote_matrix != ABSTAIN)

    odds = (
        model.share_good
        / (1 - model.share_good)
        * likelihood(GOOD, model.on_good)
        / likelihood(BAD, model.on_bad)
    )
    assert np.allclose(scored_pdf.quality, odds / (1 + odds))
    baselines = [vote_matrix.sum(axis=1) >= 0, (vote_matrix != BAD).all(axis=1)]
    assert ((scored_pdf.quality >= 0.5) == is_good).mean() > max(
        (predicted == is_good).mean() for predicted in baselines
    ) + 0.05


def test_filter_tolerates_one_bad_vote_but_rejects_several(spark, small_tables):
    sample_docs = load_sample_docs(small_tables)
    model = LabelModel.fit(with_votes(create_docs_df(spark, sample_docs)))
    clean_text = (
        model.score(create_docs_df(spark, sample_docs))
        .where("array_min(votes) = 1 AND stats.n_words > 200")
        .first()
        .text
    )
    texts = [
        clean_text + "\n" + "#" * len(clean_text.split()),
        clean_text.upper().replace(" ", "!! "),
        None,
        "",
    ]
    df = add_conflicting_columns(
        create_docs_df(spark, [Doc(n, text) for n, text in enumerate(texts)]),
        "votes",
        "quality",
        "row",
    )
    scored_rows = model.score(df).orderBy("doc_id").collect()
    assert scored_rows[0].votes.count(BAD) == 1 and scored_rows[2].votes == scored_rows[
        3
    ].votes == [ABSTAIN] * len(RULES)
    assert scored_rows[2].quality == pytest.approx(model.share_good)
    assert_same_rows(filter_by_quality(df, model), df.where("doc_id != 1"))


def test_single_class_corpus_is_not_split(spark, small_tables):
    junk_df = create_docs_df(
        spark, [Doc(n, f"BUY{n}!! ### $$$ " * 30) for n in range(300)]
    )
    assert filter_by_quality(junk_df, LabelModel.fit(with_votes(junk_df))).isEmpty()
    clean_df = with_votes(create_docs_df(spark, load_sample_docs(small_tables))).where(
        "array_min(votes) >= 0"
    )
    assert (
        filter_by_quality(clean_df, LabelModel.fit(clean_df)).count()
        == clean_df.count()
        > 100
    )


def test_empty_input(spark, write_docs):
    assert queries.quality_verdicts(spark, write_docs([])).collect() == []
