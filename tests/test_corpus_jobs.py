"""End-to-end CLI tests for the corpus jobs on text files, plus checks on their physical plans."""

import math
import time

import pytest

from lectern.cli import inputs
from lectern.corpus import counts, jobs, search, tfidf
from lectern.corpus.frequency_table import FrequencyTable
from lectern.functions.terms import Analyzer
from lectern.session import session_settings
from lectern.sources.keyed import KeyedTable
from lectern.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    stopping,
    read_output_lines,
    write_files,
)

ARTICLES = {
    "7.txt": "the cat (sat) still\nCats sat",
    "12.txt": "The cat ( ",
    "draft.txt": "dogs",
}


@pytest.fixture
def articles(tmp_path):
    return write_files(tmp_path / "articles", ARTICLES)


@pytest.fixture
def stop_words(tmp_path):
    return [
        "--stop-words",
        write_files(tmp_path / "stop", {"words.txt": " the \r\n\r\nstill\r\n"})
        / "words.txt",
    ]


def test_positional_index_and_latest_words(spark, lectern, articles, tmp_path):
    lectern("positional-index", articles, tmp_path / "index", "--files", 1)
    index_lines = read_output_lines(tmp_path / "index")
    assert (
        index_lines[:4] == ["0\t(12, The)", "1\t(12, cat)", "2\t(12, ()", "0\t(7, the)"]
        and len(index_lines) == 10
    )

    # These index lines are intentionally malformed.
    write_files(tmp_path / "index", {"part-broken.txt": "3\t(99)\nx\t(99, word)\n"})
    lectern("latest-words", tmp_path / "index", tmp_path / "latest")
    assert read_output_lines(tmp_path / "latest") == [
        "0\t( 12,The)",
        "1\t( 12,cat)",
        "2\t( 7,sat)",
        "3\t( 7,still)",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "latest" / "_quarantine")),
        [
            ("0\t(draft, dogs)", "non_numeric_doc"),
            ("3\t(99)", "missing_field"),
            ("x\t(99, word)", "missing_field"),
        ],
    )


def test_index_files_are_partitioned_and_sorted_lexicographically_by_doc(
    spark, small_tables, tmp_path
):
    jobs.write_positional_index(
        load_table(spark, small_tables, "articles"), str(tmp_path / "index")
    )
    lines_by_part = [
        part.read_text().split("\n")[:-1]
        for part in (tmp_path / "index").glob("part-*")
    ]
    docs_by_part = [
        [line.split("(")[1].split(",")[0] for line in part] for part in lines_by_part
    ]
    assert len(lines_by_part) == 5 and all(
        part == sorted(part) for part in docs_by_part
    )
    assert sum(len(set(part)) for part in docs_by_part) == len(
        set().union(*docs_by_part)
    )


def test_top_words_and_pairs(lectern, articles, stop_words, tmp_path):
    lectern("top-words", articles, tmp_path / "top", "--k", 3, *stop_words)
    assert read_output_lines(tmp_path / "top") == ["cat\t3", "(\t2", "sat\t2"]
    lectern("pairs", articles, tmp_path / "out", "--distance", 2, *stop_words)
    assert sorted(read_output_lines(tmp_path / "out" / "pairs")) == [
        "cat,(\t1",
        "the,(\t1",
        "the,cat\t2",
    ]


def test_stripes(lectern, articles, tmp_path):
    lectern("stripes", articles, tmp_path / "out", "--distance", 1)
    stripes = {
        word: set(cells)
        for word, *cells in (
            line.split("\t") for line in read_output_lines(tmp_path / "out")
        )
    }
    assert stripes["cat"] == {"the 2", "(sat) 1", "( 1"} and stripes["dogs"] == {""}


def test_tfidf_computes_scores_from_document_frequencies(
    lectern, articles, stop_words, tmp_path
):
    focus_dir = write_files(tmp_path / "focus", {"f.txt": "cats cat dog unknown"})
    lectern(
        "tfidf",
        articles,
        focus_dir,
        tmp_path / "out",
        "--k",
        1,
        "--commonest",
        "--corpus-size",
        30,
        *stop_words,
    )
    assert read_output_lines(tmp_path / "out" / "df") == [
        "(\t2",
        ")\t1",
        "cat\t2",
        "dog\t1",
        "sat\t1",
        "the\t1",
    ]
    assert read_output_lines(tmp_path / "out" / "scores") == []
    lectern(
        "tfidf",
        articles,
        focus_dir,
        tmp_path / "two",
        "--k",
        2,
        "--commonest",
        "--corpus-size",
        30,
        *stop_words,
    )
    assert read_output_lines(tmp_path / "two" / "scores") == ["f.txt\tcat\t2.0"]


def test_splitting_a_file_across_partitions_does_not_change_outputs(
    spark, lectern, tmp_path
):
    files = {
        "1.txt": "".join(f"Cats {n % 7} sat\r\n" for n in range(300)),
        "2.txt": "cat 3",
    }
    articles_df = create_df(spark, "focus_articles", files.items())
    input_dir = write_files(tmp_path / "in", files)
    jobs.run_chain(articles_df, articles_df, Analyzer(), str(tmp_path / "whole"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert inputs.load_article_lines(
            spark, str(input_dir)
        ).rdd.getNumPartitions() > len(files)
        lectern("corpus-chain", input_dir, input_dir, tmp_path / "split")
    for job_dir in (tmp_path / "whole").iterdir():
        assert (
            sorted(read_output_lines(job_dir))
            == sorted(read_output_lines(tmp_path / "split" / job_dir.name))
            != []
        )


def test_empty_files_count_as_articles_and_replace_old_text(spark, lectern, tmp_path):
    corpus_dir = write_files(
        tmp_path / "in", {"1.txt": "cat", "2.txt": "dog", "3.txt": "", "4.txt": ""}
    )
    scores_df = tfidf.compute_tfidf_matrix(
        inputs.articles(spark, str(corpus_dir)), Analyzer()
    )
    assert_same_rows(
        scores_df.select("term", "score"),
        [("cat", math.log10(2)), ("dog", math.log10(2))],
    )
    lectern(
        "update-frequencies",
        corpus_dir,
        write_files(tmp_path / "batch", {"1.txt": ""}),
        tmp_path / "df",
    )
    assert_same_rows(
        KeyedTable(
            spark, str(tmp_path / "df"), "term string, df bigint", ["term"]
        ).read(),
        [("dog", 1)],
    )


def test_article_lines_writes_line_table_and_lists_unnumbered_files(
    spark, lectern, articles, tmp_path
):
    lectern("article-lines", articles, tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out" / "lines")).count() == 4
    assert read_output_lines(tmp_path / "out" / "unnumbered") == ["draft.txt"]


def test_postings_lookup_pushes_down_term_filter(
    spark, lectern, articles, stop_words, tmp_path
):
    lectern("inverted-index", articles, tmp_path / "index", *stop_words)
    assert sorted(lectern("postings", tmp_path / "index", "cat")) == [
        "(cat,12.txt,2,[1])",
        "(cat,7.txt,2,[1, 6])",
    ]
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,cat)]" in get_physical_plan(
        search.read_postings(spark, str(tmp_path / "index"), ["cat"])
    )


def test_interrupted_chain_resumes_without_rewriting_completed_outputs(
    lectern, articles, stop_words, tmp_path
):
    baseline_output = lectern(
        "corpus-chain", articles, articles, tmp_path / "unbroken", *stop_words
    )
    assert baseline_output[:3] == [
        "(positional_index,10)",
        "(latest_word_by_position,4)",
        "(top_words,6)",
    ]
    assert len(baseline_output) == 7
    with stopping(jobs, "write_document_frequency"):
        lectern("corpus-chain", articles, articles, tmp_path / "out", *stop_words)
    completed_files = set((tmp_path / "out").glob("*/part-*"))
    assert completed_files and not (tmp_path / "out" / "tfidf_rarest_terms").exists()
    assert (
        lectern("corpus-chain", articles, articles, tmp_path / "out", *stop_words)
        == baseline_output
    )
    assert completed_files < set((tmp_path / "out").glob("*/part-*"))


def test_chain_fails_on_partial_output_without_deleting_it(lectern, articles, tmp_path):
    write_files(
        write_files(tmp_path / "out", {}) / "top_words", {"part-0.txt": "cat\t3\n"}
    )
    with pytest.raises(FileExistsError):
        lectern("corpus-chain", articles, articles, tmp_path / "out")
    assert (
        read_output_lines(tmp_path / "out" / "top_words")
        and not (tmp_path / "out" / "cooccurrence_pairs").exists()
    )


def test_frequency_table_applies_batches_incrementally(spark, tmp_path):
    corpus_df = create_df(
        spark, "focus_articles", [("1.txt", "cat dog"), ("2.txt", "cat fox")]
    )
    first_batch_df = create_df(
        spark, "focus_articles", [("1.txt", "cats owl"), ("3.txt", "owl")]
    )
    second_batch_df = create_df(spark, "focus_articles", [("1.txt", None)])
    assert_same_rows(
        FrequencyTable(str(tmp_path), corpus_df, Analyzer()).apply(first_batch_df),
        [("dog", 1, 0), ("owl", 0, 2)],
    )
    table = FrequencyTable(str(tmp_path), corpus_df, Analyzer())
    assert_same_rows(table.apply(first_batch_df), [])
    assert_same_rows(table.apply(second_batch_df), [("cat", 2, 1), ("owl", 2, 1)])
    assert_same_rows(table.read(), [("cat", 1), ("fox", 1), ("owl", 1)])


@pytest.mark.parametrize(
    "operator, shuffles",
    [
        (counts.term_frequency, 0),
        (counts.term_positions, 0),
        (counts.document_frequency, 1),
        (counts.word_counts, 2),
    ],
)
def test_count_plans_avoid_redundant_stemming_and_shuffles(
    spark, small_tables, operator, shuffles
):
    plan = get_physical_plan(
        operator(load_table(spark, small_tables, "articles"), Analyzer())
    )
    assert plan.count("Exchange") == shuffles and "arrived_at" not in plan
    assert plan.count("ArrowEvalPython") == (0 if operator is counts.word_counts else 1)
