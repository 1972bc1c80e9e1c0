"""Test that jobs avoid redundant scans of the persisted positional index."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from lectern.corpus import jobs
from lectern.functions.terms import Analyzer
from tests.support import with_read_counter, create_df, read_output_lines, write_files


def test_run_chain_counts_index_rows_without_rescanning(spark, tmp_path):
    # These edge-case articles are synthetic.
    texts = [
        ("1.txt", "cat ()"),
        ("1.txt", "cat ()"),
        ("draft.txt", "dog"),
        ("a\nb.txt", "owl"),
        (None, "fox"),
    ]
    articles = create_df(
        spark, "focus_articles", [*texts, ("2.txt", None), ("3.txt", "")]
    )
    line_counts = jobs.run_chain(articles, articles, Analyzer(), str(tmp_path))
    assert not any("/positional_index/" in name for name in line_counts.inputFiles())
    assert dict(line_counts.collect()) == {
        job_dir.name: len(read_output_lines(job_dir)) for job_dir in tmp_path.iterdir()
    }
    assert read_output_lines(tmp_path / "latest_word_by_position") == ["0\t( 1,cat)"]
    assert (
        spark.read.parquet(
            str(tmp_path / "latest_word_by_position" / "_quarantine")
        ).count()
        == 4
    )
    assert (
        jobs.run_chain(articles, articles, Analyzer(), str(tmp_path)).collect()
        == line_counts.collect()
    )


@pytest.mark.parametrize(
    "text, latest", [("0\t(1, cat)\n0\t(2, dog)\n", ["0\t( 2,dog)"]), ("", [])]
)
def test_index_without_invalid_lines_is_scanned_once(spark, tmp_path, text, latest):
    index_path = str(write_files(tmp_path / "index", {"part-0.txt": text}))
    lines, rows_read = with_read_counter(spark.read.text(index_path))
    with mock.patch.object(DataFrameReader, "text", return_value=lines):
        jobs.write_latest_words(spark, index_path, str(tmp_path / "latest"))
    assert (
        rows_read.value == text.count("\n")
        and read_output_lines(tmp_path / "latest") == latest
    )
    quarantine = spark.read.parquet(str(tmp_path / "latest" / "_quarantine"))
    assert quarantine.columns == ["line", "reject_reason"] and quarantine.isEmpty()
