"""Test that each live table matches its batch equivalent despite newest-first input and two restarts."""

import os
from collections import Counter
from collections.abc import Callable
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from lectern.functions.terms import Analyzer
from lectern.plans import corpus_sql, enrollment_sql, grades_sql
from lectern.plans.inputs import load_analyzer
from lectern.sources.locations import Location
from lectern.sources.tables import load_table
from lectern.sources.versioned import VersionedFolder
from lectern.streaming import readers
from lectern.streaming.corpus import LiveCooccurrence, LiveLatestWords, LiveWordCounts
from lectern.streaming.enrollment import LivePassRates
from lectern.streaming.feeds import GradeChanges, GradeUpdates
from lectern.streaming.grades import LiveActivity, LiveGrades, LiveLog, LiveStore
from lectern.streaming.live_table import LiveTable
from tests.store_model import is_write, parse_entry
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    stopping,
    read_table_rows,
    write_files,
)

NUM_FILES = 4


def run_with_restarts(open_table: Callable[[], LiveTable], stream_df) -> LiveTable:
    """Run the stream to completion with two injected failures.

    The first occurs just before a batch is committed, and the second after a commit but before Spark checkpoints it.
    """
    with stopping(VersionedFolder, "commit", after_calls=1):
        open_table().catch_up(stream_df)
    with stopping(VersionedFolder, "expire", after_calls=1):
        open_table().catch_up(stream_df)
    open_table().catch_up(stream_df)
    assert open_table().table.marks["batch"] >= 2
    return open_table()


@pytest.fixture(autouse=True)
def few_layers(monkeypatch):
    """Lower the layer limit so that three batches exercise both appends and compaction."""
    monkeypatch.setattr(LiveTable, "max_layers", 2)


@pytest.fixture
def article_stream(spark, odd_tables, tmp_path):
    """Return a stream of the articles, renaming the dot-prefixed one because Spark ignores hidden files."""
    files = {
        row.file_name.lstrip("."): row.body or ""
        for row in read_table_rows(odd_tables, "articles")
    }
    return readers.document_stream(
        spark, str(write_files(tmp_path / "inbox", dict(reversed(files.items())))), 7
    )


@pytest.fixture
def log_stream(spark, odd_tables, tmp_path):
    log = pq.read_table(f"{odd_tables}/oplog.parquet").sort_by([("ts", "descending")])
    input_dir = write_files(tmp_path / "inbox", {})
    rows_per_file = -(-log.num_rows // NUM_FILES)
    for n in range(NUM_FILES):
        pq.write_table(
            log.slice(n * rows_per_file, rows_per_file), input_dir / f"{n}.parquet"
        )
    return readers.log_stream(spark, str(input_dir), 1)


@pytest.fixture
def path(tmp_path: Path) -> str:
    return str(tmp_path / "table")


def test_word_counts_and_top_words(spark, odd_tables, article_stream, path):
    live_table = run_with_restarts(
        partial(LiveWordCounts, spark, path, load_analyzer(spark, odd_tables)),
        article_stream,
    )
    assert_same_rows(
        live_table.read(), run_sql(corpus_sql.WORD_AND_DOCUMENT_COUNTS, odd_tables)
    )
    assert_same_rows(
        live_table.top_words().drop("df"), run_sql(corpus_sql.TOP_WORDS, odd_tables)
    )


@pytest.mark.parametrize(
    "kind, stream, sql",
    [
        (LiveLatestWords, "article_stream", corpus_sql.LATEST_WORD_BY_POSITION),
        (LiveCooccurrence, "article_stream", corpus_sql.NEIGHBOR_COUNTS),
        (LiveGrades, "log_stream", grades_sql.CURRENT_GRADES),
        (LiveActivity, "log_stream", grades_sql.HOURLY_ACTIVITY),
    ],
    ids=["latest words", "co-occurrence", "grades", "activity"],
)
def test_live_table_matches_reference_sql(
    spark, request, odd_tables, path, kind, stream, sql
):
    live_table = run_with_restarts(
        partial(kind, spark, path), request.getfixturevalue(stream)
    )
    assert_same_rows(live_table.read(), run_sql(sql, odd_tables))


def test_live_store_merges_logs_from_other_stores(spark, odd_tables, log_stream, path):
    initial_df = load_table(spark, odd_tables, "grade_rows")
    live_table = run_with_restarts(
        partial(LiveStore, spark, path, "MONGO", initial_df), log_stream
    )
    assert_same_rows(
        live_table.read(), run_sql(grades_sql.SYNCED_DOCUMENT_STORE, odd_tables)
    )


def write_ordered_log_files(data_dir: str, input_dir: Path) -> list[list]:
    """Split the log into files whose modification times follow entry order, and return each file's entries."""
    log = pq.read_table(f"{data_dir}/oplog.parquet").sort_by("entry_id")
    entries_by_file = []
    rows_per_file = -(-log.num_rows // NUM_FILES)
    for n in range(NUM_FILES):
        pq.write_table(
            log.slice(n * rows_per_file, rows_per_file),
            write_files(input_dir, {}) / f"{n}.parquet",
        )
        os.utime(input_dir / f"{n}.parquet", (n + 1, n + 1))
        entries_by_file.append(read_table_rows(str(input_dir), str(n)))
    return entries_by_file


@pytest.mark.usefixtures("large_scale_plans")
def test_change_feed_emits_each_change_exactly_once(spark, odd_tables, tmp_path, path):
    write_ordered_log_files(odd_tables, tmp_path / "inbox")
    feed = run_with_restarts(
        partial(GradeChanges, spark, path),
        readers.log_stream(spark, str(tmp_path / "inbox"), 1),
    )
    expected = run_sql(grades_sql.GRADE_CHANGES, odd_tables)
    assert_same_rows(feed.read(), expected)
    assert set(expected["action"].to_pylist()) == {"insert", "update", "delete"}
    grades = {}
    for change in sorted(feed.read().collect()):
        assert grades.pop((change.sid, change.course), None) == change.old_grade
        grades |= (
            {(change.sid, change.course): change.new_grade} if change.new_grade else {}
        )
    assert grades == {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(grades_sql.CURRENT_GRADES, odd_tables))
    }


def test_update_feed_emits_written_keys_per_batch_and_reduces_to_current_grades(
    spark, odd_tables, tmp_path, path
):
    entries_by_file = write_ordered_log_files(odd_tables, tmp_path / "inbox")
    stream_df = readers.log_stream(spark, str(tmp_path / "inbox"), 1)
    with stopping(Location, "rename_to", after_calls=1):
        GradeUpdates(spark, path).catch_up(stream_df)
    # Publishing ends by reading its output back, so this fails after a batch is published but before it is checkpointed.
    with stopping(DataFrameReader, "parquet", after_calls=1):
        GradeUpdates(spark, path).catch_up(stream_df)
    feed_df = GradeUpdates(spark, path).catch_up(stream_df)
    written_keys = {
        (n, entry.sid, entry.course)
        for n, entries in enumerate(entries_by_file)
        for entry in entries
        if is_write(entry)
    }
    assert_same_rows(feed_df.select("batch", "sid", "course"), written_keys)
    assert_same_rows(
        GradeUpdates(spark, path).grades(),
        run_sql(grades_sql.CURRENT_GRADES, odd_tables),
    )


def test_log_lines_are_ingested_exactly_once(spark, odd_tables, tmp_path, path):
    rows = read_table_rows(odd_tables, "oplog_lines")
    files = {
        f"{store.lower()}.{n}.log": "".join(
            row.line + "\n" for row in rows[n::2] if row.store == store
        )
        for n in range(2)
        for store in {row.store for row in rows}
    }
    stream_df = readers.closed_log_stream(
        spark, str(write_files(tmp_path / "inbox", files)), 2
    )
    live_table = run_with_restarts(partial(LiveLog, spark, path), stream_df)
    parsed = [(row, parse_entry(row.line)) for row in rows]
    assert_same_rows(
        live_table.read(),
        {(row.store, *entry[:-1]) for row, entry in parsed if not entry.reject_reason},
    )
    malformed = [
        (row.store, row.line, entry.reject_reason)
        for row, entry in parsed
        if entry.reject_reason
    ]
    assert_same_rows(live_table.quarantine(), malformed)


@pytest.mark.parametrize(
    "read, ending", [(readers.closed_log_stream, ""), (readers.log_line_stream, "\n")]
)
def test_resolves_store_from_file_name_or_directory_and_quarantines_unknown(
    spark, tmp_path, path, read, ending
):
    line = "1, GET (s1,C1, None, 2026-01-05T10:00:00)"
    file_names = ["oplog_hive.log", "oplog_mongo.log", "oplog_mysql.log", "unnamed.log"]
    input_dir = str(
        write_files(tmp_path / "inbox", dict.fromkeys(file_names, line + ending))
    )
    live_table = LiveLog(spark, path)
    entries_df = live_table.catch_up(read(spark, input_dir))
    assert_same_rows(entries_df.select("store"), zip(["HIVE", "MONGO", "SQL"]))
    assert_same_rows(live_table.quarantine(), [(None, line, "unknown_store")])
    assigned_df = LiveLog(spark, str(tmp_path / "assigned")).catch_up(
        read(spark, {"SQL": input_dir})
    )
    assert_same_rows(assigned_df.select("store"), [("SQL",)])


def test_top_words_stay_exact_without_full_scan_on_every_batch(spark, path):
    live_table = LiveWordCounts(spark, path, Analyzer(), k=1)
    word_counts = Counter()
    bodies = ["0 " * 9 + "1 2 3 4 5 6 7 8 9 10 11", "0 99 99", "99 99 99", "99 " * 6]
    with mock.patch.object(
        live_table.table, "read", wraps=live_table.table.read
    ) as read_spy:
        for batch_id, body in enumerate(bodies):
            live_table.take_batch(
                create_df(spark, "focus_articles", [(f"{batch_id}.txt", body)]),
                batch_id,
            )
            word_counts.update(body.split())
            assert_same_rows(
                live_table.top_words().drop("df"), word_counts.most_common(1)
            )
    assert read_spy.call_count == 2


def test_pass_rates_include_exports_added_between_runs(
    spark, lectern, odd_tables, tmp_path, path
):
    lines = [row.line + "\n" for row in read_table_rows(odd_tables, "enrollment_lines")]
    for n in range(3):
        input_dir = write_files(tmp_path / "inbox", {f"{n}.csv": "".join(lines[n::3])})
        lectern(
            "follow", "pass-rates", input_dir, path, "--snapshot", tmp_path / str(n)
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "2")),
        run_sql(enrollment_sql.FACULTY_PASS_RATES, odd_tables),
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, path):
    input_dir = write_files(tmp_path / "inbox", {"5.txt": "old words"})
    live_table = LiveLatestWords(spark, path)
    query = live_table.follow(
        readers.document_stream(spark, str(input_dir)), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (write_files(tmp_path / "draft", {"9.txt": "new"}) / "9.txt").rename(
            input_dir / "9.txt"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(live_table.read(), [(0, 9, "new"), (1, 5, "words")])


def test_layered_table_reads_are_consistent_across_compaction(spark, path):
    live_table = LiveCooccurrence(spark, path)
    batch_df = create_df(spark, "focus_articles", [("1.txt", "a b")])
    layer_counts = []
    for batch_id in range(4):
        live_table.take_batch(batch_df, batch_id)
        layer_counts.append(live_table.table.layers)
        assert_same_rows(
            live_table.read(), [("a", "b", batch_id + 1), ("b", "a", batch_id + 1)]
        )
    assert layer_counts == [1, 2, 1, 2]


def test_checkpoint_reset_raises_instead_of_skipping_batches(spark, path):
    live_table = LivePassRates(spark, path)
    batch_df = create_df(spark, "line string", [])
    live_table.take_batch(batch_df, 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        live_table.take_batch(batch_df, 0)
