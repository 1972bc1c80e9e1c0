"""Tests for CLI commands not already covered by the job tests."""

import json
from datetime import datetime

import pytest

from lectern.cli import inputs
from lectern.grades.model import KEY, ROW_SCHEMA
from lectern.grades.stores import GradeStores
from lectern.plans import grades_sql
from lectern.sources.keyed import KeyedTable
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_files

# The last line is intentionally truncated.
TEXT_LOGS = {
    "sql.log": "1, SET (s1,C1, A, 2026-01-05T10:00:00)\n2, SET (s2,C1, B, 2026-01-05T10:00:00.000250)\n",
    "site-a_mongo.log": "1, DELETE (s1,C1, None, 2026-01-06T00:00:00)\n2, SET (s3,C1, C, 2026-01-0",
}


def test_named_queries_run_on_imported_text_files(lectern, tmp_path):
    text_by_table = {
        "articles": "the cats sat\nCats sat",
        "stop_lines": "the\r\n",
        "search_phrases": "dogs\ncats SAT\n",
    }
    for table, text in text_by_table.items():
        lectern(
            "import-table",
            table,
            write_files(tmp_path / table, {"1.txt": text}),
            tmp_path / "data",
        )
    assert lectern("query", "top_words", tmp_path / "data") == ["(cat,2)", "(sat,2)"]
    assert lectern("query", "phrase_search", tmp_path / "data") == ["(2,1.txt,2)"]
    with pytest.raises(SystemExit, match="unknown query"):
        lectern("query", "load_table", tmp_path / "data")


def test_text_logs_are_reconciled_and_merged(spark, lectern, tmp_path):
    log_dir = write_files(tmp_path / "logs", TEXT_LOGS)
    assert inputs.log(spark, str(log_dir)).select("entry_id").distinct().count() == 4
    lectern("reconcile", log_dir, tmp_path / "grades")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "grades")),
        [
            ("s2", "C1", "B", datetime(2026, 1, 5, 10, 0, 0, 250), "SQL"),
            ("s3", "C1", "C", None, "MONGO"),
        ],
    )
    lectern(
        "merge",
        tmp_path / "stores",
        "HIVE",
        "SQL",
        "--log",
        log_dir,
        "--merge-time",
        "2026-06-01",
    )
    assert lectern("get-grade", tmp_path / "stores", "HIVE", "s1", "C1") == [
        "(s1,C1,A,2026-06-01 00:00:00)"
    ]
    lectern(
        "merge-chain", tmp_path / "stores", "--log", log_dir, "--steps", "MONGO:HIVE"
    )
    assert lectern("get-grade", tmp_path / "stores", "MONGO", "s2", "C1") == [
        "(s2,C1,B,2026-06-01 00:00:00)"
    ]


def test_write_back_writes_merged_grades_to_configured_targets(
    spark, lectern, odd_tables, tmp_path
):
    targets = {
        "MONGO": {"format": "json", "options": {"path": str(tmp_path / "documents")}}
    }
    config_path = (
        write_files(tmp_path, {"targets.json": json.dumps(targets)}) / "targets.json"
    )
    lectern(
        "write-back",
        f"{odd_tables}/grade_rows.parquet",
        f"{odd_tables}/oplog.parquet",
        config_path,
    )
    actions = [
        row
        for row in collect_sorted_rows(run_sql(grades_sql.REPAIR_ACTIONS, odd_tables))
        if row[0] == "MONGO"
    ]
    assert_same_rows(
        spark.read.json(str(tmp_path / "documents")).select(KEY),
        [row[1:3] for row in actions],
    )


def test_stop_word_hits_are_printed(lectern, tmp_path):
    articles_dir = write_files(tmp_path / "articles", {"1.txt": "The cat and the hat"})
    stop_words_dir = write_files(
        tmp_path / "stop", {"list.txt": "the\r\n\r\n the \r\nof\r\n"}
    )
    assert lectern("stop-word-hits", articles_dir, stop_words_dir) == [
        "(the,2,1,1)",
        "(of,1,0,0)",
    ]


def test_merge_rejects_unknown_store(lectern, tmp_path):
    with pytest.raises(SystemExit):
        lectern("merge", tmp_path, "CACHE", "SQL")


def test_maintain_apply_writes_and_create_grade_table_commands(
    spark, lectern, odd_tables, tmp_path
):
    input_args = [
        "--rows",
        f"{odd_tables}/grade_rows.parquet",
        "--log",
        f"{odd_tables}/oplog.parquet",
    ]
    lectern("maintain", tmp_path / "a", "recover", *input_args)
    lectern("apply-writes", tmp_path / "b", "HIVE", "newest-day", *input_args)
    recovered_stores, updated_stores = (
        GradeStores(spark, str(tmp_path / name)) for name in "ab"
    )
    assert_same_rows(
        recovered_stores.all_rows(), run_sql(grades_sql.RECOVERED_GRADES, odd_tables)
    )
    assert_same_rows(
        updated_stores.rows("HIVE"),
        run_sql(grades_sql.GRADES_AFTER_LATEST_DAY, odd_tables),
    )
    lectern("create-grade-table", f"{odd_tables}/enrollments.parquet", tmp_path / "c")
    assert KeyedTable(spark, str(tmp_path / "c"), ROW_SCHEMA, KEY).read().count() > 0


def test_new_articles_are_assigned_to_saved_clusters_and_update_frequencies(
    spark, lectern, tmp_path
):
    articles_dir = write_files(
        tmp_path / "articles", {"1.txt": "cats", "2.txt": "dogs", "3.txt": "owls"}
    )
    new_articles_dir = write_files(tmp_path / "new", {"4.txt": "dog"})
    lectern(
        "cluster-articles",
        articles_dir,
        tmp_path / "model",
        tmp_path / "members",
        "--k",
        3,
    )
    lectern(
        "assign-clusters", new_articles_dir, tmp_path / "model", tmp_path / "placed"
    )
    dog_cluster = (
        spark.read.parquet(str(tmp_path / "members"))
        .where("file_name = '2.txt'")
        .first()
        .cluster
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "placed")), [("4.txt", dog_cluster, 0.0)]
    )
    lectern("update-frequencies", articles_dir, new_articles_dir, tmp_path / "df")
    frequency_table = KeyedTable(
        spark, str(tmp_path / "df"), "term string, df bigint", ["term"]
    )
    assert_same_rows(frequency_table.read(), [("cat", 1), ("dog", 2), ("owl", 1)])


def test_saved_pass_model_reproduces_scores(spark, lectern, odd_tables, tmp_path):
    enrollments_path = f"{odd_tables}/enrollments.parquet"
    lectern("train-pass-model", enrollments_path, tmp_path / "trained")
    lectern(
        "predict-passes",
        enrollments_path,
        tmp_path / "trained" / "model",
        tmp_path / "again",
    )
    assert_same_rows(
        *(
            spark.read.parquet(str(tmp_path / name))
            for name in ("again", "trained/scores")
        )
    )
