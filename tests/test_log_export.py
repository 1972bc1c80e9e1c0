"""Test that log export avoids unnecessary materialization, shuffles and scans."""

from unittest import mock

from pyspark.sql import DataFrameWriter

from lectern.grades import merges
from lectern.grades.log_export import export_logs
from lectern.grades.model import STORES
from lectern.grades.stores import GradeStores
from lectern.session import session_settings
from lectern.sources import text_files
from lectern.sources.growing_text import LINES_PER_FILE
from tests.support import (
    assert_same_rows,
    with_read_counter,
    create_df,
    get_physical_plan,
    read_output_lines,
    write_files,
)


def test_export_writes_without_shuffle_and_verifies_without_materializing(
    spark, tmp_path
):
    sids = {"SQL": ["a", "b"], "MONGO": ["c", "broken\n", "d"], "HIVE": ["e", "f", "g"]}
    entries = [
        (store, n, "SET", sid, "C", "A", None)
        for store, store_sids in sids.items()
        for n, sid in enumerate(store_sids, 1)
    ]
    log = create_df(spark, "oplog", [(n, *entry) for n, entry in enumerate(entries)])
    stores = GradeStores(spark, str(tmp_path / "stores"), log=log)
    plans = []
    original_write = DataFrameWriter.text
    for source in ("MONGO", "HIVE"):
        merges.merge(stores, "SQL", source)

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with session_settings(spark, {LINES_PER_FILE.name: 3}), mock.patch.object(
        DataFrameWriter, "text", record_plan_and_write
    ):
        with mock.patch.object(
            text_files, "materialize", wraps=text_files.materialize
        ) as materialize_spy:
            export_logs(stores, {"SQL": str(tmp_path / "out")})
    assert read_output_lines(tmp_path / "out") == [
        f"{n}, SET ({sid},C, A, )" for n, sid in zip("1213123", "abcdefg")
    ]
    assert len(list((tmp_path / "out").glob("part-*"))) == 3
    assert len(plans) == 1 and "Exchange" not in plans[0] and not materialize_spy.called


def test_files_match_lines_detects_mismatches_across_input_splits(spark, tmp_path):
    folder = write_files(
        tmp_path / "text", {"1.txt": "a\nb\nb\na\nc\nd\n", "2.txt": "e\n"}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 7}):
        for letters in ("abbacde", "baabcde", "abbacd", "abbacdef"):
            lines = create_df(spark, "line_no long, line string", enumerate(letters, 1))
            assert text_files.files_match_lines(str(folder), lines) == (
                letters == "abbacde"
            )


def test_export_shares_input_log_scans_across_stores(spark, tmp_path):
    entries = [
        (n, store, n, op, "a", "C", "A", None)
        for store in STORES
        for n, op in enumerate(["SET", "PUT"])
    ]
    log, rows_read = with_read_counter(create_df(spark, "oplog", entries))
    stores = GradeStores(spark, str(tmp_path / "stores"), log=log)
    assert sum(map(stores.log_size, STORES)) == len(entries)
    rows_read.value = 0
    assert export_logs(
        stores, {store: str(tmp_path / store) for store in STORES}
    ).count() == len(STORES)
    assert rows_read.value <= 3 * len(entries)


def test_export_preserves_lines_and_reject_reasons_for_duplicate_null_and_malformed_entries(
    spark, large_scale_plans, tmp_path
):
    # These malformed entries are synthetic.
    entries = [
        *[(1, "SQL", 1, "SET", "a", "C", "A", None)] * 2,
        *[(2, "SQL", 2, None, "a", "C", "A", None)] * 2,
        (3, "SQL", None, "GET", None, "C", None, None),
        (4, None, 1, "SET", "b", "C", "B", None),
        (5, "MONGO", 1, "SET", "broken\n", "C", "B", None),
    ]
    stores = GradeStores(
        spark, str(tmp_path / "stores"), log=create_df(spark, "oplog", entries)
    )
    merges.merge(stores, "SQL", "MONGO")
    lines = export_logs(stores, {store: str(tmp_path / store) for store in STORES})
    expected = ["1, SET (a,C, A, )", "1, SET (a,C, A, )", "None, )"]
    assert_same_rows(
        lines, [("SQL", n, "SQL", line) for n, line in enumerate(expected, 1)]
    )
    assert read_output_lines(tmp_path / "SQL") == expected
    reasons_by_store = {
        "SQL": ["line_break", "unknown_op", "unknown_op"],
        "MONGO": ["line_break"],
        "HIVE": [],
    }
    for store, reasons in reasons_by_store.items():
        quarantine = spark.read.parquet(
            str(tmp_path / store / "_quarantine" / "export=1")
        )
        assert_same_rows(
            quarantine.select("store", "reject_reason"),
            [(store, reason) for reason in reasons],
        )
