"""Test that a merge chain scans the input log a fixed number of times, regardless of chain length."""

from datetime import datetime

from pyspark.sql.functions import count

from lectern.functions.values import content_digest
from lectern.grades.merges import run_merge_chain
from lectern.grades.model import STORES, of_store
from lectern.grades.stores import GradeStores
from tests.support import assert_same_rows, with_read_counter, create_df

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 1, 2)


def test_input_log_is_scanned_twice_on_first_run_and_once_on_rerun(spark, tmp_path):
    entries = [
        (1, "SQL", 1, "SET", "a", "C", "A", EARLY),
        (2, "HIVE", 1, "SET", "a", "C", "B", LATE),
    ]
    for expected_scans in (2, 1):
        log, rows_read = with_read_counter(create_df(spark, "oplog", entries))
        rows = run_merge_chain(
            GradeStores(spark, str(tmp_path), log=log),
            [("HIVE", "SQL"), ("SQL", "HIVE")],
        )
        assert_same_rows(
            rows, [("HIVE", "a", "C", "A", EARLY), ("SQL", "a", "C", "B", LATE)]
        )
        assert rows_read.value == expected_scans * len(entries)


def test_handles_duplicates_nulls_unknown_stores_and_empty_log(spark, tmp_path):
    # These malformed entries are synthetic.
    entries = [
        *[(1, "SQL", 1, "SET", "a", "C", "A", None)] * 2,
        (2, "SQL", None, "SET", None, "C", "B", EARLY),
        (3, "SQL", 3, None, "a", "C", "F", LATE),
        (4, "SQL", 4, "SET", "a", "C", "", LATE),
        (5, None, 1, "DELETE", "a", "C", None, LATE),
        (90, "CACHE", 1, "DELETE", "a", "C", None, LATE),
    ]
    log = create_df(spark, "oplog", entries)
    stores = GradeStores(spark, str(tmp_path), log=log)
    assert run_merge_chain(stores, [("SQL", "MONGO")], "empty").isEmpty()
    rows = run_merge_chain(stores, [("HIVE", "SQL")])
    assert_same_rows(
        rows, [("HIVE", "a", "C", "A", None), ("HIVE", None, "C", "B", EARLY)]
    )
    assert_same_rows(
        stores.appended_entries("HIVE").select("entry_id", "sid"),
        [(93, None), (96, "a")],
    )
    for store in STORES:
        expected_stats = (
            of_store(log, store).agg(count("*"), content_digest(*log.columns)).first()
        )
        assert stores.given_log(store) == tuple(expected_stats)
