"""Test that merges, lookups and comparisons on large bucketed stores avoid unnecessary I/O and shuffles."""

import os
import re
from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from lectern.grades import healing, jobs, merges, reconcile
from lectern.grades.commands import apply_changes
from lectern.grades.model import KEY, ROW_SCHEMA, STORES
from lectern.grades.stores import GradeStores
from lectern.session import session_settings
from lectern.sources.buckets import ROW_GROUP_ROWS
from lectern.sources.keyed import BATCH_KEYS, KeyedTable
from lectern.sources.lookups import MAX_FILTER_KEYS, finding
from lectern.sources.scratch import materialize
from lectern.sources.versioned import VersionedFolder
from tests import store_model as model
from tests.support import assert_same_rows, create_df, get_physical_plan, stopping

NUM_ROWS = 70_000
KEY_SCHEMA = "sid string, course string"
CHANGE_SCHEMA = f"op string, {ROW_SCHEMA}"


def create_even_students_df(spark) -> DataFrame:
    ids_df = spark.range(0, 2 * NUM_ROWS, 2).selectExpr(
        "format_string('s%06d', id) AS sid"
    )
    return ids_df.selectExpr(
        "sid", "'C' AS course", "'A' AS grade", "TIMESTAMP_NTZ '2026-01-02' AS ts"
    )


def get_plan_paths(df: DataFrame) -> list[list[str]]:
    """Return the operator lines from each scan in the physical plan up to the root."""
    stack, paths = [], []
    for line in get_physical_plan(df).splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        stack = [(level, text) for level, text in stack if level < depth] + [
            (depth, line[depth:])
        ]
        if "Scan" in line:
            paths.append([text for _, text in reversed(stack)])
    return paths


def assert_buckets_are_not_shuffled(df: DataFrame) -> None:
    [path] = [
        path
        for path in get_plan_paths(df)
        if "lectern_" in path[0] and "Bucketed: true" in path[0]
    ]
    assert any("Join" in line for line in path) and not any(
        "Exchange" in line for line in path
    )


@pytest.fixture
def stores(spark, tmp_path) -> GradeStores:
    grades_df = create_even_students_df(spark).selectExpr(
        f"explode(array{tuple(STORES)}) AS store", "*"
    )
    return GradeStores(spark, str(tmp_path / "the stores' 100%"), grades_df)


def test_small_merge_avoids_shuffle_and_rewrites_only_affected_buckets(spark, stores):
    original_files = set(stores.loaded_table("MONGO").read().inputFiles())
    writes = [
        ("SET", 2, 3),
        ("SET", 4, 1),
        ("DELETE", 6, 3),
        ("SET", 7, 1),
        ("DELETE", 8, 3),
        ("SET", 8, 1),
    ]
    log = [
        model.Write(op, (f"s{n:06d}", "C"), "B", datetime(2026, 1, day), None)
        for op, n, day in writes
    ]
    oplog_df = create_df(
        spark,
        "oplog",
        [(n, "SQL", n, w.op, *w.key, w.grade, w.ts) for n, w in enumerate(log)],
    )
    initial_state = {
        (sid, course): (grade, ts)
        for sid, course, grade, ts in stores.rows("MONGO").collect()
    }
    original_stage = VersionedFolder.stage

    def stage_with_shuffle_check(folder: VersionedFolder, df: DataFrame, *args):
        if "op_id" not in df.columns:
            assert_buckets_are_not_shuffled(df)
        return original_stage(folder, df, *args)

    with mock.patch.object(VersionedFolder, "stage", stage_with_shuffle_check):
        merged_df = merges.merge(
            GradeStores(spark, stores.path, log=oplog_df), "MONGO", "SQL"
        )
    assert_same_rows(merged_df, model.Store("MONGO", initial_state).merge(log).table())
    assert (
        len(original_files) == len(merged_df.inputFiles()) == 32
        and len(original_files - set(merged_df.inputFiles())) <= 4
    )
    assert not spark.catalog.listTables(pattern="lectern_*")


def test_sizing_buckets_by_batch_keys_limits_rewritten_files(spark, stores):
    changes_df = create_df(
        spark,
        CHANGE_SCHEMA,
        [("DELETE", f"s{n:06d}", "C", None, None) for n in range(0, 120, 2)],
    )
    with session_settings(spark, {BATCH_KEYS.name: 60}):
        table = stores.loaded_table("HIVE")
    original_files = set(table.read().inputFiles())
    table.merge(changes_df, apply_changes)
    assert (
        len(original_files) == 256
        and len(original_files - set(table.read().inputFiles())) <= 60
    )
    assert table.read().count() == NUM_ROWS - 60


def test_large_lookup_uses_bucketed_join(spark, stores):
    keys_df = spark.range(3000).selectExpr(
        "format_string('s%06d', id % 1000) AS sid", "'C' AS course"
    )
    with finding(stores.loaded_table("SQL"), materialize(keys_df)) as matched_df:
        assert_buckets_are_not_shuffled(matched_df)
        assert_same_rows(
            matched_df, create_even_students_df(spark).where("sid < 's001000'")
        )


def test_small_lookup_skips_row_groups_without_matching_keys(spark, tmp_path):
    def look_up(*student_numbers: int) -> tuple[list[str], int]:
        keys_df = create_df(
            spark,
            KEY_SCHEMA,
            [*[(f"s{n:06d}", "C") for n in student_numbers], (None, "C")],
        )
        with finding(table, keys_df) as matched_df:
            rows = matched_df.collect()
            leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
        return (
            sorted(row.sid for row in rows),
            leaves.head().metrics().apply("numOutputRows").value(),
        )

    with session_settings(
        spark, {ROW_GROUP_ROWS.name: 500, "spark.sql.adaptive.enabled": False}
    ):
        table = KeyedTable(
            spark, str(tmp_path), ROW_SCHEMA, KEY, buckets=2
        ).create_if_absent(create_even_students_df(spark))
        assert pq.ParquetFile(next(tmp_path.rglob("*.parquet"))).num_row_groups > 60
        # Each missing key is within some row group's min/max range, so only the Bloom filters can rule it out.
        missing_numbers = range(101, 2 * NUM_ROWS, 4000)
        assert look_up(*missing_numbers) == ([], 0)
        assert look_up(10, 70_000, *missing_numbers) == (
            ["s000010", "s070000"],
            2 * 500,
        )


@pytest.mark.parametrize("filter_keys", [256, 0], ids=["filtered", "joined"])
def test_convergence_check_skips_buckets_with_matching_digests(
    spark, stores, filter_keys
):
    def run_convergence_check() -> tuple[DataFrame, int]:
        with mock.patch.object(
            KeyedTable, "read", autospec=True, side_effect=KeyedTable.read
        ) as read_spy:
            with session_settings(spark, {MAX_FILTER_KEYS.name: filter_keys}):
                result_df = jobs.check_convergence(GradeStores(spark, stores.path))
        return result_df, sum(
            32 if call.args[1] is None else len(call.args[1])
            for call in read_spy.call_args_list
        )

    assert jobs.check_convergence(stores).isEmpty()
    initial_mismatches_df, buckets_read = run_convergence_check()
    assert initial_mismatches_df.isEmpty() and buckets_read == 0

    changes_by_store = {
        "HIVE": [
            ("SET", "s000002", "C", None, None),
            ("SET", "s000004", "C", "A", None),
        ],
        "SQL": [
            ("DELETE", "s000006", "C", None, None),
            ("SET", "s000007", "C", "", None),
        ],
    }
    for store, rows in changes_by_store.items():
        stores.table(store).merge(create_df(spark, CHANGE_SCHEMA, rows), apply_changes)
    mismatches_df, buckets_read = run_convergence_check()
    assert_same_rows(mismatches_df, reconcile.find_store_mismatches(stores.all_rows()))
    assert mismatches_df.count() == 3 and buckets_read <= 4 + 3 * 3


def test_repair_propagates_latest_rows_and_deletes_and_resumes_after_interruption(
    spark, lectern, stores
):
    old_ts = datetime(2026, 1, 2)
    new_ts = datetime(2026, 1, 3)
    changes = [
        ("SET", "s000002", "C", "B", new_ts),
        *[("DELETE", sid, "C", None, None) for sid in ("s000004", "s000006")],
    ]
    stores.loaded_table("SQL").merge(
        create_df(spark, CHANGE_SCHEMA, changes), apply_changes
    )
    original_files = {
        store: set(stores.loaded_table(store).read().inputFiles()) for store in STORES
    }
    # The second DELETE is no newer than the other stores' rows.
    deletes = [
        (n, "SQL", n, "DELETE", f"s{n:06d}", "C", None, ts)
        for n, ts in ((4, new_ts), (6, old_ts))
    ]
    with stopping(VersionedFolder, "commit", after_calls=1):
        healing.repair_stores(
            GradeStores(spark, stores.path, log=create_df(spark, "oplog", deletes))
        )
    healing.repair_stores(
        stores := GradeStores(
            spark, stores.path, log=create_df(spark, "oplog", deletes)
        )
    )

    repair_actions = [
        ("s000002", "C", "update", "A", "B", new_ts),
        ("s000004", "C", "delete", "A", None, new_ts),
    ]
    expected = [
        (store, *action) for store in ("HIVE", "MONGO") for action in repair_actions
    ]
    assert_same_rows(
        healing.read_repair_history(stores),
        [*expected, ("SQL", "s000006", "C", "insert", None, "A", old_ts)],
    )
    assert (
        reconcile.find_store_mismatches(stores.all_rows()).isEmpty()
        and stores.rows("HIVE").count() == NUM_ROWS - 1
    )
    assert all(
        0 < len(original_files[store] - set(stores.rows(store).inputFiles())) <= 2
        for store in STORES
    )
    assert lectern("heal", stores.path) == []


def test_relative_path_is_not_resolved_against_warehouse_dir(spark, tmp_path):
    table = KeyedTable(spark, os.path.relpath(tmp_path / "rows"), ROW_SCHEMA, KEY)
    for sid in "ab":
        table.merge(
            create_df(spark, CHANGE_SCHEMA, [("SET", sid, "C", "A", None)]),
            apply_changes,
        )
    assert_same_rows(
        KeyedTable(spark, str(tmp_path / "rows"), ROW_SCHEMA, KEY).read().select("sid"),
        zip("ab"),
    )
