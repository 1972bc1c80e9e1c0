"""Test the parsers and order-dependent replays against a reference model that applies operations sequentially."""

from collections import Counter
from datetime import timedelta

import pytest

from lectern.grades import scripts
from lectern.grades.merges import RING_MERGES, DEFAULT_MERGE_CHAIN
from lectern.grades.running_stores import RunningStores
from lectern.grades.script_text import parse_script
from lectern.plans import grades
from lectern.sources.scratch import materialize
from lectern.sources.tables import load_table
from tests import store_model as model
from tests.store_model import EPOCH, STORES, Store
from tests.support import assert_same_rows, read_table_rows, write_tables


def merge_model_stores(data_dir: str, target: str, source: str) -> Store:
    store = Store(target, model.load_store_rows(data_dir, target))
    return store.merge(
        model.load_logged_writes(data_dir, source), lambda: grades.MERGE_TIME
    )


def test_parses_log_lines(spark, data_dir):
    expected = [
        (row.line_id, row.store, *model.parse_entry(row.line))
        for row in read_table_rows(data_dir, "oplog_lines")
    ]
    assert_same_rows(grades.oplog_parse(spark, data_dir), expected)


def test_parses_script_lines(spark, data_dir):
    expected = [
        (row.script_id, row.line_no, *command)
        for row, command in model.load_script_commands(data_dir)
    ]
    assert_same_rows(grades.script_parse(spark, data_dir), expected)


def test_converts_commands_to_numbered_log_lines(spark, data_dir):
    op_counts, expected = Counter(), []
    for row, (store, op, sid, course, grade, *_) in model.load_script_commands(
        data_dir
    ):
        if op in ("SET", "GET", "DELETE"):
            op_counts[row.script_id, store] += 1
            op_id = op_counts[row.script_id, store]
            line = (
                f"{op_id}, {op} ({sid},{course}, {grade}, {row.issued_at.isoformat()})"
            )
            expected.append((row.script_id, row.line_no, store, op_id, line))
    assert_same_rows(grades.script_to_oplog(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, target, source",
    [
        (grades.merge_into_document_store, "MONGO", "HIVE"),
        (grades.merge_into_relational_store, "SQL", "MONGO"),
        (grades.merge_into_warehouse_store, "HIVE", "SQL"),
    ],
)
def test_merge_applies_store_specific_rules(spark, data_dir, query, target, source):
    assert_same_rows(
        query(spark, data_dir), merge_model_stores(data_dir, target, source).table()
    )


def test_merge_logging_applies_store_specific_rules(spark, data_dir):
    expected = [
        (target, op_id, write.op, *write.key, write.grade, write.ts, write.entry_id)
        for target, source in RING_MERGES
        for op_id, write in enumerate(
            merge_model_stores(data_dir, target, source).log, 1
        )
    ]
    assert_same_rows(grades.merge_log_append(spark, data_dir), expected)


def test_changes_propagate_through_merge_chain(spark, data_dir):
    stores = model.build_uniform_stores(data_dir)
    for target, source in DEFAULT_MERGE_CHAIN:
        stores[target].merge(stores[source].log)
    expected = [(name, *row) for name, store in stores.items() for row in store.table()]
    assert_same_rows(grades.merge_chain(spark, data_dir), expected)


def test_rebuilds_store_from_text_logs(spark, data_dir):
    store = Store(None, oldest=EPOCH.isoformat())
    for name in ("HIVE", "SQL", "MONGO"):
        lines = sorted(
            (row.line_id, row.line)
            for row in read_table_rows(data_dir, "oplog_lines")
            if row.store == name
        )
        entries = filter(model.is_write, (model.parse_entry(line) for _, line in lines))
        store.merge(
            [
                model.to_write(e)
                for e in sorted(entries, key=lambda e: (e.op_id, e.ts or store.oldest))
            ]
        )
    assert_same_rows(grades.merge_from_log_files(spark, data_dir), store.table())


def test_finds_resurrected_keys(spark, data_dir):
    expected = []
    for name in STORES:
        writes = model.load_logged_writes(data_dir, name)
        latest_writes = {
            w.key: w
            for w in sorted(
                writes, key=lambda w: (w.ts or EPOCH, w.op, w.ts is not None)
            )
        }
        rows = Store(None).merge(writes).rows
        expected += [
            (name, *key, *row, latest_writes[key].ts)
            for key, row in rows.items()
            if latest_writes[key].op == "DELETE"
        ]
    assert_same_rows(grades.resurrected_keys(spark, data_dir), expected)


def test_ring_merges_converge(spark, data_dir):
    versions = {name: {} for name in STORES}
    for e in filter(model.is_write, read_table_rows(data_dir, "oplog")):
        version, key = (e.ts or EPOCH, e.store, e.op_id, e.entry_id, e.op), (
            e.sid,
            e.course,
        )
        versions[e.store][key] = max(version, versions[e.store].get(key, version))
    expected = []
    while not expected or any(
        num_updates for _, _, num_updates, _ in expected[-len(RING_MERGES) :]
    ):
        round_no = len(expected) // len(RING_MERGES) + 1
        for target, source in RING_MERGES:
            updates = {
                key: version
                for key, version in versions[source].items()
                if versions[target].get(key, ()) < version
            }
            versions[target] |= updates
            expected.append(
                (
                    round_no,
                    target,
                    len(updates),
                    sum(version[-1] == "SET" for version in versions[target].values()),
                )
            )
    assert_same_rows(grades.sync_until_converged(spark, data_dir), expected)


def test_scripts_under_store_specific_rules(spark, data_dir):
    stores, get_results = model.run_scripts(data_dir)
    table_rows = [
        (*store_key, *row[:-1])
        for store_key, store in stores.items()
        for row in store.table()
    ]
    assert_same_rows(grades.script_run(spark, data_dir), table_rows)
    assert_same_rows(grades.script_get_results(spark, data_dir), get_results)


def test_scripts_under_uniform_rules(spark, data_dir):
    stores, _ = model.run_scripts(data_dir, uniform=True)
    table_rows = [
        (*store_key, *row)
        for store_key, store in stores.items()
        for row in store.table()
    ]
    assert_same_rows(grades.script_run_uniform(spark, data_dir), table_rows)


def test_script_logs_use_reassigned_timestamps(spark, data_dir):
    stores, _ = model.run_scripts(data_dir)
    log_rows = [
        (*store_key, n, w.op, *w.key, w.grade, w.ts[1])
        for store_key, s in stores.items()
        for n, w in enumerate(s.log, 1)
    ]
    assert_same_rows(grades.script_operation_logs(spark, data_dir), log_rows)


def test_logs_and_get_results_under_uniform_rules(spark, odd_tables):
    stores, get_results = model.run_scripts(odd_tables, uniform=True)
    lines_df = load_table(spark, odd_tables, "script_lines")
    log_rows = [
        (*store_key, n, w.op, *w.key, w.grade, w.ts)
        for store_key, s in stores.items()
        for n, w in enumerate(s.log, 1)
    ]
    assert_same_rows(
        scripts.build_operation_logs(
            scripts.run_scripts(materialize(parse_script(lines_df)), uniform=True)
        ),
        log_rows,
    )
    assert_same_rows(scripts.answer_gets(lines_df, uniform=True), get_results)


def make_script_rows(lines: list[str]) -> list[tuple]:
    return [
        (1, n, EPOCH + timedelta(hours=n), line.format(n))
        for n, line in enumerate(lines, 1)
    ]


def test_script_supports_many_merges(spark, tmp_path):
    round_lines = [
        "1, SQL.SET(a, C1, G{})",
        "2, SQL.SET(a, C1, H{})",
        "3, SQL.SET(b, C1, G{})",
    ]
    round_lines += ["MONGO.MERGE(SQL)", "SQL.MERGE(MONGO)", "HIVE.MERGE(MONGO)"]
    test_scripts_under_uniform_rules(
        spark, write_tables(tmp_path, script_lines=make_script_rows(round_lines * 400))
    )


def test_get_results_do_not_materialize_exponentially_large_logs(spark, tmp_path):
    """The full logs would have trillions of entries.

    Each merge leaves the warehouse with the source log's last grade, which it propagates back with a new timestamp.
    """
    merges = ["HIVE.MERGE(SQL)", "SQL.MERGE(HIVE)"] * 30
    lines = [
        "1, HIVE.SET(a, C, A)",
        "2, SQL.SET(a, C, B)",
        *merges,
        "3, SQL.GET(a, C)",
        "4, HIVE.GET(a, C)",
    ]
    get_results_df = grades.script_get_results(
        spark, write_tables(tmp_path, script_lines=make_script_rows(lines))
    )
    assert_same_rows(
        get_results_df.select("store", "grade"), [("SQL", "B"), ("HIVE", "B")]
    )


def test_workload_runs_all_scripts_on_shared_stores(spark, small_tables):
    assert_same_rows(
        grades.workload_apply(spark, small_tables), model.run_workload(small_tables)[0]
    )


def test_applies_workload_in_consecutive_batches(spark, odd_tables_at_scale, tmp_path):
    lines_df, initial_df = (
        load_table(spark, odd_tables_at_scale, name)
        for name in ("script_lines", "grade_rows")
    )
    before_cutoff = "issued_at < TIMESTAMP_NTZ '2026-03-08 02:00:13'"
    for batch_df in (
        lines_df.where(before_cutoff),
        lines_df.where(f"NOT {before_cutoff}"),
    ):
        stores = RunningStores(spark, str(tmp_path), initial_df).apply(batch_df)
    rows, get_results = model.run_workload(odd_tables_at_scale)
    assert_same_rows(stores.rows(), rows)
    assert_same_rows(stores.answers().drop("step"), get_results)


def test_exports_merged_logs_as_lines(spark, data_dir):
    expected = []
    input_entries = sorted(
        read_table_rows(data_dir, "oplog"), key=lambda entry: entry.entry_id
    )
    for target, source in RING_MERGES:
        log = [
            (e.op_id, e.op, e.sid, e.course, e.grade, e.ts)
            for e in input_entries
            if e.store == target
        ]
        log += [
            (n, w.op, *w.key, w.grade, w.ts)
            for n, w in enumerate(merge_model_stores(data_dir, target, source).log, 1)
        ]
        lines = [
            f"{op_id}, {op} ({sid},{course}, {grade}, {ts.isoformat() if ts else ''})"
            for op_id, op, sid, course, grade, ts in log
            if op in ("SET", "GET", "DELETE")
        ]
        expected += [
            (target, n, grades.LOG_FILES[target], line)
            for n, line in enumerate(lines, 1)
        ]
    assert_same_rows(grades.merged_log_export(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [grades.workload_apply, grades.merged_log_export, grades.script_run]
)
def test_empty_tables_return_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_merges_latest_day_into_bucketed_table(spark, data_dir):
    latest_day = max(
        entry.ts.date()
        for entry in read_table_rows(data_dir, "oplog")
        if entry.store == "HIVE" and entry.ts
    )
    log = [
        write
        for write in model.load_logged_writes(data_dir, "HIVE")
        if write.ts and write.ts.date() == latest_day
    ]
    expected = Store("MONGO", model.load_store_rows(data_dir, "MONGO")).merge(log)
    assert_same_rows(grades.merge_newest_day(spark, data_dir), expected.table())
