"""Test the persisted output of grade jobs, including interruptions and reruns. Malformed lines are synthetic."""

from datetime import datetime

import pytest

from lectern.grades import jobs, log_export, merges, tombstones, workload
from lectern.grades.log_text import read_log_files
from lectern.grades.model import KEY, ROW_COLUMNS, ROW_SCHEMA
from lectern.grades.reconcile import compact, get_current_grades
from lectern.grades.running_stores import RunningStores
from lectern.grades.stores import GradeStores
from lectern.plans import grades_sql
from lectern.sources.keyed import KeyedTable
from lectern.sources.locations import Location
from lectern.sources.tables import load_table, read_table
from lectern.sources.versioned import VersionedFolder
from tests import store_model as model
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    stopping,
    read_table_rows,
    read_output_lines,
    write_files,
    write_tables,
)

SCRIPT = """1, HIVE.SET(s1, C1, A)
2, HIVE.SET(s1, C1, B)

3, HIVE.GET(s1, C1)
4, CACHE.GET(s1, C1)
SQL.MERGE(HIVE)
1, SQL.GET(s1, C1)
"""


@pytest.fixture
def open_stores(spark, odd_tables, tmp_path):
    """Return a factory that reopens the same stores, simulating a job restart."""
    rows = load_table(spark, odd_tables, "grade_rows")
    log = load_table(spark, odd_tables, "oplog")
    return lambda: GradeStores(spark, str(tmp_path / "stores"), rows, log)


def test_runs_scripts_from_files(spark, lectern, tmp_path):
    scripts = write_files(tmp_path / "in", {"demo.in": SCRIPT})
    output = tmp_path / "out"
    with stopping(Location, "rename_to"):
        lectern("run-scripts", scripts, output)
    lectern("run-scripts", scripts, output)
    tables, logs, rejected = (
        spark.read.parquet(str(output / name))
        for name in ("tables", "logs", "rejected")
    )
    assert_same_rows(
        tables.select("script_id", "store", "grade"),
        [("demo.in", "HIVE", "A"), ("demo.in", "SQL", "B")],
    )
    merged_log = logs.where("store = 'SQL'").select("op_id", "op", "grade")
    assert_same_rows(merged_log, [(1, "SET", "A"), (2, "SET", "B"), (3, "GET", None)])
    assert_same_rows(rejected, [("demo.in", 5, "4, CACHE.GET(s1, C1)", "bad_store")])
    assert lectern("script-answers", scripts) == [
        "(demo.in,4,HIVE,s1,C1,A)",
        "(demo.in,7,SQL,s1,C1,B)",
    ]


def test_script_is_applied_exactly_once_to_populated_stores(
    spark, odd_tables, open_stores
):
    lines = load_table(spark, odd_tables, "script_lines")
    with pytest.raises(ValueError, match="one script"):
        workload.apply_script(open_stores(), lines)
    with stopping(VersionedFolder, "commit", after_calls=4):
        workload.apply_script(open_stores(), lines.where("script_id = 5"))
    answers, rejected = workload.apply_script(
        open_stores(), lines.where("script_id = 5")
    )

    initial = model.build_uniform_stores(odd_tables)
    stores = {
        name: model.Store(name, store.rows, store.log)
        for name, store in initial.items()
    }
    script = [
        (row, command)
        for row, command in model.load_script_commands(odd_tables)
        if row.script_id == 5
    ]
    expected_answers = model.run_script(stores, script, lambda row: row.issued_at)
    assert_same_rows(
        answers.drop("script_id"), [answer[1:] for answer in expected_answers]
    )
    assert_same_rows(
        open_stores().all_rows(),
        [(name, *row) for name in stores for row in stores[name].table()],
    )
    for name, store in stores.items():
        op_ids = [
            row.op_id
            for row in open_stores()
            .appended_entries(name)
            .orderBy("entry_id")
            .collect()
        ]
        assert op_ids == list(range(1, len(store.log) - len(initial[name].log) + 1))
    assert rejected.count() == sum(bool(command.reject_reason) for _, command in script)


def test_store_state_persists_between_scripts(lectern, tmp_path):
    scripts = write_files(
        tmp_path / "in", {"first.in": SCRIPT, "second.in": "1, SQL.GET(s1, C1)"}
    )
    assert len(lectern("apply-script", tmp_path / "stores", scripts / "first.in")) == 2
    assert lectern("apply-script", tmp_path / "stores", scripts / "second.in") == [
        "(second.in,1,SQL,s1,C1,B)"
    ]


def test_modified_script_with_same_name_is_reapplied(spark, lectern, tmp_path):
    for grade in "ABAA":
        script = write_files(
            tmp_path / "in",
            {"daily.in": f"1, SQL.SET(s1, C1, {grade})\n2, SQL.GET(s1, C1)"},
        )
        assert lectern("apply-script", tmp_path / "stores", script) == [
            f"(daily.in,2,SQL,s1,C1,{grade})"
        ]
        lectern("log-scripts", script, tmp_path / "logs")
    assert read_log_files(spark, str(tmp_path / "logs")).count() == 6
    stores = GradeStores(spark, str(tmp_path / "stores"))
    assert (
        stores.rows("SQL").first().grade == "A"
        and stores.appended_entries("SQL").count() == 6
    )


def test_workload_reapplies_reverted_script(spark, tmp_path):
    for grade in "ABAA":
        lines = [(1, 1, datetime(2026, 1, 1), f"1, SQL.SET(s1, C1, {grade})")]
        lines.append((1, 2, datetime(2026, 1, 2), "2, SQL.GET(s1, C1)"))
        stores = RunningStores(spark, str(tmp_path)).apply(
            create_df(spark, "script_lines", lines)
        )
    assert [row.grade for row in stores.answers().orderBy("step").collect()] == [
        "A",
        "B",
        "A",
    ]
    assert_same_rows(stores.rows().select("store", "grade"), [("SQL", "A")])


def test_same_named_scripts_in_different_folders_are_isolated(lectern, tmp_path):
    write_files(tmp_path / "mon", {"run.in": "1, SQL.SET(s1, C1, A)"})
    write_files(tmp_path / "tue", {"run.in": "1, SQL.GET(s1, C1)"})
    assert lectern("script-answers", tmp_path) == ["(tue/run.in,1,SQL,s1,C1,)"]


def test_workload_applies_each_script_version_once(spark, lectern, tmp_path):
    scripts = write_files(tmp_path / "in", {"daily.in": SCRIPT})
    with stopping(VersionedFolder, "commit", after_calls=1):
        lectern("apply-workload", tmp_path / "stores", scripts)
    for _ in range(2):
        lectern("apply-workload", tmp_path / "stores", scripts)
    write_files(scripts, {"daily.in": "MONGO.MERGE(SQL)\n1, MONGO.GET(s1, C1)"})
    lectern(
        "apply-workload", tmp_path / "stores", scripts, "--snapshot", tmp_path / "out"
    )
    rows, answers, rejected = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("rows", "answers", "rejected")
    )
    for table in (rows, answers):
        assert_same_rows(
            table.select("store", "grade"), [(store, "B") for store in model.STORES]
        )
    assert_same_rows(rejected, [("daily.in", 5, "4, CACHE.GET(s1, C1)", "bad_store")])


def test_log_files_are_mapped_to_a_store_or_rejected(spark, tmp_path):
    store_by_file = {
        "oplog_hive.log": "HIVE",
        "oplog_mongo.log": "MONGO",
        "oplog_mysql.log": "SQL",
    }
    store_by_file |= {"MongoDB.log": "MONGO", "oplog.sql.log": "SQL"}
    logs = write_files(tmp_path / "logs", {name: name for name in store_by_file})
    assert_same_rows(
        read_log_files(spark, str(logs)).select("line", "store"), store_by_file.items()
    )
    for invalid_name in ("archive.sql", "hive_to_sql.log"):
        with pytest.raises(ValueError, match=invalid_name):
            read_log_files(
                spark, str(write_files(tmp_path / invalid_name, {invalid_name: "line"}))
            )
    configured_paths = {
        "MONGO": str(tmp_path / "archive.sql"),
        "HIVE": str(tmp_path / "missing.log"),
    }
    assert_same_rows(read_log_files(spark, configured_paths), [(1, "MONGO", "line")])


def test_merges_replaced_log_of_same_length(lectern, tmp_path):
    for grade, day in [("A", 1), ("B", 2)]:
        write_files(
            tmp_path, {"any.txt": f"1, SET (s1,C1, {grade}, 2026-01-0{day}T00:00:00)"}
        )
        lectern(
            "merge",
            tmp_path / "stores",
            "MONGO",
            "SQL",
            "--log",
            f"SQL={tmp_path}/any.txt",
        )
    assert lectern("get-grade", tmp_path / "stores", "MONGO", "s1", "C1") == [
        "(s1,C1,B,2026-01-02 00:00:00)"
    ]


def test_export_completes_on_rerun_and_never_overwrites(spark, lectern, tmp_path):
    entries = [
        ("SET", "s1", ""),
        ("UPDATE", "s2", "A"),
        ("SET", "s\n3", "A"),
        ("GET", "s4", None),
    ]
    rows = [
        (n, "SQL", 7, op, sid, "C", grade, None)
        for n, (op, sid, grade) in enumerate(entries)
    ]
    log = create_df(spark, "oplog", rows)
    stores = GradeStores(spark, str(tmp_path / "stores"), log=log)
    paths = {"SQL": str(tmp_path / "out.log")}
    with stopping(Location, "rename_to"):
        log_export.export_logs(stores, paths)
    for _ in range(2):
        log_export.export_logs(stores, paths)
    assert read_output_lines(tmp_path / "out.log") == [
        "7, SET (s1,C, , )",
        "7, GET (s4,C, None, )",
    ]
    quarantine = spark.read.parquet(str(tmp_path / "out.log" / "_quarantine"))
    assert_same_rows(
        quarantine.select("entry_id", "reject_reason"),
        [(1, "unknown_op"), (2, "line_break")],
    )
    with pytest.raises(RuntimeError, match="does not hold"):
        lectern("export-logs", tmp_path / "stores", f"SQL={paths['SQL']}")
    with pytest.raises(ValueError, match="unknown store"):
        lectern("exchange", tmp_path / "stores", "--export-to", "CACHE=anywhere")


def test_export_appends_new_entries_incrementally(spark, tmp_path):
    def export(*ops: str) -> None:
        log = create_df(
            spark,
            "oplog",
            [(n, "SQL", n, op, "s", "C", "A", None) for n, op in enumerate(ops, 1)],
        )
        log_export.export_logs(
            GradeStores(spark, str(tmp_path / "stores"), log=log),
            {"SQL": str(tmp_path / "out")},
        )

    export("SET", "UPDATE")
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "out").glob("part-*")
    }
    export("SET", "UPDATE", "GET", "PATCH")
    with pytest.raises(RuntimeError, match="does not hold"):
        export("GET", "SET", "SET")
    assert read_output_lines(tmp_path / "out") == [
        "1, SET (s,C, A, )",
        "3, GET (s,C, A, )",
    ]
    assert mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "_quarantine")).select("entry_id"),
        [(2,), (4,)],
    )


def test_tombstone_purge_preserves_results_and_is_idempotent(
    spark, lectern, small_tables, tmp_path
):
    inputs = [f"{small_tables}/{name}.parquet" for name in ("oplog", "grade_rows")]
    output = tmp_path / "out"
    with stopping(Location, "rename_to", after_calls=1):
        lectern("purge-tombstones", *inputs, output)
    assert not output.exists()
    lectern("purge-tombstones", *inputs, output)
    purged = {
        row[:2]
        for row in spark.read.parquet(f"{output}/tombstones").where("purged").collect()
    }
    log = read_table(spark, "oplog", f"{output}/logs.parquet").select(
        load_table(spark, small_tables, "oplog").columns
    )
    retained = [
        e
        for e in read_table_rows(small_tables, "oplog")
        if not (model.is_write(e) and (e.sid, e.course) in purged)
    ]
    assert purged
    assert_same_rows(log, [tuple(vars(entry).values()) for entry in retained])

    rows = load_table(spark, small_tables, "grade_rows")
    purged_tables = write_tables(
        tmp_path, oplog=collect_sorted_rows(log), grade_rows=collect_sorted_rows(rows)
    )
    for sql in (grades_sql.CURRENT_GRADES, grades_sql.REPAIR_ACTIONS):
        assert_same_rows(run_sql(sql, purged_tables), run_sql(sql, small_tables))
    assert tombstones.find_tombstones(log, rows).where("purged").isEmpty()
    stores = model.build_uniform_stores(purged_tables)
    remaining_keys = {name: purged & set(store.rows) for name, store in stores.items()}
    for target, source in merges.DEFAULT_MERGE_CHAIN * 2:
        assert (
            purged & set(stores[target].merge(stores[source].log).rows)
            == remaining_keys[target]
        )


def test_tombstone_is_retained_while_a_store_is_lagging_or_idle(spark):
    def make_entry(store: str, op: str, sid: str, day: int) -> tuple:
        return store, 1, op, sid, "C", "A", datetime(2026, 1, day)

    entries = [
        make_entry("SQL", "DELETE", sid, 5) for sid in ("gone", "logged", "held")
    ] + [make_entry("SQL", "SET", "gone", 1)]
    entries += [
        make_entry("HIVE", "SET", "logged", 2),
        make_entry("HIVE", "DELETE", "recent", 7),
        make_entry("SQL", "SET", "x", 9),
    ]
    log = create_df(
        spark,
        "oplog",
        [
            (n, *row)
            for n, row in enumerate([*entries, make_entry("MONGO", "SET", "x", 8)])
        ],
    )
    rows = create_df(spark, "grade_rows", [("MONGO", "held", "C", "A", None)])
    tombstones_df = tombstones.find_tombstones(log, rows).drop("course", "deleted_at")
    retained = [
        ("logged", ["HIVE"], False, 0),
        ("held", ["MONGO"], False, 0),
        ("recent", [], False, 0),
    ]
    assert_same_rows(tombstones_df, [("gone", [], True, 2), *retained])
    assert (
        tombstones.find_tombstones(log.where("store != 'MONGO'"), rows)
        .where("purged")
        .isEmpty()
    )


def test_append_command_logs_appends_only_new_scripts(spark, tmp_path):
    def make_script(script_id: int) -> list[tuple]:
        return [
            (script_id, n, datetime(2026, 1, script_id), f"9, SQL.SET(s{n}, C1, A)")
            for n in range(1, 12)
        ]

    logs = str(tmp_path / "logs")
    jobs.append_command_logs(create_df(spark, "script_lines", make_script(3)), logs)
    all_scripts = create_df(
        spark, "script_lines", make_script(10) + make_script(3) + make_script(2)
    )
    with stopping(Location, "rename_to"):
        jobs.append_command_logs(all_scripts, logs)
    assert jobs.append_command_logs(all_scripts, logs).count() == 22
    assert jobs.append_command_logs(all_scripts, logs).count() == 0
    expected = [
        f"{n}, SET (s{n},C1, A, 2026-01-{day:02}T00:00:00)"
        for day in (3, 2, 10)
        for n in range(1, 12)
    ]
    assert_same_rows(
        read_log_files(spark, logs),
        [(n, "SQL", line) for n, line in enumerate(expected, 1)],
    )


def test_rebuild_store_tolerates_missing_log(spark, lectern, tmp_path):
    logs = {
        "hive.log": "2, DELETE (s1,C1, None, 2026-03)\n1, SET (s1,C1, A, 2026-02)\ngarbage\n",
        "mongo.log": "1, SET (s1,C1, B, 2026-01)\n2, SET (s1,C1, C, 2026-01)\n3, SET (s2,C1, D\n",
    }
    lectern(
        "rebuild-store",
        write_files(tmp_path / "logs", logs),
        tmp_path / "table",
        tmp_path / "out",
    )
    assert read_output_lines(tmp_path / "out" / "log") == [
        "1, SET (s1,C1, A, 2026-02)",
        "2, DELETE (s1,C1, None, 2026-03)",
        "3, SET (s1,C1, B, 2026-01)",
        "4, SET (s2,C1, D, )",
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")),
        [(3, "HIVE", "garbage", "few_fields")],
    )
    assert read_log_files(spark, str(tmp_path / "nowhere")).count() == 0

    lectern("parse-logs", tmp_path / "logs", tmp_path / "parsed")
    assert (
        spark.read.parquet(str(tmp_path / "parsed" / "outcome=accepted")).count() == 5
    )
    assert (
        spark.read.parquet(str(tmp_path / "parsed" / "outcome=quarantined"))
        .first()
        .line
        == "garbage"
    )


def test_restarted_merge_is_idempotent(lectern, odd_tables, open_stores, tmp_path):
    input_args = [
        "--rows",
        f"{odd_tables}/grade_rows.parquet",
        "--log",
        f"{odd_tables}/oplog.parquet",
    ]
    with stopping(VersionedFolder, "commit"):
        lectern("merge", tmp_path / "stores", "SQL", "MONGO", *input_args)
    assert not open_stores().table("SQL").exists
    for _ in range(2):
        lectern("merge", tmp_path / "stores", "SQL", "MONGO", *input_args)
    expected = model.Store("SQL", model.load_store_rows(odd_tables, "SQL")).merge(
        model.load_logged_writes(odd_tables, "MONGO")
    )
    assert_same_rows(open_stores().rows("SQL"), expected.table())
    assert open_stores().appended_entries("SQL").count() == len(expected.log)
    assert (
        open_stores().all_logs().groupBy("entry_id").count().where("count > 1").count()
        == 0
    )
    sid, course, *_ = expected.table()[0]
    assert len(lectern("get-grade", tmp_path / "stores", "SQL", sid, course)) == 1


def test_merge_reruns_when_source_has_new_entries(spark, tmp_path):
    def make_stores(*entries: tuple) -> GradeStores:
        log = [
            (entry_id, store, 1, "SET", f"s{entry_id}", "C1", "A", None)
            for entry_id, store in entries
        ]
        return GradeStores(spark, str(tmp_path), log=create_df(spark, "oplog", log))

    merges.merge(make_stores((1, "SQL"), (90, "HIVE")), "SQL", "HIVE")
    assert (
        merges.merge(make_stores((1, "SQL"), (90, "HIVE")), "MONGO", "SQL").count() == 2
    )
    assert (
        merges.merge(
            make_stores((1, "SQL"), (90, "HIVE"), (2, "SQL")), "MONGO", "SQL"
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    "target, source, complaint",
    [
        ("CACHE", "SQL", "unknown store"),
        ("SQL", "mongo", "unknown store"),
        ("SQL", "SQL", "itself"),
        ("HIVE", "SQL", "merge time"),
    ],
)
def test_rejects_invalid_merges(open_stores, target, source, complaint):
    with pytest.raises(ValueError, match=complaint):
        merges.merge(open_stores(), target, source)


def test_interrupted_chain_resumes_at_first_incomplete_merge(odd_tables, open_stores):
    chain = [("HIVE", "SQL"), ("MONGO", "HIVE")]
    with stopping(VersionedFolder, "commit", after_calls=1):
        merges.run_merge_chain(open_stores(), chain)
    merges.run_merge_chain(open_stores(), chain)
    expected = model.build_uniform_stores(odd_tables)
    for target, source in chain:
        initial_size = len(expected[target].log)
        appended = expected[target].merge(expected[source].log).log[initial_size:]
        assert open_stores().table(target).folder.version == 1
        assert_same_rows(
            open_stores().appended_entries(target).select("op_id", "op", *ROW_COLUMNS),
            [
                (n, write.op, *write.key, write.grade, write.ts)
                for n, write in enumerate(appended, 1)
            ],
        )


@pytest.mark.parametrize(
    "job", [jobs.upsert, jobs.insert_if_absent, jobs.update_existing]
)
def test_bulk_writes_are_persisted_and_idempotent(open_stores, job):
    result = collect_sorted_rows(job(open_stores(), "SQL").select(ROW_COLUMNS))
    assert_same_rows(open_stores().table("SQL").read(), result)
    job(open_stores(), "SQL")
    assert_same_rows(open_stores().table("SQL").read(), result)


def test_daily_batch_overwrites_only_affected_partitions(spark, tmp_path):
    rows = create_df(spark, ROW_SCHEMA, [(f"s{n}", "C1", "A", None) for n in range(4)])
    table = KeyedTable(
        spark, str(tmp_path / "HIVE"), ROW_SCHEMA, KEY, buckets=31
    ).create_if_absent(rows)
    unaffected_files = {
        name for sid in ("s2", "s3") for name in table.get(sid, "C1").inputFiles()
    }
    log = [
        (1, "HIVE", 1, "DELETE", "s0", "C1", None, datetime(2026, 5, 4)),
        (2, "HIVE", 2, "SET", "s1", "C1", "B", datetime(2026, 5, 4, 23)),
        (3, "HIVE", 3, "SET", "s2", "C1", "F", datetime(2026, 5, 3, 23)),
    ]
    stores = GradeStores(spark, str(tmp_path), log=create_df(spark, "oplog", log))
    updated_df = jobs.apply_newest_day(stores, "HIVE")
    assert_same_rows(
        updated_df.select("sid", "grade"), [("s1", "B"), ("s2", "A"), ("s3", "A")]
    )
    assert (
        len(unaffected_files) == 2
        and set(updated_df.inputFiles()) & set(table.read().inputFiles())
        == unaffected_files
    )
    assert stores.table("HIVE").get("s0", "C1").inputFiles() == []


def test_interrupted_recovery_leaves_committed_tables_readable(open_stores):
    committed_rows = collect_sorted_rows(jobs.delete(open_stores()))
    with stopping(VersionedFolder, "commit"):
        jobs.recover(open_stores())
    assert_same_rows(open_stores().all_rows(), committed_rows)


def test_repair_is_idempotent(open_stores):
    assert jobs.repair(open_stores()).count() > 0
    assert jobs.repair(open_stores()).count() == 0


def test_converged_stores_match_reconciled_grades(odd_tables, open_stores):
    with pytest.raises(RuntimeError, match="still disagree"):
        jobs.sync_until_converged(open_stores(), ring=[("HIVE", "SQL")])
    jobs.sync_until_converged(open_stores())
    assert_same_rows(
        open_stores().rows("MONGO"),
        run_sql(grades_sql.CURRENT_GRADES, odd_tables).drop_columns("store"),
    )


def test_reconciling_compacted_per_store_logs_matches_full_log(
    spark, odd_tables, tmp_path
):
    log = load_table(spark, odd_tables, "oplog")
    compacted_logs = [
        compact(log.where(log.store == store)).select(log.columns)
        for store in model.STORES
    ]
    assert_same_rows(
        jobs.write_reconciled(compacted_logs, str(tmp_path / "out")),
        get_current_grades(log),
    )


def test_create_grade_table_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        candidates = jobs.create_grade_table(
            load_table(spark, odd_tables, "enrollments"), str(tmp_path)
        )
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, KEY)
    assert_same_rows(
        table.read(),
        candidates.where("status = 'loaded'").selectExpr(*KEY, "grade", "NULL"),
    )
    assert_same_rows(
        table.journal("quarantine", candidates.schema),
        candidates.where("status != 'loaded'"),
    )
