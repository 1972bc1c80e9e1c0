"""Test write-back to JSON files, a catalog table and the embedded Derby database that ships with Spark."""

from datetime import datetime

import pytest

from lectern.grades.external import (
    DocumentTarget,
    RelationalTarget,
    WarehouseTarget,
    write_back,
)
from lectern.grades.model import ROW_COLUMNS, STORES
from tests.support import assert_same_rows, create_df

OLD = datetime(2026, 1, 1)
NEW = datetime(2026, 2, 1, 0, 0, 0, 500)
STORED_SIDS = ["changed", "deleted", "kept"]
WRITES = [
    ("SET", "changed", "C", "B", NEW),
    ("DELETE", "deleted", "C", None, NEW),
    ("SET", "o'new", "C", "C", None),
    ("SET", "raced", "C", "D", NEW),
]


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        "grade_rows",
        [(store, sid, "C", "A", OLD) for store in STORES for sid in STORED_SIDS],
    )


@pytest.fixture
def log(spark):
    return create_df(
        spark, "oplog", [(n, "SQL", n, *write) for n, write in enumerate(WRITES)]
    )


def test_relational_target_applies_changes_and_preserves_newer_rows(
    spark, rows, log, tmp_path
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    target = RelationalTarget(
        "jdbc:derby:memory:write_back;create=true", "grades", rows_per_transaction=2
    )
    target.execute(
        spark,
        "CREATE TABLE grades"
        " (sid VARCHAR(255), course VARCHAR(255), grade VARCHAR(10), ts VARCHAR(32), PRIMARY KEY (sid, course))",
        *[
            f"INSERT INTO grades VALUES ('{sid}', 'C', 'A', '{OLD.isoformat()}')"
            for sid in STORED_SIDS
        ],
        "INSERT INTO grades VALUES ('raced', 'C', 'F', '2026-03-01T00:00:00')",
    )
    for _ in range(2):
        write_back(rows, log, {"SQL": target})
    assert_same_rows(
        spark.read.jdbc(target.url, "grades").drop("course"),
        [
            ("changed", "B", NEW.isoformat()),
            ("kept", "A", OLD.isoformat()),
            ("o'new", "C", None),
            ("raced", "F", "2026-03-01T00:00:00"),
        ],
    )


def test_document_target_writes_deletes_as_tombstones(spark, rows, log, tmp_path):
    write_back(rows, log, {"MONGO": DocumentTarget({"path": str(tmp_path)}, "json")})
    documents_df = spark.read.json(str(tmp_path)).select("sid", "grade", "deleted")
    assert_same_rows(
        documents_df, [(sid, grade, op == "DELETE") for op, sid, _, grade, _ in WRITES]
    )


def test_document_target_preserves_newer_concurrent_write(spark, rows, log, tmp_path):
    (tmp_path / "live.json").write_text(
        '{"sid": "raced", "course": "C", "grade": "F", "ts": "2026-03-01T00:00:00"}'
    )
    for _ in range(2):
        write_back(
            rows, log, {"MONGO": DocumentTarget({"path": str(tmp_path)}, "json")}
        )
    documents_df = spark.read.json(str(tmp_path)).select("sid", "grade")
    assert_same_rows(
        documents_df,
        [("changed", "B"), ("deleted", None), ("o'new", "C"), ("raced", "F")],
    )


def test_warehouse_target_points_catalog_table_at_updated_data(
    spark, rows, log, tmp_path
):
    hive_df = rows.where("store = 'HIVE'").select(ROW_COLUMNS)
    hive_df.write.saveAsTable("live_grades", "parquet", path=str(tmp_path / "first"))
    for _ in range(2):
        write_back(rows, log, {"HIVE": WarehouseTarget("live_grades", str(tmp_path))})
    grades_df = spark.table("live_grades").select("sid", "grade")
    assert_same_rows(
        grades_df, [("changed", "B"), ("kept", "A"), ("o'new", "C"), ("raced", "D")]
    )
