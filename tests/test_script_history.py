"""Test random, merge-heavy scripts against a reference model that applies operations sequentially."""

import random
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from lectern.grades import scripts
from lectern.grades.script_text import parse_script
from lectern.session import MIN_SPLIT_ROWS, session_settings
from lectern.sources.scratch import materialize
from lectern.sources.tables import load_table
from tests import store_model as model
from tests.store_model import EPOCH, STORES
from tests.support import assert_same_rows, get_physical_plan, write_tables

parametrize_rules = pytest.mark.parametrize(
    "uniform", [False, True], ids=["own rules", "uniform rules"]
)


def generate_script_lines(rng: random.Random, ops: list[str]) -> list[str]:
    """Generate lines that run each operation on a random store, followed by a GET on that store."""
    lines = []
    for op in ops:
        store = rng.choice(STORES)
        source = rng.choice(STORES)
        grade = rng.choice("AABC")
        lines.append(
            f"{store}.MERGE({source})"
            if op == "MERGE"
            else f"1, {store}.{op}(s, C, {grade})"
        )
        lines.append(f"1, {store}.GET(s, C)")
    return lines


def write_scripts(
    output_dir, rng: random.Random, lines_by_script: list[list[str]]
) -> str:
    """Write the scripts to a table with timestamps that are sometimes tied or out of order."""
    rows = [
        (script_id, n, EPOCH + timedelta(hours=n // 2 + rng.randrange(8)), line)
        for script_id, lines in enumerate(lines_by_script)
        for n, line in enumerate(lines, 1)
    ]
    return write_tables(output_dir, script_lines=rows)


def check_answers(spark, data_dir: str, uniform: bool) -> None:
    get_results_df = scripts.answer_gets(
        load_table(spark, data_dir, "script_lines"), uniform
    )
    assert_same_rows(get_results_df, model.run_scripts(data_dir, uniform)[1])


def check_tables_and_logs(spark, data_dir: str, uniform: bool) -> None:
    stores, _ = model.run_scripts(data_dir, uniform)
    entries = scripts.run_scripts(
        materialize(parse_script(load_table(spark, data_dir, "script_lines"))), uniform
    )
    table_rows = [
        (*store_key, *row)
        for store_key, store in stores.items()
        for row in store.table()
    ]
    log_rows = [
        (*store_key, n, w.op, *w.key, w.grade, w.ts)
        for store_key, s in stores.items()
        for n, w in enumerate(s.log, 1)
    ]
    for actual, expected in (
        (scripts.build_final_tables(entries), table_rows),
        (scripts.build_operation_logs(entries), log_rows),
    ):
        assert_same_rows(
            actual, [(*rest, ts if uniform else ts[1]) for *rest, ts in expected]
        )


@parametrize_rules
@pytest.mark.parametrize(
    "check, count", [(check_answers, 3000), (check_tables_and_logs, 300)]
)
def test_folded_histories_match_model(spark, tmp_path, check, count, uniform):
    rng = random.Random(0)
    ops_by_script = [
        rng.choices(
            ["SET", "DELETE", "MERGE"], [rng.random(), rng.random() / 2, 1], k=22
        )
        for _ in range(count)
    ]
    check(
        spark,
        write_scripts(
            tmp_path, rng, [generate_script_lines(rng, ops) for ops in ops_by_script]
        ),
        uniform,
    )


@pytest.mark.parametrize(
    "check, uniform",
    [
        (check_answers, False),
        (check_tables_and_logs, False),
        (check_tables_and_logs, True),
    ],
)
def test_histories_exceeding_fold_limit_match_model(spark, tmp_path, check, uniform):
    rng = random.Random(1)
    ops_by_script = [
        rng.choices(["SET", "SET", "DELETE"], k=rng.randrange(12)) + ["MERGE"] * 4
        for _ in range(1000)
    ]
    data_dir = write_scripts(
        tmp_path,
        rng,
        [
            generate_script_lines(rng, rng.sample(ops, len(ops)))
            for ops in ops_by_script
        ],
    )
    with session_settings(spark, {scripts.MAX_FOLD_ENTRIES.name: 3}):
        check(spark, data_dir, uniform)


def test_hot_key_is_segmented_without_python_udfs(spark, tmp_path):
    rng = random.Random(2)
    plans = []
    original_write = DataFrameWriter.parquet
    first, second, third = (
        generate_script_lines(rng, rng.choices(["SET", "SET", "DELETE"], k=2000))
        for _ in range(3)
    )
    data_dir = write_scripts(
        tmp_path, rng, [[*first, "HIVE.MERGE(SQL)", *second, "SQL.MERGE(HIVE)", *third]]
    )

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with session_settings(spark, {MIN_SPLIT_ROWS.name: 100}), mock.patch.object(
        DataFrameWriter, "parquet", record_plan_and_write
    ):
        check_tables_and_logs(spark, data_dir, uniform=False)
    assert any("_cuts" in plan for plan in plans)
    assert not any(
        node in plan for plan in plans for node in ("EvalPython", "InArrow", "InPandas")
    )
