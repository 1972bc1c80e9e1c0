"""Jobs that persist the results of the grade operators. If interrupted, each table is unchanged or fully written."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lectern.grades import commands, reconcile, scripts
from lectern.grades.healing import read_mismatched_ranges
from lectern.grades.merges import RING_MERGES
from lectern.grades.model import KEY, ROW_SCHEMA, STORES, Merges, of_store
from lectern.grades.ring import synchronise
from lectern.grades.script_text import (
    build_command_log,
    parse_script,
    find_changed_scripts,
)
from lectern.grades.stores import GradeStores
from lectern.operators.joins import null_safe_join, union_all
from lectern.session import run_concurrently
from lectern.sources.keyed import KeyedTable
from lectern.sources.locations import Location
from lectern.sources.lookups import finding
from lectern.sources.outputs import publish_table, publishing
from lectern.sources.scratch import materialize


def write_parsed(
    lines: DataFrame, parse: Callable[[DataFrame], DataFrame], output: str
) -> DataFrame:
    """Parse log or script lines in one pass into ``output/outcome=accepted`` and ``output/outcome=quarantined``.

    Only quarantined lines keep their text. Returns both kinds.
    """
    is_rejected = col("reject_reason").isNotNull()
    outcome = when(is_rejected, "quarantined").otherwise("accepted")
    parsed = parse(lines).withColumns(
        {"line": when(is_rejected, col("line")), "outcome": outcome}
    )
    return publish_table(parsed, output, "outcome").drop("outcome")


def write_script_run(lines: DataFrame, output: str, uniform: bool = False) -> DataFrame:
    """Run scripts, publish ``tables``, ``logs`` and ``rejected`` lines under ``output``, and return the tables."""
    spark = lines.sparkSession
    with publishing(spark, output) as staging_dir:
        parsed = materialize(parse_script(lines))
        entries = scripts.run_scripts(parsed, uniform)
        tables = scripts.build_final_tables(entries)
        rejected = parsed.where("reject_reason IS NOT NULL").select(
            "script_id", "line_no", "line", "reject_reason"
        )
        run_concurrently(
            spark,
            partial(tables.write.parquet, f"{staging_dir}/tables", partitionBy="store"),
            lambda: scripts.build_operation_logs(entries).write.parquet(
                f"{staging_dir}/logs", partitionBy="store"
            ),
            partial(rejected.write.parquet, f"{staging_dir}/rejected"),
        )
    return (
        spark.read.schema(tables.schema)
        .parquet(f"{output}/tables")
        .select(tables.columns)
    )


def append_command_logs(lines: DataFrame, log_dir: str) -> DataFrame:
    """Append the commands of scripts not yet logged to the stores' text logs, and return the appended entries.

    A modified script is treated as new. Each batch is published as a directory ``append-<n>``, partitioned by
    store, together with the ids and digests of its scripts. ``read_log_files`` reads all batches as three logs.
    """
    spark = lines.sparkSession
    batches = [
        name for name in Location(spark, log_dir).names() if name.startswith("append-")
    ]
    logged_scripts = (
        spark.read.parquet(*[f"{log_dir}/{name}/_scripts/ids" for name in batches])
        if batches
        else None
    )
    lines, new_scripts = find_changed_scripts(lines, logged_scripts)
    entries = materialize(
        build_command_log(materialize(parse_script(lines).drop("line")))
    )
    if not entries.isEmpty():
        log_lines = entries.orderBy("store", "script_id", "op_id").select(
            "store", "log_line"
        )
        with publishing(
            spark, f"{log_dir}/append-{len(batches) + 1:09d}"
        ) as staging_dir:
            log_lines.write.partitionBy("store").text(staging_dir)
            new_scripts.write.parquet(f"{staging_dir}/_scripts/ids")
    return entries


def create_grade_table(enrollments: DataFrame, path: str) -> DataFrame:
    """Load a keyed grade table from the registry, creating it if absent, and return every candidate's status.

    Candidates that violate a constraint go to the ``quarantine`` journal. Both writes are idempotent.
    """
    table = KeyedTable(enrollments.sparkSession, path, ROW_SCHEMA, KEY)
    candidates = commands.validate_load_candidates(enrollments)
    valid = candidates.where("status = 'loaded'").withColumn(
        "ts", lit(None).cast("timestamp_ntz")
    )
    rejected = candidates.where("status != 'loaded'")
    new_rejects = null_safe_join(
        rejected,
        table.journal("quarantine", rejected.schema),
        rejected.columns,
        "left_anti",
    )
    table.insert_new(valid, {"quarantine": new_rejects})
    table.check_unique()
    return candidates


def upsert(stores: GradeStores, store: str) -> DataFrame:
    """Upsert a store's logged SETs into its table. Returns every row with its ``action``."""
    result = materialize(commands.upsert(stores.rows(store), stores.log(store)))
    _upsert_rows(stores.loaded_table(store), result.where("action != 'kept'"))
    return result


def insert_if_absent(stores: GradeStores, store: str) -> DataFrame:
    """Apply a store's logged SETs to its table as inserts only. Returns every row with its ``action``."""
    result = materialize(
        commands.insert_if_absent(stores.rows(store), stores.log(store))
    )
    stores.loaded_table(store).insert_new(result.where("action = 'inserted'"))
    return result


def update_existing(stores: GradeStores, store: str) -> DataFrame:
    """Apply a store's logged SETs to its table as updates only. Returns every row with an ``updated`` flag."""
    result = materialize(
        commands.update_existing(stores.rows(store), stores.log(store))
    )
    _upsert_rows(stores.loaded_table(store), result.where("updated"))
    return result


def apply_newest_day(stores: GradeStores, store: str) -> DataFrame:
    """Apply the latest day's writes to a store's table, overwriting only the affected partitions."""
    changes = materialize(commands.get_latest_day_changes(stores.log(store)))
    stores.loaded_table(store).merge(changes, commands.apply_changes)
    return stores.rows(store)


def delete(stores: GradeStores) -> DataFrame:
    """Apply each store's logged DELETEs to its table."""
    stores.replace_tables(
        lambda store: commands.delete(stores.rows(store), stores.log(store))
    )
    return stores.all_rows()


def recover(stores: GradeStores) -> DataFrame:
    """Bring each store's table up to date by replaying its own log."""
    recovered = materialize(commands.recover_rows(stores.all_rows(), stores.all_logs()))
    stores.replace_tables(partial(of_store, recovered))
    return stores.all_rows()


def repair(stores: GradeStores) -> DataFrame:
    """Bring every store up to date with all logs, verify the result, and return the actions taken."""
    winning_writes = materialize(
        reconcile.get_winning_writes(stores.all_logs()).select(*KEY, "grade", "ts")
    )
    actions = materialize(
        reconcile.plan_repair_actions(stores.all_rows(), winning_writes)
    )
    changes = reconcile.actions_to_changes(actions)
    stores.replace_tables(
        lambda store: commands.apply_changes(
            stores.rows(store), of_store(changes, store)
        )
    )
    _require_empty(
        reconcile.plan_repair_actions(stores.all_rows(), winning_writes),
        "the repair left an action open",
    )
    return actions


def sync_until_converged(stores: GradeStores, ring: Merges = RING_MERGES) -> DataFrame:
    """Propagate the logs' latest writes around a ring until convergence, and return the progress of each round.

    The stores' tables are overwritten with their final state and verified to be consistent.
    """
    tables, progress = synchronise(stores.all_logs(), ring)
    stores.replace_tables(tables.get)
    _require_empty(
        reconcile.find_store_mismatches(stores.all_rows()), "the stores still disagree"
    )
    return progress


def check_convergence(stores: GradeStores) -> DataFrame:
    """Run ``reconcile.find_store_mismatches`` on the stores' tables, using their hash trees to prune the scan.

    Only key ranges whose stored digests differ are read, so no rows are read if the stores are consistent.
    """
    return reconcile.find_store_mismatches(read_mismatched_ranges(stores))


def answer_requests(stores: GradeStores, log: DataFrame) -> DataFrame:
    """Run ``commands.lookup`` on the stores' tables, reading only the data needed for the GETs in ``log``."""

    def read_requested_rows(store: str) -> DataFrame:
        with finding(
            stores.loaded_table(store), of_store(log, store).where("op = 'GET'")
        ) as rows:
            return materialize(rows)

    return commands.lookup(
        _union_by_store(
            run_concurrently(
                stores.spark, *[partial(read_requested_rows, store) for store in STORES]
            )
        ),
        log,
    )


def write_reconciled(logs: list[DataFrame], output: str) -> DataFrame:
    """Reconcile any number of logs and write the current grade of every key."""
    return publish_table(reconcile.get_current_grades(union_all(logs)), output)


def _union_by_store(tables: list[DataFrame]) -> DataFrame:
    return union_all(
        rows.withColumn("store", lit(store))
        for store, rows in zip(STORES, tables, strict=True)
    )


def _upsert_rows(table: KeyedTable, rows: DataFrame) -> None:
    table.merge(rows.withColumn("op", lit("SET")), commands.apply_changes)


def _require_empty(violations: DataFrame, message: str) -> None:
    for example in violations.take(1):
        raise RuntimeError(f"{message}, for example {example}")
