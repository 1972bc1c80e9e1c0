"""CLI commands for the grade stores.

``stores`` is the root directory of the store tables. They are initialized from ``rows``, a Parquet table, and from
``log``, a Parquet table or text logs: a directory of files named after their stores, or ``SQL=a.log,MONGO=b.log``.
"""

import json
import sys
from datetime import datetime
from pathlib import Path
from typing import Literal

from pyspark.sql import SparkSession

from lectern.cli import inputs
from lectern.grades import (
    external,
    healing,
    jobs,
    log_export,
    merges,
    tombstones,
    workload,
)
from lectern.grades.log_text import parse_log
from lectern.grades.model import validate_stores
from lectern.grades.running_stores import RunningStores
from lectern.grades.script_text import parse_script
from lectern.grades.scripts import answer_gets
from lectern.sources.outputs import print_rows, publish_table, publishing
from lectern.sources.tables import read_table

Store = Literal["HIVE", "MONGO", "SQL"]
_DEFAULT_MERGE_STEPS = [
    f"{target}:{source}" for target, source in merges.DEFAULT_MERGE_CHAIN
]


def parse_logs(spark: SparkSession, logs: str, output: str) -> None:
    """Parse text logs into a typed table, and quarantine the malformed lines."""
    jobs.write_parsed(inputs.log_lines(spark, logs), parse_log, output)


def parse_scripts(spark: SparkSession, scripts: str, output: str) -> None:
    """Validate command scripts, and quarantine the rejected lines."""
    jobs.write_parsed(inputs.script_lines(spark, scripts), parse_script, output)


def run_scripts(
    spark: SparkSession, scripts: str, output: str, uniform: bool = False
) -> None:
    """Run each script against three empty stores; write the final tables, the logs and the rejected lines."""
    jobs.write_script_run(inputs.script_lines(spark, scripts), output, uniform)


def script_answers(spark: SparkSession, scripts: str, uniform: bool = False) -> None:
    """Print the result of each GET command in the scripts."""
    print_rows(
        answer_gets(inputs.script_lines(spark, scripts), uniform).orderBy(
            "script_id", "line_no"
        )
    )


def apply_script(
    spark: SparkSession,
    stores: str,
    script: str,
    rows: str | None = None,
    log: str | None = None,
) -> None:
    """Apply one script to persistent stores; print its rejected lines and GET results."""
    grade_stores = inputs.open_stores(spark, stores, rows, log)
    results_df, rejected_df = workload.apply_script(
        grade_stores, inputs.script_lines(spark, script)
    )
    print_rows(rejected_df.orderBy("line_no"), sys.stderr)
    print_rows(results_df.orderBy("line_no"))


def apply_workload(
    spark: SparkSession,
    stores: str,
    scripts: str,
    rows: str | None = None,
    snapshot: str | None = None,
) -> None:
    """Apply all new and modified scripts to last-writer-wins stores, and optionally copy the stores to SNAPSHOT."""
    running_stores = RunningStores(spark, stores, inputs.grade_rows(spark, rows)).apply(
        inputs.script_lines(spark, scripts)
    )
    if snapshot:
        with publishing(spark, snapshot) as staging_dir:
            for table_reader in (
                running_stores.rows,
                running_stores.answers,
                running_stores.rejected,
            ):
                table_reader().write.parquet(f"{staging_dir}/{table_reader.__name__}")


def export_logs(
    spark: SparkSession, stores: str, paths: list[str], log: str | None = None
) -> None:
    """Export full store logs as text to paths given as STORE=PATH, or append missing entries to existing exports."""
    log_export.export_logs(
        inputs.open_stores(spark, stores, None, log),
        dict(path.partition("=")[::2] for path in paths),
    )


def log_scripts(spark: SparkSession, scripts: str, logs: str) -> None:
    """Append the commands of new scripts to the stores' text logs."""
    jobs.append_command_logs(inputs.script_lines(spark, scripts), logs)


def rebuild_store(spark: SparkSession, logs: str, table: str, output: str) -> None:
    """Rebuild a lost store's table from text logs; write its new log and the malformed lines under OUTPUT."""
    merges.rebuild_from_text(inputs.log_lines(spark, logs), table, output)


def reconcile(spark: SparkSession, logs: list[str], output: str) -> None:
    """Write the last-writer-wins grade for each key across any number of logs."""
    jobs.write_reconciled([inputs.log(spark, path) for path in logs], output)


def create_grade_table(spark: SparkSession, enrollments: str, table: str) -> None:
    """Create a keyed grade table if it does not exist, and populate it from the registry."""
    jobs.create_grade_table(read_table(spark, "enrollments", enrollments), table)


def merge(
    spark: SparkSession,
    stores: str,
    target: Store,
    source: Store,
    rows: str | None = None,
    log: str | None = None,
    merge_time: datetime | None = None,
) -> None:
    """Replay the source's log on the target using the target's merge rules. The merge time defaults to now."""
    merges.merge(
        inputs.open_stores(spark, stores, rows, log),
        target,
        source,
        merge_time or datetime.now(),
    )


def exchange(
    spark: SparkSession,
    stores: str,
    rows: str | None = None,
    log: str | None = None,
    merge_time: datetime | None = None,
    export_to: list[str] = (),
) -> None:
    """Merge each given log into the next store in the ring, and export the logs to each STORE=PATH in EXPORT_TO."""
    validate_stores(*[path.partition("=")[0] for path in export_to])
    merges.run_concurrent_merges(
        inputs.open_stores(spark, stores, rows, log),
        merges.RING_MERGES,
        merge_time or datetime.now(),
    )
    if export_to:
        export_logs(spark, stores, export_to, log)


def merge_chain(
    spark: SparkSession,
    stores: str,
    rows: str | None = None,
    log: str | None = None,
    steps: list[str] = _DEFAULT_MERGE_STEPS,
    name: str = "chain",
) -> None:
    """Run TARGET:SOURCE merges in order, resuming the chain with the same name if it was interrupted."""
    merges.run_merge_chain(
        inputs.open_stores(spark, stores, rows, log),
        [step.partition(":")[::2] for step in steps],
        name,
    )


def apply_writes(
    spark: SparkSession,
    stores: str,
    store: Store,
    how: Literal["upsert", "insert", "update", "newest-day"],
    rows: str | None = None,
    log: str | None = None,
) -> None:
    """Apply one store's logged writes to its table in bulk."""
    write_handlers = {
        "upsert": jobs.upsert,
        "insert": jobs.insert_if_absent,
        "update": jobs.update_existing,
        "newest-day": jobs.apply_newest_day,
    }
    write_handlers[how](inputs.open_stores(spark, stores, rows, log), store)


def maintain(
    spark: SparkSession,
    stores: str,
    task: Literal["delete", "recover", "repair", "sync"],
    rows: str | None = None,
    log: str | None = None,
) -> None:
    """For every store: apply logged DELETEs, replay its own log, catch up with all logs, or sync until converged."""
    task_handlers = {
        "delete": jobs.delete,
        "recover": jobs.recover,
        "repair": jobs.repair,
        "sync": jobs.sync_until_converged,
    }
    task_handlers[task](inputs.open_stores(spark, stores, rows, log))


def get_grade(
    spark: SparkSession, stores: str, store: Store, sid: str, course: str
) -> None:
    """Look up one key in a store's table and print its row, if it exists."""
    print_rows(
        inputs.open_stores(spark, stores, None, None).table(store).get(sid, course)
    )


def answer_requests(
    spark: SparkSession,
    stores: str,
    requests: str,
    output: str,
    rows: str | None = None,
) -> None:
    """Write the results of the GETs in the REQUESTS log, reading only the partitions that can contain their keys."""
    publish_table(
        jobs.answer_requests(
            inputs.open_stores(spark, stores, rows, None), inputs.log(spark, requests)
        ),
        output,
    )


def check_convergence(
    spark: SparkSession, stores: str, output: str, rows: str | None = None
) -> None:
    """Write the keys on which the stores diverge, reading only the ranges whose stored digests differ."""
    publish_table(
        jobs.check_convergence(inputs.open_stores(spark, stores, rows, None)), output
    )


def heal(
    spark: SparkSession, stores: str, rows: str | None = None, log: str | None = None
) -> None:
    """Repair divergent stores, reading only the ranges whose digests differ, and print action counts per store."""
    actions_df = healing.repair_stores(inputs.open_stores(spark, stores, rows, log))
    print_rows(actions_df.groupBy("store", "action").count().orderBy("store", "action"))


def purge_tombstones(spark: SparkSession, log: str, rows: str, output: str) -> None:
    """Write the logs without keys whose deletion has propagated to all stores, and report every deleted key."""
    tombstones.purge(inputs.log(spark, log), inputs.grade_rows(spark, rows), output)


def write_back(spark: SparkSession, rows: str, log: str, targets: str) -> None:
    """Write missing changes from the logs to the live databases configured in the local JSON file TARGETS."""
    target_classes = {
        "HIVE": external.WarehouseTarget,
        "MONGO": external.DocumentTarget,
        "SQL": external.RelationalTarget,
    }
    target_configs = json.loads(Path(targets).read_text())
    validate_stores(*target_configs)
    targets_by_store = {
        store: target_classes[store](**config)
        for store, config in target_configs.items()
    }
    external.write_back(
        inputs.grade_rows(spark, rows), inputs.log(spark, log), targets_by_store
    )
