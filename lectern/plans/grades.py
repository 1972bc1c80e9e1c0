"""Queries over the tables ``grade_rows``, ``oplog``, ``oplog_lines`` and ``script_lines``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lectern.grades import (
    audits,
    commands,
    healing,
    jobs,
    merges,
    reconcile,
    scripts,
    tombstones,
)
from lectern.grades.log_export import export_logs
from lectern.grades.log_text import parse_log
from lectern.grades.model import of_store
from lectern.grades.running_stores import RunningStores
from lectern.grades.script_text import parse_script
from lectern.grades.stores import GradeStores
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import materialize, new_scratch_path
from lectern.sources.tables import load_table, repartition_small_scan

MERGE_TIME = datetime(2026, 6, 1)
LOG_FILES = {
    "HIVE": "oplog_hive.log",
    "MONGO": "oplog_mongo.log",
    "SQL": "oplog_mysql.log",
}
CUTOFFS = [datetime(2026, month, 1) for month in (2, 3, 4)]


def oplog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text logs into typed entries, with an error reason for each malformed line."""
    lines = repartition_small_scan(load_table(spark, data_dir, "oplog_lines"))
    return jobs.write_parsed(lines, parse_log, new_scratch_path(spark, "entries")).drop(
        "line"
    )


def script_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scripts into typed commands, with an error reason for each rejected line."""
    parsed = jobs.write_parsed(
        _load_script_lines(spark, data_dir),
        parse_script,
        new_scratch_path(spark, "commands"),
    )
    return parsed.drop("issued_at", "line")


def script_to_oplog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert script commands to numbered lines in each store's log."""
    return jobs.append_command_logs(
        _load_script_lines(spark, data_dir), new_scratch_path(spark, "logs")
    )


def script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each script with store-specific rules and return the resulting tables."""
    return jobs.write_script_run(
        _load_script_lines(spark, data_dir), new_scratch_path(spark, "run")
    ).drop("ts")


def script_run_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each script with the same timestamp rule for all stores and return the resulting tables."""
    return jobs.write_script_run(
        _load_script_lines(spark, data_dir),
        new_scratch_path(spark, "run"),
        uniform=True,
    )


def script_get_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every GET in the scripts."""
    return scripts.answer_gets(_load_script_lines(spark, data_dir))


def script_operation_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the operation log for each script and store, including GETs and entries added by merges."""
    parsed = materialize(parse_script(_load_script_lines(spark, data_dir)).drop("line"))
    return scripts.build_operation_logs(scripts.run_scripts(parsed))


def workload_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all script lines to the three stores in the order they were issued and return the resulting rows."""
    stores = RunningStores(
        spark, new_scratch_path(spark, "stores"), _load_grade_rows(spark, data_dir)
    )
    return stores.apply(_load_script_lines(spark, data_dir)).rows()


def merge_into_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the warehouse store's log into the document store, applying only newer writes."""
    return merges.merge(_create_stores(spark, data_dir), "MONGO", "HIVE")


def merge_into_relational_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the document store's log into the relational store, leaving rows with a null timestamp unchanged."""
    return merges.merge(_create_stores(spark, data_dir), "SQL", "MONGO")


def merge_into_warehouse_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the relational store's log into the warehouse store, always overwriting a grade that differs."""
    return merges.merge(_create_stores(spark, data_dir), "HIVE", "SQL", MERGE_TIME)


def merge_newest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest day of the warehouse store's log into the document store's bucketed table."""
    log = _filter_latest_day(of_store(_load_oplog(spark, data_dir), "HIVE"))
    stores = GradeStores(
        spark, new_scratch_path(spark, "stores"), _load_grade_rows(spark, data_dir), log
    )
    stores.loaded_table("MONGO")
    return merges.merge(stores, "MONGO", "HIVE")


def merge_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one merge into each store and return the entries appended to the logs."""
    return merges.run_concurrent_merges(
        _create_stores(spark, data_dir), merges.RING_MERGES, MERGE_TIME
    ).drop("entry_id", "commit_no")


def merged_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one merge into each store, then export the logs as text and return their lines."""
    stores = _create_stores(spark, data_dir)
    log_dir = new_scratch_path(spark, "logs")
    merges.run_concurrent_merges(stores, merges.RING_MERGES, MERGE_TIME)
    return export_logs(
        stores,
        {store: f"{log_dir}/{file_name}" for store, file_name in LOG_FILES.items()},
    )


def merge_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default chain of five merges and return the rows of all three stores."""
    return merges.run_merge_chain(_create_stores(spark, data_dir))


def merge_from_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost store from the three text logs."""
    lines = repartition_small_scan(load_table(spark, data_dir, "oplog_lines"))
    return merges.rebuild_from_text(
        lines, new_scratch_path(spark, "table"), new_scratch_path(spark, "rebuild")
    )


def grade_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry's grades into a new keyed table and report which were accepted or why they were rejected."""
    return jobs.create_grade_table(
        load_table(spark, data_dir, "enrollments"), new_scratch_path(spark, "table")
    )


def grade_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the relational store's SETs as upserts."""
    return jobs.upsert(_create_stores(spark, data_dir), "SQL")


def grade_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the warehouse store's SETs as insert-if-absent, so only the first SET per key can take effect."""
    return jobs.insert_if_absent(_create_stores(spark, data_dir), "HIVE")


def grade_update_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the document store's SETs to existing rows only."""
    return jobs.update_existing(_create_stores(spark, data_dir), "MONGO")


def grade_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every logged GET in the stores' tables."""
    return commands.lookup(
        _load_grade_rows(spark, data_dir), _load_oplog(spark, data_dir)
    )


def grade_lookup_newest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest day's GETs, skipping table data that cannot contain their keys."""
    return jobs.answer_requests(
        _create_stores(spark, data_dir),
        _filter_latest_day(_load_oplog(spark, data_dir).where("op = 'GET'")),
    )


def grade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each store's DELETEs and return the remaining rows."""
    return jobs.delete(_create_stores(spark, data_dir))


def grade_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest day's writes to the partitioned warehouse table."""
    return jobs.apply_newest_day(_create_stores(spark, data_dir), "HIVE")


def store_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each store by replaying its own log."""
    return jobs.recover(_create_stores(spark, data_dir))


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that bring each store up to date with all logs."""
    return jobs.repair(_create_stores(spark, data_dir))


def sync_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat a ring of merges until nothing changes and report the progress."""
    return jobs.sync_until_converged(
        GradeStores(
            spark, new_scratch_path(spark, "stores"), log=_load_oplog(spark, data_dir)
        )
    )


def reconcile_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current grade for each key using last-write-wins, excluding deleted keys."""
    return jobs.write_reconciled(
        [_load_oplog(spark, data_dir)], new_scratch_path(spark, "grades")
    )


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each store's log to the latest write per key."""
    return publish_table(
        reconcile.compact(_load_oplog(spark, data_dir)),
        new_scratch_path(spark, "compacted"),
        "store",
    )


def tombstone_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each deleted key whether its writes were purged from all logs and which stores block the purge."""
    return tombstones.purge(
        _load_oplog(spark, data_dir),
        _load_grade_rows(spark, data_dir),
        new_scratch_path(spark, "purged"),
    )


def grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each grade with its validity interval (SCD Type 2)."""
    return publish_table(
        reconcile.build_grade_history(_load_oplog(spark, data_dir)),
        new_scratch_path(spark, "history"),
    )


def grades_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the reconciled grades at three cutoff times."""
    return reconcile.get_grades_as_of(_load_oplog(spark, data_dir), CUTOFFS)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of current grades per course."""
    return reconcile.compute_grade_distribution(_load_oplog(spark, data_dir))


def grade_enrollment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the reconciled grades and the enrollment registry."""
    return reconcile.find_enrollment_mismatches(
        _load_oplog(spark, data_dir), load_table(spark, data_dir, "enrollments")
    )


def convergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are inconsistent across the three stores."""
    return reconcile.find_store_mismatches(_load_grade_rows(spark, data_dir))


def convergence_by_hash_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are inconsistent across the three stores by comparing their persisted Merkle trees."""
    return jobs.check_convergence(_create_stores(spark, data_dir))


def store_healing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair inconsistent keys found via Merkle trees and return each store's inserts, updates and deletes."""
    return healing.repair_stores(_create_stores(spark, data_dir))


def stale_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads that were served before the store had logged the key's latest write."""
    return audits.find_stale_reads(_load_oplog(spark, data_dir))


def write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting writes to the same key by different stores, at most one minute apart."""
    return audits.find_write_conflicts(_load_oplog(spark, data_dir))


def resurrected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted grades that a log replay would reinsert."""
    return audits.find_resurrected_keys(_load_oplog(spark, data_dir))


def replication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the writes that were never replicated for each pair of source and target stores."""
    return audits.count_replication_gaps(_load_oplog(spark, data_dir))


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the runs in each log, with counts of missing, duplicate and late entries."""
    return audits.summarize_log_runs(_load_oplog(spark, data_dir))


def _create_stores(spark: SparkSession, data_dir: str) -> GradeStores:
    """Create new stores initialized from the input rows and logs."""
    return GradeStores(
        spark,
        new_scratch_path(spark, "stores"),
        _load_grade_rows(spark, data_dir),
        _load_oplog(spark, data_dir),
    )


def _filter_latest_day(log: DataFrame) -> DataFrame:
    day = col("ts").cast("date")
    return log.where(day == lit(log.agg(F.max(day)).first()[0]))


def _load_grade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "grade_rows")


def _load_oplog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "oplog")


def _load_script_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "script_lines"))
