"""Anti-entropy repair: synchronize the stores by exchanging only the key ranges where their hash trees differ.

A key is *conflicting* if it is missing from a store or its grades differ. Its latest row is replicated to all stores
with its original timestamp; ties go to the store whose name sorts last. Tables keep no tombstones, so the logs are also
checked: if a logged DELETE is strictly newer than all rows for the key, those rows are deleted instead of replicated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    lit,
    size,
    struct,
    when,
)

from lectern.grades.commands import apply_changes
from lectern.grades.model import KEY, STORE_KEY, STORES, to_clock, of_store
from lectern.grades.reconcile import actions_to_changes, max_for_store
from lectern.grades.stores import GradeStores
from lectern.operators.joins import lookup_join, union_all
from lectern.session import run_concurrently
from lectern.sources.hash_tree import HashTree, find_differing_rows
from lectern.sources.scratch import materialize
from lectern.sources.tables import empty_table

_ACTIONS_SCHEMA = "store string, sid string, course string, action string, old_grade string, new_grade string, ts timestamp_ntz"


def read_mismatched_ranges(stores: GradeStores) -> DataFrame:
    """Read each store's rows in the key ranges whose digests differ. No other rows are read."""

    def get_hash_tree(store: str) -> HashTree:
        return HashTree.of(stores.loaded_table(store), ["grade"])

    mismatched_dfs = find_differing_rows(
        run_concurrently(
            stores.spark, *[partial(get_hash_tree, store) for store in STORES]
        )
    )
    return union_all(
        df.withColumn("store", lit(store)) for store, df in zip(STORES, mismatched_dfs)
    )


def repair_stores(stores: GradeStores) -> DataFrame:
    """Resolve all conflicting keys and return the ``insert``, ``update`` and ``delete`` actions applied.

    Each store's changes and journal entries are written in one commit, which rewrites only the affected buckets.
    If a run is interrupted between stores, the next run completes it with the same result. If the stores already
    agree, no rows or logs are read.
    """
    conflicts_df = materialize(_find_conflicting_keys(read_mismatched_ranges(stores)))
    if conflicts_df.isEmpty():
        return empty_table(stores.spark, _ACTIONS_SCHEMA)
    actions_df = materialize(_plan_repairs(conflicts_df, stores.all_logs()))

    def apply_repairs(store: str) -> None:
        store_actions_df = of_store(actions_df, store)
        if not store_actions_df.isEmpty():
            stores.table(store).merge(
                actions_to_changes(store_actions_df),
                apply_changes,
                {"healed": store_actions_df},
            )

    run_concurrently(stores.spark, *[partial(apply_repairs, store) for store in STORES])
    return actions_df


def read_repair_history(stores: GradeStores) -> DataFrame:
    """Return all actions that ``repair_stores`` has applied to the stores."""
    return union_all(
        stores.table(store).journal("healed", _ACTIONS_SCHEMA) for store in STORES
    )


def _find_conflicting_keys(rows: DataFrame) -> DataFrame:
    """Return conflicting keys with their ``newest`` row and one column per store, null if the store lacks the key."""
    latest_row = F.max(struct(to_clock().alias("clock"), "store", "grade", "ts")).alias(
        "newest"
    )
    pivoted_df = rows.groupBy(KEY).agg(
        latest_row, *[max_for_store(store, struct("grade")) for store in STORES]
    )
    return pivoted_df.where(size(array_distinct(array(*STORES))) > 1)


def _plan_repairs(conflicts_df: DataFrame, log: DataFrame) -> DataFrame:
    deletes_df = lookup_join(
        log.where("op = 'DELETE'").select(*KEY, "ts"),
        conflicts_df.select(KEY),
        KEY,
        "left_semi",
    )
    joined_df = conflicts_df.join(
        deletes_df.groupBy(KEY).agg(F.max(to_clock()).alias("deleted")), KEY, "left"
    )
    per_store_df = joined_df.unpivot(
        [*KEY, "newest", "deleted"], STORES, "store", "held"
    )
    is_deleted = expr("deleted > newest.clock")
    has_row = col("held").isNotNull()
    action = when(is_deleted, when(has_row, "delete")).when(~has_row, "insert")
    return per_store_df.select(
        *STORE_KEY,
        action.when(expr("held.grade IS DISTINCT FROM newest.grade"), "update").alias(
            "action"
        ),
        col("held.grade").alias("old_grade"),
        when(is_deleted, None).otherwise(col("newest.grade")).alias("new_grade"),
        when(is_deleted, col("deleted")).otherwise(col("newest.ts")).alias("ts"),
    ).dropna(subset="action")
