"""Propagate the latest writes between stores until they converge.

In a merge, the target adopts the source's write for a key if it is greater than its own. Keys are independent,
so once each key's three writes are pivoted into one row, any number of merges can be computed as a projection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from lectern.grades.model import (
    KEY,
    PRECEDENCE_ORDER,
    STORES,
    Merges,
    validate_merges,
    select_writes,
)
from lectern.grades.reconcile import max_for_store
from lectern.sources.scratch import materialize


def synchronise(log: DataFrame, ring: Merges) -> tuple[dict[str, DataFrame], DataFrame]:
    """Repeat a ring of merges until a round makes no changes, starting from each store's own latest writes.

    Returns each store's final rows and a progress report with ``round_no, target, adopted, live_keys``. In each
    round a write propagates to at least one more store, until it is in every reachable store, so the number of
    rounds is bounded by the number of stores.
    """
    validate_merges(ring)
    state, reports = materialize(_build_replica_state(log)), []
    for round_no in range(1, len(STORES) + 1):
        for target, source in ring:
            adopted_col = f"adopted_{len(reports)}"
            live_col = f"live_{len(reports)}"
            winning_index = greatest(target, source)
            state = state.withColumns(
                {
                    target: winning_index,
                    adopted_col: expr(f"{source} > {target}"),
                    live_col: get("is_set", winning_index),
                }
            )
            counts = (
                f"count_if({adopted_col}) AS adopted, count_if({live_col}) AS live_keys"
            )
            reports.append(
                expr(f"struct({round_no} AS round_no, '{target}' AS target, {counts})")
            )
    tables = {store: _get_store_rows(state, store) for store in STORES}
    return tables, _truncate_at_convergence(state.agg(array(*reports).alias("reports")))


def _build_replica_state(log: DataFrame) -> DataFrame:
    """For each key, return the stores' latest writes in ascending order and each store's index (-1 if it has none)."""
    write = struct(*PRECEDENCE_ORDER, "grade", "ts")
    latest = (
        select_writes(log)
        .groupBy(KEY)
        .agg(*[max_for_store(store, write) for store in STORES])
    )
    ranked = latest.withColumn("ranked", sort_array(array(*STORES)))
    store_indexes = [
        (zeroifnull(array_position("ranked", col(store))) - 1).alias(store)
        for store in STORES
    ]
    is_set = transform("ranked.grade", isnotnull).alias("is_set")
    return ranked.select(*KEY, "ranked.grade", "ranked.ts", is_set, *store_indexes)


def _get_store_rows(state: DataFrame, store: str) -> DataFrame:
    return state.select(
        *KEY, *[get(name, store).alias(name) for name in ("grade", "ts")]
    ).dropna(subset="grade")


def _truncate_at_convergence(all_rounds: DataFrame) -> DataFrame:
    def round_no_if_changed(report: Column) -> Column:
        return when(report["adopted"] > 0, report["round_no"]).otherwise(0)

    progress = all_rounds.select(
        inline("reports"),
        array_max(transform("reports", round_no_if_changed)).alias("busy_laps"),
    )
    return progress.where("round_no <= busy_laps + 1").drop("busy_laps")
