"""Merge one store into another by replaying its log.

The target's new rows, its new log entries and a marker identifying the merge are committed atomically. A merge whose
marker already exists is skipped, so restarts are idempotent: nothing is applied or logged twice.

The first merge into a store buckets its initial rows. After that, the cost scales with the size of the log: only rows
whose keys appear in it are replayed, only buckets with changed keys are rewritten, and no other rows are moved.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    xxhash64,
)

from lectern.functions.values import local_time
from lectern.grades.log_text import format_log_line, parse_log
from lectern.grades.model import (
    EPOCH,
    KEY,
    NATIVE_RULES,
    REPLAY_ORDER,
    STORES,
    UNIFORM_RULES,
    Merges,
    StoreRules,
    validate_merges,
    is_write,
    of_store,
    select_writes,
)
from lectern.grades.replay import replay_merge, replay_newer_wins, get_final_rows
from lectern.grades.stores import GradeStores
from lectern.operators.joins import union_all
from lectern.operators.picks import last_per_key
from lectern.operators.sequences import Sequences, with_row_number
from lectern.session import run_concurrently
from lectern.sources.keyed import KeyedTable
from lectern.sources.outputs import publishing
from lectern.sources.scratch import (
    COMPRESSED_OPTIONS,
    materialize,
    materialized,
    materialized_by,
)

DEFAULT_MERGE_CHAIN: Merges = [
    ("HIVE", "SQL"),
    ("SQL", "HIVE"),
    ("SQL", "MONGO"),
    ("MONGO", "HIVE"),
    ("HIVE", "SQL"),
]
RING_MERGES: Merges = [("HIVE", "SQL"), ("SQL", "MONGO"), ("MONGO", "HIVE")]
# Order in which the text logs are replayed when rebuilding a lost store.
REBUILD_ORDER = ["HIVE", "SQL", "MONGO"]

_LOG_ORDER = ["commit_no", *REPLAY_ORDER]
_OUTCOME_COLUMNS = ["replayed", "op", "grade", "ts"]


def merge(
    stores: GradeStores, target: str, source: str, merge_time: datetime | None = None
) -> DataFrame:
    """Replay the source's full log on the target, using the target's native rules, and return the target's rows.

    This is a no-op if the log is unchanged since it was last merged. Merging into HIVE requires ``merge_time``.
    """
    validate_merges([(target, source)])
    replay_log(
        stores,
        target,
        source,
        NATIVE_RULES[target],
        {f"merged {source}": stores.log_version(source)},
        merge_time,
    )
    return stores.rows(target)


def run_concurrent_merges(
    stores: GradeStores, merges: Merges, merge_time: datetime | None = None
) -> DataFrame:
    """Run merges into distinct targets concurrently, and return all entries that any merge appended to their logs.

    Each merge replays only its source's initial log, so the merges are independent.
    """
    validate_merges(merges)
    if len(dict(merges)) < len(merges):
        raise ValueError("merges that run side by side need different targets")
    tasks = []
    for target, source in merges:
        mark = {f"merged {source}": [stores.given_log(source).digest, 0]}
        tasks.append(
            partial(
                replay_log,
                stores,
                target,
                source,
                NATIVE_RULES[target],
                mark,
                merge_time,
                only_given=True,
            )
        )
    run_concurrently(stores.spark, *tasks)
    return union_all(stores.appended_entries(target) for target, _ in merges)


def run_merge_chain(
    stores: GradeStores, merges: Merges = DEFAULT_MERGE_CHAIN, name: str = "chain"
) -> DataFrame:
    """Run merges sequentially, applying only newer writes, and return the rows of all stores.

    Applied writes are appended to the target's log, so later merges propagate them. A rerun with the same ``name``,
    merges and initial logs resumes at the first unfinished merge; with different merges or logs it starts over.
    """
    validate_merges(merges)
    lineage = [stores.given_log(store).digest for store in STORES]
    pending = []
    for step, (target, source) in enumerate(merges, 1):
        lineage = [*lineage, f"{target}:{source}"]
        mark = {f"{name}, step {step}": lineage}
        if not stores.has_mark(target, mark):
            pending.append((target, source, mark))
    # Each merge scans its source's writes several times, so filter the initial logs once and materialize the result.
    sources = sorted({source for _, source, _ in pending})
    source_writes = stores.log(*sources).where("commit_no = 0").where(is_write())
    with materialized_by(source_writes, "store", len(sources)) as given_writes:
        for target, source, mark in pending:
            replay_log(
                stores,
                target,
                source,
                UNIFORM_RULES[target],
                mark,
                given_writes=given_writes,
            )
    return stores.all_rows()


def replay_log(
    stores: GradeStores,
    target: str,
    source: str,
    rules: StoreRules,
    mark: dict,
    merge_time: datetime | None = None,
    only_given: bool = False,
    session: str | None = None,
    given_writes: DataFrame | None = None,
) -> None:
    """Merge the source's log into the target in one commit, unless the target already has the marker ``mark``.

    ``only_given`` limits the merge to the initial log. ``given_writes``, if provided, holds that log's writes and is
    read in its place.
    """
    if rules.restamps and merge_time is None:
        raise ValueError(f"a merge into {target} needs a merge time")
    if stores.has_mark(target, mark):
        return
    merge_ts = local_time(merge_time) if merge_time else lit(None)
    log = stores.log(source).where("commit_no = 0" if only_given else "true")
    if given_writes is not None:
        log = of_store(given_writes, source).unionByName(log.where("commit_no > 0"))
    log = select_writes(log.drop("store"))
    with stores.rows_for(target, log) as rows:
        rows = rows.withColumn("clock", coalesce("ts", local_time(rules.undated_as)))
        steps = replay_merge(
            rows, log, KEY, _LOG_ORDER, rules, merge_ts, stores.log_size(source)
        )
        # The clock nearly always equals ts, so store it only where the two differ.
        with materialized(
            steps.withColumn("clock", nullif("clock", "ts")), **COMPRESSED_OPTIONS
        ) as stored_steps:
            history = stored_steps.withColumn("clock", coalesce("clock", "ts"))
            entry_count, approx_key_count = history.agg(
                count_if("replayed"), approx_count_distinct(xxhash64(*KEY), 0.2)
            ).first()
            entries = history.where("replayed").withColumn(
                "source_entry_id", col("entry_id")
            )
            ordered_entries = Sequences.of(
                entries, ["replayed"], [*_LOG_ORDER, "original"], entry_count
            )
            outcomes = last_per_key(
                history.where("applied"),
                KEY,
                ["replayed", *_LOG_ORDER],
                _OUTCOME_COLUMNS,
            )
            stores.commit(
                target,
                outcomes,
                approx_key_count,
                ordered_entries,
                mark,
                session=session,
            )


def rebuild_from_text(lines: DataFrame, table_path: str, output: str) -> DataFrame:
    """Rebuild a lost store from the text logs ``line_id, store, line`` of all stores, and return its rows.

    Timestamps stay strings and are compared lexicographically. Applied writes go to ``output/log`` as a new text log,
    and malformed lines go to ``output/quarantine``.
    """
    spark = lines.sparkSession
    order_cols = ["turn", "op_id", "clock", "line_id"]
    table = KeyedTable(
        spark, table_path, "sid string, course string, grade string, ts string", KEY
    )
    with publishing(spark, output) as staging_dir:
        parsed = materialize(parse_log(lines))
        writes = select_writes(
            parsed.drop("line", "reject_reason"), coalesce("ts", lit(EPOCH.isoformat()))
        )
        writes = writes.withColumn(
            "turn", array_position(lit(REBUILD_ORDER), col("store"))
        )
        applied = materialize(
            replay_newer_wins(writes, KEY, order_cols).where("applied")
        )
        log = (
            with_row_number(applied, ["applied"], order_cols, "new_id")
            .withColumn("op_id", col("new_id"))
            .orderBy("op_id")
        )
        rejected = parsed.where("reject_reason IS NOT NULL").select(
            "line_id", "store", "line", "reject_reason"
        )
        run_concurrently(
            spark,
            partial(table.replace, get_final_rows(applied, KEY, order_cols)),
            partial(
                log.select(format_log_line(col("ts"))).write.text, f"{staging_dir}/log"
            ),
            partial(rejected.write.parquet, f"{staging_dir}/quarantine"),
        )
    return table.read()
