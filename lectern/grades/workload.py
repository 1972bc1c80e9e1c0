"""Apply a script to persistent stores that already have rows and logs.

Commands between two merges run as a batch, with one commit per store, and each merge is a separate commit.
Every commit is marked with the script's name, edition (version number) and line position. An interrupted script
therefore resumes, rerunning a completed one is a no-op, and one that differs from its latest edition runs in full.
Each store numbers a script's operations consecutively. Writes and merges use their line's ``issued_at`` timestamp.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lectern.grades.merges import replay_log
from lectern.grades.model import KEY, NATIVE_RULES, STORE_KEY, STORES, of_store
from lectern.grades.replay import (
    answer_reads,
    build_replay_steps,
    command_clock,
    replay_newer_wins,
)
from lectern.grades.script_text import parse_script, script_digest
from lectern.grades.stores import GradeStores
from lectern.operators.joins import union_all
from lectern.operators.picks import last_per_key
from lectern.operators.sequences import Sequences
from lectern.session import run_concurrently
from lectern.sources.scratch import materialize, materialized
from lectern.sources.versioned import VersionedFolder

_ANSWERS_SCHEMA = "script_id string, line_no bigint, store string, sid string, course string, grade string, edition string"


def apply_script(stores: GradeStores, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a single script and return its GET results and its rejected lines with their reasons."""
    parsed = materialize(
        parse_script(lines.withColumn("script_id", col("script_id").cast("string")))
    )
    script_id, max_script_id, digest = parsed.agg(
        F.min("script_id"), F.max("script_id"), script_digest()
    ).first()
    if script_id != max_script_id:
        raise ValueError(
            f"expected one script, but got {script_id} and {max_script_id}"
        )
    edition = _resolve_script_version(stores, str(script_id), digest)
    last_merge_line = 0
    commands = parsed.where("op != 'MERGE'").withColumns(
        {"ts": col("issued_at"), "edition": lit(edition)}
    )
    for merge in parsed.where("op = 'MERGE'").orderBy("line_no").toLocalIterator():
        _execute_commands(
            stores,
            commands.where(col("line_no").between(last_merge_line, merge.line_no)),
            edition,
            last_merge_line,
        )
        mark = {f"{edition} line {merge.line_no}": True}
        rules = NATIVE_RULES[merge.store]
        replay_log(
            stores,
            merge.store,
            merge.other_store,
            rules,
            mark,
            merge.issued_at,
            session=edition,
        )
        last_merge_line = merge.line_no
    _execute_commands(
        stores,
        commands.where(col("line_no") > last_merge_line),
        edition,
        last_merge_line,
    )
    read_results = union_all(
        stores.table(store).journal("answers", _ANSWERS_SCHEMA) for store in STORES
    )
    rejected = parsed.where("reject_reason IS NOT NULL").select(
        "script_id", "line_no", "line", "reject_reason"
    )
    return read_results.where(col("edition") == edition).drop("edition"), rejected


def _resolve_script_version(stores: GradeStores, script_id: str, digest: str) -> str:
    """Return the script's edition label, incrementing the version if the digest differs from the last one recorded."""
    registry = VersionedFolder(stores.spark, f"{stores.path}/_scripts")
    version, latest_digest = registry.marks.get(script_id, (0, None))
    if digest != latest_digest:
        version += 1
        registry.commit(marks={script_id: (version, digest)})
    return f"{script_id}, edition {version}"


def _execute_commands(
    stores: GradeStores, commands: DataFrame, edition: str, after_line: int
) -> None:
    mark = {f"{edition} after line {after_line}": True}
    pending_stores = [
        store
        for (store,) in commands.select("store").distinct().collect()
        if not stores.has_mark(store, mark)
    ]
    jobs = [
        partial(
            _execute_on_store, stores, store, of_store(commands, store), edition, mark
        )
        for store in pending_stores
    ]
    run_concurrently(stores.spark, *jobs)


def _execute_on_store(
    stores: GradeStores, store: str, commands: DataFrame, edition: str, mark: dict
) -> None:
    """Replay and commit one store's commands. Existing rows have a null line number, so they sort first."""
    commands = commands.select(
        "script_id", "line_no", "op", *STORE_KEY, "grade", "ts", "edition"
    )
    with stores.rows_for(store, commands) as rows:
        steps = build_replay_steps(
            rows.withColumn("store", lit(store)), commands.where("op != 'GET'")
        )
        steps = steps.withColumn("clock", command_clock(NATIVE_RULES, col("line_no")))
        with materialized(
            replay_newer_wins(steps, KEY, ["line_no"]).where("applied")
        ) as changes:
            events = changes.select(commands.columns).unionByName(
                commands.where("op = 'GET'")
            )
            entries = commands.withColumn("source_entry_id", lit(None).cast("bigint"))
            batch = Sequences.of(entries, ["store"], ["line_no"])
            read_results = answer_reads(events, KEY, ["line_no"])
            final_steps = last_per_key(changes, KEY, ["line_no"])
            stores.commit(
                store,
                final_steps,
                changes.count(),
                batch,
                mark,
                {"answers": read_results},
                session=edition,
            )
