"""Sequential reference implementation of the grade stores, used as a test oracle for the Spark jobs."""

import re
from collections import namedtuple
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from itertools import count, groupby

from tests.support import read_table_rows

EPOCH = datetime(1970, 1, 1)
STORES = ["HIVE", "MONGO", "SQL"]

Write = namedtuple("Write", "op key grade ts entry_id")
Entry = namedtuple(
    "Entry", "op_id op sid course grade ts reject_reason", defaults=[None] * 7
)
Command = namedtuple(
    "Command",
    "store op sid course grade other_store reject_reason",
    defaults=[None] * 7,
)


class Store:
    """In-memory grade store. ``kind`` is a store name for store-specific rules, or None for the uniform rules."""

    def __init__(
        self,
        kind: str | None,
        rows: dict | None = None,
        log: Iterable[Write] = (),
        oldest=EPOCH,
    ):
        self.kind = kind
        self.rows = dict(rows or {})
        self.log = list(log)
        self.oldest = oldest
        self.frozen = set()

    def table(self) -> list[tuple]:
        return [(*key, *row) for key, row in self.rows.items()]

    def execute(self, write: Write) -> None:
        self.log.append(write)
        if not (self.kind == "HIVE" and write.op == "SET" and write.key in self.rows):
            self._change(write)

    def merge(self, log: list[Write], clock: Callable | None = None) -> "Store":
        self.frozen = {
            key
            for key, (_, ts) in self.rows.items()
            if ts is None and self.kind == "SQL"
        }
        for write in [entry for entry in log if entry.op != "GET"]:
            accepted = self._accepts(write)
            if accepted and self.kind == "HIVE" and write.op == "SET":
                self.log.append(write._replace(ts=clock()))
                self._change(self.log[-1])
            elif accepted:
                self._change(write)
            if accepted or self.kind in ("SQL", "HIVE"):
                self.log.append(write)
        return self

    def _accepts(self, write: Write) -> bool:
        if write.key not in self.rows:
            return write.op == "SET"
        grade, ts = self.rows[write.key]
        if self.kind == "HIVE" and (
            write.op == "DELETE" or ts is None or grade != write.grade
        ):
            return True
        return write.key not in self.frozen and (ts or self.oldest) < (
            write.ts or self.oldest
        )

    def _change(self, write: Write) -> None:
        if write.op == "SET":
            self.rows[write.key] = (write.grade, write.ts)
        elif write.op == "DELETE":
            self.rows.pop(write.key, None)


def is_write(entry) -> bool:
    return entry.op == "DELETE" or (entry.op == "SET" and bool(entry.grade))


def to_write(entry, entry_id: int | None = None) -> Write:
    return Write(
        entry.op,
        (entry.sid, entry.course),
        entry.grade if entry.op == "SET" else None,
        entry.ts,
        entry_id,
    )


def load_store_rows(data_dir: str, store: str) -> dict:
    return {
        (r.sid, r.course): (r.grade, r.ts)
        for r in read_table_rows(data_dir, "grade_rows")
        if r.store == store
    }


def load_logged_writes(data_dir: str, store: str) -> list[Write]:
    entries = [
        entry
        for entry in read_table_rows(data_dir, "oplog")
        if entry.store == store and is_write(entry)
    ]
    return [
        to_write(e, e.entry_id)
        for e in sorted(entries, key=lambda e: (e.op_id, e.ts or EPOCH, e.entry_id))
    ]


def build_uniform_stores(data_dir: str) -> dict[str, Store]:
    return {
        name: Store(
            None, load_store_rows(data_dir, name), load_logged_writes(data_dir, name)
        )
        for name in STORES
    }


def parse_entry(line: str) -> Entry:
    op_id, command, grade, ts = (line.strip().split(", ") + [None] * 3)[:4]
    if command is None:
        return Entry(reject_reason="few_fields")
    if not re.fullmatch(r"\s*[0-9]{1,18}\s*", op_id):
        return Entry(reject_reason="bad_number")
    key_chars = [
        char
        for i, char in enumerate(command)
        if ("(" not in command or "(" in command[:i])
        and (")" not in command or ")" in command[i + 1 :])
    ]
    key_match = re.fullmatch(r"\s*([^,]*?)\s*,\s*([^,]*?)\s*", "".join(key_chars))
    if not key_match:
        return Entry(reject_reason="bad_key")
    grade = None if grade is None or grade.strip() == "None" else grade.strip()
    ts = (ts or "").strip().removesuffix(")") or None
    return Entry(int(op_id), command.partition(" ")[0], *key_match.groups(), grade, ts)


def replay_on_standby(lines: dict[int, str]) -> tuple[Store, list[tuple]]:
    """Replay log lines, keyed by position, on an empty standby store.

    Return the store and one ``(op_id, op, sid, course, grade, ts, applied, position)`` tuple per write.
    """
    standby = Store(None, oldest=EPOCH.isoformat())
    entries = []
    for position, line in lines.items():
        if is_write(entry := parse_entry(line)):
            write = to_write(entry)
            prev_log_size = len(standby.log)
            applied = len(standby.merge([write]).log) > prev_log_size
            entries.append(
                (
                    len(entries) + 1,
                    write.op,
                    *write.key,
                    write.grade,
                    write.ts,
                    applied,
                    position,
                )
            )
    return standby, entries


def parse_command(line: str) -> Command:
    text = line.strip()
    if text.startswith(tuple(STORES)):
        match = re.match(r"(\w+)\s*\.\s*MERGE\(\s*(\w+)\s*\)", text)
        is_valid = match and match[1] in STORES and match[2].upper() in STORES
        return (
            Command(match[1], "MERGE", other_store=match[2].upper())
            if is_valid
            else Command(reject_reason="bad_merge")
        )
    store, op, raw_args = re.match(
        r"[^,]*,?\s*([^.]*?)\s*(?:\.|$)\s*([^(]*)\(?([^)]*)", text
    ).groups()
    arguments = re.split(r"\s*,\s*", raw_args.strip())
    checks = [
        ("bad_number", re.match(r"[0-9]+\s*,", text)),
        ("bad_format", text.count(".") == 1),
        ("bad_store", store in STORES),
        ("bad_op", op in ("SET", "GET", "DELETE")),
        ("bad_format", "(" in text and ")" in text),
        ("few_arguments", arguments[1:]),
        ("no_grade", op != "SET" or any(arguments[2:3])),
    ]
    reason = next((name for name, passed in checks if not passed), None)
    return (
        Command(reject_reason=reason)
        if reason
        else Command(store, op, *arguments[: 3 if op == "SET" else 2])
    )


def load_script_commands(data_dir: str) -> list[tuple]:
    """Return a ``(row, command)`` pair for each non-blank line, ordered by script ID and line number."""
    lines = sorted(
        read_table_rows(data_dir, "script_lines"),
        key=lambda row: (row.script_id, row.line_no),
    )
    return [(row, parse_command(row.line)) for row in lines if row.line.strip()]


def run_script(
    stores: dict[str, Store], commands: Iterable[tuple], timestamp_fn: Callable
) -> list[tuple]:
    """Apply the commands to the stores in place and return the GET results."""
    read_results = []
    for row, command in commands:
        store = stores.get(command.store)
        key = (command.sid, command.course)
        if command.op == "MERGE":
            store.merge(stores[command.other_store].log, partial(timestamp_fn, row))
        elif command.op:
            store.execute(
                Write(command.op, key, command.grade, timestamp_fn(row), None)
            )
        if command.op == "GET":
            read_results.append(
                (
                    row.script_id,
                    row.line_no,
                    command.store,
                    *key,
                    store.rows.get(key, [None])[0],
                )
            )
    return read_results


def run_scripts(
    data_dir: str, uniform: bool = False
) -> tuple[dict[tuple, Store], list[tuple]]:
    """Run each script on empty stores. Return the final stores, keyed by script ID and name, and all GET results.

    Under store-specific rules, a timestamp is a ``(logical clock, issued_at)`` pair ordered by the logical clock.
    """
    final_stores = {}
    read_results = []
    logical_clock = count(1)
    for script_id, commands in groupby(
        load_script_commands(data_dir), lambda pair: pair[0].script_id
    ):
        stores = {name: Store(None if uniform else name) for name in STORES}
        read_results += run_script(
            stores,
            commands,
            lambda row: (
                row.issued_at if uniform else (next(logical_clock), row.issued_at)
            ),
        )
        final_stores |= {(script_id, name): store for name, store in stores.items()}
    return final_stores, read_results


def run_workload(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Run all scripts in issue order on shared last-write-wins stores. Return the final rows and GET results."""
    rows = {name: load_store_rows(data_dir, name) for name in STORES}
    read_results = []
    latest_writes = {name: {} for name in STORES}
    commands = sorted(
        load_script_commands(data_dir), key=lambda pair: pair[0].issued_at
    )
    for seq_no, (row, (store, op, sid, course, grade, other_store, _)) in enumerate(
        commands
    ):
        if op == "GET":
            stored_grade, _ = rows[store].get((sid, course), (None, None))
            read_results.append(
                (str(row.script_id), row.line_no, store, sid, course, stored_grade)
            )
        elif op:
            updates = (
                latest_writes[other_store]
                if other_store
                else {(sid, course): (seq_no, grade, row.issued_at)}
            )
            for key, write in updates.items():
                latest_writes[store][key] = max(
                    write, latest_writes[store].get(key, write)
                )
                rows[store][key] = latest_writes[store][key][1:]
                if rows[store][key][0] is None:
                    del rows[store][key]
    return [
        (name, *key, *row) for name in STORES for key, row in rows[name].items()
    ], read_results
