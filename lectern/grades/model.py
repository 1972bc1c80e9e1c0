"""The data model shared by all grade jobs.

A store holds *rows* ``sid, course, grade, ts`` with the key ``sid, course``, and appends an *entry*
``entry_id, store, op_id, op, sid, course, grade, ts`` to its log for every operation. ``entry_id`` gives the append
order; ``op_id`` resets to 1 whenever the store restarts.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from lectern.functions.values import local_time

KEY = ["sid", "course"]
STORE_KEY = ["store", *KEY]
ROW_COLUMNS = [*KEY, "grade", "ts"]
ROW_SCHEMA = "sid string, course string, grade string, ts timestamp_ntz"

# Substituted for null timestamps in comparisons.
EPOCH = datetime(1970, 1, 1)
# Conflict resolution order: for each key, the write that sorts last by these columns wins.
PRECEDENCE_ORDER = ["clock", "store", "op_id", "entry_id"]
# Order in which a merge replays a log. Since op_id resets on restart, entries from different runs are interleaved.
REPLAY_ORDER = ["op_id", "clock", "entry_id"]


@dataclass(frozen=True)
class StoreRules:
    """A store's write and merge semantics. By default a merged write is applied only if it is strictly newer."""

    # If true, a direct SET overwrites an existing row; otherwise the first writer wins.
    overwrites: bool = True
    # If true, a merged SET also applies if its grade differs, and gets the merge time; a merged DELETE always applies.
    restamps: bool = False
    # If true, merged writes are logged even when they are not applied.
    logs_skipped: bool = False
    # Timestamp assumed during a merge for an existing row whose ts is null.
    undated_as: datetime = EPOCH


# Rules for the warehouse (HIVE), document (MONGO) and relational (SQL) stores.
NATIVE_RULES = {
    "HIVE": StoreRules(
        overwrites=False, restamps=True, logs_skipped=True, undated_as=datetime.min
    ),
    "MONGO": StoreRules(),
    "SQL": StoreRules(logs_skipped=True, undated_as=datetime.max),
}
STORES = list(NATIVE_RULES)
UNIFORM_RULES = dict.fromkeys(STORES, StoreRules())

# (target, source) pairs.
Merges = list[tuple[str, str]]


def validate_stores(*names: str) -> None:
    for name in names:
        if name not in STORES:
            raise ValueError(
                f"unknown store {name!r}; the stores are {', '.join(STORES)}"
            )


def validate_merges(merges: Merges) -> None:
    for target, source in merges:
        validate_stores(target, source)
        if target == source:
            raise ValueError(f"cannot merge {target} into itself")


def has_rule(store: Column, rules: dict[str, StoreRules], flag_name: str) -> Column:
    """Return whether the given flag is enabled in the store's rules."""
    return store.isin(
        [
            store_name
            for store_name, store_rules in rules.items()
            if getattr(store_rules, flag_name)
        ]
    )


def to_clock(ts_col: str = "ts") -> Column:
    """Return the timestamp used for comparisons, with nulls replaced by ``EPOCH``."""
    return coalesce(ts_col, local_time(EPOCH))


def is_set() -> Column:
    """Return whether an entry is a SET with a non-empty grade."""
    return (col("op") == "SET") & (col("grade") != "")


def is_write() -> Column:
    return is_set() | (col("op") == "DELETE")


def select_writes(log: DataFrame, clock_expr: Column | None = None) -> DataFrame:
    """Filter a log to its writes and add ``clock``. The grade of a DELETE is null, regardless of the logged value."""
    grade = when(col("op") == "SET", col("grade"))
    return log.where(is_write()).withColumns(
        {"grade": grade, "clock": to_clock() if clock_expr is None else clock_expr}
    )


def of_store(rows: DataFrame, store: str) -> DataFrame:
    validate_stores(store)
    return rows.where(col("store") == store)
