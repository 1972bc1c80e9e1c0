"""Tables with one row per key that support bulk updates at a cost proportional to the size of the update."""

import math
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lectern.operators.joins import null_safe_join
from lectern.session import Setting, run_concurrently
from lectern.sources.buckets import Bucketing
from lectern.sources.scratch import materialized
from lectern.sources.versioned import Parts, VersionedFolder

# Expected number of keys updated by a typical batch, if known.
BATCH_KEYS = Setting("spark.lectern.batchKeys", 0)

Journals = dict[str, DataFrame]
_BUCKETS_PER_BATCH_KEY = 8
_MIN_BUCKET_ROWS = 256
# The partition that holds appended rows until they are compacted into the buckets.
_RECENT_PART = "recent"


class KeyedTable:
    """A Parquet table bucketed by Spark's hash of the key. Each bucket is a directory of rows sorted by key.

    An update either rewrites only the buckets containing its keys, or is appended as a separate delta layer. The same
    commit can append to ``journals`` (side tables such as an operation log or a quarantine) and set ``marks`` (commit
    metadata). Updates are read twice, so they should be materialized or cheap to recompute.

    Unless ``buckets`` is given, the bucket count is a power of two that scales with the square root of the row count:
    64 for a million rows and 65,536 for a trillion. If ``BATCH_KEYS`` is set, the count is raised until a batch of that
    size leaves three quarters of the buckets untouched, subject to a minimum bucket size. The count is recomputed on
    every full rewrite, and a table that outgrows its bucket count is fully rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        buckets: int | None = None,
    ):
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = key
        self._fixed_buckets = buckets

    @property
    def exists(self) -> bool:
        return self.folder.version > 0

    @property
    def marks(self) -> dict:
        return self.folder.marks

    @property
    def buckets(self) -> int:
        return self.marks.get("buckets") or self._buckets_for(0)

    @property
    def bucketing(self) -> Bucketing:
        return Bucketing(self.key, self.buckets)

    @property
    def is_bucketed(self) -> bool:
        """Whether every row is stored in its bucket, with no delta layers."""
        return self.marks.get("bucketed", False) and not self._recent

    @property
    def layers(self) -> int:
        """The maximum number of rows per key: one in its bucket, plus one per delta layer."""
        return ("buckets" in self.marks) + len(self._recent)

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or the given buckets plus all delta layers."""
        return self.folder.read(
            [
                *map(str, range(self.buckets) if buckets is None else buckets),
                _RECENT_PART,
            ],
            self.schema,
        )

    def scan(self, buckets: Iterable[int]) -> AbstractContextManager[DataFrame]:
        """Context manager version of ``read``. Uses a bucketed scan unless the table has delta layers."""
        if not self.is_bucketed:
            return nullcontext(self.read(buckets))
        folders = [
            folder
            for bucket in buckets
            for folder in self.folder.parts.get(str(bucket), [])
        ]
        return self.bucketing.scan(self.schema, self.folder.root, folders)

    def get(self, *key_values) -> DataFrame:
        """Look up the row for a single key, pruning all other buckets."""
        key_literals = [
            lit(v).cast(self.schema[n].dataType).alias(n)
            for n, v in zip(self.key, key_values, strict=True)
        ]
        df = self.read(
            self.bucketing.rows_per_bucket(
                self.folder.spark.range(1).select(key_literals)
            )
        )
        for name, value in zip(self.key, key_values):
            df = df.where(col(name).eqNullSafe(value))
        return df

    def journal(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all rows appended to the named journal."""
        return self.folder.read([name], schema)

    def create_if_absent(self, df: DataFrame) -> "KeyedTable":
        if not self.exists:
            self.replace(df)
        return self

    def replace(
        self,
        df: DataFrame,
        journals: Journals | None = None,
        marks: dict | None = None,
        size: int | None = None,
    ) -> None:
        """Overwrite the table with ``df``. Runs a count first unless ``size`` gives an estimated row count."""
        size = df.count() if size is None else size
        self._write_buckets(
            df,
            self._buckets_for(size),
            size,
            [*range(self.buckets), _RECENT_PART],
            journals,
            marks,
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        journals: Journals | None = None,
        marks: dict | None = None,
    ) -> None:
        """Overwrite the buckets affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        Only the changes are shuffled, provided that ``merge_fn`` joins or groups by the key.
        """
        affected_buckets = self.bucketing.rows_per_bucket(changes_df)
        max_row_count = self.marks.get("rows", 0) + sum(affected_buckets.values())
        if not self.is_bucketed or self._buckets_for(max_row_count) > 2 * self.buckets:
            with materialized(merge_fn(self.read(), changes_df)) as full_table_df:
                self.replace(full_table_df, journals, marks)
        else:
            with self.scan(affected_buckets) as existing_df:
                merged_df = merge_fn(existing_df, self.bucketing.dealt(changes_df))
                self._write_buckets(
                    merged_df,
                    self.buckets,
                    max_row_count,
                    affected_buckets,
                    journals,
                    marks,
                )

    def insert_new(
        self,
        df: DataFrame,
        journals: Journals | None = None,
        marks: dict | None = None,
        among: Column | None = None,
    ) -> None:
        """Insert the rows of ``df`` (one per key) whose key is not in the table yet, without rewriting any files.

        ``among`` is a predicate used to prune the scan. It must hold for every existing row whose key is in ``df``.
        """
        if not self.exists:
            self.replace(df, journals, marks)
            return
        existing_df = (
            self.read(self.bucketing.rows_per_bucket(df))
            if among is None
            else self.read().where(among)
        )
        self.append(
            null_safe_join(df, existing_df, self.key, "left_anti"), journals, marks
        )

    def append(
        self, df: DataFrame, journals: Journals | None = None, marks: dict | None = None
    ) -> None:
        """Append a delta layer without reading the table or shuffling. Duplicate keys must be merged on read."""
        stage_fn = partial(
            self.folder.stage, df.select(self.schema.names), lit(_RECENT_PART)
        )
        self._commit(stage_fn, [], journals, marks or {})

    def compact(self, combine_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the newest layers (at least two) by applying ``combine_fn`` to their rows.

        An older layer, and finally the bucketed data, is included only if it is at most twice the size of all newer
        layers combined. Each row is therefore rewritten a logarithmic number of times, however small the batches are.
        """
        remaining_layers = list(self._recent)
        selected_layers = []
        selected_row_count = 0
        while remaining_layers:
            layer_row_count = self.folder.read_folders(
                remaining_layers[-1:], self.schema
            ).count()
            if len(selected_layers) >= 2 and layer_row_count > 2 * selected_row_count:
                break
            selected_layers.append(remaining_layers.pop())
            selected_row_count += layer_row_count
        if remaining_layers or self.marks.get("rows", 0) > 2 * selected_row_count:
            compacted_df = combine_fn(
                self.folder.read_folders(selected_layers, self.schema)
            ).select(self.schema.names)
            self.folder.commit(
                replace={_RECENT_PART: remaining_layers},
                append=self.folder.stage(compacted_df, lit(_RECENT_PART)),
            )
        else:
            self.replace(combine_fn(self.read()))

    def check_unique(self) -> None:
        """Raise ``ValueError`` if the table contains duplicate keys."""
        duplicates = self.read().groupBy(self.key).count().where("count > 1").take(1)
        if duplicates:
            raise ValueError(
                f"{self.folder.root.path} holds a key more than once: {duplicates[0]}"
            )

    @property
    def _recent(self) -> list[str]:
        return self.folder.parts.get(_RECENT_PART, [])

    def _buckets_for(self, row_count: int) -> int:
        buckets_for_batch = min(
            _BUCKETS_PER_BATCH_KEY * BATCH_KEYS.of(self.folder.spark),
            row_count // _MIN_BUCKET_ROWS,
        )
        return (
            self._fixed_buckets
            or 1
            << (max(math.isqrt(row_count) // 8, buckets_for_batch) // 2).bit_length()
        )

    def _write_buckets(
        self,
        df: DataFrame,
        buckets: int,
        size: int,
        replaced_parts: Iterable,
        journals: Journals | None,
        marks: dict | None,
    ) -> None:
        bucketing = Bucketing(self.key, buckets)
        save_fn = partial(bucketing.save, self.folder.spark, size)
        stage_fn = partial(
            self.folder.stage,
            bucketing.dealt(df.select(self.schema.names)),
            bucketing.bucket,
            save_fn,
        )
        self._commit(
            stage_fn,
            replaced_parts,
            journals,
            {"buckets": buckets, "bucketed": True, "rows": size} | (marks or {}),
        )

    def _commit(
        self,
        stage_fn: Callable[[], Parts],
        replaced_parts: Iterable,
        journals: Journals | None,
        marks: dict,
    ) -> None:
        journal_writes = [
            partial(self.folder.stage, entries_df, lit(name))
            for name, entries_df in (journals or {}).items()
        ]
        staged_parts = run_concurrently(self.folder.spark, stage_fn, *journal_writes)
        self.folder.commit(
            replace={str(name): [] for name in replaced_parts},
            append={
                name: folders
                for parts in staged_parts
                for name, folders in parts.items()
            },
            marks=marks,
        )
