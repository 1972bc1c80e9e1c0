"""Write merged grades back to the live databases that back the stores.

A target receives *changes* with columns ``sid, course, op, grade, ts``, at most one per key, and all tasks write to it
concurrently. Writes are idempotent. The caller supplies connection details and credentials.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from lectern.functions.values import format_iso_timestamp
from lectern.grades import commands, reconcile
from lectern.grades.model import EPOCH, KEY, ROW_COLUMNS, validate_stores, of_store
from lectern.session import run_concurrently
from lectern.sources.locations import Location
from lectern.sources.outputs import publish_table
from lectern.sources.scratch import materialize
from lectern.sources.tables import empty_table


class Target(Protocol):
    def send(self, changes: DataFrame) -> None: ...


def write_back(
    rows: DataFrame, log: DataFrame, targets: dict[str, Target]
) -> DataFrame:
    """Send each target the changes that bring its ``rows`` up to date with all logs, and return the repair actions."""
    validate_stores(*targets)
    actions_df = reconcile.plan_repair_actions(rows, reconcile.get_winning_writes(log))
    actions_df = materialize(actions_df.where(col("store").isin(list(targets))))
    changes_df = reconcile.actions_to_changes(actions_df)
    write_tasks = [
        partial(target.send, of_store(changes_df, store).drop("store"))
        for store, target in targets.items()
    ]
    run_concurrently(rows.sparkSession, *write_tasks)
    return actions_df


@dataclass(frozen=True)
class DocumentTarget:
    """A document collection written through a Spark connector that upserts by key.

    These connectors cannot delete, so a DELETE is written as a tombstone with ``deleted`` set and no grade. The
    defaults are for the MongoDB connector, which must be on the classpath. Timestamps are rechecked against the
    live documents just before writing, to avoid overwriting a grade written after the changes were computed.
    """

    options: dict[str, str] = field(repr=False)
    format: str = "mongodb"

    def send(self, changes: DataFrame) -> None:
        documents_df = _format_timestamps(changes).select(
            *ROW_COLUMNS, (col("op") == "DELETE").alias("deleted")
        )
        options = {
            "operationType": "replace",
            "idFieldList": ",".join(KEY),
        } | self.options
        joined_df = documents_df.join(
            self._live_times(changes.sparkSession), KEY, "left"
        )
        # Materialize before writing, because the collection must not change while it is being read.
        newer_df = materialize(
            joined_df.where("live_ts IS NULL OR ts > live_ts").drop("live_ts")
        )
        newer_df.write.save(format=self.format, mode="append", **options)

    def _live_times(self, spark: SparkSession) -> DataFrame:
        schema = "sid string, course string, ts string"
        if (
            "path" in self.options
            and not Location(spark, self.options["path"]).exists()
        ):
            live_df = empty_table(spark, schema)
        else:
            live_df = spark.read.load(format=self.format, schema=schema, **self.options)
        return (
            live_df.fillna({"ts": EPOCH.isoformat()})
            .groupBy(KEY)
            .agg(F.max("ts").alias("live_ts"))
        )


@dataclass(frozen=True)
class RelationalTarget:
    """A JDBC table with columns ``sid, course, grade, ts``, where timestamps are ISO-8601 strings.

    Changes are loaded into a staging table over parallel connections, then applied in the database with
    plain SQL, one transaction per key shard. Timestamps are rechecked at that point, so a row written after
    the changes were computed is not overwritten by an older one.
    """

    url: str = field(repr=False)
    table: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_transaction: int = 100_000
    text_length: int = commands.MAX_KEY_LENGTH

    def send(self, changes: DataFrame) -> None:
        spark = changes.sparkSession
        staging_table = f"{self.table}_changes_{uuid4().hex[:12]}"
        num_shards = 1 + changes.count() // self.rows_per_transaction
        shard_col = pmod(F.hash(*KEY), lit(num_shards)).alias("shard")
        # Stage nulls as empty strings, because some databases reject the JDBC type that Spark uses to bind nulls.
        staged_df = (
            _format_timestamps(changes)
            .select(shard_col, *ROW_COLUMNS)
            .fillna("")
            .repartition(self.connections, *KEY)
        )
        columns_ddl = ", ".join(
            f"{name} VARCHAR({self.text_length})" for name in ROW_COLUMNS
        )
        self.execute(spark, f"CREATE TABLE {staging_table} (shard INT, {columns_ddl})")
        try:
            staged_df.write.jdbc(self.url, staging_table, "append", self.properties)
            self.execute(
                spark,
                f"CREATE INDEX {staging_table.rpartition('.')[2]}_key ON {staging_table} (shard, sid, course)",
            )
            for shard_id in range(num_shards):
                self.execute(
                    spark, *self._apply(f"{staging_table} c WHERE c.shard = {shard_id}")
                )
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run SQL statements in a single transaction."""
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def _apply(self, source_clause: str) -> list[str]:
        """Build the SQL statements that delete rows superseded by a newer change, then insert the missing keys."""
        key_matches = f"c.sid = {self.table}.sid AND c.course = {self.table}.course"
        is_newer = f"c.ts > COALESCE({self.table}.ts, '{EPOCH.isoformat()}')"
        # Deduplicate with DISTINCT, because a retried task may have staged its rows twice.
        return [
            f"DELETE FROM {self.table} WHERE EXISTS (SELECT 1 FROM {source_clause} AND {key_matches} AND {is_newer})",
            f"INSERT INTO {self.table} (sid, course, grade, ts) SELECT DISTINCT sid, course, grade, NULLIF(ts, '')"
            f" FROM {source_clause} AND c.grade <> '' AND NOT EXISTS (SELECT 1 FROM {self.table} WHERE {key_matches})",
        ]

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.properties)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class WarehouseTarget:
    """An unpartitioned Parquet table ``sid, course, grade, ts`` in the session catalog, such as a Hive metastore.

    Each version is written to a new directory under ``folder`` and the table location is then switched to it, so
    the update is atomic for readers.
    """

    table: str
    folder: str

    def send(self, changes: DataFrame) -> None:
        spark = changes.sparkSession
        location = f"{self.folder}/version-{uuid4().hex}"
        publish_table(
            commands.apply_changes(spark.table(self.table), changes), location
        )
        spark.sql(
            "ALTER TABLE IDENTIFIER({table}) SET LOCATION {location}",
            table=self.table,
            location=location,
        )


def _format_timestamps(changes: DataFrame) -> DataFrame:
    return changes.withColumn("ts", format_iso_timestamp(col("ts")))
