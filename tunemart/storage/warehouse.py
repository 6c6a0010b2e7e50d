"""A folder of stored tables, and their registration in Spark's catalog."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tunemart.config import Config
from tunemart.operators.frames import get_input_bytes
from tunemart.schema import TableSpec, to_ddl
from tunemart.storage.layout import SECTION
from tunemart.storage.paths import SharedPath
from tunemart.storage.revisions import is_latest_sql
from tunemart.storage.scratch import scratch_location
from tunemart.storage.table import CommitCheck, StoredTable

_INPUT_BYTES_PER_BUCKET = 2 << 30


class Warehouse:
    """A collection of tables stored under one root location."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int | None = None,
        before_commit: CommitCheck | None = None,
    ):
        self.spark = spark
        self.folder = SharedPath(spark, location)
        self.shards = buckets or spark.sparkContext.defaultParallelism
        self._buckets = buckets
        self._before_commit = before_commit
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        config: Config,
        before_commit: CommitCheck | None = None,
    ) -> Warehouse:
        return cls(spark, config.warehouse, config.buckets, before_commit)

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int | None = None) -> Warehouse:
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, scratch_location(spark, "warehouse"), buckets)

    def table(self, name: str) -> StoredTable:
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.folder / name, self._bucket_count, self._before_commit
            )
        return self._tables[name]

    def create(self, spec: TableSpec) -> StoredTable:
        """Return the table for `spec`, creating an empty one if it does not exist."""
        table = self.table(spec.name)
        table.create(spec)
        return table

    def table_names(self) -> list[str]:
        return [name for name in self.folder.child_names() if self.table(name).exists()]

    def unused_paths(self) -> list[str]:
        """List the paths that no table references and no in-progress load can commit."""
        tables = map(self.table, self.folder.child_names())
        return [path for table in tables for path in table.unused_paths()]

    def register(self, database: str) -> None:
        """Register the current snapshot of each table in Spark SQL as `database.name`.

        Each is a view of an external table with one partition per committed load and section. Spark
        only gets bucketing metadata from the catalog, and needs it to join without a shuffle.
        """
        location = _quote_sql_string((self.folder / "_database").qualified())
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}"
        )
        for name in self.table_names():
            view = f"`{database}`.`{name}`"
            external_table = f"`{database}`.`{name}_loads`"
            self._register_table(external_table, self.table(name))
            select_sql = _build_select_sql(self.table(name).spec, external_table)
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select_sql}")

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Register the tables in a temporary database, yield its name and drop it on exit."""
        database = f"tunemart_{uuid.uuid4().hex}"
        location = SharedPath(
            self.spark, scratch_location(self.spark, "database")
        ).qualified()
        self.spark.sql(
            f"CREATE DATABASE {database} LOCATION {_quote_sql_string(location)}"
        )
        try:
            self.register(database)
            yield database
        finally:
            self.spark.sql(f"DROP DATABASE {database} CASCADE")

    def _bucket_count(self, spec: TableSpec, first_load_df: DataFrame) -> int:
        """Choose the number of buckets for a table.

        Match an existing table with the same distribution key if there is one. Otherwise use the
        configured count, falling back to an estimate from the input size.
        """
        for name in self.table_names():
            manifest = self.table(name).manifest
            if manifest.buckets and manifest.spec.distribute_by == spec.distribute_by:
                return manifest.buckets
        estimated_buckets = math.ceil(
            get_input_bytes(first_load_df) / _INPUT_BYTES_PER_BUCKET
        )
        return self._buckets or max(
            estimated_buckets, self.spark.sparkContext.defaultParallelism
        )

    def _register_table(self, name: str, table: StoredTable) -> None:
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            self.spark.sql(f"DROP TABLE {name}")
        manifest = table.manifest
        root = table.folder.qualified()
        spec = manifest.spec
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(spec.stored_fields)}, load string, {SECTION} string) "
            f"USING parquet PARTITIONED BY (load, {SECTION}) "
            f"{_build_bucket_clause(spec, manifest.buckets)} LOCATION {_quote_sql_string(root)}"
        )
        partitions = [
            f"PARTITION (load = '{load.folder.removeprefix('load=')}', {SECTION} = '{section}')"
            for load in manifest.loads
            for section in load.sections
        ]
        if partitions:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partitions)}")


def _build_select_sql(spec: TableSpec, source: str) -> str:
    if spec.revised_by:
        flagged_sql = f"SELECT *, {is_latest_sql(spec)} AS is_latest FROM {source}"
        source = f"({flagged_sql}) WHERE is_latest AND NOT is_removed"
    return f"SELECT {', '.join(f'`{name}`' for name in spec.columns)} FROM {source}"


def _build_bucket_clause(spec: TableSpec, buckets: int | None) -> str:
    if not (spec.distribute_by and buckets):
        return ""
    sort_clause = f"SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
    return f"CLUSTERED BY ({spec.distribute_by}) {sort_clause} INTO {buckets} BUCKETS"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
