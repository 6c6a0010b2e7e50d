"""Full, per-folder and incremental loads of raw JSON into the staging tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.config import Config
from tunemart.operators.constraints import ERROR_REASON
from tunemart.operators.frames import union_all
from tunemart.operators.joins import lookup_join
from tunemart.schema import (
    EVENT_STAGING,
    SONG_STAGING,
    TIMESTAMP,
    Field,
    TableSpec,
    text,
)
from tunemart.sources.json_paths import paths_by_name, read_path_list
from tunemart.sources.json_records import convert_records
from tunemart.sources.raw import RawSource, open_raw_source
from tunemart.storage.scratch import materialize
from tunemart.storage.table import StoredTable
from tunemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Number of path segments that identify a folder per feed, e.g. 'log_data/2025/02', 'song_data/K'.
FOLDER_DEPTHS = (3, 2)


@dataclass(frozen=True)
class JsonFeed:
    """A raw JSON source, its target table, and the JSONPaths that map fields to columns."""

    source: RawSource
    spec: TableSpec
    path_list: Sequence[str]

    def convert(self, records: DataFrame | None = None) -> DataFrame:
        """Parse `records` (default: the whole source) into typed rows with error details."""
        records = self.source.records() if records is None else records
        return convert_records(records, self.spec, self.path_list)

    def stream_good_rows(self) -> DataFrame:
        """Return a streaming DataFrame of valid rows that picks up new files as they arrive."""
        if self.source.framing == "concatenated":
            raise ValueError(
                "concatenated objects must be staged before they can be used"
            )
        parsed_df = self.convert(self.source.stream())
        return parsed_df.filter(F.col(ERROR_REASON).isNull()).select(*self.spec.columns)


def event_feed(spark: SparkSession, config: Config) -> JsonFeed:
    """Create the event log feed, mapping columns with the configured JSONPaths."""
    source = open_raw_source(spark, config.require("log_data"), config.log_framing)
    path_list = read_path_list(spark, config.require("log_paths"), EVENT_STAGING)
    return JsonFeed(source, EVENT_STAGING, path_list)


def song_feed(spark: SparkSession, config: Config) -> JsonFeed:
    """Create the catalogue feed, mapping columns by name."""
    source = open_raw_source(spark, config.require("song_data"), config.song_framing)
    return JsonFeed(source, SONG_STAGING, paths_by_name(SONG_STAGING))


def staging_feeds(spark: SparkSession, config: Config) -> tuple[JsonFeed, JsonFeed]:
    return event_feed(spark, config), song_feed(spark, config)


def load_feed(
    warehouse: Warehouse,
    feed: JsonFeed,
    load_id: str | None = None,
    strict: bool = False,
) -> StoredTable:
    """Append a whole feed to its table in one commit, quarantining bad records unless `strict`."""
    log.info("loading %s from %s", feed.spec.name, feed.source.location)
    table = warehouse.create(feed.spec)
    if load_id not in table.load_ids():
        table.append(feed.convert(), load_id, strict=strict)
    return table


def load_valid_folders(warehouse: Warehouse, feed: JsonFeed, depth: int) -> DataFrame:
    """Load each folder atomically; an invalid record fails only its own folder.

    A folder is the first `depth` segments of a file's path. One pass finds the failed folders and
    a single commit loads all the others. Previously processed files are skipped, so a rerun adds
    only repaired or new data. Returns one row per folder with its `status`, its stored row count
    as `rows_loaded` and, if it failed, a `bad_file`.
    """
    folder = F.substring_index("file_path", "/", depth).alias("folder")
    table = warehouse.create(feed.spec)
    records = feed.source.records()
    if table.load_ids():
        new_files = (
            IncrementalLoader(warehouse, feed).untaken_files().select("file_path")
        )
        records = lookup_join(
            records, materialize(new_files, "files"), ["file_path"], "left_semi"
        )
    invalid_df = feed.convert(records).filter(F.col(ERROR_REASON).isNotNull())
    failed_folders = materialize(
        invalid_df.groupBy(folder).agg(F.min("file_path").alias("bad_file")), "failed"
    )

    valid_df = lookup_join(
        records.select("*", folder), failed_folders, ["folder"], "left_anti"
    ).drop("folder")
    table.append(feed.convert(valid_df), strict=True)

    loaded_df = table.read(bookkeeping=True)
    source_folders = feed.source.files().select(folder)
    combined_df = union_all(
        [source_folders, failed_folders, loaded_df.select(folder, "line_no")]
    )
    return combined_df.groupBy("folder").agg(
        F.when(F.count("bad_file") > 0, "failed")
        .otherwise("committed")
        .alias("status"),
        F.count("line_no").alias("rows_loaded"),
        F.min("bad_file").alias("bad_file"),
    )


def ledger_of(spec: TableSpec) -> TableSpec:
    """Return the spec of the ledger that tracks which files a staging table ingested in each run."""
    return TableSpec(
        f"{spec.name}_files",
        (
            text("file_path"),
            Field("run_no", "int"),
            Field("first_arrived_at", TIMESTAMP),
            Field("arrived_at", TIMESTAMP),
        ),
    )


class IncrementalLoader:
    """Loads each file of a feed exactly once, regardless of arrival time or folder.

    A run first commits its list of new files to the ledger, then loads them under the same load
    id. If it is interrupted between the two commits, the next run resumes from the ledger.
    """

    def __init__(self, warehouse: Warehouse, feed: JsonFeed, strict: bool = False):
        self._feed, self._strict = feed, strict
        self.table = warehouse.create(feed.spec)
        self.ledger = warehouse.create(ledger_of(feed.spec))

    def run(self, arrived_before: Column | None = None) -> None:
        """Load unprocessed files, deferring any that arrived at or after `arrived_before`."""
        new_files = self.untaken_files()
        if arrived_before is not None:
            new_files = new_files.filter(F.col("arrived_at") < arrived_before)
        self._record(new_files, load_id=None)
        committed_ids = set(self.table.load_ids())
        for ledger_load in self.ledger.manifest.loads:
            if ledger_load.sections and ledger_load.load_id not in committed_ids:
                self._load(ledger_load.load_id)

    def untaken_files(self) -> DataFrame:
        """Return the feed's files that have not been loaded or recorded in the ledger."""
        self._adopt_other_loads()
        return self._feed.source.files().join(
            self.ledger.read(), "file_path", "left_anti"
        )

    def file_report(self) -> DataFrame:
        """Return the run number, loaded and rejected row counts, and `ts` range per ingested file."""
        stored_df = self.table.read(bookkeeping=True).select(
            "file_path", "ts", "line_no"
        )
        rejected_df = self.table.rejects().select("file_path", ERROR_REASON)
        ledger_df = self.ledger.read().select("file_path", "run_no")
        return (
            union_all([ledger_df, stored_df, rejected_df])
            .groupBy("file_path")
            .agg(
                F.min("run_no").alias("run_no"),
                F.count("line_no").alias("rows_loaded"),
                F.count(ERROR_REASON).alias("rows_rejected"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )

    def _record(self, files: DataFrame, load_id: str | None) -> None:
        run_no = len(self.ledger.load_ids()) + 1
        self.ledger.append(files.withColumn("run_no", F.lit(run_no)), load_id)

    def _load(self, load_id: str) -> None:
        files = self.ledger.read(loads=[load_id])
        file_count, earliest_arrival = files.agg(
            F.count("*"), F.min("first_arrived_at").cast("string")
        ).first()
        log.info("loading %d new files into %s", file_count, self._feed.spec.name)
        recent_records = self._feed.source.records(
            since=F.lit(earliest_arrival).cast(TIMESTAMP)
        )
        records = lookup_join(
            recent_records, files.select("file_path"), ["file_path"], "left_semi"
        )
        self.table.append(self._feed.convert(records), load_id, strict=self._strict)

    def _adopt_other_loads(self) -> None:
        """Register the files of loads that bypassed the ledger, such as an initial full load."""
        tracked_ids = set(self.ledger.load_ids())
        for load_id in self.table.load_ids():
            if load_id not in tracked_ids:
                stored_df = self.table.read(loads=[load_id], bookkeeping=True)
                processed_df = union_all([stored_df, self.table.rejects(load_id)])
                self._record(processed_df.select("file_path").distinct(), load_id)
