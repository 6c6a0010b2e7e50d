"""Read raw records: the text of each JSON object with its source file and arrival time.

Records come from files under a prefix or from a Parquet archive of such files. Both sources return
the columns file_path, line_no, arrived_at and raw_text, so all downstream processing is shared.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tunemart.functions.calendar import EPOCH_SQL
from tunemart.operators.constraints import RAW_TEXT
from tunemart.operators.frames import union_all
from tunemart.session import create_literal_df
from tunemart.sources.framing import assemble_objects, number_lines, split_lines
from tunemart.storage.paths import SharedPath
from tunemart.storage.scratch import materialize

FRAMINGS = ("line", "file", "concatenated")
RECORD_COLUMNS = ("file_path", "line_no", "arrived_at", RAW_TEXT)

_BATCH_BYTES_PER_CORE = 256 << 20
# Maximum estimated uncompressed size for reading a file whole.
_WHOLE_FILE_BYTES = 32 << 20
_COMPRESSION_RATIO = 16
# The driver holds about a kilobyte of metadata for each file in a scan.
_FILES_PER_SCAN = 100_000
_FILES_PER_TASK = 4096
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
# Names that Spark skips when listing a directory.
_HIDDEN_NAME = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)

ReaderFactory = Callable[[], DataFrameReader | DataStreamReader]


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in batches sized to the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_path(location: str) -> str:
    """Return a glob matching only `location`, as file streams reject a plain single-file path."""
    return f"{location[:-1]}[{location[-1]}]"


def open_raw_source(spark: SparkSession, location: str, framing: str) -> RawSource:
    """Return a `ParquetArchive` if `location` ends in .parquet, otherwise a `JsonFiles` source."""
    if framing not in FRAMINGS:
        raise ValueError(
            f"unknown framing {framing!r}; use one of {', '.join(FRAMINGS)}"
        )
    location = location.rstrip("/")
    source_cls = ParquetArchive if location.endswith(".parquet") else JsonFiles
    return source_cls(spark, location, framing)


class RawSource(ABC):
    def __init__(self, spark: SparkSession, location: str, framing: str):
        self.spark = spark
        self.location = location
        self.framing = framing

    def records(self, since: Column | None = None) -> DataFrame:
        """Read all records, including blank ones, skipping any that arrived before `since`."""
        scanned_df = self._scan(lambda: self.spark.read)
        if since is not None:
            scanned_df = scanned_df.filter(F.col("arrived_at") >= since)
        return self.records_of(scanned_df)

    def stream(self) -> DataFrame:
        """Stream files as they arrive. Pass each micro-batch to `records_of`."""
        return self._scan(lambda: stream_reader(self.spark))

    def records_of(self, scanned_df: DataFrame) -> DataFrame:
        return scanned_df.select(*RECORD_COLUMNS)

    @abstractmethod
    def files(self) -> DataFrame:
        """Return file_path, first_arrived_at and arrived_at per file, without reading contents."""

    @abstractmethod
    def file_count(self) -> DataFrame:
        """Return a single row with the file count in `files`, including empty files."""

    @abstractmethod
    def _scan(self, reader_factory: ReaderFactory) -> DataFrame:
        """Build the scan shared by batch and streaming reads."""


class ParquetArchive(RawSource):
    """Source files archived as a table, with one row per line (`line_text`) or file (`body`)."""

    def files(self) -> DataFrame:
        return (
            self.records()
            .groupBy("file_path")
            .agg(
                F.min("arrived_at").alias("first_arrived_at"),
                F.max("arrived_at").alias("arrived_at"),
            )
        )

    def file_count(self) -> DataFrame:
        return self.records().agg(F.count_distinct("file_path").alias("files"))

    def _scan(self, reader_factory: ReaderFactory) -> DataFrame:
        if self.framing == "concatenated":
            raise ValueError(
                "an archive holds one record per row; its framing is line or file"
            )
        record_ddl = (
            "line_no bigint, line_text string"
            if self.framing == "line"
            else "body string"
        )
        reader = reader_factory().schema(
            f"file_path string, arrived_at timestamp_ntz, {record_ddl}"
        )
        is_stream = isinstance(reader, DataStreamReader)
        df = reader.parquet(stream_path(self.location) if is_stream else self.location)
        if self.framing == "file":
            df = df.withColumn("line_no", F.expr("1L"))
        return df.withColumnsRenamed({"line_text": RAW_TEXT, "body": RAW_TEXT})


class JsonFiles(RawSource):
    """Plain or compressed files read recursively from a directory or glob.

    file_path starts with the name of the prefix, as in 'log_data/2025/02/day.json', and arrived_at
    is the file's modification time. Hidden files are skipped, and empty files are only counted.
    """

    whole_file_bytes = _WHOLE_FILE_BYTES
    files_per_scan = _FILES_PER_SCAN
    files_per_task = _FILES_PER_TASK

    def records(self, since: Column | None = None) -> DataFrame:
        if self.framing != "file":
            return super().records(since)
        return union_all(
            self._whole_files(paths, since) for paths in self._scan_batches()
        )

    def files(self) -> DataFrame:
        files_df = self._listing().select(*self._origin())
        return files_df.withColumn("first_arrived_at", F.col("arrived_at"))

    def file_count(self) -> DataFrame:
        # Spark's file index includes empty files, even though scans return no rows for them.
        count = len(self._listing()._jdf.inputFiles())
        return create_literal_df(self.spark, [{"files": count}], "files bigint")

    def records_of(self, scanned_df: DataFrame) -> DataFrame:
        if self.framing == "concatenated":
            scanned_df = assemble_objects(scanned_df)
        elif self.framing == "line":
            has_line_no = F.col("line_no").isNotNull()
            scanned_df = scanned_df.filter(has_line_no).unionByName(
                number_lines(scanned_df.filter(~has_line_no).drop("line_no"))
            )
        return super().records_of(scanned_df)

    def _scan_batches(self) -> list[list[str]]:
        """Split the location into batches of paths, each with few enough files for one scan."""
        root = SharedPath(self.spark, self.location)
        if _GLOB_CHARACTER.search(self.location) or not root.exists():
            return [[self.location]]
        batches, remaining_capacity = [], 0
        for path, num_files in self._parts_of(root):
            if num_files > remaining_capacity:
                batches.append([])
                remaining_capacity = self.files_per_scan
            batches[-1].append(_GLOB_CHARACTER.sub(r"\\\g<0>", str(path)))
            remaining_capacity -= num_files
        return batches or [[self.location]]

    def _parts_of(self, path: SharedPath) -> Iterator[tuple[SharedPath, int]]:
        """Yield the largest subtrees that fit in one scan or cannot be split, with file counts."""
        num_files, num_dirs = path.count_beneath()
        if num_files > self.files_per_scan and num_dirs:
            for name in path.child_names():
                if not _HIDDEN_NAME.fullmatch(name):
                    yield from self._parts_of(path / name)
        elif num_files:
            yield path, num_files

    def _whole_files(self, paths: list[str], since: Column | None) -> DataFrame:
        """Read one record per file, coalescing large numbers of files into a scratch table.

        Without coalescing, Spark would start a task for every 32 files, however small they are,
        and the load would then write one small file per task.
        """
        files_df = self._listing(paths)
        is_uncompressed = F.col("_metadata.file_name").endswith(".json")
        num_tasks = len(files_df._jdf.inputFiles()) // self.files_per_task
        # The text reader is much slower to open a file, so use it only for decompression.
        scanned_df = files_df.filter(is_uncompressed).select(
            *self._origin(),
            F.expr("1L AS line_no"),
            F.expr(f"string(content) AS {RAW_TEXT}"),
        )
        if not files_df.filter(~is_uncompressed).isEmpty():
            compressed_df = self._bodies(
                lambda: self.spark.read, ~is_uncompressed, paths
            )
            scanned_df = union_all([scanned_df, compressed_df])
        if since is not None:
            scanned_df = scanned_df.filter(F.col("arrived_at") >= since)
        records_df = self.records_of(scanned_df)
        if not num_tasks:
            return records_df
        num_cores = self.spark.sparkContext.defaultParallelism
        return materialize(records_df.coalesce(max(num_tasks, num_cores)), "records")

    def _bodies(
        self,
        reader_factory: ReaderFactory,
        file_filter: Column | str = "true",
        paths: list[str] | None = None,
    ) -> DataFrame:
        contents_df = self._text(reader_factory, file_filter, paths, wholetext=True)
        return contents_df.withColumn("line_no", F.expr("1L"))

    def _scan(self, reader_factory: ReaderFactory) -> DataFrame:
        if self.framing == "file":
            return self._bodies(reader_factory)
        if self.framing == "concatenated":
            return self._text(reader_factory, lineSep="{")
        # Small files get line numbers as they are read. Large files are split across tasks and
        # get line numbers afterwards.
        size_factor = F.when(F.col("_metadata.file_name").endswith(".json"), 1)
        uncompressed_bytes = F.col("_metadata.file_size") * size_factor.otherwise(
            _COMPRESSION_RATIO
        )
        is_small = uncompressed_bytes <= self.whole_file_bytes
        small_files_df = split_lines(
            self._text(reader_factory, is_small, wholetext=True)
        )
        return small_files_df.unionByName(
            self._text(reader_factory, ~is_small), allowMissingColumns=True
        )

    def _listing(self, paths: list[str] | None = None) -> DataFrame:
        return self.spark.read.load(
            paths or self.location, "binaryFile", recursiveFileLookup=True
        )

    def _text(
        self,
        reader_factory: ReaderFactory,
        file_filter: Column | str = "true",
        paths: list[str] | None = None,
        **options,
    ) -> DataFrame:
        text_df = reader_factory().text(
            paths or self.location, recursiveFileLookup=True, **options
        )
        return text_df.filter(file_filter).select(
            *self._origin(),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias(RAW_TEXT),
        )

    def _origin(self) -> tuple[Column, Column]:
        literal_prefix = re.split(
            r"[*?\[{]", SharedPath(self.spark, self.location).qualified()
        )[0]
        parent_depth = len([name for name in literal_prefix.split("/")[:-1] if name])
        relative_path = F.regexp_replace(
            "_metadata.file_path", f"^(?:[^/]+/+){{{parent_depth}}}", ""
        )
        file_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        modified_micros = "unix_micros(_metadata.file_modification_time)"
        arrived_at = F.expr(
            f"timestampadd(MICROSECOND, {modified_micros}, {EPOCH_SQL})"
        )
        return file_path.alias("file_path"), arrived_at.alias("arrived_at")
