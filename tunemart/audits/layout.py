"""Bucketing and sort order checks for a stored table's data files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import sum_or_zero
from tunemart.operators.ordered import OrderedGroups
from tunemart.storage.scratch import materialize
from tunemart.storage.table import StoredTable

_ROW_SLICE_BITS = 14
_ROWS_PER_TASK = 250_000


def check_file_layout(table: StoredTable) -> DataFrame:
    """Check a sorted table's files against its declared layout and return a one-row summary.

    `misplaced_rows` counts rows stored in the wrong bucket for their key. `unsorted_rows` counts
    rows whose sort key is less than that of the previous row in the file. Either would break
    joins or pruning that rely on the declared layout.
    """
    manifest = table.manifest
    spec = manifest.spec
    sort_key = F.struct(*manifest.spec.sort_by)
    table_df = table.read_with_positions()
    # Spark appends the bucket ID to bucketed file names, as in '..._00007.c000.parquet'.
    bucket_id = F.regexp_extract("file", r"_(\d+)\.[^/]*$", 1)
    if not (spec.distribute_by and table.sections()):
        bucket_id = F.lit(None)
    files_df = (
        table_df.groupBy("file")
        .count()
        .withColumn("file_bucket", bucket_id.cast("int"))
    )
    files_df = materialize(
        files_df.withColumn("file_no", F.monotonically_increasing_id()), "files"
    )
    num_partitions = files_df.agg(sum_or_zero("count")).first()[0] // _ROWS_PER_TASK + 1

    is_misplaced = F.lit(False)
    if spec.distribute_by:
        expected_bucket = F.pmod(F.hash(spec.distribute_by), F.lit(manifest.buckets))
        is_misplaced = expected_bucket != F.col("file_bucket")
    # Replace each path with a file number, since a path is several times larger than the rest of
    # the row. The broadcast is no larger than the file list the driver holds for any table scan.
    layout_df = table_df.join(F.broadcast(files_df), "file").select(
        "file_no",
        "position",
        F.shiftright("position", _ROW_SLICE_BITS).alias("slice"),
        sort_key.alias("sort_key"),
        is_misplaced.alias("is_misplaced"),
    )
    # Sorted rows compress so well that size-based partitioning would give a task too many rows.
    layout_df = layout_df.repartition(num_partitions, "file_no", "slice")
    file_groups = OrderedGroups(["file_no"], ["position"], F.col("slice"))
    return file_groups.annotate(
        layout_df, key_before=file_groups.previous(F.col("sort_key"))
    ).agg(
        F.lit(spec.name).alias("table_name"),
        F.lit(spec.distribute_by).cast("string").alias("distribution_key"),
        F.lit(", ".join(spec.sort_by)).alias("sort_key"),
        F.count("*").alias("row_count"),
        F.count_if(F.col("position") == 0).alias("files"),
        F.zeroifnull(F.max("position") + 1).alias("largest_file_rows"),
        sum_or_zero(F.col("is_misplaced").cast("int")).alias("misplaced_rows"),
        F.count_if(F.col("sort_key") < F.col("key_before")).alias("unsorted_rows"),
    )
