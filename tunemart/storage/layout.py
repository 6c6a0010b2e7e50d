"""Write a load in its table's physical layout and generate its identity keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.operators.constraints import ERROR_REASON, raise_violation
from tunemart.operators.frames import get_input_bytes
from tunemart.operators.shorthand import NO_DICTIONARY_ENCODING, DictionaryEncoding
from tunemart.schema import TableSpec
from tunemart.session import session_settings
from tunemart.storage.paths import SharedPath

SECTION = "section"
REJECTED = "rejected"
_DEFAULT_SECTION = "rows"
# Each file has a fixed write overhead, so avoid coalescing small sections into a single task.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
# Input up to this size is written as one file and needs no range partitioning.
_ONE_FILE_BYTES = 16 << 20
# Bucketed tables are large enough to justify stronger compression than Spark's default.
_LARGE_LOAD_CODEC = "zstd"


def section_expr(spec: TableSpec) -> Column:
    """Return an expression for the section (storage partition) that a valid row belongs to."""
    return F.expr(
        f"coalesce(CAST({spec.section_by or 'NULL'} AS string), '{_DEFAULT_SECTION}')"
    )


def write_load(
    df: DataFrame,
    spec: TableSpec,
    folder: SharedPath,
    buckets: int | None,
    first_identity: int,
    strict: bool,
    encoding: DictionaryEncoding = NO_DICTIONARY_ENCODING,
) -> list[str]:
    """Write validated rows in one pass and return the names of the sections written.

    Invalid rows go to the rejected section. If `strict`, the first invalid row instead fails the
    job in the task that reads it.
    """
    is_valid = F.col(ERROR_REASON).isNull()
    on_invalid = raise_violation(df) if strict else F.lit(REJECTED)
    df = df.withColumn(
        SECTION, F.when(is_valid, section_expr(spec)).otherwise(on_invalid)
    )
    df = encoding.expand(_distribute_for_write(encoding.shorten(df), spec, buckets))
    if spec.identity and spec.identity not in df.columns:
        # Each write task generates keys from its own range, so a task retried after executor
        # loss cannot duplicate another task's keys.
        identity_key = F.monotonically_increasing_id() + first_identity
        df = df.select(F.when(is_valid, identity_key).alias(spec.identity), "*")
    with session_settings(
        df.sparkSession, _PARALLEL_WRITE_CONF if spec.section_by else {}
    ):
        if spec.distribute_by:
            _write_bucketed(df, spec, folder, buckets)
        else:
            sorted_df = df.sortWithinPartitions(SECTION, *spec.sort_by)
            sorted_df.write.partitionBy(SECTION).parquet(str(folder))
    prefix = f"{SECTION}="
    return [
        name.removeprefix(prefix)
        for name in folder.child_names()
        if name.startswith(prefix)
    ]


def _distribute_for_write(df: DataFrame, spec: TableSpec, buckets: int) -> DataFrame:
    """Repartition by bucket, section or sort key range to minimize the number of output files.

    Unlike `repartition`, the rebalance hint lets Spark split a skewed bucket across tasks. Using
    the input partition id as the last range partitioning column does the same for a hot key.
    """
    if spec.distribute_by:
        return df.hint("rebalance", buckets, spec.distribute_by)
    if spec.section_by:
        return df.hint("rebalance", SECTION)
    if not spec.sort_by:
        return df
    if 0 < get_input_bytes(df) <= _ONE_FILE_BYTES:
        return df.coalesce(1)
    tagged_df = df.withColumn("input_partition", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        SECTION, *spec.sort_by, "input_partition"
    )
    return partitioned_df.drop("input_partition")


def _write_bucketed(
    df: DataFrame, spec: TableSpec, folder: SharedPath, buckets: int
) -> None:
    """Write through a temporary external table, since Spark can only bucket catalog tables."""
    table_name = f"tunemart_load_{uuid.uuid4().hex}"
    writer = df.write.partitionBy(SECTION).bucketBy(buckets, spec.distribute_by)
    if spec.sort_by:
        writer = writer.sortBy(*spec.sort_by)
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=folder.qualified(),
        compression=_LARGE_LOAD_CODEC,
    )
    df.sparkSession.sql(f"DROP TABLE {table_name}")
