"""Top-N per group, and global row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.storage.scratch import materialize

# `monotonically_increasing_id` stores the row offset in the low bits and the partition id above.
_POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark pushes this kind of limit into each map task before the shuffle, so the reduce task
    receives only each map task's top rows, regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def sort_with_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Sort globally and add monotonically increasing ids, which may have gaps.

    The ids depend on sampled range bounds, so materialise the result before reusing it.
    """
    # The input partition breaks ties, which lets a long run of equal rows span several ranges.
    tagged = df.withColumn("input_partition", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(*order_by, "input_partition").drop(
        "input_partition"
    )
    sorted_df = partitioned.sortWithinPartitions(*order_by)
    return sorted_df.withColumn(id_column, F.monotonically_increasing_id())


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Materialise `df` with compact, unique ids that preserve the `order_by` ordering."""
    return materialize(sort_with_ids(df, order_by, id_column), id_column)


def range_partition_id(id_column: str) -> Column:
    """Return the index of the range partition in which a row's id was generated."""
    return F.shiftright(id_column, _POSITION_BITS).cast("int")


def contiguous_position(df: DataFrame, id_column: str) -> Column:
    """Return the 0-based position of each row in a materialised result of `sort_with_ids`.

    Collects one count per range partition, of which there are no more than shuffle partitions.
    """
    sizes = dict(df.groupBy(range_partition_id(id_column)).count().collect())
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(ordered_sizes, initial=0))
    local_position = F.col(id_column).bitwiseAND((1 << _POSITION_BITS) - 1)
    return (
        F.get(F.expr(f"array({offsets})"), range_partition_id(id_column))
        + local_position
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Add consecutive 0-based row numbers in the given order."""
    with_ids = assign_ids(df, order_by, column)
    return with_ids.withColumn(column, contiguous_position(with_ids, column))
