"""Data quality checks for staging: late, duplicate and missing events, and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.calendar import date_of
from tunemart.functions.events import filter_not_null, sum_or_zero
from tunemart.operators.frames import union_all
from tunemart.operators.ordered import OrderedGroups
from tunemart.schema import EVENT_STAGING
from tunemart.session import create_literal_df

# A slice has at most 2**16 item numbers, and a session at most 2**15 slices.
_ITEM_SLICE_BITS = 16


def count_late_events(events: DataFrame) -> DataFrame:
    """Count null-timestamp, late, duplicate and redelivered rows in each daily load."""
    row_count = F.col("count")
    delay_days = F.datediff("load_date", date_of("ts"))
    # Aggregate duplicates first, so the window has at most one row per event and load date.
    event_counts = events.groupBy(*EVENT_STAGING.columns, "load_date").count()
    # Lead with a hash so the window's sort rarely has to compare the full set of columns.
    event_window = Window.partitionBy(
        F.xxhash64(*EVENT_STAGING.columns), *EVENT_STAGING.columns
    )
    first_load_date = F.min("load_date").over(event_window)
    return (
        event_counts.withColumn("is_resent", F.col("load_date") > first_load_date)
        .groupBy("load_date")
        .agg(
            sum_or_zero(row_count).alias("event_rows"),
            sum_or_zero(F.when(F.col("ts").isNull(), row_count)).alias("undated_rows"),
            sum_or_zero(F.when(delay_days > 1, row_count)).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
            sum_or_zero(row_count - 1).alias("doubled_rows"),
            sum_or_zero(F.when(F.col("is_resent"), row_count)).alias("resent_rows"),
        )
    )


def find_session_gaps(events: DataFrame) -> DataFrame:
    """Return the gaps in each session's item sequence, which indicate events never logged."""
    item = F.col("item_in_session")
    items_df = (
        filter_not_null(events, "session_id")
        .filter(item >= 0)
        .select("session_id", item)
    )
    session_groups = OrderedGroups.slicing_hot(
        items_df,
        ["session_id"],
        ["item_in_session"],
        F.shiftright(item, _ITEM_SLICE_BITS),
    )
    expected_item = F.coalesce(F.col("previous_item") + 1, F.lit(0))
    return (
        session_groups.annotate(
            items_df.distinct(), previous_item=session_groups.previous(item)
        )
        .filter(item > expected_item)
        .select(
            "session_id",
            expected_item.alias("first_missing"),
            (item - 1).alias("last_missing"),
            (item - expected_item).cast("bigint").alias("missing_items"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, empty, distinct and most-frequent-value counts per column in one scan."""
    string_df = df.selectExpr(
        *(f"CAST(`{name}` AS string) AS `{name}`" for name in df.columns)
    )
    value_counts = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so every column appears in the profile even if the table is empty.
    zero_counts = ({"column_name": name, "count": 0} for name in df.columns)
    zero_counts_df = create_literal_df(
        df.sparkSession, zero_counts, "column_name string, count bigint"
    )
    value, count = F.col("value"), F.col("count")
    return (
        union_all([value_counts, zero_counts_df])
        .groupBy("column_name")
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), count)).alias("null_rows"),
            sum_or_zero(F.when(value == "", count)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias(
                "top_value_rows"
            ),
        )
    )
