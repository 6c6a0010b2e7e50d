"""Sessionize each user's events into visits, splitting on inactivity gaps of over 30 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.calendar import date_of, epoch_slot
from tunemart.functions.events import filter_not_null, is_play
from tunemart.operators.frames import union_all
from tunemart.operators.joins import lookup_join
from tunemart.schema import TIMESTAMP, Field, TableSpec, counter_fields
from tunemart.storage.layout import SECTION, section_expr
from tunemart.storage.merge import write_row_changes
from tunemart.storage.revisions import get_current_rows
from tunemart.storage.scratch import materialize
from tunemart.storage.table import StoredTable
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming.runner import StreamJob

# Visits are partitioned by end date. The few that last over a day go in a separate partition, so
# finding an event's visit needs only a one-day lookahead.
_LONG, _LONG_SECTION = "INTERVAL 1 DAY", "long"
VISITS = TableSpec(
    "visits",
    (
        Field("user_id", "bigint"),
        Field("started_at", TIMESTAMP),
        Field("ended_at", TIMESTAMP),
        *counter_fields("event_rows", "plays"),
    ),
    sort_by=("user_id",),
    section_by=f"if(ended_at > started_at + {_LONG}, '{_LONG_SECTION}', string(date(ended_at)))",
    revised_by=("user_id", "started_at", "ended_at", "event_rows", "plays"),
)


def visits(warehouse: Warehouse, events: DataFrame, gap_minutes: int = 30) -> StreamJob:
    """Build a job that maintains one row per visit.

    A late event can extend a stored visit or merge two visits. Each micro-batch is merged with its
    users' visits on the surrounding days, and writes only the visits that it adds or replaces.
    """
    table = warehouse.create(VISITS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        fragments_df = materialize(
            _build_visit_fragments(batch_df, gap_minutes), "fragments"
        )
        candidates_df = _find_candidate_visits(table, fragments_df, gap_minutes)
        write_row_changes(
            table,
            candidates_df,
            _merge_visit_fragments(
                union_all([candidates_df, fragments_df]), gap_minutes
            ),
            load_id,
        )

    stream_df = filter_not_null(events, "user_id", "ts").select("user_id", "ts", "page")
    return StreamJob("visits", stream_df, table, process_batch)


def _find_candidate_visits(
    table: StoredTable, fragments_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the stored visits that could merge with one of the fragments."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    days = F.sequence(
        date_of(F.col("started_at") - gap),
        date_of(F.col("ended_at") + gap + F.expr(_LONG)),
    )
    section_names = F.array_append(days.cast("array<string>"), _LONG_SECTION)
    keys_df = fragments_df.select("user_id", F.explode(section_names).alias(SECTION))
    sections = {name for (name,) in keys_df.select(SECTION).distinct().collect()}
    existing_df = table.read_all_revisions(sections=sections).withColumn(
        SECTION, section_expr(VISITS)
    )
    candidates_df = lookup_join(
        existing_df, keys_df.distinct(), ["user_id", SECTION], "left_semi"
    )
    return get_current_rows(candidates_df, VISITS).select(*VISITS.columns)


def _build_visit_fragments(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate events by user and time slot. A slot is too short to contain two visits."""
    fragments_df = events.groupBy(
        "user_id", epoch_slot("ts", gap_minutes).alias("slot")
    ).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("event_rows"),
        F.count_if(is_play()).alias("plays"),
    )
    return fragments_df.drop("slot")


def _merge_visit_fragments(fragments_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's fragments and visits that are at most `gap_minutes` apart.

    The number of rows per user is bounded by elapsed time rather than event volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("started_at") <= prev_max_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        fragments_df.withColumn("starts_visit", F.when(within_gap, 0).otherwise(1))
        .withColumn("visit_no", F.sum("starts_visit").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_rows").alias("event_rows"),
            F.sum("plays").alias("plays"),
        )
        .drop("visit_no")
    )
