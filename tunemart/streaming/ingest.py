"""Append-only streaming jobs: raw files to staging, events to facts, and deduplicated plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import plays
from tunemart.operators.joins import lookup_join
from tunemart.plans.staging import JsonFeed
from tunemart.plans.star import select_songplays
from tunemart.schema import EVENT_STAGING, SONGPLAYS, TableSpec
from tunemart.storage.merge import merge_small_loads
from tunemart.storage.scratch import materialize
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming.runner import StreamJob

DISTINCT_PLAYS = TableSpec(
    "distinct_plays",
    EVENT_STAGING.pick(
        "session_id", "item_in_session", "ts", "user_id", "artist", "song"
    ),
    sort_by=("ts",),
    section_by="date(ts)",
)


def load_files(warehouse: Warehouse, feed: JsonFeed, strict: bool = False) -> StreamJob:
    """Build a job that loads a feed's new files into staging, quarantining invalid records."""
    table = warehouse.create(feed.spec)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append(
            feed.convert(feed.source.records_of(batch_df)), load_id, strict=strict
        )

    return StreamJob("files", feed.source.stream(), table, process_batch)


def append_songplays(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> StreamJob:
    """Build a job that joins events to a static catalogue and appends them to the fact table."""
    table = warehouse.create(SONGPLAYS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append(select_songplays(batch_df, catalogue), load_id)

    return StreamJob("events", events, table, process_batch)


def distinct_plays(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Build a job that appends deduplicated plays.

    Duplicates have the same `ts`, so only the batch's date partitions need to be scanned.
    """
    table = warehouse.create(DISTINCT_PLAYS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_df = materialize(batch_df.distinct(), "plays")
        existing_df = table.read(sections=table.sections_of(new_df))
        same_ts_df = lookup_join(
            existing_df, new_df.select("ts").distinct(), ["ts"], "left_semi"
        )
        is_duplicate = F.expr(
            " AND ".join(f"new.{name} <=> old.{name}" for name in same_ts_df.columns)
        )
        table.append(
            new_df.alias("new").join(
                same_ts_df.alias("old"), is_duplicate, "left_anti"
            ),
            load_id,
        )
        merge_small_loads(table)

    return StreamJob(
        "plays",
        plays(events, "ts").select(*DISTINCT_PLAYS.columns),
        table,
        process_batch,
    )
