"""An incrementally maintained daily play summary that handles late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import date_of
from tunemart.functions.events import is_paid, plays
from tunemart.plans.batches import Batch
from tunemart.schema import Field, TableSpec
from tunemart.storage.warehouse import Warehouse

_COUNT_FIELDS = (
    Field("play_date", "date"),
    Field("plays", "bigint"),
    Field("paid_plays", "bigint"),
)

DAILY_PLAYS = TableSpec(
    "daily_plays",
    (
        *_COUNT_FIELDS,
        Field("listeners", "bigint"),
        Field("refreshes", "bigint"),
        Field("last_refresh", "date"),
    ),
    section_by="play_date",
)

# Distinct listener counts are not additive across batches, so each batch stores its counts per date
# and user. Dates are recomputed from these partial aggregates, never from the raw events.
LISTENER_DAYS = TableSpec(
    "listener_days",
    (*_COUNT_FIELDS, Field("user_id", "bigint"), Field("batch_day", "date")),
    sort_by=("play_date",),
)


class DailyPlays:
    def __init__(self, warehouse: Warehouse):
        self.summary = warehouse.create(DAILY_PLAYS)
        self._listener_days = warehouse.create(LISTENER_DAYS)

    def batch_ids(self) -> list[str]:
        """Return the ids of the batches whose plays have been counted."""
        return self._listener_days.load_ids()

    def refresh(self, batch: Batch) -> None:
        """Recompute the dates affected by the batch, and any left pending by an interrupted run."""
        self._listener_days.append(_listener_days(batch), batch.load_id)
        summarised_ids = self.summary.source_ids()
        pending_ids = [
            load_id for load_id in self.batch_ids() if load_id not in summarised_ids
        ]
        if not pending_ids:
            return
        dates = self.summary.sections_of(self._listener_days.read(loads=pending_ids))
        date_literals = ", ".join(f"DATE '{day}'" for day in dates) or "NULL"
        counts = self._listener_days.read().filter(f"play_date IN ({date_literals})")
        self.summary.append(
            _aggregate_by_date(counts),
            batch.load_id,
            replacing=dates,
            sources=pending_ids,
        )


def _listener_days(batch: Batch) -> DataFrame:
    return (
        plays(batch.rows, "ts")
        .groupBy(date_of("ts").alias("play_date"), "user_id")
        .agg(F.count("*").alias("plays"), F.count_if(is_paid()).alias("paid_plays"))
        .withColumn("batch_day", F.lit(batch.day))
    )


def _aggregate_by_date(listener_days: DataFrame) -> DataFrame:
    return listener_days.groupBy("play_date").agg(
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("batch_day").alias("refreshes"),
        F.max("batch_day").alias("last_refresh"),
    )
