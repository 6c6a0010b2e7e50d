"""Row count reconciliation between the star schema tables and their source staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import date_of
from tunemart.functions.events import filter_not_null, sum_or_zero
from tunemart.operators.constraints import is_valid
from tunemart.operators.frames import union_all
from tunemart.plans.star import select_weighted_songplays
from tunemart.schema import SONGPLAYS, TIME
from tunemart.storage.warehouse import Warehouse


def reconcile_daily_counts(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compare stored time and fact row counts with those expected from staging, per event date.

    Counts differ if a load was skipped or inserted twice. The stored fact count is also lower
    than expected if duplicates of that date's songs were added to the catalogue after the insert.
    """
    expected_facts = select_weighted_songplays(events, catalogue).filter(
        is_valid(SONGPLAYS)
    )
    weighted_timestamps = {
        "staged_events": filter_not_null(events, "ts").select("ts", F.lit(1)),
        "time_rows": warehouse.table(TIME.name).read().select("start_time", F.lit(1)),
        "expected_facts": expected_facts.select("start_time", "copies"),
        "stored_facts": warehouse.table(SONGPLAYS.name)
        .read()
        .select("start_time", F.lit(1)),
    }
    is_balanced = F.expr("staged_events = time_rows AND expected_facts = stored_facts")
    return (
        union_all(
            df.toDF("moment", metric) for metric, df in weighted_timestamps.items()
        )
        .groupBy(date_of("moment").alias("event_date"))
        .agg(*(sum_or_zero(metric).alias(metric) for metric in weighted_timestamps))
        .withColumn("is_balanced", is_balanced)
    )
