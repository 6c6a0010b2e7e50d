"""Traffic reports: hourly activity, peak concurrency and error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import EPOCH_SQL, WEEKDAYS, date_of, epoch_micros
from tunemart.functions.events import (
    is_error,
    is_paid,
    plays,
    count_plays_and_listeners,
)
from tunemart.functions.text import parse_user_agent_app, parse_user_agent_device
from tunemart.operators.ordered import OrderedGroups

_MICROS_PER_HOUR = 3_600_000_000
# About 10,000 years. A play this long ends after any valid timestamp, so the cap never affects results.
_MAX_DURATION_SECONDS = 316_000_000_000


def activity_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Return plays, listeners and paid share for each of the 168 hours of the week."""
    hour_of_week = (F.weekday("ts") * 24 + F.hour("ts")).alias("slot")
    hourly_stats = (
        plays(events, "ts")
        .groupBy(hour_of_week)
        .agg(
            *count_plays_and_listeners(),
            (F.count_if(is_paid()) / F.count("*")).alias("paid_share"),
        )
    )
    all_hours = events.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return all_hours.join(hourly_stats, "slot", "left").select(
        F.get(F.lit(list(WEEKDAYS)), (F.col("slot") / 24).cast("int")).alias("weekday"),
        (F.col("slot") % 24).alias("hour"),
        F.zeroifnull("plays").alias("plays"),
        F.zeroifnull("listeners").alias("listeners"),
        "paid_share",
    )


def device_errors(events: DataFrame) -> DataFrame:
    """Return request, user and error counts and the error rate by app and device."""
    # Pre-aggregate so that each user agent is parsed once per user rather than once per event.
    user_agent_stats = events.groupBy("user_agent", "user_id").agg(
        F.count("*").alias("requests"),
        F.count("status").alias("answered"),
        F.count_if(is_error()).alias("errors"),
    )
    user_agent = F.col("user_agent")
    return user_agent_stats.groupBy(
        parse_user_agent_app(user_agent).alias("app"),
        parse_user_agent_device(user_agent).alias("device"),
    ).agg(
        F.sum("requests").alias("requests"),
        F.count_distinct("user_id").alias("active_users"),
        F.sum("errors").alias("errors"),
        F.try_divide(F.sum("errors"), F.sum("answered")).alias("error_rate"),
    )


def concurrency_peaks(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the time it was first reached.

    Starts and ends are counted per timestamp, and the running sum is computed in parallel over
    hourly partitions. Only one net total per hour goes through a single task.
    """
    start_micros = epoch_micros("ts")
    duration_seconds = F.least("length", F.lit(_MAX_DURATION_SECONDS)).cast("bigint")
    boundaries = (
        plays(events, "ts")
        .filter(F.col("length") > 0)
        .select(
            F.posexplode(
                F.array(start_micros, start_micros + duration_seconds * 1_000_000)
            ).alias("is_end", "at")
        )
    )
    boundary_counts = boundaries.groupBy("at").agg(
        F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends")
    )
    timeline = OrderedGroups([], ["at"], slice_by=F.expr(f"at DIV {_MICROS_PER_HOUR}"))
    concurrency = timeline.annotate(
        boundary_counts, running=timeline.running_sum(F.col("starts") - F.col("ends"))
    )
    return (
        concurrency.filter(F.col("starts") > 0)
        .withColumn("ts", F.expr(f"timestampadd(MICROSECOND, at, {EPOCH_SQL})"))
        .groupBy(date_of("ts").alias("play_date"))
        .agg(
            F.sum("starts").alias("plays"),
            F.max("running").alias("peak_plays"),
            F.min(F.struct(-F.col("running"), "ts"))["ts"].alias("peak_at"),
        )
    )
