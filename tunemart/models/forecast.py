"""One-week forecast of hourly plays, based on daily and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.calendar import epoch_hour, start_of_day
from tunemart.functions.events import plays
from tunemart.storage.scratch import materialize

_HOURS_PER_WEEK = 7 * 24
_HALF_LIFE_HOURS = 3 * _HOURS_PER_WEEK
# Prior weight of the pooled mean of similar hours, measured in weeks of an hour's own history.
_POOLING_WEEKS = 8


def hourly_forecast(
    events: DataFrame, start: date, outlier_quantile: float = 0.95
) -> DataFrame:
    """Return forecast_plays and actual_plays for the 168 hours from `start`, fit on earlier data.

    Each hour's forecast is its exponentially weighted mean over all earlier weeks with plays,
    shrunk towards the mean of the same hour across all weekdays or all weekend days. Counts are
    capped at the `outlier_quantile` of that group, so a single spike cannot distort the forecast.
    """
    offset = (epoch_hour("ts") - epoch_hour(start_of_day(start))).alias("offset")
    counts = materialize(plays(events, "ts").groupBy(offset).count(), "hourly_plays")
    past_counts = counts.filter(F.col("offset") < 0)
    latest_offset = past_counts.agg(F.max("offset")).first()[0] or 0

    hour_start = start_of_day(start) + F.make_dt_interval(
        hours=F.col("offset").cast("int")
    )
    hourly_series = (
        _observed_hours(past_counts)
        .union(events.sparkSession.range(_HOURS_PER_WEEK))
        .join(counts, "offset", "left")
        .select(
            "offset",
            hour_start.alias("hour_start"),
            F.zeroifnull("count").alias("plays"),
        )
        .withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
    )
    hour_window = Window.partitionBy("hour")
    day_type_window = Window.partitionBy("hour", F.col("weekday") < 5)
    hour_of_week_window = Window.partitionBy("hour", "weekday")

    is_past = F.col("offset") < 0
    outlier_cap = F.percentile_approx(F.when(is_past, F.col("plays")), outlier_quantile)
    half_lives = (latest_offset - F.col("offset")) / _HALF_LIFE_HOURS
    weighted_series = hourly_series.withColumns(
        {
            "usual_plays": F.least("plays", outlier_cap.over(day_type_window)),
            "weight": F.when(is_past, F.pow(0.5, half_lives)).otherwise(0),
        }
    )
    pooled_mean = F.coalesce(
        _smoothed_weighted_mean(day_type_window),
        _smoothed_weighted_mean(hour_window),
        F.lit(0.0),
    )
    forecast = _smoothed_weighted_mean(hour_of_week_window, pooled_mean, _POOLING_WEEKS)
    return (
        weighted_series.withColumn("forecast_plays", forecast)
        .filter(~is_past)
        .select("hour_start", "forecast_plays", F.col("plays").alias("actual_plays"))
    )


def _observed_hours(counts: DataFrame) -> DataFrame:
    """Return the `offset` of each hour in the weeks that have at least one play.

    A week without plays is treated as missing data. The gap extends from the last play before
    that week to the first play after it.
    """
    weeks = counts.groupBy(
        F.floor(F.col("offset") / _HOURS_PER_WEEK).alias("week")
    ).agg(F.min("offset").alias("first_play"), F.max("offset").alias("last_play"))
    start_sql = f"if(has_previous, week * {_HOURS_PER_WEEK}, first_play)"
    end_sql = (
        f"if(has_next OR week = -1, (week + 1) * {_HOURS_PER_WEEK} - 1, last_play)"
    )
    return (
        weeks.join(
            weeks.selectExpr("week + 1 AS week", "true AS has_previous"), "week", "left"
        )
        .join(weeks.selectExpr("week - 1 AS week", "true AS has_next"), "week", "left")
        .selectExpr(f"explode(sequence({start_sql}, {end_sql})) AS offset")
    )


def _smoothed_weighted_mean(
    window, prior: Column | float = 0.0, prior_weight: float = 0.0
) -> Column:
    weighted_sum = F.sum(F.col("weight") * F.col("usual_plays")).over(window)
    return F.try_divide(
        weighted_sum + prior * prior_weight, F.sum("weight").over(window) + prior_weight
    )
