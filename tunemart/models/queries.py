"""Entry points that run the models on a data directory. Each trains only on pre-cutoff data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunemart.models import anomalies, forecast, propensity, segments
from tunemart.sources.dataset import read_events

CUTOFF = date(2025, 1, 1)
FORECAST_START = date(2025, 1, 25)


def predict_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each recent listener's probability of not listening in the next four weeks."""
    return propensity.lapse_risk(read_events(spark, data_dir), cutoff)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each free user's probability of upgrading in the next four weeks."""
    return propensity.upgrade_chance(read_events(spark, data_dir), cutoff)


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by time of day."""
    return segments.segment_by_daypart(read_events(spark, data_dir))


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual plays for each hour of the week beginning at `start`."""
    return forecast.hourly_forecast(read_events(spark, data_dir), start)


def unusual_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account's listening behaviour."""
    return anomalies.compute_anomaly_scores(read_events(spark, data_dir))
