"""Propensity models for lapsing (churn) and upgrading to the paid level.

Both models build user feature snapshots at several past dates whose outcomes are known by the
cutoff, fit a logistic regression to them, and score the snapshot at the cutoff. Events on or after
the cutoff are used only for the actual outcome reported alongside the prediction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import date_of
from tunemart.functions.events import filter_not_null, is_error, is_paid, is_play
from tunemart.storage.scratch import materialize

HORIZON_DAYS = 28
# Training snapshot dates, in days before the cutoff. Each is at least the horizon to avoid leakage.
SNAPSHOT_LAGS = (28, 35, 42, 49, 56, 63)
_REGULARISATION = 0.02

# `age` is in days before the snapshot date: 1 for the previous day, 0 or less for the future.
_PAST = "age > 0"
_RECENT = f"age BETWEEN 1 AND {HORIZON_DAYS}"
_FUTURE = f"age <= 0 AND age > -{HORIZON_DAYS}"
_LATEST_LEVEL = f"(max(last_level) FILTER (WHERE {_PAST})).level"


def _log_volume_sql(column: str, period_filter: str) -> str:
    return f"log1p(sum({column}) FILTER (WHERE {period_filter}))"


def _smoothed_rate_sql(column: str) -> str:
    """Build SQL for a page's share of past requests, smoothed towards 0 for low-activity users."""
    return f"sum({column}) FILTER (WHERE {_PAST}) / (20 + sum(requests) FILTER (WHERE {_PAST}))"


_ENGAGEMENT_FEATURES = {
    "idle_days": f"sqrt(min(age) FILTER (WHERE {_PAST}))",
    "known_days": f"ln(least(max(age) FILTER (WHERE {_PAST}), {HORIZON_DAYS}))",
    "recent_days": _log_volume_sql("1", _RECENT),
    "recent_plays": _log_volume_sql("plays", _RECENT),
    "last_week_days": _log_volume_sql("1", "age BETWEEN 1 AND 7"),
}
_LAPSE_FEATURES = _ENGAGEMENT_FEATURES | {
    "habit": f"count_if({_PAST}) / (7 + max(age) FILTER (WHERE {_PAST}))",
    "closed_account": f"bool_or(closures > 0) FILTER (WHERE {_PAST})",
    "is_paid": f"{_LATEST_LEVEL} = 'paid'",
    "dislike_rate": _smoothed_rate_sql("dislikes"),
    "like_rate": _smoothed_rate_sql("likes"),
    "error_rate": _smoothed_rate_sql("errors"),
}
_UPGRADE_FEATURES = _ENGAGEMENT_FEATURES | {
    "recent_plan_views": _log_volume_sql("plan_views", _RECENT),
    "plan_view_rate": _smoothed_rate_sql("plan_views"),
    "checkout_rate": _smoothed_rate_sql("checkouts"),
    "advert_rate": _smoothed_rate_sql("adverts"),
    "has_paid": f"bool_or(was_paid) FILTER (WHERE {_PAST})",
}
_COUNTED_PAGES = {
    "likes": "Like",
    "dislikes": "Dislike",
    "adverts": "Advert",
    "plan_views": "Plans",
    "checkouts": "Checkout",
    "closures": "CloseAccount",
}


def lapse_risk(
    events: DataFrame, cutoff: date, lags: Sequence[int] = SNAPSHOT_LAGS
) -> DataFrame:
    """For users with a play in the four weeks before `cutoff`, return the probability of no play in
    the next four and whether they `lapsed`. Each user yields at most one training row per lag.
    """
    eligibility_sql = f"count_if(plays > 0 AND {_RECENT}) > 0"
    outcome_sql = f"count_if(plays > 0 AND {_FUTURE}) = 0"
    snapshots = _build_snapshots(
        events, cutoff, lags, _LAPSE_FEATURES, eligibility_sql, outcome_sql
    )
    return _predict(snapshots).withColumnRenamed("outcome", "lapsed")


def upgrade_chance(
    events: DataFrame, cutoff: date, lags: Sequence[int] = SNAPSHOT_LAGS
) -> DataFrame:
    """For users on the free level at `cutoff`, return the probability of upgrading within four
    weeks and whether they `upgraded`. Each user yields at most one training row per lag.
    """
    eligibility_sql = f"{_LATEST_LEVEL} = 'free'"
    outcome_sql = f"count_if(was_paid AND {_FUTURE}) > 0"
    snapshots = _build_snapshots(
        events, cutoff, lags, _UPGRADE_FEATURES, eligibility_sql, outcome_sql
    )
    return _predict(snapshots).withColumnRenamed("outcome", "upgraded")


def _aggregate_daily_activity(events: DataFrame) -> DataFrame:
    page = F.col("page")
    return (
        filter_not_null(events, "user_id", "ts")
        .groupBy("user_id", date_of("ts").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_error()).alias("errors"),
            *(
                F.count_if(page == value).alias(name)
                for name, value in _COUNTED_PAGES.items()
            ),
            F.bool_or(is_paid()).alias("was_paid"),
            F.max(F.when(F.col("level").isNotNull(), F.struct("ts", "level"))).alias(
                "last_level"
            ),
        )
    )


def _build_snapshots(
    events: DataFrame,
    cutoff: date,
    lags: Sequence[int],
    features: Mapping[str, str],
    eligibility_sql: str,
    outcome_sql: str,
) -> DataFrame:
    """Return user_id, lag, features and outcome for eligible users at the cutoff and each lag."""
    if min(lags) < HORIZON_DAYS:
        raise ValueError(
            f"a snapshot under {HORIZON_DAYS} days old would learn from the future"
        )
    features_sql = ", ".join(
        f"coalesce(double({feature}), 0D)" for feature in features.values()
    )
    snapshots = (
        _aggregate_daily_activity(events)
        .withColumn("lag", F.explode(F.lit([0, *lags])))
        .withColumn("age", F.datediff(F.lit(cutoff), "day") - F.col("lag"))
        .groupBy("user_id", "lag")
        .agg(
            F.expr(f"array({features_sql})").alias("features"),
            F.expr(outcome_sql).alias("outcome"),
            F.expr(eligibility_sql).alias("is_eligible"),
        )
    )
    return materialize(snapshots.filter("is_eligible"), "snapshots")


def _predict(snapshots: DataFrame) -> DataFrame:
    examples = snapshots.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("outcome").cast("double"),
        }
    )
    train_df = examples.filter("lag > 0")
    scoring_df = examples.filter("lag = 0")
    n_train, n_positive = train_df.agg(F.count("*"), F.count_if("outcome")).first()
    if 0 < n_positive < n_train:
        model = LogisticRegression(regParam=_REGULARISATION, maxIter=50).fit(train_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((n_positive + 1) / (n_train + 2))
    return scoring_df.select("user_id", probability.alias("probability"), "outcome")
