"""Tests that evaluate the models on held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    at,
    make_event,
    create_events_df,
    collect_sorted_rows,
    sample_dir,
    fetch_sql_rows,
)
from tunemart.models import anomalies, forecast, propensity, segments
from tunemart.registry import QUERIES
from tunemart.sources.dataset import read_events

CUTOFF = at("2025-01-01")


def get_non_null_plays(data_dir: str, group_column: str) -> list[tuple]:
    rows = fetch_sql_rows(
        data_dir, f"SELECT {group_column}, ts, artist, song FROM {{{{plays}}}}"
    )
    return [row for row in rows if None not in row]


def rank_by_frequency(songs) -> list[tuple]:
    counts = Counter(songs)
    return sorted(counts, key=lambda song: (-counts[song], song))


CHURN_LABELS_SQL = """
    SELECT user_id, count(*) FILTER (ts >= '2025-01-01' AND ts < '2025-01-29') = 0 FROM {{plays}}
    WHERE user_id IS NOT NULL GROUP BY user_id
    HAVING bool_or(ts >= '2024-12-04' AND ts < '2025-01-01')
"""
UPGRADE_LABELS_SQL = """
    SELECT user_id,
           count(*) FILTER (level = 'paid' AND ts >= '2025-01-01' AND ts < '2025-01-29') > 0
    FROM log_events_staging WHERE user_id IS NOT NULL AND level IS NOT NULL GROUP BY user_id
    HAVING first(level ORDER BY ts DESC, level DESC) FILTER (ts < '2025-01-01') = 'free'
"""


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        (propensity.lapse_risk, CHURN_LABELS_SQL),
        (propensity.upgrade_chance, UPGRADE_LABELS_SQL),
    ],
    ids=["lapse", "upgrade"],
)
def test_propensity_models_rank_users_without_data_leakage(
    spark, odd_dir, model, outcomes
):
    for data_dir in (odd_dir, sample_dir("sf0.1")):
        events_df = read_events(spark, data_dir)
        rows = collect_sorted_rows(model(events_df, CUTOFF.date()))
        assert [(user_id, label) for user_id, _, label in rows] == fetch_sql_rows(
            data_dir, outcomes
        )
        assert all(0 <= probability <= 1 for _, probability, _ in rows)

    positives, negatives = (
        [row[1] for row in rows if row[2] is label] for label in (True, False)
    )
    assert brute_force.area_under_curve(positives, negatives) > 0.7
    history_only_rows = collect_sorted_rows(
        model(events_df.filter("ts < '2025-01-01'"), CUTOFF.date())
    )
    assert [row[1] for row in history_only_rows] == pytest.approx(
        [row[1] for row in rows], abs=1e-9
    )


def test_segments_are_compact_and_users_match_nearest_centroid(spark):
    rows = collect_sorted_rows(
        QUERIES["segment_listeners"](spark, sample_dir("sf0.01"))
    )
    shares = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == {0, 1, 2, 3} and shares.sum(axis=1) == pytest.approx(1)
    centroids = np.array(
        [shares[labels == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((shares - centroids[labels]) ** 2).sum() <= (
        (shares - shares.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize(
    "rare_profiles", [[], [[5], [6], [12]], [[5], [6], [12], [5, 6]]]
)
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, rare_profiles):
    profiles = [[23]] * 200 + rare_profiles
    rows = [
        make_event(user_id=user_id, ts=at("2024-11-05").replace(hour=hour))
        for user_id, hours in enumerate(profiles)
        for hour in hours
    ]
    assignments = set(
        collect_sorted_rows(
            segments.segment_by_daypart(create_events_df(spark, rows)).drop("user_id")
        )
    )
    assert len(assignments) == 1 + len(rare_profiles)
    assert {row[-1] for row in assignments} == set(range(min(len(assignments), 4)))


def test_forecast_beats_mean_baseline_despite_traffic_spike(spark):
    data_dir = sample_dir("sf0.1")
    start = at("2025-01-25")
    hourly_plays_sql = """
        SELECT date_trunc('hour', ts), count(*) FROM {{plays}} WHERE ts IS NOT NULL GROUP BY 1
    """
    counts = dict(fetch_sql_rows(data_dir, hourly_plays_sql))
    historical_plays = sum(plays for hour, plays in counts.items() if hour < start)
    baseline = historical_plays / ((start - min(counts)) / timedelta(hours=1))
    hours = [start + timedelta(hours=offset) for offset in range(168)]

    events_df = read_events(spark, data_dir)
    spike_df = events_df.withColumn("ts", F.expr("TIMESTAMP_NTZ '2025-01-21 12:00'"))
    for input_df in (events_df, events_df.union(spike_df)):
        rows = collect_sorted_rows(forecast.hourly_forecast(input_df, start.date()))
        assert [(row[0], row[2]) for row in rows] == [
            (hour, counts.get(hour, 0)) for hour in hours
        ]
        predicted, actual = np.array([row[1:] for row in rows]).T
        assert np.linalg.norm(predicted - actual) < 0.8 * np.linalg.norm(
            baseline - actual
        )

    history_only_forecast_df = forecast.hourly_forecast(
        input_df.filter("ts < '2025-01-25'"), start.date()
    )
    assert [
        row[1] for row in collect_sorted_rows(history_only_forecast_df)
    ] == pytest.approx(predicted)


def test_forecast_ignores_epoch_timestamp_outlier(spark):
    rows = [
        make_event(ts=at("2024-11-05 10:00") + timedelta(days=day)) for day in range(14)
    ]
    baseline_df, with_outlier_df = (
        forecast.hourly_forecast(
            create_events_df(spark, rows + outliers), date(2024, 11, 19)
        )
        for outliers in ([], [make_event(ts=at("1970-01-01"))])
    )
    assert_rows_equal(with_outlier_df, collect_sorted_rows(baseline_df))
    assert baseline_df.agg(F.max("forecast_plays")).first()[0] == pytest.approx(1)


def test_forecast_handles_history_older_than_one_year(spark):
    rows = [
        make_event(ts=at("2023-11-01 10:00") + timedelta(days=day)) for day in range(60)
    ] * 3
    forecast_df = forecast.hourly_forecast(
        create_events_df(spark, rows), date(2025, 1, 25)
    )
    assert [row[1] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        ([0] * 10 + [3] + [0] * 13) * 7
    )


def test_forecast_without_history_is_zero(spark):
    forecast_df = forecast.hourly_forecast(
        create_events_df(spark, [make_event()]), date(2024, 11, 5)
    )
    assert_rows_equal(
        forecast_df.agg(F.max("forecast_plays"), F.sum("actual_plays")), [(0.0, 1)]
    )


def test_anomaly_detection_flags_injected_bots(spark, odd_dir):
    def make_bot_events(user_id, num_plays, interval_seconds, num_songs):
        timestamps = (
            at("2024-11-01") + timedelta(seconds=n * interval_seconds)
            for n in range(num_plays)
        )
        return [
            make_event(user_id=user_id, ts=ts, song=str(n % num_songs))
            for n, ts in enumerate(timestamps)
        ]

    # Synthetic bots: one repeats a single song, one skips rapidly through many, and one plays 24/7.
    bot_events = (
        make_bot_events(-10, 60, 50_000, 1)
        + make_bot_events(-11, 900, 3, 900)
        + make_bot_events(-12, 900, 600, 900)
    )
    events_df = read_events(spark, sample_dir("sf0.01")).unionByName(
        create_events_df(spark, bot_events)
    )
    scores_df = anomalies.compute_anomaly_scores(events_df)
    flagged = dict(
        collect_sorted_rows(
            scores_df.filter("is_unusual").select("user_id", "main_signal")
        )
    )
    assert {-10, -11, -12} <= set(flagged) and len(flagged) < 0.03 * scores_df.count()
    assert flagged[-10] == "plays_per_song"
    assert (
        QUERIES["unusual_listeners"](spark, odd_dir).filter("score IS NULL").isEmpty()
    )
