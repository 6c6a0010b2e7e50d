"""Tests for the approximate queries against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    fetch_sql_rows,
)
from tunemart.estimates.listeners import sample_events_by_user
from tunemart.estimates.sketches import estimate_artist_listeners
from tunemart.registry import QUERIES


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return sample_dir("sf0.01") if request.param == "sample" else odd_dir


def assert_last_column_is_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert abs(actual_row[-1] - expected_row[-1]) <= max(2, 0.05 * expected_row[-1])


def test_artist_listeners(spark, data_dir):
    exact_sql = """
        SELECT artist, count(*), count(DISTINCT user_id) FROM {{plays}}
        WHERE artist IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(QUERIES["approx_artist_listeners"](spark, data_dir))
    assert_last_column_is_close(actual, fetch_sql_rows(data_dir, exact_sql))


def test_artist_listeners_when_cardinality_exceeds_sketch_size(spark):
    events = spark.range(600_000).selectExpr(
        "'NextSong' AS page", "string(id % 3) AS artist", "id DIV 6 AS user_id"
    )
    expected = [(artist, 200_000, 100_000) for artist in "012"]
    assert_last_column_is_close(
        collect_sorted_rows(estimate_artist_listeners(events)), expected
    )


def test_period_listeners(spark, data_dir):
    exact_sql = """
        SELECT period, date_trunc(period, ts)::DATE,
               count(DISTINCT ts::DATE), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM {{plays}})
        WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
    """
    actual = collect_sorted_rows(QUERIES["approx_period_listeners"](spark, data_dir))
    assert_last_column_is_close(actual, fetch_sql_rows(data_dir, exact_sql))


def test_session_quantiles(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', started)::DATE, list(micros / 1e6 ORDER BY micros) FROM (
            SELECT min(ts) AS started, date_diff('microsecond', min(ts), max(ts)) AS micros
            FROM log_events_staging WHERE session_id IS NOT NULL AND ts IS NOT NULL
            GROUP BY session_id
        ) GROUP BY 1
    """
    durations_by_month = dict(fetch_sql_rows(data_dir, exact_sql))
    actual = collect_sorted_rows(QUERIES["approx_session_quantiles"](spark, data_dir))
    assert [row[:2] for row in actual] == [
        (month, p) for month in durations_by_month for p in (50, 90, 99)
    ]
    for month, percentile, sessions, seconds in actual:
        durations = durations_by_month[month]
        min_rank = bisect_left(durations, seconds) + 1
        max_rank = bisect_right(durations, seconds)
        tolerance = 0.005 * sessions + 1
        assert sessions == len(durations) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= sessions * percentile / 100 <= max_rank + tolerance
        )


def test_heavy_hitter_songs(spark, data_dir):
    exact_sql = """
        SELECT artist, song, count(*) AS plays, (sum(count(*)) OVER ())::BIGINT AS total
        FROM {{plays}} WHERE artist IS NOT NULL AND song IS NOT NULL
        GROUP BY artist, song QUALIFY plays * 500 >= total
    """
    assert_rows_equal(
        QUERIES["approx_heavy_songs"](spark, data_dir),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_similar_listeners(spark, data_dir):
    plays = fetch_sql_rows(data_dir, "SELECT user_id, artist, song FROM {{plays}}")
    songs_by_user = brute_force.group_by_key(
        (play[0], play[1:]) for play in plays if None not in play
    )
    expected = brute_force.similar_pairs(songs_by_user, 0.5, 10)
    assert_rows_equal(QUERIES["approx_similar_listeners"](spark, data_dir), expected)


def test_sampling_preserves_full_listener_history(spark, data_dir):
    history_sql = (
        "SELECT user_id, count(*), count(DISTINCT session_id) FROM log_events_staging"
    )
    sampled = collect_sorted_rows(QUERIES["sample_listeners"](spark, data_dir))
    assert sampled and set(sampled) < set(
        fetch_sql_rows(data_dir, f"{history_sql} GROUP BY ALL")
    )


def test_sampling_selects_ten_percent_and_is_deterministic_per_user(spark):
    users = spark.range(40_000).toDF("user_id")
    sampled = collect_sorted_rows(sample_events_by_user(users))
    assert abs(len(sampled) - 4000) <= 1 + 1.2 * math.sqrt(40_000)
    odd_id_users = users.filter("user_id % 2 = 1").repartition(3)
    assert_rows_equal(
        sample_events_by_user(odd_id_users), [row for row in sampled if row[0] % 2]
    )
