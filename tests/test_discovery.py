"""Tests for the graph, frequent itemset and fuzzy matching queries against brute-force results."""

from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, sample_dir, fetch_sql_rows
from tunemart.registry import QUERIES

SESSION_PLAYS_SQL = """
    SELECT session_id, ts, artist, song FROM {{plays}}
    WHERE session_id IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
"""


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    if request.param == "sample":
        return sample_dir("sf0.001")
    request.getfixturevalue("without_broadcast")
    return request.getfixturevalue("odd_dir")


def get_session_artists(data_dir) -> list[set]:
    rows = fetch_sql_rows(data_dir, "SELECT session_id, artist FROM {{plays}}")
    return list(
        brute_force.group_by_key(row for row in rows if None not in row).values()
    )


def test_frequent_artist_sets(spark, data_dir):
    sessions = get_session_artists(data_dir)
    expected = [
        (list(artists), size, count)
        for size in (2, 3, 4)
        for artists, count in brute_force.count_frequent_itemsets(
            sessions, size, 10
        ).items()
    ]
    assert_rows_equal(QUERIES["frequent_artist_sets"](spark, data_dir), expected)


def test_artist_communities(spark, data_dir):
    sessions = get_session_artists(data_dir)
    session_counts = Counter(artist for artists in sessions for artist in artists)
    weights = {
        (a, b): shared_sessions
        for (a, b), shared_sessions in brute_force.count_frequent_itemsets(
            sessions, 2, 2
        ).items()
        if shared_sessions >= session_counts[a] / 20
        and shared_sessions >= session_counts[b] / 20
    }
    labels = brute_force.propagate_labels(set(session_counts), weights, 10)
    sizes = Counter(labels.values())
    expected = [(artist, label, sizes[label]) for artist, label in labels.items()]
    assert_rows_equal(QUERIES["artist_communities"](spark, data_dir), expected)


def test_match_songs_fuzzy(spark, data_dir):
    candidates_sql = """
        SELECT artist, song, plays, song_id, title
        FROM {{unmatched_songs}} JOIN songs_staging ON artist = artist_name AND song_id IS NOT NULL
    """
    candidates = brute_force.group_by_key(
        (
            (artist, song, plays),
            (brute_force.edit_distance(song, title), song_id, title),
        )
        for artist, song, plays, song_id, title in fetch_sql_rows(
            data_dir, candidates_sql
        )
    )
    best_matches = {key: min(matches) for key, matches in candidates.items()}
    expected = [
        (artist, song, song_id, title, distance, plays)
        for (artist, song, plays), (distance, song_id, title) in best_matches.items()
        if distance <= 2
    ]
    assert expected
    assert_rows_equal(QUERIES["match_songs_fuzzy"](spark, data_dir), expected)
