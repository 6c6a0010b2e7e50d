"""Deterministic user sampling and user similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import SONG_KEY_COLUMNS, filter_not_null, plays
from tunemart.operators.set_similarity import jaccard_self_join


def sample_events_by_user(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all events for a `fraction` of users. Sampling depends only on user_id and `seed`."""
    normalised_hash = F.xxhash64("user_id", F.lit(seed)) / 2.0**64 + 0.5
    return filter_not_null(events, "user_id").filter(normalised_hash < fraction)


def find_similar_users(
    events: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Return all user pairs whose played songs have a Jaccard similarity of at least `threshold`."""
    pairs = jaccard_self_join(
        plays(events, "user_id", *SONG_KEY_COLUMNS),
        "user_id",
        SONG_KEY_COLUMNS,
        threshold,
        min_songs,
    )
    return pairs.toDF("user_a", "user_b", "shared_songs", "jaccard")
