"""Entry points for running discovery queries against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.discovery import affinity
from tunemart.sources.dataset import read_events


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each song, return the ten songs most often played in the same session."""
    return affinity.find_cooccurring_songs(read_events(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists that frequently co-occur in a session."""
    return affinity.find_frequent_artist_sets(read_events(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like artist communities from session co-occurrence."""
    return affinity.artist_communities(read_events(spark, data_dir))
