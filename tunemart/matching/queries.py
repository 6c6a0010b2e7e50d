"""Queries that run the matching jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.matching import artists, songs
from tunemart.sources.dataset import read_catalogue, read_staging


def catalogue_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of plays that match a catalogue song, and reasons for unmatched plays."""
    return songs.compute_match_rate(*read_staging(spark, data_dir))


def match_songs_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match previously unmatched songs after normalising case, whitespace and Unicode form."""
    return songs.find_normalised_matches(*read_staging(spark, data_dir))


def match_songs_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelt titles by known artists to catalogue songs."""
    return songs.find_fuzzy_matches(*read_staging(spark, data_dir))


def match_songs_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play, using duration to choose among a song's catalogue versions."""
    return songs.find_duration_matches(*read_staging(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids connected by shared names to identify merge candidates."""
    return artists.find_identity_groups(read_catalogue(spark, data_dir))
