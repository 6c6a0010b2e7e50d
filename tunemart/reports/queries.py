"""Entry points that run each report against a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators.joins import can_broadcast
from tunemart.plans import dimensions
from tunemart.plans.star import (
    select_songplays,
    select_song_ids,
    select_valid_songplays,
)
from tunemart.reports import charts, listeners, sessions, star, traffic
from tunemart.schema import EVENT_STAGING, SONG_STAGING, SONGPLAYS, TIME
from tunemart.sources.dataset import read_catalogue, read_events, read_staging
from tunemart.storage.scratch import materialize, scratch_location
from tunemart.storage.warehouse import Warehouse


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and listening time by year, month, level and gender, with subtotals."""
    facts = _read_facts(spark, data_dir, star.FACT_KEYS)
    return star.activity_rollup(facts, *_read_users_and_songs(spark, data_dir))


def songplays_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and time tables bucketed by the same key, then aggregate them by week."""
    events, catalogue = read_staging(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.create(SONGPLAYS).append(select_songplays(events, catalogue))
    warehouse.create(TIME).append(
        dimensions.deduplicate_time(events).select(*TIME.columns)
    )
    with warehouse.registered() as database:
        tables = (spark.table(f"{database}.{spec.name}") for spec in (SONGPLAYS, TIME))
        return materialize(star.weekly_activity(*tables), "weeks")


def songplays_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts denormalised with user, song and artist attributes."""
    facts = _read_facts(spark, data_dir, star.FACT_KEYS)
    artists = dimensions.deduplicate_artists(read_catalogue(spark, data_dir))
    return star.denormalise_facts(
        facts, *_read_users_and_songs(spark, data_dir), artists
    )


def ordered_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fact table with consecutive row numbers, ordered by user and time."""
    facts = _read_facts(spark, data_dir, SONGPLAYS.columns[1:])
    return star.export_sorted_facts(facts, scratch_location(spark, "ordered_songplays"))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays, listeners and paid share for each hour of the week."""
    return traffic.activity_by_hour_of_week(read_events(spark, data_dir))


def device_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts and error rates by app and device."""
    return traffic.device_errors(read_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day."""
    return traffic.concurrency_peaks(read_events(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs per week by play count."""
    return charts.weekly_chart(read_events(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 artists per listener location by play count."""
    return charts.local_favourites(read_events(spark, data_dir))


def artist_catalogue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue coverage, play counts and listener counts per artist."""
    return charts.catalogue_reach(*read_staging(spark, data_dir))


def plays_by_origin_and_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts by artist location and release decade."""
    return charts.plays_by_origin(*read_staging(spark, data_dir))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling and new listener counts."""
    return listeners.active_listeners(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by week for each weekly listener cohort."""
    return listeners.cohort_retention(read_events(spark, data_dir))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play totals, artist count, top artist and longest daily streak."""
    return listeners.listener_profiles(read_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each user's subscription level (free or paid)."""
    return listeners.level_history(read_events(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with concurrent sessions."""
    return listeners.find_shared_accounts(read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per logged session."""
    return sessions.session_summary(read_events(spark, data_dir))


def attribute_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute anonymous events to users based on their session."""
    return sessions.attribute_anonymous(read_events(spark, data_dir))


def subscription_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly session counts for the Plans -> Checkout -> Subscribe funnel."""
    return sessions.subscription_funnel(read_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transition counts, including session exits."""
    return sessions.page_transitions(read_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate per song, based on the time until the next play."""
    return sessions.skip_rates(read_events(spark, data_dir))


def _read_facts(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the warehouse fact table, or build it from staging if absent (as in an export).

    Reports sample the facts before reading them in full. If building the facts requires a shuffle,
    they are materialised so that the shuffle runs only once.
    """
    fact_table = Warehouse(spark, data_dir).table(SONGPLAYS.name)
    if fact_table.exists():
        return fact_table.read().select(*columns)
    events, catalogue = read_staging(spark, data_dir)
    facts = select_valid_songplays(events, catalogue).select(*columns)
    return (
        facts
        if can_broadcast(select_song_ids(catalogue))
        else materialize(facts, "facts")
    )


def _read_users_and_songs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the user and song dimensions, with one row per key.

    Uses the warehouse's current-state tables, if present, to avoid rescanning closed days.
    """
    warehouse = Warehouse(spark, data_dir)
    users, songs = map(
        warehouse.table, (dimensions.CURRENT_USERS, dimensions.CURRENT_SONGS)
    )
    if users.exists() and songs.exists():
        return (
            dimensions.get_current_users(users, warehouse.table(EVENT_STAGING.name)),
            dimensions.get_current_songs(songs, warehouse.table(SONG_STAGING.name)),
        )
    events, catalogue = read_staging(spark, data_dir)
    return dimensions.get_latest_users(events), dimensions.get_latest_songs(catalogue)
