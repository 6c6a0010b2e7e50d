"""Session reports: page transitions, funnels and skip rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import epoch_micros, week_start
from tunemart.functions.events import (
    SONG_KEY_COLUMNS,
    UNKNOWN_USER,
    filter_not_null,
    is_play,
    plays,
    sum_play_seconds,
)
from tunemart.operators.joins import lookup_join, materialise_for_size_estimate
from tunemart.operators.ordered import OrderedGroups

_EVENT_ORDER = ("ts", "item_in_session", "page")


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's start and end times, activity totals, and entry and exit pages."""
    sort_key = F.when(F.col("page").isNotNull(), F.struct(*_EVENT_ORDER))
    return (
        filter_not_null(events, "session_id", "ts")
        .groupBy("session_id")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("event_rows"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct("user_id").alias("known_users"),
            sum_play_seconds(),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def attribute_anonymous(events: DataFrame) -> DataFrame:
    """Attribute each anonymous event to its session's user, if the session has exactly one."""
    session_users = (
        filter_not_null(events, "session_id", "user_id")
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("owner"),
            (F.min("user_id") == F.max("user_id")).alias("is_sole"),
        )
    )
    has_single_user = F.col("is_sole")
    outcome = (
        F.when(has_single_user, "resolved")
        .when(~has_single_user, "ambiguous")
        .otherwise("anonymous")
    )
    anonymous_events = events.filter(F.col("user_id").isNull())
    return lookup_join(anonymous_events, session_users, ["session_id"]).select(
        "session_id",
        "item_in_session",
        "ts",
        "page",
        F.when(has_single_user, F.col("owner"))
        .otherwise(UNKNOWN_USER)
        .alias("user_id"),
        outcome.alias("outcome"),
    )


def subscription_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per week at each step of the Plans -> Checkout -> Subscribe funnel."""
    page, ts = F.col("page"), F.col("ts")
    valid_events = filter_not_null(events, "session_id", "ts")
    funnel_bounds = (
        valid_events.filter(page.isin("Plans", "Subscribe"))
        .groupBy("session_id")
        .agg(
            F.min(F.when(page == "Plans", ts)).alias("entered"),
            F.max(F.when(page == "Subscribe", ts)).alias("last_subscribed"),
        )
    )
    funnel_events = valid_events.filter(page.isin("Plans", "Checkout"))
    is_checkout = (page == "Checkout") & (ts >= F.col("entered"))
    sessions = (
        lookup_join(
            funnel_events,
            filter_not_null(funnel_bounds, "entered"),
            ["session_id"],
            "inner",
        )
        .groupBy(*funnel_bounds.columns)
        .agg(F.min(F.when(is_checkout, ts)).alias("checked_out"))
    )
    subscribed_count = F.count_if(F.col("last_subscribed") >= F.col("checked_out"))
    return sessions.groupBy(week_start("entered").alias("week_start")).agg(
        F.count("*").alias("plans_sessions"),
        F.count("checked_out").alias("checkout_sessions"),
        subscribed_count.alias("subscribe_sessions"),
        (subscribed_count / F.count("*")).alias("conversion"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions; to_page is null for a session exit."""
    page_views = filter_not_null(events, "session_id", "ts", "page").select(
        "session_id", *_EVENT_ORDER
    )
    session_groups = OrderedGroups.slicing_hot(
        page_views, ["session_id"], _EVENT_ORDER, epoch_micros("ts")
    )
    transitions = materialise_for_size_estimate(
        session_groups.annotate(
            page_views.distinct(), to_page=session_groups.following(F.col("page"))
        )
        .groupBy(F.col("page").alias("from_page"), "to_page")
        .agg(F.count("*").alias("transitions"))
    )
    page_totals = transitions.groupBy("from_page").agg(
        F.sum("transitions").alias("departures")
    )
    return lookup_join(transitions, page_totals, ["from_page"]).select(
        *transitions.columns,
        (F.col("transitions") / F.col("departures")).alias("share"),
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute the skip rate per song.

    A play counts as a skip if the session's next play starts before the song's halfway point.
    """
    play_events = plays(events, "session_id", "ts")
    start_micros = F.col("at")
    distinct_plays = (
        play_events.groupBy("session_id", "ts", *SONG_KEY_COLUMNS, "length")
        .agg(F.count("*").alias("copies"))
        .withColumn("at", epoch_micros("ts"))
    )
    session_groups = OrderedGroups.slicing_hot(
        play_events, ["session_id"], ["at"], epoch_micros("ts")
    )
    with_next_start = session_groups.annotate(
        distinct_plays, next_at=session_groups.next_greater(start_micros)
    )
    is_skip = (F.col("next_at") - start_micros) * 2 < F.col("length") * 1_000_000
    return (
        filter_not_null(with_next_start, "next_at", *SONG_KEY_COLUMNS)
        .filter(F.col("length") > 0)
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(
            F.sum("copies").alias("judged_plays"),
            F.sum(F.when(is_skip, F.col("copies")).otherwise(0)).alias("skips"),
        )
        .withColumn("skip_rate", F.col("skips") / F.col("judged_plays"))
    )
