"""Listener reports: activity, retention and account usage.

Standard per-user windows run only on data pre-aggregated to one row per day or week, so the date
range bounds their partition size. Event-level windows use `OrderedGroups`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.calendar import date_of, epoch_micros, week_start
from tunemart.functions.events import filter_not_null, plays, sum_or_zero
from tunemart.operators.ordered import OrderedGroups
from tunemart.storage.scratch import materialize

_ROLLING_DAYS = {"daily_listeners": 1, "listeners_7d": 7, "listeners_28d": 28}


def active_listeners(events: DataFrame) -> DataFrame:
    """Return exact daily, 7-day, 28-day and new listener counts for each day with plays.

    For each date, a user is counted only via their latest active day on or before it. This turns
    the rolling distinct counts into sums over a small table of (active day, days until the user's
    next active day).
    """
    max_window_days = max(_ROLLING_DAYS.values())
    active_days = (
        plays(events, "ts", "user_id")
        .select("user_id", date_of("ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    intervals = active_days.select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
        ).alias("lasts"),
        (F.row_number().over(user_window) == 1).alias("is_first"),
    )
    exploded_intervals = (
        intervals.groupBy(*intervals.columns)
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
    )
    days_since_active = F.col("age")
    user_count = F.col("users")
    return (
        exploded_intervals.groupBy(
            F.date_add("day", days_since_active).alias("play_date")
        )
        .agg(
            *(
                sum_or_zero(F.when(days_since_active < window_days, user_count)).alias(
                    name
                )
                for name, window_days in _ROLLING_DAYS.items()
            ),
            sum_or_zero(
                F.when((days_since_active == 0) & F.col("is_first"), user_count)
            ).alias("new_listeners"),
        )
        .filter(F.col("daily_listeners") > 0)
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with listeners grouped into cohorts by week of first play."""
    active_weeks = (
        plays(events, "ts", "user_id")
        .groupBy("user_id")
        .agg(F.collect_set(week_start("ts")).alias("weeks"))
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    retained_counts = (
        active_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("retained"))
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_week"))
    return retained_counts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "retained",
        (F.col("retained") / cohort_size).alias("retention"),
    )


def listener_profiles(events: DataFrame) -> DataFrame:
    """Return each listener's play totals, artist count, top artist and longest daily streak."""
    play_events = plays(events, "ts", "user_id")
    daily_activity = play_events.groupBy("user_id", date_of("ts").alias("day")).agg(
        F.count("*").alias("plays"),
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
        sum_or_zero(F.col("length").cast("bigint")).alias("song_seconds"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_streak_start = ~F.datediff("day", F.lag("day").over(user_window)).eqNullSafe(1)
    streaks = daily_activity.withColumn(
        "streak_start", F.when(is_streak_start, F.col("day"))
    ).withColumn(
        "streak", F.datediff("day", F.max("streak_start").over(user_window)) + 1
    )
    activity_stats = streaks.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.sum("song_seconds").alias("song_seconds"),
        F.count("*").alias("active_days"),
        F.max("streak").cast("bigint").alias("longest_streak"),
    )
    artist_stats = (
        filter_not_null(play_events, "artist")
        .groupBy("user_id", "artist")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("artists"),
            F.min(F.struct(-F.col("count"), "artist"))["artist"].alias("top_artist"),
        )
    )
    return activity_stats.join(artist_stats, "user_id", "left").fillna({"artists": 0})


def level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's level; valid_to is null for the current row."""
    valid_events = filter_not_null(events, "user_id", "ts", "level")
    user_groups = OrderedGroups.slicing_hot(
        valid_events, ["user_id"], ["ts"], epoch_micros("ts")
    )
    levels_by_ts = valid_events.groupBy("user_id", "ts").agg(
        F.max("level").alias("level")
    )
    with_previous_level = user_groups.annotate(
        levels_by_ts, level_before=user_groups.previous(F.col("level"))
    )
    level_changes = materialize(
        with_previous_level.filter("level IS DISTINCT FROM level_before"),
        "level_changes",
    )
    versions = user_groups.annotate(
        level_changes,
        version_no=user_groups.running_sum(F.lit(1)),
        valid_to=user_groups.following(F.col("ts")),
    )
    return versions.select(
        "user_id",
        F.col("version_no").cast("int"),
        "level",
        F.col("ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def find_shared_accounts(events: DataFrame) -> DataFrame:
    """Find users with overlapping sessions.

    Uses a sweep line over session start and end times to avoid pairwise comparisons.
    """
    signed_in_events = filter_not_null(events, "user_id", "session_id", "ts")
    sessions = signed_in_events.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("opened"), F.max("ts").alias("closed")
    )
    boundary_counts = (
        sessions.unpivot("user_id", ["opened", "closed"], "edge", "ts")
        .groupBy("user_id", "ts")
        .agg(
            F.count_if(F.col("edge") == "opened").alias("opens"),
            F.count_if(F.col("edge") == "closed").alias("closes"),
        )
    )
    opens = F.col("opens")
    closes = F.col("closes")
    active_sessions = F.col("open_now")
    user_groups = OrderedGroups.slicing_hot(
        signed_in_events, ["user_id"], ["ts"], epoch_micros("ts")
    )
    concurrency = user_groups.annotate(
        boundary_counts,
        left_open=user_groups.running_sum(opens - closes),
        next_opens=user_groups.following(opens),
    ).withColumn("open_now", F.col("left_open") + closes)
    # A session has no overlap if no other is active when it starts and it ends before the next starts.
    is_non_overlapping = (
        (opens == 1)
        & (active_sessions == 1)
        & ((closes == 1) | (F.col("next_opens") == 0))
    )
    return (
        concurrency.groupBy("user_id")
        .agg(
            F.sum(opens).alias("sessions"),
            (F.sum(opens) - F.count_if(is_non_overlapping)).alias(
                "overlapping_sessions"
            ),
            F.max(active_sessions).alias("peak_sessions"),
            F.min(F.struct(-active_sessions, "ts"))["ts"].alias("peak_at"),
        )
        .filter(F.col("peak_sessions") > 1)
    )
