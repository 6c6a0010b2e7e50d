"""Reports that join the facts to their dimensions. Dimensions must have one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.calendar import month_name
from tunemart.functions.events import known_user_or_null, sum_or_zero
from tunemart.operators.frames import union_all
from tunemart.operators.joins import lookup_join, materialise_for_size_estimate
from tunemart.operators.ranking import contiguous_position, sort_with_ids
from tunemart.session import create_literal_df

FACT_KEYS = ("start_time", "user_id", "session_id", "level", "song_id", "artist_id")

_ROLLUP_LEVELS = ("year", "month", "level", "gender")
_FACT_ORDER = (
    "user_id",
    "start_time",
    "session_id",
    "song_id",
    "artist_id",
    "level",
    "location",
    "user_agent",
)


def activity_rollup(facts: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Roll up fact, user and artist counts and listening time by year, month, level and gender.

    A built-in rollup with two distinct counts would expand each fact into 15 rows. Instead, facts
    are pre-aggregated to one row per (group, user) and one per (group, artist), and each subtotal
    counts only the first row for each user or artist. Year and month are derived from start_time,
    which avoids a join to the time dimension.
    """
    durations = materialise_for_size_estimate(
        songs.select("song_id", F.col("duration").cast("bigint"))
    )
    genders = materialise_for_size_estimate(users.select("user_id", "gender"))
    # Join users last: if the join needs a shuffle, it also co-locates the rows aggregated below.
    with_durations = lookup_join(facts, durations, ["song_id"])
    enriched_facts = lookup_join(
        with_durations, genders, ["user_id"], skew_of=facts
    ).withColumns(
        {
            "year": F.year("start_time"),
            "month": month_name("start_time"),
            "user_id": known_user_or_null(),
        }
    )
    pre_aggregated = enriched_facts.groupingSets(
        [[*_ROLLUP_LEVELS, "user_id"], [*_ROLLUP_LEVELS, "artist_id"]],
        *_ROLLUP_LEVELS,
        "user_id",
        "artist_id",
    ).agg(
        (F.count("*") * F.grouping("artist_id")).alias("fact_rows"),
        (F.sum("duration") * F.grouping("artist_id")).alias("song_seconds"),
    )

    grand_total = create_literal_df(facts.sparkSession, [{"depth": 0}], "depth int")
    is_first = F.col("is_first_in_subtotal")
    return (
        union_all([_expand_rollup_levels(pre_aggregated), grand_total])
        .groupBy("depth", *_ROLLUP_LEVELS)
        .agg(
            sum_or_zero("fact_rows").alias("fact_rows"),
            F.count(F.when(is_first, F.col("user_id"))).alias("active_users"),
            F.count(F.when(is_first, F.col("artist_id"))).alias("artists"),
            sum_or_zero("song_seconds").alias("song_seconds"),
        )
    )


def _expand_rollup_levels(pre_aggregated: DataFrame) -> DataFrame:
    """Explode each row into one per rollup `depth`, setting deeper rollup columns to null.

    Also flags each user's or artist's first row in a subtotal: in sort order, that is any row where
    one of the subtotal's grouping columns changes.
    """
    entity_window = Window.partitionBy("user_id", "artist_id").orderBy(*_ROLLUP_LEVELS)
    depth = F.col("depth")
    previous_group = F.col("cell_before")
    is_first = previous_group.isNull()
    rollup_columns = {}
    for index, name in enumerate(_ROLLUP_LEVELS):
        is_first |= (depth > index) & ~previous_group[name].eqNullSafe(F.col(name))
        rollup_columns[name] = F.when(depth > index, F.col(name))
    return (
        pre_aggregated.withColumn(
            "cell_before", F.lag(F.struct(*_ROLLUP_LEVELS)).over(entity_window)
        )
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(len(_ROLLUP_LEVELS))))
        )
        .withColumns({"is_first_in_subtotal": is_first, **rollup_columns})
    )


def weekly_activity(songplays: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Count fact rows, users and sessions per week.

    Registered tables use a bucketed join, unless a skewed timestamp would overload its bucket.
    """
    is_weekend = F.rtrim("weekday").isin("Saturday", "Sunday")
    session_stats = (
        lookup_join(songplays, time_dim, ["start_time"], "inner")
        .groupBy("year", "week", known_user_or_null().alias("user_id"), "session_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count("artist_id").alias("matched_rows"),
            F.count_if(is_weekend).alias("weekend_rows"),
        )
    )
    return session_stats.groupBy("year", "week").agg(
        *(
            F.sum(name).alias(name)
            for name in ("fact_rows", "matched_rows", "weekend_rows")
        ),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
    )


def denormalise_facts(
    facts: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Left join user, song and artist attributes to the facts; unmatched attributes are null."""
    dimensions_by_key = {
        "user_id": users.selectExpr("user_id", "gender", "level AS current_level"),
        "song_id": songs.selectExpr(
            "song_id", "title", "year AS release_year", "duration"
        ),
        "artist_id": artists.selectExpr(
            "artist_id", "name AS artist_name", "location AS artist_location"
        ),
    }
    enriched_facts = facts.select(*FACT_KEYS)
    for join_key, dimension in dimensions_by_key.items():
        joined = lookup_join(
            enriched_facts,
            materialise_for_size_estimate(dimension),
            [join_key],
            skew_of=facts,
        )
        enriched_facts = joined.select(
            *enriched_facts.columns, *dimension.drop(join_key).columns
        )
    return enriched_facts


def export_sorted_facts(facts: DataFrame, output_path: str) -> DataFrame:
    """Write the facts sorted by user and time, and return them with consecutive row numbers.

    row_no is the global row number and user_row_no restarts for each user. Both are zero-based.
    """
    sorted_facts = sort_with_ids(facts, _FACT_ORDER, "sort_id")
    sorted_facts.write.parquet(output_path)
    exported_facts = facts.sparkSession.read.schema(sorted_facts.schema).parquet(
        output_path
    )
    numbered_facts = exported_facts.withColumn(
        "row_no", contiguous_position(exported_facts, "sort_id")
    )
    user_offsets = numbered_facts.groupBy("user_id").agg(
        F.min("row_no").alias("user_start")
    )
    return lookup_join(
        numbered_facts,
        materialise_for_size_estimate(user_offsets),
        ["user_id"],
        "inner",
    ).select(
        "row_no",
        (F.col("row_no") - F.col("user_start")).alias("user_row_no"),
        *facts.columns,
    )
