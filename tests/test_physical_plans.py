"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, sample_dir
from tunemart.audits.star_keys import orphans
from tunemart.matching.songs import unmatched_songs
from tunemart.operators.joins import lookup_join
from tunemart.operators.ordered import OrderedGroups
from tunemart.plans.dimensions import deduplicate_time
from tunemart.plans.staging import event_feed
from tunemart.plans.star import select_songplays, select_users
from tunemart.registry import QUERIES
from tunemart.reports.star import weekly_activity
from tunemart.schema import SONGPLAYS, TIME
from tunemart.sources.dataset import read_staging, build_scratch_config

REPORT_QUERIES = [
    name for name, query in QUERIES.items() if ".reports." in query.__module__
]


@pytest.fixture
def staged(spark):
    return read_staging(spark, sample_dir("sf0.001"))


def test_play_filter_is_pushed_down_and_columns_are_pruned(staged):
    plan = get_physical_plan(select_users(staged[0]))
    assert "EqualTo(page,NextSong)" in plan and "user_agent" not in plan


def test_small_catalogue_uses_broadcast_join(staged):
    plan = get_physical_plan(select_songplays(*staged))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_catalogue_uses_salted_join(staged, without_broadcast):
    plan = get_physical_plan(select_songplays(*staged))
    assert "Broadcast" not in plan
    assert (
        len(re.findall(r"hashpartitioning\(artist#\d+, song#\d+, join_salt", plan)) == 2
    )


def test_songplays_and_time_join_without_shuffle(
    spark, staged, warehouse, without_broadcast
):
    fact_table = warehouse.create(SONGPLAYS)
    for _ in range(2):
        fact_table.append(select_songplays(*staged))
    warehouse.create(TIME).append(deduplicate_time(staged[0]).select(*TIME.columns))
    warehouse.register("layout_test")
    songplays = spark.table("layout_test.songplays")
    time = spark.table("layout_test.time")
    joined_df = lookup_join(songplays, time, ["start_time"], "inner")
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(joined_df)
    assert joined_df.count() == fact_table.read().count()


def test_skewed_timestamp_uses_salted_join_instead_of_bucketed_scan(
    spark, staged, warehouse, without_broadcast
):
    events, catalogue = staged
    events = events.union(
        events.withColumn("ts", F.expr("TIMESTAMP_NTZ '2024-11-05 10:00'"))
    )
    fact_table = warehouse.create(SONGPLAYS)
    fact_table.append(select_songplays(events, catalogue))
    warehouse.create(TIME).append(deduplicate_time(events).select(*TIME.columns))
    with warehouse.registered() as database:
        weekly_df = weekly_activity(
            spark.table(f"{database}.songplays"), spark.table(f"{database}.time")
        )
        (fact_scan,) = re.findall(
            r"FileScan .*songplays.*", get_physical_plan(weekly_df)
        )
        assert (
            "join_salt" in get_physical_plan(weekly_df)
            and "Bucketed: false" in fact_scan
        )
        assert weekly_df.agg(F.sum("fact_rows")).first()[0] == fact_table.read().count()


def test_raw_records_are_parsed_once_without_shuffle(spark):
    feed = event_feed(spark, build_scratch_config(spark, sample_dir("sf0.001")))
    plan = get_physical_plan(feed.convert().filter("fault_reason IS NOT NULL"))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan
    assert plan.count("transform(") == 1


def test_small_archive_is_parsed_with_default_parallelism(spark):
    feed = event_feed(spark, build_scratch_config(spark, sample_dir("sf0.1")))
    num_partitions = feed.convert().select(F.spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("missing_keys", [unmatched_songs, orphans])
def test_missing_key_queries_shuffle_only_partial_counts(staged, missing_keys):
    plan = get_physical_plan(missing_keys(*staged))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and all("partial_count" in node for node in shuffle_inputs)


@pytest.mark.parametrize(
    ("key", "is_sliced"), [("id", False), ("if(id % 3 = 0, 0, id)", True)]
)
def test_ordered_groups_are_sliced_only_when_skewed(spark, key, is_sliced):
    df = spark.range(100_000).selectExpr(f"{key} AS key", "id")
    groups = OrderedGroups.slicing_hot(df, ["key"], ["id"], F.expr("id DIV 100"))
    plan = get_physical_plan(groups.annotate(df, before=groups.previous(F.col("id"))))
    assert ("Join" in plan) is is_sliced and "BuildLeft" not in plan


@pytest.mark.parametrize("name", ["weekly_song_chart", "top_artists_by_location"])
def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir("sf0.001")))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, without_broadcast, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir("sf0.001")))
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)
