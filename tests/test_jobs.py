"""Tests for job entry points and incremental loads on real files, including failures and retries."""

import os
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_event,
    create_events_df,
    make_log_line,
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
    fetch_sql_rows,
    write_file,
)
from tunemart.operators.constraints import ConstraintViolation
from tunemart.plain_sql import load_statement
from tunemart.plans import dimensions, facts, jobs
from tunemart.plans.batches import Batch, monthly_batches
from tunemart.plans.daily_plays import DAILY_PLAYS, DailyPlays
from tunemart.plans.inserts import insert_staged, insert_star_tables
from tunemart.plans.staging import IncrementalLoader, event_feed
from tunemart.registry import QUERIES
from tunemart.schema import BY_MONTH, EVENT_STAGING, SONGS
from tunemart.sources.dataset import read_events, read_staging
from tunemart.storage.warehouse import Warehouse

EXPECTED_REBUILD_ROWS = [
    ("log_events_staging", 3, 1, None, None),
    ("songs_staging", 1, 0, None, None),
    ("songplays", 3, 0, 3, 2),
    ("users", 2, 1, 1, None),
    ("songs", 1, 0, 1, None),
    ("artists", 1, 0, 1, None),
    ("time", 3, 0, 1, None),
]
REJECTED_ROWS_SQL = "SELECT table_name, rows_rejected FROM {{run_inserts}}"


def crash_before_commit(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Return a warehouse at the same location that raises just before committing to `table_name`."""

    def inject_failure(spec, written):
        if spec.name == table_name:
            raise InterruptedError

    return Warehouse(
        warehouse.spark, str(warehouse.folder), before_commit=inject_failure
    )


def test_rebuild_is_idempotent_and_populates_reports(spark, config):
    assert_rows_equal(jobs.rebuild(spark, config), EXPECTED_REBUILD_ROWS)
    assert_rows_equal(jobs.rebuild(spark, config), EXPECTED_REBUILD_ROWS)
    grand_total_df = QUERIES["star_rollup"](spark, config.warehouse).filter("depth = 0")
    assert_rows_equal(grand_total_df, [(0, None, None, None, None, 3, 1, 1, 400)])


def test_reset_truncates_all_tables_and_lists_columns(spark, config):
    jobs.load(spark, config)
    columns = collect_sorted_rows(jobs.reset(spark, config))
    assert len(columns) == 59 and {row[-1] for row in columns} == {0}
    assert ("songs", "title", 2, "string", 100, True, False, 0) in columns
    assert ("time", "start_time", 1, "timestamp_ntz", None, True, True, 0) in columns
    assert collect_sorted_rows(jobs.reset(spark, config)) == columns


def test_reports_count_current_load_only_and_include_empty_files(
    spark, config, tmp_path
):
    write_file(tmp_path / "song_data/A/empty.json", "")
    expected = [(1, "log_events_staging", 2, 4, 3, 1), (2, "songs_staging", 2, 1, 1, 0)]
    for _ in range(2):
        assert_rows_equal(jobs.load(spark, config), expected)
    for _ in range(2):
        assert_rows_equal(
            jobs.insert(spark, config).filter("step = 2"), [(2, "users", 6, 4, 2)]
        )


def test_load_report_prunes_raw_text_columns(spark):
    plan = get_physical_plan(QUERIES["load_staging"](spark, sample_dir("sf0.001")))
    assert "line_text" not in plan and "body" not in plan


def test_backfill_rerun_loads_only_repaired_folder(spark, config, warehouse, tmp_path):
    def backfill_and_get_log_status():
        return (
            jobs.backfill(spark, config).filter("folder LIKE 'log%'").drop("table_name")
        )

    february = ("log_data/2025/02", "committed", 2, None)
    failed = ("log_data/2025/03", "failed", 0, "log_data/2025/03/b.json")
    assert_rows_equal(backfill_and_get_log_status(), [february, failed])
    write_file(tmp_path / "log_data/2025/03/b.json", make_log_line())
    assert_rows_equal(
        backfill_and_get_log_status(),
        [february, ("log_data/2025/03", "committed", 1, None)],
    )
    assert_rows_equal(
        jobs.load_new(spark, config),
        [(EVENT_STAGING.name, 3, 0), ("songs_staging", 1, 0)],
    )


def test_late_arriving_file_for_closed_day_is_merged_once(
    spark, config, warehouse, tmp_path
):
    def ingest_file(file_name, day, user_id):
        mtime = at(f"2025-02-{day} 12:00+00:00").timestamp()
        os.utime(
            write_file(
                tmp_path / "log_data" / file_name, make_log_line(userId=user_id)
            ),
            (mtime, mtime),
        )
        jobs.load_new(spark, config)

    def close_day_and_count_plays(day):
        jobs.close_day(spark, config, date(2025, 2, day))
        return warehouse.table("daily_plays").read().first().plays

    ingest_file("on_time.json", 10, 1)
    ingest_file("next_day.json", 11, 2)
    assert close_day_and_count_plays(10) == 1
    ingest_file("late.json", 10, 3)
    assert [close_day_and_count_plays(day) for day in (11, 11, 10)] == [3, 3, 3]
    users_df = (
        warehouse.table("current_users").read().select("user_id", "inserted_month")
    )
    assert_rows_equal(users_df, [(user_id, date(2025, 2, 1)) for user_id in (1, 2, 3)])


def test_reports_combine_newly_staged_rows_with_closed_days(spark, config, tmp_path):
    jobs.rebuild(spark, config)
    jobs.close_day(spark, config, date(2999, 1, 1))
    upgrade_line = make_log_line(level="paid", ts=1_738_500_000_000)
    write_file(tmp_path / "log_data/2025/02/late.json", upgrade_line)
    jobs.refresh(spark, config)
    denormalized_df = QUERIES["songplays_with_dimensions"](spark, config.warehouse)
    assert any("/current_users/" in file for file in denormalized_df.inputFiles())
    user_plays_df = denormalized_df.filter("user_id = 1").select(
        "current_level", "title"
    )
    assert_rows_equal(
        user_plays_df, [("paid", "Tune"), ("paid", "Tune"), ("paid", None)]
    )


def test_strict_load_aborts_with_error_location(spark, config, warehouse):
    with pytest.raises(
        ConstraintViolation, match="malformed at log_data/2025/03/b.json:2"
    ):
        jobs.load(spark, replace(config, strict=True))
    assert warehouse.table(EVENT_STAGING.name).read().isEmpty()


def test_incremental_load_ingests_only_new_files_including_backdated(
    spark, config, warehouse, tmp_path
):
    staging = warehouse.table(EVENT_STAGING.name)
    jobs.load(spark, config)
    os.utime(
        write_file(tmp_path / "log_data/2025/02/late.json", make_log_line()), (1, 1)
    )
    for _ in range(2):
        jobs.load_new(spark, config)
        assert (staging.read().count(), staging.rejects().count()) == (4, 1)
    jobs.reset(spark, config)
    jobs.load_new(spark, config)
    assert staging.read().count() == 4


def test_incremental_load_resumes_after_crash(spark, config, warehouse):
    feed = event_feed(spark, config)
    with pytest.raises(InterruptedError):
        IncrementalLoader(
            crash_before_commit(warehouse, EVENT_STAGING.name), feed
        ).run()
    loader = IncrementalLoader(warehouse, feed)
    loader.run()
    assert_rows_equal(
        loader.file_report().drop("first_ts", "last_ts"),
        [("log_data/2025/02/a.json", 1, 2, 0), ("log_data/2025/03/b.json", 1, 1, 1)],
    )


def test_refresh_inserts_only_new_rows_even_after_crash(
    spark, config, warehouse, tmp_path
):
    jobs.rebuild(spark, config)
    assert_rows_equal(
        jobs.refresh(spark, config), [row[:3] for row in EXPECTED_REBUILD_ROWS]
    )
    assert_rows_equal(jobs.status(spark, config), EXPECTED_REBUILD_ROWS)
    assert {
        len(warehouse.table(row[0]).load_ids()) for row in EXPECTED_REBUILD_ROWS
    } == {1}
    write_file(tmp_path / "log_data/2025/02/late.json", make_log_line(userId=2))
    jobs.load_new(spark, config)
    with pytest.raises(InterruptedError):
        insert_staged(crash_before_commit(warehouse, "users"), only_new=True)
    jobs.refresh(spark, config)
    refreshed_status = collect_sorted_rows(jobs.status(spark, config))
    assert ("songplays", 4, 0, 4, 3) in refreshed_status
    assert_rows_equal(jobs.rebuild(spark, config), refreshed_status)


def test_reconciliation_detects_missing_and_duplicate_inserts(spark, config):
    jobs.reset(spark, config)
    jobs.load(spark, config)
    for stored_count in (0, 3, 6):
        expected = (
            date(2025, 2, 1),
            3,
            stored_count,
            3,
            stored_count,
            stored_count == 3,
        )
        assert_rows_equal(jobs.reconcile(spark, config), [expected])
        assert_rows_equal(
            QUERIES["audit_daily_balance"](spark, config.warehouse), [expected]
        )
        jobs.insert(spark, config)


def test_resumed_load_preserves_keys_and_quarantines_rows_once(
    spark, warehouse, odd_dir
):
    staging_dfs = read_staging(spark, odd_dir)
    with pytest.raises(InterruptedError):
        insert_star_tables(
            crash_before_commit(warehouse, SONGS.name), *staging_dfs, "load"
        )
    stored_facts = collect_sorted_rows(warehouse.table("songplays").read())
    insert_star_tables(warehouse, *staging_dfs, "load")
    assert [
        "/songs/" in path for path in warehouse.unused_paths() if "load=" in path
    ] == [True]
    assert collect_sorted_rows(warehouse.table("songplays").read()) == stored_facts
    for table_name, rejected_count in fetch_sql_rows(odd_dir, REJECTED_ROWS_SQL):
        assert warehouse.table(table_name).rejects().count() == rejected_count


@pytest.mark.parametrize(
    "name", ["build_songplays", "append_songplays", "stream_songplays"]
)
def test_facts_match_reference_sql_with_unique_keys(
    spark, odd_dir, without_broadcast, name
):
    for data_dir in (odd_dir, sample_dir("sf0.001")):
        facts_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(
            facts_df.drop("songplay_id", "load_month"),
            data_dir,
            load_statement("facts"),
        )
        keys = [key for (key,) in collect_sorted_rows(facts_df.select("songplay_id"))]
        assert len(set(keys)) == len(keys) and min(keys) >= 0


def test_append_facts_assigns_increasing_keys_and_is_idempotent(
    spark, warehouse, odd_dir
):
    events_df, catalogue_df = read_staging(spark, odd_dir)
    table = warehouse.create(facts.BATCHED_SONGPLAYS)
    batches = list(monthly_batches(events_df))
    for batch in batches + batches:
        facts.append_facts(table, batch, catalogue_df)
    sorted_rows = collect_sorted_rows(
        table.read(bookkeeping=True).select("songplay_id", "load_month")
    )
    months = [month for _, month in sorted_rows]
    assert months == sorted(months) and set(months) == {batch.day for batch in batches}
    assert [(len(months),)] == fetch_sql_rows(odd_dir, "SELECT count(*) FROM {{facts}}")


def test_repair_updates_only_foreign_keys_of_unmatched_facts(spark, warehouse, odd_dir):
    events_df, catalogue_df = read_staging(spark, odd_dir)
    table = warehouse.create(facts.REPAIRABLE_SONGPLAYS)
    table.append(facts.build_facts_as_of_load_date(events_df, catalogue_df))
    original_df = table.read()
    facts.repair_facts(table, catalogue_df)
    repaired_rows = collect_sorted_rows(table.read())
    assert repaired_rows != collect_sorted_rows(original_df)
    assert set(collect_sorted_rows(original_df.filter("artist_id IS NOT NULL"))) <= set(
        repaired_rows
    )
    foreign_keys = ("song_id", "artist_id")
    assert collect_sorted_rows(table.read().drop(*foreign_keys)) == collect_sorted_rows(
        original_df.drop(*foreign_keys)
    )
    facts.repair_facts(table, catalogue_df)
    assert collect_sorted_rows(table.read()) == repaired_rows


def test_dimension_merges_are_idempotent(spark, warehouse, odd_dir):
    events_df, catalogue_df = read_staging(spark, odd_dir)
    rejected_counts = dict(fetch_sql_rows(odd_dir, REJECTED_ROWS_SQL))
    for table_name, table, merge, source_df in (
        (
            "users",
            dimensions.create_current_users_table(warehouse),
            dimensions.merge_users,
            events_df,
        ),
        (
            "songs",
            dimensions.create_current_songs_table(warehouse),
            dimensions.merge_songs,
            catalogue_df,
        ),
    ):
        batches = list(monthly_batches(source_df))
        for batch in batches + batches:
            merge(table, batch)
        merged_rows = collect_sorted_rows(table.read())
        assert table.rejects().count() == rejected_counts[table_name]
        merge(table, Batch(date(2030, 1, 1), source_df))
        assert collect_sorted_rows(table.read()) == merged_rows


def test_daily_plays_recovers_from_crash_between_commits(spark, warehouse, odd_dir):
    daily_plays = DailyPlays(warehouse)
    for batch in monthly_batches(read_events(spark, odd_dir)):
        with pytest.raises(InterruptedError):
            DailyPlays(crash_before_commit(warehouse, DAILY_PLAYS.name)).refresh(batch)
        daily_plays.refresh(batch)
        daily_plays.refresh(batch)
    assert_matches_sql(
        daily_plays.summary.read(), odd_dir, load_statement("refresh_daily_plays")
    )

    original_files = set(daily_plays.summary.read().inputFiles())
    daily_plays.refresh(
        Batch(date(2030, 1, 1), batch.rows.filter("date(ts) = '2024-12-31'"))
    )
    (replaced_file,) = original_files - set(daily_plays.summary.read().inputFiles())
    assert "2024-12-31" in replaced_file


def test_daily_plays_handles_min_and_max_dates(spark, warehouse):
    events_df = create_events_df(
        spark, [make_event(ts=at(str(day))) for day in (date.min, date.max)]
    )
    daily_plays = DailyPlays(warehouse)
    daily_plays.refresh(Batch(date(2024, 11, 1), events_df))
    assert_rows_equal(
        daily_plays.summary.read().select("play_date", "plays"),
        [(date.min, 1), (date.max, 1)],
    )


def test_stored_files_match_declared_layout(spark):
    data_dir = sample_dir("sf0.001")
    report_df = QUERIES["audit_table_layout"](spark, data_dir)
    expected = fetch_sql_rows(
        data_dir, "SELECT table_name, rows_inserted, 0, 0 FROM {{run_inserts}}"
    )
    actual_df = report_df.select(
        "table_name", "row_count", "misplaced_rows", "unsorted_rows"
    )
    assert_rows_equal(actual_df, expected)


def test_layout_audit_detects_unsorted_file_and_row_in_wrong_bucket(
    spark, config, tmp_path
):
    jobs.rebuild(spark, config)
    (file,) = (tmp_path / "warehouse/songplays").rglob("*.parquet")
    arrow_table = pq.ParquetFile(file).read()
    bucket = int(file.name.split("_")[1][:5])
    pq.write_table(arrow_table[::-1], file.with_name(f"unsorted_{bucket:05}.parquet"))
    pq.write_table(
        arrow_table[:1], file.with_name(f"misplaced_{bucket + 1:05}.parquet")
    )
    report_df = QUERIES["audit_table_layout"](spark, config.warehouse)
    violations_df = report_df.filter("misplaced_rows + unsorted_rows > 0")
    actual_df = violations_df.select("table_name", "misplaced_rows", "unsorted_rows")
    assert_rows_equal(actual_df, [("songplays", 1, 1)])


def test_compaction_writes_one_sorted_file_per_month_and_bucket(spark, odd_dir):
    report_df = QUERIES["compact_songplays"](spark, odd_dir).orderBy("moment")
    after, before = report_df.collect()
    assert [(after.row_count,)] == fetch_sql_rows(
        odd_dir, "SELECT count(*) FROM {{facts}}"
    )
    bucket_expr = f"pmod(hash(start_time), {spark.sparkContext.defaultParallelism})"
    month_buckets_df = (
        QUERIES["build_songplays"](spark, odd_dir)
        .selectExpr(BY_MONTH, bucket_expr)
        .distinct()
    )
    assert before.files > after.files == month_buckets_df.count()
    assert (after.row_count, after.misplaced_rows, after.unsorted_rows) == (
        before.row_count,
        0,
        0,
    )
