"""End-to-end CLI tests, from raw file ingestion to SQL query results."""

from dataclasses import asdict
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, at, make_log_line, write_file
from tunemart.cli import main
from tunemart.streaming.jobs import LIVE_TABLES


@pytest.fixture
def run(spark, config, tmp_path):
    settings = "".join(
        f'{key} = "{value}"\n' for key, value in asdict(config).items() if value
    )
    config_path = write_file(tmp_path / "warehouse.toml", settings)
    yield lambda *args: main([*args, "--config", str(config_path)])
    spark.catalog.setCurrentDatabase("default")


def test_reset_load_insert_and_query(spark, run, config, tmp_path):
    assert [run("reset"), run("load"), run("insert", "--load-id", "first")] == [0, 0, 0]
    assert run("insert", "--load-id", "first") == 0
    query = "SELECT title, count(*) AS plays FROM songplays JOIN songs USING (song_id) GROUP BY 1"
    assert run("sql", query, "--output", str(tmp_path / "answer")) == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "answer")), [("Tune", 2)])
    assert main(["query", "dedupe_users", "--data", config.warehouse]) == 0


def test_refresh_and_maintenance_commands(spark, run, warehouse, tmp_path):
    assert [run("refresh"), run("reconcile"), run("insert"), run("compact")] == [
        0,
        0,
        0,
        0,
    ]
    assert run("unused", "--output", str(tmp_path / "unused")) == 0
    unused_dirs = [
        folder for (folder,) in spark.read.parquet(str(tmp_path / "unused")).collect()
    ]
    tables = [warehouse.table(name) for name in warehouse.table_names()]
    active_files = [
        df.inputFiles() for table in tables for df in (table.read(), table.rejects())
    ]
    assert unused_dirs and not any(
        folder in str(active_files) for folder in unused_dirs
    )
    assert warehouse.table("songplays").read().count() == 6


def test_follow_loads_each_file_once(run, warehouse):
    assert [run("follow"), run("follow")] == [0, 0]
    assert warehouse.table("log_events_staging").read().count() == 3
    assert warehouse.table("songs_staging").read().count() == 1


def test_strict_mode_failure_stops_all_streams(spark, run):
    with pytest.raises(StreamingQueryException, match="malformed"):
        run("follow", "--strict", "--interval", "1 second")
    assert not spark.streams.active


def test_live_tables_update_from_raw_logs(run, warehouse, tmp_path):
    assert [run("load"), run("keep-live", *LIVE_TABLES)] == [0, 0]
    write_file(tmp_path / "log_data/2025/02/late.json", make_log_line())
    assert run("keep-live", "hourly_activity", "songplays") == 0
    assert set(LIVE_TABLES) <= set(warehouse.table_names())
    assert warehouse.table("songplays").read().count() == 4
    expected_row = (at("2025-02-01 10:00"), 4, 1, 0, 4, 800)
    assert_rows_equal(warehouse.table("hourly_activity").read(), [expected_row])


def test_close_day_is_idempotent(run, warehouse):
    run("load")
    load_date = (
        warehouse.table("log_events_staging").read(bookkeeping=True).first().load_date
    )
    assert [run("close-day", str(load_date)), run("close-day", str(load_date))] == [
        0,
        0,
    ]
    assert_rows_equal(
        warehouse.table("daily_plays").read(),
        [(date(2025, 2, 1), 3, 0, 1, 1, load_date)],
    )
    assert_rows_equal(
        warehouse.table("current_users").read().select("user_id", "level"),
        [(1, "free")],
    )


def test_strict_load_fails_and_reports_reason(run, capsys):
    assert run("load", "--strict") == 1
    assert "log_events_staging: malformed" in capsys.readouterr().err


def test_missing_table_fails_and_reports_location(run, capsys):
    assert run("status") == 1
    assert "there is no table at" in capsys.readouterr().err


def test_list_describes_the_queries(capsys):
    assert main(["list"]) == 0
    assert "star_rollup" in capsys.readouterr().out
