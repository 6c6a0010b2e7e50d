from __future__ import annotations

import json

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    LOG_JSON_PATHS,
    make_log_line,
    make_song,
    write_dataset,
    write_file,
)
from tunemart.config import Config
from tunemart.operators import skew
from tunemart.session import build_session, session_settings
from tunemart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose time zone dependencies.

    Failed tasks are retried once, and the JVM is tuned for many short queries.
    """
    session = build_session(
        "tunemart tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def config(tmp_path):
    """Return a config whose source files hold three valid log lines, a malformed one and a song."""
    write_file(tmp_path / "paths.json", json.dumps({"jsonpaths": LOG_JSON_PATHS}))
    write_file(
        tmp_path / "log_data/2025/02/a.json",
        f"{make_log_line()}\n\n{make_log_line(userId='')}\n",
    )
    write_file(
        tmp_path / "log_data/2025/03/b.json", f"{make_log_line(song='Other')}\n{{cut"
    )
    write_file(
        tmp_path / "song_data/A/B/C/s.json",
        json.dumps(make_song(), default=str, indent=2),
    )
    return Config(
        warehouse=str(tmp_path / "warehouse"),
        log_data=str(tmp_path / "log_data"),
        log_paths=str(tmp_path / "paths.json"),
        song_data=str(tmp_path / "song_data"),
    )


@pytest.fixture
def without_broadcast(spark, monkeypatch):
    """Simulate large tables: disable auto-broadcast joins and sample every row for hot keys."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
