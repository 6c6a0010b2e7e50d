"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tunemart.plain_sql import expand
from tunemart.schema import EVENT_STAGING, LOAD_DATE, SONG_STAGING
from tunemart.session import session_settings

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,0)": pa.decimal128(18, 0),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

TABLE_SCHEMAS = {
    **{
        spec.name: {field.name: field.data_type for field in (*spec.fields, LOAD_DATE)}
        for spec in (EVENT_STAGING, SONG_STAGING)
    },
    "log_lines": dict(
        file_path="string",
        line_no="bigint",
        arrived_at="timestamp_ntz",
        line_text="string",
    ),
    "song_files": dict(file_path="string", arrived_at="timestamp_ntz", body="string"),
    "log_paths": dict(column_no="bigint", json_path="string"),
    "orders": dict(o_orderdate="timestamp_ntz"),
}

LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()
LOG_JSON_PATHS = [
    f"$.{key}" if index % 2 else f"$['{key}']" for index, key in enumerate(LOG_KEYS)
]


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_event(**overrides) -> dict:
    """Build a valid staged play event with synthetic names."""
    return {
        "artist": "Band",
        "auth": "Logged In",
        "first_name": "First",
        "gender": "X",
        "item_in_session": 0,
        "last_name": "Last",
        "length": Decimal(200),
        "level": "free",
        "location": "Town, Region",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1_700_000_000_000,
        "session_id": 1,
        "song": "Tune",
        "status": 200,
        "ts": at("2024-11-05 10:00"),
        "user_agent": "Player/1.0 (Phone; System 1)",
        "user_id": 1,
        "load_date": date(2024, 11, 6),
    } | overrides


def make_song(**overrides) -> dict:
    """Build a valid staged catalogue record that matches `make_event()`."""
    return {
        "num_songs": 1,
        "artist_id": "AR1",
        "artist_latitude": None,
        "artist_longitude": None,
        "artist_location": "",
        "artist_name": "Band",
        "song_id": "SO1",
        "title": "Tune",
        "duration": Decimal(200),
        "year": 2001,
        "load_date": date(2024, 10, 1),
    } | overrides


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return _create_df(spark, EVENT_STAGING.name, rows)


def create_catalogue_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return _create_df(spark, SONG_STAGING.name, rows)


def _create_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[name].items()
    )
    return spark.createDataFrame(create_arrow_table(name, rows), schema)


def write_file(path: Path, content: str | bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def make_log_line(**overrides) -> str:
    """Build a raw JSON log line that matches `make_song()`."""
    record = dict(zip(LOG_KEYS, make_event().values())) | {
        "length": 200.4,
        "ts": 1_738_404_000_000,
    }
    return json.dumps(record | overrides)


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the tables to `folder` as Parquet. Omitted tables are empty, except `log_paths`."""
    paths = [
        {"column_no": n, "json_path": path}
        for n, path in enumerate(LOG_JSON_PATHS, start=1)
    ]
    tables = {"log_paths": paths[::-1]} | tables
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement, which may reference other statements as {{name}}."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(expand(statement)))


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(data_dir, statement))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
                for x in expected_row
            )
            assert actual_row == tuple(approx_values)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that `df` has the same column names, column types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class TaskMetrics(NamedTuple):
    """Total shuffle write bytes, total result bytes, and maximum shuffle records read by a task."""

    shuffled: int
    returned: int
    most_rows: int


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run `action` and aggregate the metrics of its Spark tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    shuffle_bytes = result_bytes = max_records_read = 0
    for stage_id in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        stage = store.lastStageAttempt(stage_id)
        shuffle_bytes = shuffle_bytes + stage.shuffleWriteBytes()
        result_bytes = result_bytes + stage.resultSize()
        tasks = store.taskList(stage_id, stage.attemptId(), stage.numTasks())
        for metrics in (tasks.apply(n).taskMetrics() for n in range(tasks.size())):
            if metrics.isDefined():
                max_records_read = max(
                    max_records_read, metrics.get().shuffleReadMetrics().recordsRead()
                )
    return TaskMetrics(shuffle_bytes, result_bytes, max_records_read)


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Simulate losing the worker that holds all shuffle output as each job in the block starts."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    tracker = sc.statusTracker()
    scala_context = sc._jsc.sc()
    stages_by_job = {}
    host = scala_context.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            for job_id in set(tracker.getActiveJobsIds()) - set(stages_by_job):
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )
                stages_by_job[job_id] = list(tracker.getJobInfo(job_id).stageIds)

    # Use more tasks than cores so that some fetch their shuffle input only after it is lost.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stage_infos = (
        tracker.getStageInfo(stage) for ids in stages_by_job.values() for stage in ids
    )
    assert any(
        info and info.currentAttemptId for info in stage_infos
    ), "no stage had to run again"
