"""Tests that streaming results stay correct with out-of-order data, restarts and batch replays."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_event,
    make_log_line,
    collect_sorted_rows,
    write_file,
)
from tunemart.plain_sql import load_statement
from tunemart.plans import jobs
from tunemart.plans.staging import event_feed
from tunemart.sources.dataset import read_catalogue, stream_events
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming import adverts, ingest, totals, visits
from tunemart.streaming.runner import StreamJob

STREAMS = {
    "facts": ingest.append_songplays,
    "stream_dedupe_plays": ingest.distinct_plays,
    "stream_listener_state": totals.listener_state,
    "stream_hourly_activity": totals.hourly_activity,
    "stream_trending_songs": totals.trending_songs,
    "stream_listening_sessions": visits.visits,
    "stream_advert_responses": adverts.advert_responses,
}


class StreamHarness:
    """Writes events as source files and recreates the job for each run to simulate a restart."""

    def __init__(self, spark, folder, make_job, *inputs):
        self._spark = spark
        self._folder = folder
        self._make_job = make_job
        self._inputs = inputs
        self._files = folder / "log_events_staging.parquet"
        self._files.mkdir()

    def deliver(self, rows) -> None:
        file = self._files / f"{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(create_arrow_table("log_events_staging", rows), file)

    def job(self) -> StreamJob:
        warehouse = Warehouse(self._spark, str(self._folder / "warehouse"))
        events = stream_events(self._spark, str(self._folder))
        return self._make_job(warehouse, events, *self._inputs)


def crash_after_batch_write(job: StreamJob) -> None:
    """Fail the query after a batch is written but before Spark commits it to the checkpoint."""

    def apply_then_fail(batch_df, load_id):
        job.apply(batch_df, load_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        StreamJob(
            job.name, job.rows, job.table, apply_then_fail, job.output_mode
        ).catch_up()


@pytest.mark.parametrize("statement", STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_and_restarts(
    spark, tmp_path, odd_dir, statement
):
    inputs = [read_catalogue(spark, odd_dir)] if statement == "facts" else []
    harness = StreamHarness(spark, tmp_path, STREAMS[statement], *inputs)
    rows = generate_edge_case_tables()["log_events_staging"]
    random.Random(2).shuffle(rows)

    harness.deliver(rows[::3])
    harness.job().catch_up()
    harness.deliver(rows[1::3])
    crash_after_batch_write(harness.job())
    harness.deliver(rows[2::3])
    harness.job().catch_up()
    harness.deliver([])
    result_df = harness.job().catch_up().read()

    assert_matches_sql(
        result_df.drop("songplay_id"), odd_dir, load_statement(statement)
    )
    if statement == "facts":
        assert result_df.select("songplay_id").distinct().count() == result_df.count()


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    start = at("2024-11-05 23:40")
    middle = start + timedelta(minutes=30)
    end = start + timedelta(minutes=60)
    harness = StreamHarness(spark, tmp_path, visits.visits)
    harness.deliver([make_event(ts=start), make_event(ts=end)])
    assert harness.job().catch_up().read().count() == 2
    harness.deliver([make_event(ts=middle, page="Home")])
    assert_rows_equal(harness.job().catch_up().read(), [(1, start, end, 3, 2)])


def test_late_event_is_added_to_multi_day_session(spark, tmp_path):
    timestamps = [
        at("2024-11-05") + timedelta(minutes=30 * step) for step in range(300)
    ]
    harness = StreamHarness(spark, tmp_path, visits.visits)
    for batch_timestamps in (timestamps, timestamps[5:6]):
        harness.deliver([make_event(ts=ts) for ts in batch_timestamps])
        result_df = harness.job().catch_up().read()
    assert_rows_equal(result_df, [(1, timestamps[0], timestamps[-1], 301, 301)])


@pytest.mark.parametrize(
    ("make_job", "changes"),
    [(totals.listener_state, 1), (visits.visits, 2), (adverts.advert_responses, 2)],
)
def test_late_event_writes_only_changed_rows(spark, tmp_path, make_job, changes):
    start = at("2024-11-01 10:00")
    harness = StreamHarness(spark, tmp_path, make_job)
    harness.deliver(
        make_event(
            user_id=user_id,
            session_id=user_id,
            ts=start + timedelta(hours=hour),
            page="Advert",
        )
        for user_id in range(30)
        for hour in range(0, 200, 5)
    )
    files_before = set(harness.job().catch_up().read().inputFiles())
    harness.deliver(
        [
            make_event(
                user_id=7, session_id=7, ts=start + timedelta(minutes=5), page="Plans"
            )
        ]
    )
    files_after = set(harness.job().catch_up().read().inputFiles())
    written_rows = collect_sorted_rows(
        spark.read.parquet(*(files_after - files_before))
    )
    assert (
        files_before < files_after and [row[0] for row in written_rows] == [7] * changes
    )


def test_late_response_updates_unmatched_advert_from_previous_day(spark, tmp_path):
    advert_ts = at("2024-11-05 23:55")
    response_ts = at("2024-11-06 00:05")
    harness = StreamHarness(spark, tmp_path, adverts.advert_responses)
    harness.deliver([make_event(ts=advert_ts, page="Advert")])
    assert_rows_equal(harness.job().catch_up().read(), [(1, advert_ts, None)])
    harness.deliver([make_event(ts=response_ts, page="Plans")])
    assert_rows_equal(harness.job().catch_up().read(), [(1, advert_ts, response_ts)])


def test_discovers_log_files_in_existing_and_new_directories(
    spark, config, warehouse, tmp_path
):
    def make_job():
        return ingest.load_files(warehouse, event_feed(spark, config))

    crash_after_batch_write(make_job())
    write_file(
        tmp_path / "log_data/2025/02/late.json", f"{make_log_line()}\n{make_log_line()}"
    )
    write_file(tmp_path / "log_data/2026/01/new.json", make_log_line())
    table = make_job().catch_up()
    lines = [
        ("2025/02/a", 1),
        ("2025/02/a", 3),
        ("2025/02/late", 1),
        ("2025/02/late", 2),
    ]
    lines += [("2025/03/b", 1), ("2026/01/new", 1)]
    expected = [(f"log_data/{name}.json", line_no) for name, line_no in lines]
    assert_rows_equal(
        table.read(bookkeeping=True).select("file_path", "line_no"), expected
    )
    assert_rows_equal(
        table.rejects().select("file_path", "line_no"), [("log_data/2025/03/b.json", 2)]
    )

    jobs.reset(spark, config)
    assert make_job().catch_up().read().count() == len(expected)
