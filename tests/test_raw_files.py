"""Tests for reading raw files under a path prefix, using synthetic data written to disk."""

import gzip
import json
import os
import random

import pytest

from tests.support import assert_rows_equal, at, collect_sorted_rows, write_file
from tunemart.functions.calendar import start_of_day
from tunemart.session import session_settings
from tunemart.sources.raw import JsonFiles, open_raw_source


@pytest.fixture
def tiny_splits(spark):
    """Lower maxPartitionBytes so that even a small file is read as many input splits."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield


def texts(source):
    return source.records().select("file_path", "line_no", "raw_text")


def test_reads_lines_from_nested_and_compressed_files(spark, tmp_path):
    write_file(tmp_path / "logs/2025/02/a b+c%20.json", "one\r\n\n  \nfour\n")
    write_file(tmp_path / "logs/2025/03/d.json.gz", gzip.compress(b"first\nlast"))
    write_file(tmp_path / "other/e.json", "elsewhere")
    special_char_path = "logs/2025/02/a b+c%20.json"
    gzip_path = "logs/2025/03/d.json.gz"
    source = open_raw_source(spark, f"{tmp_path}/logs/", "line")
    assert_rows_equal(
        texts(source),
        [
            (special_char_path, line_no, text)
            for line_no, text in enumerate(["one", "", "  ", "four"], 1)
        ]
        + [(gzip_path, 1, "first"), (gzip_path, 2, "last")],
    )
    assert_rows_equal(
        source.files().select("file_path"), [(special_char_path,), (gzip_path,)]
    )


def test_glob_selects_files_by_prefix(spark, tmp_path):
    for name in ("log_data/a.json", "log_more/b.json", "song_data/c.json"):
        write_file(tmp_path / name, "{\n}")
    assert_rows_equal(
        texts(open_raw_source(spark, f"{tmp_path}/log*", "file")),
        [("log_data/a.json", 1, "{\n}"), ("log_more/b.json", 1, "{\n}")],
    )


def test_line_numbers_continue_across_input_splits(
    spark, tmp_path, tiny_splits, monkeypatch
):
    monkeypatch.setattr(JsonFiles, "whole_file_bytes", 100)
    lines = ["" if line_no % 9 == 0 else f"line {line_no}" for line_no in range(1, 300)]
    write_file(tmp_path / "logs/large.json", "\n".join(lines))
    write_file(tmp_path / "logs/small.json", "only\n")
    assert_rows_equal(
        texts(open_raw_source(spark, f"{tmp_path}/logs", "line")),
        [
            ("logs/large.json", line_no, text)
            for line_no, text in enumerate(lines, start=1)
        ]
        + [("logs/small.json", 1, "only")],
    )


def test_small_files_are_combined_into_few_partitions(spark, tmp_path):
    for i in range(4200):
        write_file(tmp_path / f"songs/{i % 3}/{i}.json", str(i))
    records = open_raw_source(spark, f"{tmp_path}/songs", "file").records()
    assert records.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert_rows_equal(records.select("raw_text"), [(str(i),) for i in range(4200)])


def test_batched_scans_read_each_file_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(JsonFiles, "files_per_scan", 2)
    monkeypatch.setattr(JsonFiles, "files_per_task", 2)
    names = [
        "top",
        "a/1",
        "a/2.json",
        "a/3",
        "b/[x]/1.json",
        "b/{y,z}/1",
        "b/* %20/1",
        "_c=1/1",
    ]
    for name in (*names, "_draft/1", ".trash/1", "b/_SUCCESS"):
        write_file(tmp_path / "songs" / name, name)
    source = open_raw_source(spark, f"{tmp_path}/songs", "file")
    assert len(source._scan_batches()) == 4
    assert_rows_equal(texts(source), [(f"songs/{name}", 1, name) for name in names])


def test_arrival_time_is_file_modification_time(spark, tmp_path):
    for name, mtime in (("old.json", 0), ("new.json", 2 * 86400)):
        os.utime(write_file(tmp_path / "logs" / name, "{}"), (mtime, mtime))
    source = open_raw_source(spark, f"{tmp_path}/logs", "line")
    recent_df = source.records(since=start_of_day(at("1970-01-02").date()))
    assert_rows_equal(
        recent_df.select("file_path", "arrived_at"),
        [("logs/new.json", at("1970-01-03"))],
    )


def test_reads_concatenated_objects_across_input_splits(spark, tmp_path, tiny_splits):
    rng = random.Random(1)

    def generate_json_value(depth):
        if depth and rng.random() < 0.5:
            return {
                generate_json_value(0): [generate_json_value(depth - 1)]
                for _ in range(rng.randint(0, 2))
            }
        return "".join(rng.choices('{{}"\\ é\n,:[]1', k=rng.randint(0, 6)))

    objects = [
        json.dumps(
            {"n": i, "v": generate_json_value(3)},
            indent=rng.choice([None, 1]),
            ensure_ascii=False,
        )
        for i in range(80)
    ]
    content = "".join(text + rng.choice(["", " ", "\n", "\r\n\t"]) for text in objects)
    write_file(tmp_path / "songs/bundle.json", "\n " + content)
    actual = collect_sorted_rows(
        texts(open_raw_source(spark, f"{tmp_path}/songs", "concatenated"))
    )
    assert [(line_no, text.strip()) for _, line_no, text in actual] == [
        *enumerate(["", *objects])
    ]


def test_object_with_many_braces_is_not_split(spark, tmp_path):
    objects = [
        json.dumps({"text": "{" * 100_001, "list": [{"a": {}}] * 20_000}),
        "{}",
        '{":": 1}',
    ]
    write_file(tmp_path / "songs/a.json", "".join(objects))
    actual = collect_sorted_rows(
        texts(open_raw_source(spark, f"{tmp_path}/songs", "concatenated"))
    )
    assert [text for _, _, text in actual] == ["", *objects]


def test_truncated_object_does_not_corrupt_adjacent_records(
    spark, tmp_path, tiny_splits
):
    complete_json = json.dumps({"title": 'A, b: "c" {d', "tags": [1, "x"], "n": 5})
    nested_json = json.dumps({"inner": {"text": "}{"}, "n": 6})
    records = [
        text
        for end in range(1, len(complete_json))
        for text in (complete_json[:end], nested_json)
    ]
    write_file(tmp_path / "songs/a.json", "".join(records))
    actual = collect_sorted_rows(
        texts(open_raw_source(spark, f"{tmp_path}/songs", "concatenated"))
    )
    assert [text for _, _, text in actual] == ["", *records]


def test_unknown_framing_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown framing"):
        open_raw_source(spark, "anywhere", "csv")
