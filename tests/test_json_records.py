"""Tests for converting individual JSON records, using synthetic valid and invalid input."""

import json
from decimal import Decimal

import pytest

from tests.support import LOG_JSON_PATHS, at
from tunemart.plans.trials import TRIAL_EXPOSURES, TRIAL_PATHS
from tunemart.schema import EVENT_STAGING, SONG_STAGING, TableSpec, text
from tunemart.sources.json_paths import path_steps, paths_by_name, read_path_list
from tunemart.sources.json_records import convert_records


def convert(spark, json_lines, spec=EVENT_STAGING, paths=LOG_JSON_PATHS) -> list[dict]:
    records_df = spark.createDataFrame(
        [
            ("f", line_no, at("2025-02-01"), line)
            for line_no, line in enumerate(json_lines, start=1)
        ],
        "file_path string, line_no bigint, arrived_at timestamp_ntz, raw_text string",
    )
    return (
        convert_records(records_df, spec, paths)
        .orderBy("line_no")
        .toArrow()
        .to_pylist()
    )


def make_json_line(fields: str) -> str:
    return f'{{"auth": "Guest", {fields}}}'


VALID_VALUES = [
    ('"userId": "10"', "user_id", 10),
    ('"userId": " -7 "', "user_id", -7),
    ('"userId": ""', "user_id", None),
    ('"userId": " \\t"', "user_id", None),
    ('"userId": null', "user_id", None),
    ('"userid": 5', "user_id", None),
    ('"userId": 9223372036854775807', "user_id", 2**63 - 1),
    ('"userId" : 9007199254740993.0', "user_id", 2**53 + 1),
    ('"userId": 5, "userId": 5', "user_id", 5),
    ('"registration": 1540919166796.0', "registration", 1540919166796),
    ('"registration": 1.540919166796E12', "registration", 1540919166796),
    ('"status": "12.000"', "status", 12),
    ('"status": 2e2', "status", 200),
    ('"status": -2147483648', "status", -(2**31)),
    ('"length": 218.93179', "length", Decimal(219)),
    ('"length": 0.5', "length", Decimal(1)),
    ('"length": "2.5"', "length", Decimal(3)),
    ('"length": -2.5', "length", Decimal(-3)),
    ('"length": 0.49999999999999999999', "length", Decimal(0)),
    ('"length"  :\n 2.4999999999999999999', "length", Decimal(2)),
    ('"l\\u0065ngth": 2.4999999999999999999', "length", Decimal(2)),
    ('"sessionId"  : 9007199254740993.0', "session_id", 2**53 + 1),
    (
        '"song": {"length":1.5,"a":[1.10,-2E+400]}',
        "song",
        '{"length":1.5,"a":[1.10,-2E+400]}',
    ),
    ('"song": ["1.5",1.5,""]', "song", '["1.5",1.5,""]'),
    ('"ts": 1541121934796', "ts", at("2018-11-02 01:25:34.796")),
    ('"ts": "1741487400000"', "ts", at("2025-03-09 02:30")),
    ('"ts": -1', "ts", at("1969-12-31 23:59:59.999")),
    ('"song": ""', "song", ""),
    ('"song": " a\\u00e9\\"\\\\ "', "song", ' aé"\\ '),
    ('"song": 1999', "song", "1999"),
    ('"song": 12345678.50', "song", "12345678.50"),
    ('"song": true', "song", "true"),
    ('"song": [1,{"a":1.5}]', "song", '[1,{"a":1.5}]'),
    ('"song": "\\"length\\": 1.5,"', "song", '"length": 1.5,'),
    ('"gender": "ééééé", "extra": {"auth": null}', "gender", "ééééé"),
]

INVALID_VALUES = [
    ('"userId": "abc"', "user_id", "bad_value"),
    ('"userId": "1,000"', "user_id", "bad_value"),
    ('"userId": 9223372036854775808', "user_id", "bad_value"),
    ('"status": 12.5', "status", "bad_value"),
    ('"status": 12.0000000000000000000001', "status", "bad_value"),
    ('"status": 1e-30', "status", "bad_value"),
    ('"status": 2147483648', "status", "bad_value"),
    ('"status": true', "status", "bad_value"),
    ('"status": [1]', "status", "bad_value"),
    ('"length": "NaN"', "length", "bad_value"),
    ('"length": 999999999999999999.5', "length", "bad_value"),
    ('"length": 1e400', "length", "bad_value"),
    ('"ts": "2025-02-01T10:00:00"', "ts", "bad_value"),
    ('"ts": 1.5', "ts", "bad_value"),
    ('"ts": 9223372036854775807', "ts", "bad_value"),
    ('"gender": "éééééé"', "gender", "too_long"),
    ('"status": "x", "gender": "eleven char"', "gender", "too_long"),
]

MALFORMED_RECORDS = [
    "{bad",
    "null",
    '"text"',
    '[{"auth": "A"}]',
    '{"auth": "A"} trailing',
    '{"auth": "A"}{"auth": "B"}',
    '{"auth": "A"},{"auth": "B"}',
    '{"auth": "A"},{}]}',
    '{"auth":"a"},{"tunemart_envelope":""}]} junk',
    '{"auth":"a"}],"tunemart_envelope":[{"auth":"b"}',
    '{"auth": "A", 1.5: 2}',
    '{"auth": "A",}',
    "{'auth': 'A'}",
    '{"auth": "A", "length": NaN}',
    '{"auth": "A", "length": 01.5}',
    '{"auth": "A", "song": "open\n}',
    '{"auth": "A", "extra": "\\q"}',
]


def test_converts_valid_values(spark):
    rows = convert(spark, [make_json_line(fields) for fields, _, _ in VALID_VALUES])
    for row, (fields, column, expected) in zip(rows, VALID_VALUES, strict=True):
        assert (row["fault_reason"], row["raw_text"], row[column]) == (
            None,
            None,
            expected,
        ), fields


def test_reports_first_invalid_column(spark):
    rows = convert(spark, [make_json_line(fields) for fields, _, _ in INVALID_VALUES])
    actual = [
        (row["raw_text"], row["fault_column"], row["fault_reason"]) for row in rows
    ]
    assert actual == [
        (make_json_line(fields), column, reason)
        for fields, column, reason in INVALID_VALUES
    ]


def test_flags_malformed_records(spark):
    actual = [
        (row["fault_column"], row["fault_reason"])
        for row in convert(spark, MALFORMED_RECORDS)
    ]
    assert actual == [(None, "malformed")] * len(MALFORMED_RECORDS)


def test_skips_blank_records_and_validates_required_fields(spark):
    rows = convert(spark, ["", " \t\r\n", "{}", '{"auth": null}', ' {"auth": ""}\r'])
    assert [row["fault_reason"] for row in rows] == ["null_value", "null_value", None]


def test_matching_by_name_is_case_sensitive(spark):
    record = {
        "duration": 1.5,
        "artist_name": "B",
        "num_songs": 1,
        "artist_id": "A",
        "Year": 1,
    }
    json_lines = [json.dumps(record | {key: "T"}) for key in ("title", "Title")]
    valid_row, invalid_row = convert(
        spark, json_lines, SONG_STAGING, paths_by_name(SONG_STAGING)
    )
    assert (valid_row["title"], valid_row["year"], valid_row["fault_reason"]) == (
        "T",
        None,
        None,
    )
    assert (invalid_row["fault_column"], invalid_row["fault_reason"]) == (
        "title",
        "null_value",
    )


def test_paths_support_duplicates_mixed_case_and_special_characters(spark):
    spec = TableSpec("t", tuple(text(name) for name in "abcd"))
    paths = ["$.k", "$.K", "$['k']", "$['a.b (c)']"]
    (row,) = convert(spark, ['{"k": 1, "K": 2, "a.b (c)": 3.10}'], spec, paths)
    assert [row[name] for name in "abcd"] == ["1", "2", "1", "3.10"]


def test_unresolvable_nested_paths_return_null(spark):
    cases = [
        ('{"name": "n", "arms": [1, "2.0"]}', ("n", 2, None)),
        ('{"name": {"a": 1}, "arms": [1]}', ('{"a":1}', None, None)),
        ('{"name": null, "arms": [1, null]}', (None, None, None)),
        ('{"name": "null", "arms": {"1": 5}}', ("null", None, None)),
        ('{"Name": "n", "arms": "[1, 2]"}', (None, None, None)),
        ('{"arms": [[0, 0], 3]}', (None, 3, None)),
        ('"{\\"name\\": \\"inside a string\\"}"', (None, None, None)),
        ('[{"name": "n"}]', (None, None, None)),
        ('{"name": {"ts": 1.5}, "arms": [0.5, 2.0]}', ('{"ts":1.5}', 2, None)),
        ('{"arms": [1,2.00000000000000000001]}', (None, None, "second_arm")),
        ('{"arms": [1, "null"]}', (None, None, "second_arm")),
    ]
    json_lines = [f'{{"trial": {trial}}}' for trial, _ in cases]
    rows = convert(spark, json_lines, TRIAL_EXPOSURES, TRIAL_PATHS)
    actual = [
        (row["trial_name"], row["second_arm"], row["fault_column"]) for row in rows
    ]
    assert actual == [expected for _, expected in cases]


def test_rejects_path_list_with_wrong_length(spark):
    with pytest.raises(ValueError, match="one path for each column"):
        convert(spark, ["{}"], paths=LOG_JSON_PATHS[:-1])


def test_rejects_path_list_with_missing_column_number(spark, tmp_path):
    parquet_path = str(tmp_path / "paths.parquet")
    spark.range(2, 20).selectExpr(
        "id AS column_no", "'$.a' AS json_path"
    ).write.parquet(parquet_path)
    with pytest.raises(ValueError, match="numbered"):
        read_path_list(spark, parquet_path, EVENT_STAGING)


def test_parses_only_supported_json_path_syntax():
    assert path_steps("""$.a['b.c']["d"][12].e""") == ("a", "b.c", "d", 12, "e")
    for path in ("$", "a.b", "$[0]", "$..a", "$.a[*]", "$.a[-1]"):
        with pytest.raises(ValueError):
            path_steps(path)
