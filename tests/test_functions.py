"""Tests for the calendar and text column expressions."""

import unicodedata
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at
from tunemart.functions import calendar
from tunemart.functions.text import normalise_text

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def test_format_patterns_over_several_years(spark):
    timestamps = [at("2018-01-01") + timedelta(hours=23 * step) for step in range(1200)]
    timestamps += [at("2025-03-09 02:30"), at("1969-12-31 23:59:59"), at("0987-06-05")]
    patterns = ("HH24", "DD", "WW", "Mon", "YYYY", "Day")
    actual = spark.createDataFrame(
        [(ts,) for ts in timestamps], "ts timestamp_ntz"
    ).select(*(calendar.format_timestamp("ts", pattern) for pattern in patterns))
    expected = [
        (
            f"{ts.hour:02}",
            f"{ts.day:02}",
            f"{(ts.timetuple().tm_yday + 6) // 7:02}",
            MONTHS[ts.month - 1],
            f"{ts.year:04}",
            f"{calendar.WEEKDAYS[ts.weekday()]:9}",
        )
        for ts in timestamps
    ]
    assert_rows_equal(actual, expected)


def test_unknown_pattern_raises():
    with pytest.raises(ValueError, match="unknown pattern 'IW'"):
        calendar.format_timestamp("ts", "IW")


def test_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS ts")
    actual = dst_gap_df.select(
        calendar.epoch_micros("ts"),
        calendar.epoch_slot("ts", 30),
        calendar.weekday_name("ts", pad=False),
    )
    assert_rows_equal(
        actual, [(1_741_487_400_000_001, 1_741_487_400 // 1800, "Sunday")]
    )


def test_normalise_text_follows_unicode_rules(spark):
    texts = ["Café", " A \t\r\n B ", "İI", "ΟΔΟΣ", "Å", "ﬁn.", "a b", ""]
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    expected = [
        (text, " ".join(part.decode() for part in lowered.encode().split()))
        for text in texts
        for lowered in [unicodedata.normalize("NFC", text).lower()]
    ]
    assert_rows_equal(
        df.select("text", normalise_text(F.col("text"))), [*expected, (None, None)]
    )
