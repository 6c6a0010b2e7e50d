"""Calendar fields and arithmetic for timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `date_format` and `unix_micros` convert through the session time zone, which shifts
times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_WEEKDAY_WIDTH = max(map(len, WEEKDAYS))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a literal that supports Parquet predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def date_of(moment: Column | str) -> Column:
    return _to_column(moment).cast("date")


def week_start(moment: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date_of(moment), "week")


def month_start(moment: Column | str) -> Column:
    return F.trunc(date_of(moment), "month")


def epoch_hour(moment: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(date_of(moment)).cast("bigint") * 24 + F.hour(moment)


def epoch_slot(moment: Column | str, slot_minutes: int) -> Column:
    """Return the number of whole `slot_minutes` intervals since the Unix epoch."""
    return F.floor((epoch_hour(moment) * 60 + F.minute(moment)) / slot_minutes)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed seconds as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20,6)")


def epoch_micros(moment: Column | str) -> Column:
    return (seconds_between(F.expr(EPOCH_SQL), moment) * 1_000_000).cast("bigint")


def week_of_year(moment: Column | str) -> Column:
    """Return the week number (1 to 53) counted from 1 January. This is not the ISO week."""
    return F.ceil(F.dayofyear(moment) / 7).cast("int")


def month_name(moment: Column | str) -> Column:
    """Return the three-letter English month abbreviation, such as 'Jan'."""
    return F.monthname(date_of(moment))


def weekday_name(moment: Column | str, pad: bool = True) -> Column:
    """Return the English weekday name, right-padded with spaces to nine characters if `pad` is set."""
    names_sql = ", ".join(
        f"'{name.ljust(_WEEKDAY_WIDTH if pad else 0)}'" for name in WEEKDAYS
    )
    return F.get(F.expr(f"array({names_sql})"), F.weekday(moment))


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


# Maps each warehouse timestamp format pattern to its formatter.
_FORMATTERS = {
    "HH24": lambda moment: _zero_pad(F.hour(moment), 2),
    "DD": lambda moment: _zero_pad(F.dayofmonth(moment), 2),
    "WW": lambda moment: _zero_pad(week_of_year(moment), 2),
    "Mon": month_name,
    "YYYY": lambda moment: _zero_pad(F.year(moment), 4),
    "Day": weekday_name,
}


def format_timestamp(moment: Column | str, pattern: str) -> Column:
    """Format a timestamp using a pattern in `_FORMATTERS`, raising ValueError for any other.

    Spark's built-in `to_char` interprets these patterns differently: 'HH24' would give '0024'.
    """
    if pattern not in _FORMATTERS:
        raise ValueError(
            f"unknown pattern {pattern!r}; use one of {', '.join(_FORMATTERS)}"
        )
    return _FORMATTERS[pattern](moment)
