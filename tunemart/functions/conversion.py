"""Cast raw JSON values from strings to their declared column types.

Expressions are built as SQL strings because a load casts every column of a wide table, and passing
Spark one string to parse is much cheaper than making hundreds of Column API calls.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import EPOCH_SQL
from tunemart.schema import TIMESTAMP, Field

_INTEGER_PATTERN = r"^\s*[+-]?\d+(?:\.0*)?\s*$"
_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT = r"[eE][+-]?\d{1,3}"
_NUMBER_PATTERN = rf"^\s*{_MANTISSA}(?:{_EXPONENT})?\s*$"
_SCIENTIFIC_PATTERN = rf"^\s*{_MANTISSA}{_EXPONENT}\s*$"

_INTEGRAL_TYPES = ("int", "bigint", TIMESTAMP)
_TO_INTEGER_SQL = f"""digits -> CASE
    WHEN digits RLIKE r'{_INTEGER_PATTERN}' THEN try_cast(substring_index(digits, '.', 1) AS bigint)
    WHEN digits RLIKE r'{_SCIENTIFIC_PATTERN}' AND try_cast(digits AS double) % 1 = 0
            AND try_cast(digits AS decimal(38,18)) % 1 = 0
        THEN try_cast(try_cast(digits AS decimal(38,0)) AS bigint)
    END"""

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def is_not_blank_sql(value: str) -> str:
    """Build a SQL predicate for non-blank strings. It usually short-circuits on the first byte."""
    return rf"({value} >= '!' OR {value} RLIKE r'\S')"


def with_column_evaluated_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced.

    The optimizer would inline a plain projection into every downstream filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_typed_columns(df: DataFrame, source_columns: Mapping[Field, str]) -> DataFrame:
    """Add each field by casting its source column; blank, invalid or out-of-range values become null.

    String fields are unchanged. Decimals are rounded half away from zero. Integers accept 12.0 or
    1.2e1, but not 12.5. Timestamps are parsed from integer epoch milliseconds (UTC).
    """
    # Parse all integer columns with one shared expression. Repeating it per column would make the
    # generated method too large for the JVM to compile.
    integer_columns = [
        source
        for field, source in source_columns.items()
        if field.data_type in _INTEGRAL_TYPES
    ]
    array_sql = f"CAST(array({', '.join(integer_columns)}) AS array<string>)"
    integer_exprs = {
        source: f"get(whole_numbers, {index})"
        for index, source in enumerate(integer_columns)
    }
    cast_exprs = (
        f"{_cast_sql(integer_exprs.get(source, source), field.data_type)} AS `{field.name}`"
        for field, source in source_columns.items()
    )
    parsed_df = with_column_evaluated_once(
        df, F.expr(f"transform({array_sql}, {_TO_INTEGER_SQL})"), "whole_numbers"
    )
    return parsed_df.selectExpr("* EXCEPT (whole_numbers)", *cast_exprs)


def _cast_sql(value: str, data_type: str) -> str:
    if data_type == "string":
        return value
    if data_type in ("int", "bigint"):
        return f"try_cast({value} AS {data_type})"
    if data_type.startswith("decimal"):
        return f"CASE WHEN {value} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({value} AS {data_type}) END"
    if data_type == TIMESTAMP:
        return f"""CASE WHEN {value} >= {_MIN_EPOCH_MILLIS} AND {value} <= {_MAX_EPOCH_MILLIS}
            THEN {EPOCH_SQL} + {value} * INTERVAL '0.001' SECOND END"""
    raise ValueError(f"JSON values cannot be loaded as {data_type}")
