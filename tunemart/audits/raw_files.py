"""Checks that detect invalid records and schema drift in the raw JSON without loading it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tunemart.functions.conversion import is_not_blank_sql
from tunemart.operators.constraints import ERROR_COLUMN, ERROR_REASON, RAW_TEXT
from tunemart.operators.frames import union_all
from tunemart.plans.staging import JsonFeed
from tunemart.schema import LINEAGE_FIELDS, Field, TableSpec, text
from tunemart.sources.json_paths import path_steps
from tunemart.sources.json_records import (
    JSON_OBJECT,
    read_values,
    repartition_small_input,
    text_column_name,
    with_json_object,
)

LOAD_ERRORS = TableSpec(
    "load_errors",
    (
        text("table_name"),
        *LINEAGE_FIELDS,
        text("column_name"),
        text("reason"),
        text("record_text"),
    ),
)

# Maps a value's first character to its JSON type. Strings must first be prefixed with "s".
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def find_load_errors(feeds: Iterable[JsonFeed]) -> DataFrame:
    """Return a `LOAD_ERRORS` row, with the reason, for each record that fails a strict load."""
    return union_all(
        feed.convert()
        .filter(F.col(ERROR_REASON).isNotNull())
        .select(
            F.lit(feed.spec.name),
            "file_path",
            "line_no",
            ERROR_COLUMN,
            ERROR_REASON,
            RAW_TEXT,
        )
        .toDF(*LOAD_ERRORS.columns)
        for feed in feeds
    )


def count_load_errors(errors: DataFrame) -> DataFrame:
    """Aggregate the output of `find_load_errors` by table, column and reason."""
    return errors.groupBy("table_name", "column_name", "reason").agg(
        F.count("*").alias("records"),
        F.count_distinct("file_path").alias("files"),
        F.min("file_path").alias("first_file"),
    )


def count_conversions(feed: JsonFeed) -> DataFrame:
    """Count conversion outcomes for each numeric and timestamp column in well-formed records.

    Each value is missing, blank (loaded as null), converted or rejected. `rounded_values` counts
    the converted values that lose fractional precision.
    """
    parsed_df = read_values(feed.source.records(), feed.spec, feed.path_list).filter(
        "NOT malformed"
    )
    count_exprs = [
        _conversion_counts_sql(field)
        for field in feed.spec.fields
        if field.data_type != "string"
    ]
    table_name_expr = f"'{feed.spec.name}' AS table_name"
    return parsed_df.selectExpr(
        table_name_expr, f"inline(array({', '.join(count_exprs)}))"
    )


def _conversion_counts_sql(field: Field) -> str:
    raw_col = text_column_name(field)
    typed_col = f"`{field.name}`"
    can_round = field.data_type.startswith("decimal")
    is_rounded = (
        f"try_cast({raw_col} AS decimal(38,18)) != {typed_col}"
        if can_round
        else "false"
    )
    return f"""struct(
        '{field.name}' AS column_name,
        count_if({raw_col} IS NULL) AS missing_values,
        count_if(NOT {is_not_blank_sql(raw_col)}) AS blank_values,
        count({typed_col}) AS converted_values,
        count_if({is_rounded}) AS rounded_values,
        count_if({typed_col} IS NULL AND {is_not_blank_sql(raw_col)}) AS refused_values
    )"""


def detect_schema_drift(feed: JsonFeed) -> DataFrame:
    """Report each top-level key and value type, when it first appeared and whether it is mapped."""
    # Prefix every JSON string with "s" so that "12" and 12 stay distinct when parsed as text.
    tagged_json = F.regexp_replace(RAW_TEXT, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"s$1')
    records = repartition_small_input(feed.source.records())
    parsed_df = with_json_object(
        records, tagged_json, MapType(StringType(), StringType())
    )
    keys_df = parsed_df.select(
        "*", F.explode(F.array_distinct(F.map_keys(JSON_OBJECT))).alias("key")
    )

    first_char = F.substring(F.col(JSON_OBJECT)[F.col("key")], 1, 1)
    json_type = F.when(F.col("initial").isNull(), "null")
    for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(F.col("initial") == char, type_name)

    mapped_keys = [path_steps(path)[0] for path in feed.path_list]
    return (
        keys_df.withColumn("initial", first_char)
        .groupBy(
            F.substr("key", F.lit(2)).alias("json_key"),
            json_type.otherwise("number").alias("json_type"),
        )
        .agg(F.count("*").alias("records"), F.min("arrived_at").alias("first_seen"))
        .withColumn("mapped", F.col("json_key").isin(mapped_keys))
    )
