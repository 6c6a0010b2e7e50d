"""Parse raw JSON records into typed rows and flag each row's first error, in one narrow pass."""

from __future__ import annotations

import re
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tunemart.functions.conversion import (
    with_column_evaluated_once,
    is_not_blank_sql,
    with_typed_columns,
)
from tunemart.operators.constraints import (
    ERROR_COLUMN,
    ERROR_REASON,
    RAW_TEXT,
    ValidationRule,
    build_field_rules,
    with_first_error,
)
from tunemart.operators.frames import estimate_size_bytes
from tunemart.schema import Field, TableSpec
from tunemart.sources.json_paths import JsonPath, path_steps

JSON_OBJECT = "json_object"

# Sentinels used when parsing a record. They are random so that they cannot collide with input.
_ENVELOPE, _UNREADABLE, _EXACT = (f"mark{secrets.token_hex(8)}" for _ in range(3))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _UNREADABLE,
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NO_FRACTION = r"""(?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d++(?![.eE]))*+"""
# Spark's minimum split size is 4 MB, but far less compressed JSON justifies a separate task.
_SPLIT_BYTES, _TASK_BYTES = 4 << 20, 256 << 10


def has_content() -> Column:
    """Return a predicate that is true for non-blank raw records."""
    return F.expr(is_not_blank_sql(RAW_TEXT))


def repartition_small_input(records_df: DataFrame) -> DataFrame:
    """Repartition input that is slow to parse but too small for Spark to split across all cores."""
    if records_df.isStreaming:
        return records_df
    num_cores = records_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(records_df)
    if 2 * _TASK_BYTES <= size_bytes < num_cores * _SPLIT_BYTES:
        return records_df.repartition(
            min(size_bytes // _TASK_BYTES, num_cores), "file_path", "line_no"
        )
    return records_df


def build_string_struct(keys: Sequence[str]) -> StructType:
    """Build a schema that reads the given top-level keys as strings."""
    return StructType([StructField(key, StringType()) for key in (*keys, _ENVELOPE)])


def with_json_object(
    records_df: DataFrame, json_text: Column, object_type: DataType
) -> DataFrame:
    """Add `json_object`, which is null unless the text is exactly one JSON object.

    `object_type` is a map of strings or a schema from `build_string_struct`. Spark's parser ignores
    anything after the first value. To detect trailing content, the text is parsed as the first
    element of an array whose second and last element must be a sentinel.
    """
    prefix = f'{{"{_ENVELOPE}":['
    suffix = f',{{"{_ENVELOPE}":""}}]}}'
    schema = (
        StructType()
        .add(_ENVELOPE, ArrayType(object_type))
        .add(_UNREADABLE, StringType())
    )
    parsed = F.from_json(
        F.concat(F.lit(prefix), json_text, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )
    array_col = f"parsed.{_ENVELOPE}"
    return with_column_evaluated_once(records_df, parsed, "parsed").selectExpr(
        "* EXCEPT (parsed)",
        f"""CASE WHEN parsed.{_UNREADABLE} IS NULL AND size({array_col}) = 2
                AND get({array_col}, 1)['{_ENVELOPE}'] IS NOT NULL
            THEN get({array_col}, 0) END AS {JSON_OBJECT}""",
    )


def text_column_name(field: Field) -> str:
    """Return the name of the column in which `read_values` stores a field's source JSON text."""
    return f"json_text_of_{field.name}"


def read_values(
    records_df: DataFrame, spec: TableSpec, path_list: Sequence[str]
) -> DataFrame:
    """Add a table's columns to each non-blank record, mapping paths to columns by position.

    Each typed column has a source text column named by `text_column_name`. All of them are null
    for `malformed` records.
    """
    if len(path_list) != len(spec.fields):
        raise ValueError(
            f"the path list must have one path for each column of {spec.name}"
        )
    source_cols = {field: text_column_name(field) for field in spec.fields}
    paths = dict(zip(source_cols.values(), map(path_steps, path_list)))
    return with_typed_columns(
        _extract_paths(
            repartition_small_input(records_df.filter(has_content())), paths
        ),
        source_cols,
    )


def convert_records(
    records_df: DataFrame, spec: TableSpec, path_list: Sequence[str]
) -> DataFrame:
    """Parse records with `read_values` and validate them against the table spec.

    The result also includes load_date, file_path and line_no. Invalid records have fault_column,
    fault_reason and raw_text set. The reason is either 'malformed' or the error in the first
    invalid column: 'bad_value', 'null_value' or 'too_long'.
    """
    rules = [ValidationRule("malformed", None, "malformed")]
    for field in spec.fields:
        if field.data_type != "string":
            cast_failed = f"`{field.name}` IS NULL AND {is_not_blank_sql(text_column_name(field))}"
            rules.append(ValidationRule(cast_failed, field.name, "bad_value"))
        rules += build_field_rules(field)

    return with_first_error(read_values(records_df, spec, path_list), rules).selectExpr(
        *(f"`{name}`" for name in spec.columns),
        "CAST(arrived_at AS date) AS load_date",
        "file_path",
        "line_no",
        ERROR_COLUMN,
        ERROR_REASON,
        f"CASE WHEN {ERROR_REASON} IS NOT NULL THEN {RAW_TEXT} END AS {RAW_TEXT}",
    )


def _extract_paths(records_df: DataFrame, paths: Mapping[str, JsonPath]) -> DataFrame:
    """Add a `malformed` flag and one string column per path, named by its key in `paths`."""
    keys = list(dict.fromkeys(path[0] for path in paths.values()))
    json_text = _with_fractions_as_strings(F.col(RAW_TEXT))
    parsed_df = with_json_object(records_df, json_text, build_string_struct(keys))
    # JSON keys are case-sensitive but Spark field names are not, so access fields by position.
    positional_fields = ", ".join(f"key_{i}: string" for i in range(len(keys) + 1))
    parsed_df = parsed_df.withColumn(
        JSON_OBJECT, F.col(JSON_OBJECT).cast(f"struct<{positional_fields}>")
    )

    columns = {"malformed": F.col(JSON_OBJECT).isNull()}
    for name, path in paths.items():
        value = F.col(f"{JSON_OBJECT}.key_{keys.index(path[0])}")
        if len(path) > 1:
            value = F.when(value.isNotNull(), _nested_value(json_text, path))
        columns[name] = _with_fractions_restored(value)
    return parsed_df.withColumns(columns).drop(JSON_OBJECT)


def _with_fractions_as_strings(json_text: Column) -> Column:
    """Quote fractional numbers with sentinels so that the parser does not round them to doubles."""
    fraction_pattern = rf"\G({_NO_FRACTION})({_JSON_NUMBER})(?=\s*+[,}}\]])"
    return F.regexp_replace(json_text, fraction_pattern, f'$1"{_EXACT}$2{_EXACT}"')


def _with_fractions_restored(value: Column) -> Column:
    """Reverse `_with_fractions_as_strings` in the text of an object, array or scalar number."""
    for sentinel in (f'"{_EXACT}', f'{_EXACT}"', _EXACT):
        value = F.replace(value, F.lit(sentinel))
    return value


def _nested_value(json_text: Column, path: JsonPath) -> Column:
    value = F.get_json_object(json_text, _to_spark_path(path))
    if isinstance(path[-1], str):
        return value
    # For an array element, get_json_object cannot distinguish JSON null from the string "null".
    elements = F.from_json(
        F.get_json_object(json_text, _to_spark_path(path[:-1])), "array<string>"
    )
    return F.when(value.isNotNull(), F.get(elements, path[-1]))


def _to_spark_path(path: JsonPath) -> str:
    for step in path:
        if isinstance(step, str) and (step == "*" or not re.fullmatch(r"[^'?]+", step)):
            raise ValueError(f"a nested path cannot have the key {step!r}")
    return "$" + "".join(
        f"[{step}]" if isinstance(step, int) else f"['{step}']" for step in path
    )
