"""NOT NULL and byte-length constraints.

Parquet tables enforce neither, and Spark's VARCHAR counts characters and trims spaces, so the
checks are expressions that run in the same pass as the write.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.schema import LINEAGE_FIELDS, Field, TableSpec, text

ERROR_COLUMN = "fault_column"
ERROR_REASON = "fault_reason"
RAW_TEXT = "raw_text"
ERROR_FIELDS = (text(ERROR_COLUMN), text(ERROR_REASON), text(RAW_TEXT))

_VIOLATION_PREFIX = "constraint violation: "
_MAX_EXAMPLE_CHARS = 500


class ConstraintViolation(ValueError):
    """Raised when a strict write encounters an invalid row. Nothing is committed."""

    def __init__(self, table: str, violation: dict):
        self.table = table
        self.column = violation.get(ERROR_COLUMN)
        self.reason = violation[ERROR_REASON]
        target = f"{table}.{self.column}" if self.column else table
        location = (
            "at {file_path}:{line_no}" if "line_no" in violation else "in {example}"
        )
        super().__init__(f"{target}: {self.reason} {location.format(**violation)}")


def raise_violation(validated_df: DataFrame) -> Column:
    """Build an expression that fails the task with the row's error, for `reporting_violations`."""
    lineage_columns = (
        field.name for field in LINEAGE_FIELDS if field.name in validated_df.columns
    )
    example = F.left(
        F.to_json(F.struct(*validated_df.columns)), F.lit(_MAX_EXAMPLE_CHARS)
    ).alias("example")
    violation_json = F.to_json(
        F.struct(ERROR_COLUMN, ERROR_REASON, *lineage_columns, example)
    )
    return F.raise_error(F.concat(F.lit(_VIOLATION_PREFIX), violation_json))


@contextmanager
def reporting_violations(table: str) -> Iterator[None]:
    """Re-raise a job failure caused by `raise_violation` as a `ConstraintViolation`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if not (details := str(error).partition(_VIOLATION_PREFIX + "{")[2]):
            raise
        violation, _ = json.JSONDecoder().raw_decode("{" + details)
        raise ConstraintViolation(table, violation) from None


class ValidationRule(NamedTuple):
    """A row-level check that fails when the SQL condition `violated` is true."""

    violated: str
    column: str | None
    reason: str


def build_field_rules(field: Field) -> list[ValidationRule]:
    rules = []
    if field.required:
        rules.append(
            ValidationRule(f"`{field.name}` IS NULL", field.name, "null_value")
        )
    if field.max_bytes is not None:
        too_long = f"coalesce(octet_length(`{field.name}`), 0) > {field.max_bytes}"
        rules.append(ValidationRule(too_long, field.name, "too_long"))
    return rules


def build_table_rules(spec: TableSpec) -> list[ValidationRule]:
    """Build the validation rules for all non-identity columns, in schema order."""
    insert_fields = [field for field in spec.fields if field.name != spec.identity]
    return [rule for field in insert_fields for rule in build_field_rules(field)]


def is_valid(spec: TableSpec) -> Column:
    """Return a predicate for whether a row satisfies the table's constraints; never null."""
    return F.expr(
        " AND ".join(f"NOT ({rule.violated})" for rule in build_table_rules(spec))
        or "true"
    )


def with_first_error(df: DataFrame, rules: Iterable[ValidationRule]) -> DataFrame:
    """Add the column and reason of the first rule each row violates, or nulls for valid rows."""
    rules = list(rules)
    if not rules:
        null_string = F.lit(None).cast("string")
        return df.withColumns({ERROR_COLUMN: null_string, ERROR_REASON: null_string})
    cases = " ".join(f"WHEN {rule.violated} THEN {i}" for i, rule in enumerate(rules))
    columns = ", ".join(
        f"'{rule.column}'" if rule.column else "string(NULL)" for rule in rules
    )
    reasons = ", ".join(f"'{rule.reason}'" for rule in rules)
    return df.selectExpr("*", f"CASE {cases} END AS broken_rule").selectExpr(
        "* EXCEPT (broken_rule)",
        f"get(array({columns}), broken_rule) AS {ERROR_COLUMN}",
        f"get(array({reasons}), broken_rule) AS {ERROR_REASON}",
    )


def conform_to_schema(
    df: DataFrame, spec: TableSpec, by_position: bool = False
) -> DataFrame:
    """Cast `df` to the table's schema and append each row's first validation error.

    Input that already has error columns was validated by the JSON loader and keeps that result.
    """
    if by_position:
        target_columns = [name for name in spec.columns if name != spec.identity]
        if len(df.columns) != len(target_columns):
            raise ValueError(
                f"{spec.name} takes {len(target_columns)} columns, not {len(df.columns)}"
            )
        df = df.toDF(*target_columns)
    input_columns = set(df.columns)
    fields = spec.stored_fields + ERROR_FIELDS
    if unknown_columns := input_columns - {field.name for field in fields}:
        raise ValueError(
            f"{spec.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    deferred_columns = {spec.identity, ERROR_COLUMN, ERROR_REASON} - input_columns
    typed_df = df.selectExpr(
        *(
            _cast_field_sql(field, field.name in input_columns)
            for field in fields
            if field.name not in deferred_columns
        )
    )
    return (
        typed_df
        if ERROR_REASON in input_columns
        else with_first_error(typed_df, build_table_rules(spec))
    )


def _cast_field_sql(field: Field, is_present: bool) -> str:
    value = f"`{field.name}`" if is_present else "NULL"
    return f"CAST({value} AS {field.data_type}) AS `{field.name}`"
