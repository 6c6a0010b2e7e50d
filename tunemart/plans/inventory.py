"""Row counts and column metadata for a warehouse's stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import epoch_micros
from tunemart.operators.frames import union_all
from tunemart.schema import SONGPLAYS, TIMESTAMP, TableSpec
from tunemart.session import create_literal_df
from tunemart.storage.warehouse import Warehouse


def count_rows(
    warehouse: Warehouse, specs: Sequence[TableSpec], load_id: str | None = None
) -> DataFrame:
    """Return one row of counts per table, with its position in `specs` as `step`.

    Only the columns the caller selects are computed. Pass `load_id` to count only that load.

    Output columns:
        row_count, rows_rejected: Number of stored and quarantined rows.
        distinct_keys: Number of distinct primary key values; null if there is no primary key.
        matched_rows: Number of fact rows matched to a song; null for other tables.
    """
    table_labels = [
        {"step": step, "table_name": spec.name}
        for step, spec in enumerate(specs, start=1)
    ]
    dfs = [
        create_literal_df(warehouse.spark, table_labels, "step int, table_name string")
    ]
    for step, spec in enumerate(specs, start=1):
        table = warehouse.table(spec.name)
        label_exprs = (f"{step} AS step", f"'{spec.name}' AS table_name")
        key_columns = ("key_number", "key_text")
        matched_expr = (
            "artist_id IS NOT NULL" if spec.name == SONGPLAYS.name else "false"
        )
        valid_df = table.read(loads=[load_id] if load_id else None).withColumns(
            _primary_key_columns(spec)
        )
        dfs.append(
            valid_df.selectExpr(
                *label_exprs,
                "true AS stored",
                *key_columns,
                f"{matched_expr} AS matched",
            )
        )
        dfs.append(table.rejects(load_id).selectExpr(*label_exprs, "false AS stored"))

    table_name = F.col("table_name")
    is_stored = F.col("stored")
    has_primary_key = table_name.isin([spec.name for spec in specs if spec.primary_key])
    return (
        union_all(dfs)
        .groupBy("step", "table_name")
        .agg(
            F.count_if(is_stored).alias("row_count"),
            F.count_if(~is_stored).alias("rows_rejected"),
            F.when(has_primary_key, F.count_distinct("key_number", "key_text")).alias(
                "distinct_keys"
            ),
            F.when(table_name == SONGPLAYS.name, F.count_if("matched")).alias(
                "matched_rows"
            ),
        )
    )


def get_table_row_counts(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the stored and quarantined row counts for each table."""
    return count_rows(warehouse, specs).select(
        "table_name", "row_count", "rows_rejected"
    )


def describe_columns(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Return one row per column of each table's stored schema, with the table's row count."""
    stored_specs = [warehouse.table(spec.name).spec for spec in specs]
    columns_df = create_literal_df(
        warehouse.spark,
        (
            {
                "table_name": spec.name,
                "column_name": field.name,
                "column_no": position,
                "data_type": field.data_type,
                "max_bytes": field.max_bytes,
                "required": field.required,
                "primary_key": field.name == spec.primary_key,
            }
            for spec in stored_specs
            for position, field in enumerate(spec.fields, start=1)
        ),
        "table_name string, column_name string, column_no int, data_type string, "
        "max_bytes int, required boolean, primary_key boolean",
    )
    row_counts = count_rows(warehouse, stored_specs).select("table_name", "row_count")
    return columns_df.join(row_counts, "table_name")


def _primary_key_columns(spec: TableSpec) -> dict[str, Column]:
    """Map the primary key to key_number and key_text, so only non-numeric keys shuffle as strings."""
    numeric_converters = {"bigint": F.col, TIMESTAMP: epoch_micros}
    for field in spec.fields:
        if field.name == spec.primary_key and field.data_type in numeric_converters:
            return {
                "key_number": numeric_converters[field.data_type](field.name),
                "key_text": F.lit(""),
            }
    return {
        "key_number": F.expr("0L"),
        "key_text": F.expr(f"string({spec.primary_key or 'NULL'})"),
    }
