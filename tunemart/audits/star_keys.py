"""Audit staging data for constraint violations, duplicates and orphan keys in the five star inserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import SONG_KEY_COLUMNS, filter_not_null
from tunemart.operators.constraints import is_valid
from tunemart.operators.frames import union_all
from tunemart.plans.dimensions import deduplicate_time
from tunemart.plans.star import INSERTS, key_by_song, select_weighted_songplays
from tunemart.schema import SONGPLAYS, TIME, TIMESTAMP, Field, TableSpec


def count_required_nulls(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the rows checked and the nulls found for each required star schema column."""

    def metrics_sql(field: Field) -> str:
        return (
            f"{_count_where_sql('true')} AS rows_checked, "
            f"{_count_where_sql(f'{field.name} IS NULL')} AS null_rows"
        )

    def should_check(spec: TableSpec, field: Field) -> bool:
        return field.required and field.name != spec.identity

    return _build_column_report(events, catalogue, should_check, metrics_sql)


def check_byte_lengths(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Report the maximum byte length and oversized row count per star column of staged text.

    rows_over_bytes_only counts rows that exceed the limit in bytes but not in characters.
    """

    def metrics_sql(field: Field) -> str:
        exceeds_byte_limit = f"octet_length({field.name}) > {field.max_bytes}"
        within_char_limit = f"length({field.name}) <= {field.max_bytes}"
        return (
            f"{field.max_bytes} AS max_bytes, max(octet_length({field.name})) AS longest_bytes, "
            f"{_count_where_sql(exceeds_byte_limit)} AS rows_over, "
            f"{_count_where_sql(f'{exceeds_byte_limit} AND {within_char_limit}')} AS rows_over_bytes_only"
        )

    def should_check(spec: TableSpec, field: Field) -> bool:
        return field.max_bytes is not None and spec != TIME

    return _build_column_report(events, catalogue, should_check, metrics_sql)


def find_duplicate_keys(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each duplicated dimension key with its total and distinct row counts."""
    versions_by_table = {
        spec: df.groupBy(*spec.columns).agg(F.count("*").alias("source_rows"))
        for spec, df in _build_replicated_dimensions(events, catalogue).items()
    }
    versions_by_table[TIME] = deduplicate_time(events)
    return union_all(
        df.groupBy(spec.primary_key)
        .agg(F.sum("source_rows").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            _format_primary_key(spec),
            "row_count",
            "versions",
        )
        for spec, df in versions_by_table.items()
    )


def find_join_fanout(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find played songs that match multiple catalogue rows and count the resulting extra fact rows."""
    duplicate_songs = (
        key_by_song(catalogue, "song_id")
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(
            F.count("*").alias("catalogue_rows"),
            F.count_distinct("song_id").alias("song_ids"),
        )
        .filter(F.col("catalogue_rows") > 1)
    )
    event_counts = (
        filter_not_null(events, *SONG_KEY_COLUMNS)
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(F.count("*").alias("event_rows"))
    )
    return (
        duplicate_songs.join(event_counts, list(SONG_KEY_COLUMNS))
        .withColumn("extra_rows", F.col("event_rows") * (F.col("catalogue_rows") - 1))
        .withColumnsRenamed({"artist": "artist_name", "song": "title"})
    )


def orphans(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return fact foreign keys with no matching dimension row, such as the unknown user."""
    dimensions = _build_replicated_dimensions(events, catalogue)

    def dimension_key_columns(spec: TableSpec) -> tuple[Column, Column]:
        return F.lit(spec.name).alias("dimension"), _format_primary_key(spec)

    facts = select_weighted_songplays(events, catalogue).filter(is_valid(SONGPLAYS))
    exploded_keys = F.inline(
        F.array(*(F.struct(*dimension_key_columns(spec)) for spec in dimensions))
    )
    fact_keys = filter_not_null(
        facts.select("start_time", "copies", exploded_keys), "key_value"
    )
    dimension_keys = union_all(
        df.select(*dimension_key_columns(spec)) for spec, df in dimensions.items()
    )
    # Union and aggregate both sides so skewed keys are partially aggregated before the only shuffle.
    return (
        union_all([fact_keys, dimension_keys.withColumn("is_known", F.lit(True))])
        .groupBy("dimension", "key_value")
        .agg(
            F.sum("copies").alias("fact_rows"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
            F.count("is_known").alias("dimension_rows"),
        )
        .filter(F.col("dimension_rows") == 0)
        .drop("dimension_rows")
    )


def _build_replicated_dimensions(
    events: DataFrame, catalogue: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Return the valid rows for the users, songs and artists dimensions."""
    return {
        spec: select(events, catalogue).filter(is_valid(spec))
        for spec, _, select in INSERTS
        if spec.replicated
    }


def _format_primary_key(spec: TableSpec) -> Column:
    """Format the primary key as a string, padding timestamps to six fractional digits."""
    (key_field,) = spec.pick(spec.primary_key)
    key_string = F.col(key_field.name).cast("string")
    if key_field.data_type == TIMESTAMP:
        with_decimal_point = F.when(key_string.contains("."), key_string).otherwise(
            F.concat(key_string, F.lit("."))
        )
        key_string = F.rpad(with_decimal_point, len("2000-01-01 00:00:00.000000"), "0")
    return key_string.alias("key_value")


def _count_where_sql(condition: str) -> str:
    return f"coalesce(sum(copies) FILTER (WHERE {condition}), 0)"


def _build_column_report(
    events: DataFrame,
    catalogue: DataFrame,
    should_check: Callable[[TableSpec, Field], bool],
    metrics_sql: Callable[[Field], str],
) -> DataFrame:
    """Return one row of metrics per checked column, using a single aggregation per star table."""
    reports = []
    for spec, _, select in INSERTS:
        struct_exprs = [
            f"struct('{spec.name}' AS table_name, '{field.name}' AS column_name, {metrics_sql(field)})"
            for field in spec.fields
            if should_check(spec, field)
        ]
        if not struct_exprs:
            continue
        if spec == SONGPLAYS:
            df = select_weighted_songplays(events, catalogue)
        else:
            df = select(events, catalogue).withColumn("copies", F.lit(1))
        reports.append(df.selectExpr(f"inline(array({', '.join(struct_exprs)}))"))
    return union_all(reports)
