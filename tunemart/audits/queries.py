"""Query entry points that run each audit against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.audits import balance, layout, raw_files, staged_rows, star_keys
from tunemart.operators.frames import union_all
from tunemart.plans.inserts import insert_star_tables
from tunemart.plans.staging import staging_feeds
from tunemart.schema import STAGING_TABLES, STAR_TABLES
from tunemart.sources.dataset import read_events, read_staging, build_scratch_config
from tunemart.storage.warehouse import Warehouse


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every raw record that would abort a strict load."""
    config = build_scratch_config(spark, data_dir)
    table = Warehouse.open(spark, config).create(raw_files.LOAD_ERRORS)
    table.append(raw_files.find_load_errors(staging_feeds(spark, config)))
    return table.read().withColumnRenamed("record_text", "raw_text")


def load_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that the loads would reject, by table, column and reason."""
    feeds = staging_feeds(spark, build_scratch_config(spark, data_dir))
    return raw_files.count_load_errors(raw_files.find_load_errors(feeds))


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types in the raw files, and which keys are unmapped."""
    feeds = staging_feeds(spark, build_scratch_config(spark, data_dir))
    return union_all(
        raw_files.detect_schema_drift(feed).select(F.lit(dataset).alias("dataset"), "*")
        for dataset, feed in zip(("log", "song"), feeds)
    )


def audit_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw numeric and timestamp values that are converted, rounded, nulled or rejected."""
    feeds = staging_feeds(spark, build_scratch_config(spark, data_dir))
    return union_all(raw_files.count_conversions(feed) for feed in feeds)


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null source values for each NOT NULL column in the star schema."""
    return star_keys.count_required_nulls(*read_staging(spark, data_dir))


def audit_byte_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source strings against the byte length limit of each star schema column."""
    return star_keys.check_byte_lengths(*read_staging(spark, data_dir))


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys produced by the dimension inserts."""
    return star_keys.find_duplicate_keys(*read_staging(spark, data_dir))


def audit_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue duplicates that cause join fan-out in the fact table."""
    return star_keys.find_join_fanout(*read_staging(spark, data_dir))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table foreign keys with no matching dimension row."""
    return star_keys.orphans(*read_staging(spark, data_dir))


def audit_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, null-timestamp, duplicate and redelivered events in each daily load."""
    return staged_rows.count_late_events(read_events(spark, data_dir))


def audit_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's item sequence."""
    return staged_rows.find_session_gaps(read_events(spark, data_dir))


def audit_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each star schema table's files against its declared bucketing and sort order."""
    warehouse = _load_star_warehouse(spark, data_dir)
    return union_all(
        layout.check_file_layout(warehouse.table(spec.name)) for spec in STAR_TABLES
    )


def audit_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts in the fact and time tables against staging."""
    return balance.reconcile_daily_counts(
        _load_star_warehouse(spark, data_dir), *read_staging(spark, data_dir)
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and skew of every staging column."""
    return union_all(
        staged_rows.profile_columns(df).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec, df in zip(STAGING_TABLES, read_staging(spark, data_dir))
    )


def _load_star_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open the warehouse in `data_dir`, or build a scratch one from an export (no star tables)."""
    warehouse = Warehouse(spark, data_dir)
    if not any(warehouse.table(spec.name).exists() for spec in STAGING_TABLES):
        warehouse = Warehouse.scratch(spark)
        insert_star_tables(warehouse, *read_staging(spark, data_dir))
    return warehouse
