"""Queries that run the warehouse jobs on a data directory, each in a new scratch warehouse."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.audits.layout import check_file_layout
from tunemart.functions.calendar import format_timestamp, start_of_day
from tunemart.functions.events import filter_not_null
from tunemart.operators.frames import union_all
from tunemart.plans import dimensions, facts, jobs, star
from tunemart.plans.batches import (
    list_load_months,
    filter_by_load_month,
    monthly_batches,
)
from tunemart.plans.daily_plays import DailyPlays
from tunemart.plans.inserts import insert_star_tables, try_strict_inserts
from tunemart.plans.inventory import count_rows
from tunemart.plans.staging import (
    IncrementalLoader,
    JsonFeed,
    event_feed,
    load_feed,
    song_feed,
)
from tunemart.plans.trials import TRIAL_EXPOSURES, TRIAL_PATHS
from tunemart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    TIMESTAMP,
    USERS,
    TableSpec,
)
from tunemart.session import create_literal_df
from tunemart.sources.dataset import (
    read_catalogue,
    read_events,
    read_staging,
    build_scratch_config,
)
from tunemart.sources.raw import open_raw_source
from tunemart.storage.merge import compact
from tunemart.storage.table import StoredTable
from tunemart.storage.warehouse import Warehouse

INCREMENTAL_CUTOFFS = (date(2025, 3, 1), date(2025, 4, 1))


def load_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw event logs into staging, mapping columns by JSONPath."""
    config = build_scratch_config(spark, data_dir)
    return load_feed(Warehouse.open(spark, config), event_feed(spark, config)).read()


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalogue files into staging, mapping columns by JSON key name."""
    config = build_scratch_config(spark, data_dir)
    return load_feed(Warehouse.open(spark, config), song_feed(spark, config)).read()


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both staging loads and report loaded and rejected record counts."""
    return jobs.load(spark, build_scratch_config(spark, data_dir))


def load_nested_paths(
    spark: SparkSession, data_dir: str, path_list=TRIAL_PATHS
) -> DataFrame:
    """Load trial exposures from nested objects and arrays in the event logs."""
    config = build_scratch_config(spark, data_dir)
    source = open_raw_source(spark, config.log_data, config.log_framing)
    table = load_feed(
        Warehouse.open(spark, config), JsonFeed(source, TRIAL_EXPOSURES, path_list)
    )
    return table.read(bookkeeping=True).select(
        "file_path", "line_no", *TRIAL_EXPOSURES.columns
    )


def load_folders_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill staging atomically per folder; an invalid record fails its entire folder."""
    return jobs.backfill(spark, build_scratch_config(spark, data_dir))


def load_new_log_files(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = INCREMENTAL_CUTOFFS
) -> DataFrame:
    """Load the log files in one run per cutoff plus a final run, and return a per-file report."""
    config = build_scratch_config(spark, data_dir)
    loader = IncrementalLoader(Warehouse.open(spark, config), event_feed(spark, config))
    for cutoff in cutoffs:
        loader.run(arrived_before=start_of_day(cutoff))
    loader.run()
    return loader.file_report()


def preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact insert: events joined to the catalogue, before validation."""
    return star.select_songplays(*read_staging(spark, data_dir))


def build_songplays(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the fact table: every event with its catalogue ids and a new identity key."""
    return _write_and_read_table(
        SONGPLAYS, star.select_songplays(*read_staging(spark, data_dir)), strict
    )


def identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with deterministic keys 0, 1, 2, ... in time order."""
    return facts.with_contiguous_keys(
        star.select_valid_songplays(*read_staging(spark, data_dir))
    )


def build_users(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build the user dimension with one row per play."""
    return _write_and_read_table(
        USERS, star.select_users(read_events(spark, data_dir)), strict
    )


def build_songs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build the song dimension with one row per catalogue record."""
    return _write_and_read_table(
        SONGS, star.select_songs(read_catalogue(spark, data_dir)), strict
    )


def build_artists(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the artist dimension with one row per catalogue record."""
    return _write_and_read_table(
        ARTISTS, star.select_artists(read_catalogue(spark, data_dir)), strict
    )


def build_time(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build the time dimension with one row per event."""
    return _write_and_read_table(
        TIME, star.select_time(read_events(spark, data_dir)), strict
    )


def run_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five star tables and report inserted and rejected row counts for each."""
    config = build_scratch_config(spark, data_dir)
    return jobs.insert(spark, config, staged=read_staging(spark, data_dir))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw files to the star schema."""
    return jobs.rebuild(spark, build_scratch_config(spark, data_dir))


def refresh_warehouse(
    spark: SparkSession, data_dir: str, cutoff: date = INCREMENTAL_CUTOFFS[0]
) -> DataFrame:
    """Run the incremental job on the files that arrived before a cutoff, and again on the rest."""
    config = build_scratch_config(spark, data_dir)
    jobs.refresh(spark, config, arrived_before=start_of_day(cutoff))
    jobs.refresh(spark, config)
    return jobs.status(spark, config)


def run_inserts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each month's inserts in strict mode in a separate warehouse and report step outcomes."""
    events, catalogue = read_staging(spark, data_dir)
    outcomes, stored_dfs = [], []
    for month in list_load_months(events, catalogue):
        warehouse = Warehouse.scratch(spark)
        staged = filter_by_load_month(events, month), filter_by_load_month(
            catalogue, month
        )
        for outcome in try_strict_inserts(
            warehouse, *staged, load_id=month.isoformat()
        ):
            outcomes.append({"load_month": month, **asdict(outcome)})
            label_columns = (
                F.lit(value).alias(name) for name, value in outcomes[-1].items()
            )
            table_df = warehouse.table(outcome.table_name).read()
            stored_dfs.append(
                table_df.select(*label_columns, F.lit(True).alias("is_stored"))
            )
    schema = "load_month date, step int, table_name string, status string"
    outcomes_df = create_literal_df(spark, outcomes, schema)
    return (
        union_all([outcomes_df.withColumn("is_stored", F.lit(False)), *stored_dfs])
        .groupBy(*outcomes_df.columns)
        .agg(F.count_if("is_stored").alias("row_count"))
    )


def rerun_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the same staged rows twice: row counts double while fact keys stay unique."""
    warehouse = Warehouse.scratch(spark)
    staged = read_staging(spark, data_dir)

    def insert_and_count(suffix: str) -> DataFrame:
        insert_star_tables(warehouse, *staged)
        return count_rows(warehouse, STAR_TABLES).selectExpr(
            "table_name",
            f"row_count AS rows_{suffix}",
            f"distinct_keys AS keys_{suffix}",
        )

    counts = insert_and_count("first").join(insert_and_count("second"), "table_name")
    return counts.select(
        "table_name", "rows_first", "rows_second", "keys_first", "keys_second"
    )


def resume_inserts(
    spark: SparkSession, data_dir: str, fail_on_table: str = SONGS.name
) -> DataFrame:
    """Simulate a failure between a table's write and its commit, then resume the load twice."""
    config = build_scratch_config(spark, data_dir)
    staged = read_staging(spark, data_dir)

    def inject_failure(spec: TableSpec, written_df: DataFrame) -> None:
        if spec.name == fail_on_table:
            raise InterruptedError(f"stopped while writing {spec.name}")

    with suppress(InterruptedError):
        insert_star_tables(
            Warehouse.open(spark, config, inject_failure), *staged, "drill", run_id="1"
        )
    counts_after_failure = count_rows(Warehouse.open(spark, config), STAR_TABLES)
    for run_id in ("2", "3"):
        warehouse = Warehouse.open(spark, config)
        insert_star_tables(warehouse, *staged, "drill", run_id=run_id)

    commits = (
        {"table_name": spec.name, "committed_by": int(load.run_id)}
        for spec in STAR_TABLES
        for load in warehouse.table(spec.name).manifest.loads
    )
    final_counts = count_rows(warehouse, STAR_TABLES).selectExpr(
        "table_name", "row_count AS rows_final"
    )
    return (
        counts_after_failure.withColumnRenamed("row_count", "rows_after_stop")
        .join(final_counts, "table_name")
        .join(
            create_literal_df(spark, commits, "table_name string, committed_by int"),
            "table_name",
        )
        .select("step", "table_name", "rows_after_stop", "rows_final", "committed_by")
    )


def append_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts in monthly batches with monotonically increasing identity keys."""
    table = _load_facts_by_month(spark, data_dir)
    return table.read(bookkeeping=True).select(
        "songplay_id", "load_month", *SONGPLAYS.columns[1:]
    )


def compact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a fact table loaded in monthly batches and report its file layout before and after."""
    table = _load_facts_by_month(spark, data_dir)
    layout_before = check_file_layout(table).select(
        F.lit("before").alias("moment"), "*"
    )
    compact(table)
    return layout_before.union(check_file_layout(table).select(F.lit("after"), "*"))


def rematch_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store facts as of their load date, then repair and return those with late-arriving songs."""
    events, catalogue = read_staging(spark, data_dir)
    table = Warehouse.scratch(spark).create(facts.REPAIRABLE_SONGPLAYS)
    table.append(facts.build_facts_as_of_load_date(events, catalogue))
    facts.repair_facts(table, catalogue)
    return filter_not_null(table.read(bookkeeping=True), "days_waited").select(
        "start_time", "user_id", "session_id", "song_id", "artist_id", "days_waited"
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches of plays into a table with one row per user."""
    table = dimensions.create_current_users_table(Warehouse.scratch(spark))
    for batch in monthly_batches(read_events(spark, data_dir)):
        dimensions.merge_users(table, batch)
    return table.read()


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly catalogue batches into a table with one row per song."""
    table = dimensions.create_current_songs_table(Warehouse.scratch(spark))
    for batch in monthly_batches(read_catalogue(spark, data_dir)):
        dimensions.merge_songs(table, batch)
    return table.read()


def refresh_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily play summary from monthly batches."""
    daily_plays = DailyPlays(Warehouse.scratch(spark))
    for batch in monthly_batches(read_events(spark, data_dir)):
        daily_plays.refresh(batch)
    return daily_plays.summary.read()


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table with duplicate and redelivered rows removed."""
    return _write_and_read_table(
        dimensions.CLEAN_EVENTS,
        dimensions.deduplicate_events(read_events(spark, data_dir)),
    )


def dedupe_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, as of their latest play."""
    return dimensions.get_latest_users(read_events(spark, data_dir))


def dedupe_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist, with its most frequent set of attributes."""
    return dimensions.deduplicate_artists(read_catalogue(spark, data_dir))


def dedupe_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one time dimension row per distinct timestamp."""
    return dimensions.deduplicate_time(read_events(spark, data_dir))


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every distinct event and order timestamp with each of the six patterns."""
    orders = spark.read.parquet(f"{data_dir}/orders.parquet")
    timestamps = union_all(
        [
            read_events(spark, data_dir).select(F.col("ts").alias("moment")),
            orders.select(F.col("o_orderdate").cast(TIMESTAMP).alias("moment")),
        ]
    )
    patterns = dict(
        hh24="HH24", dd="DD", ww="WW", mon="Mon", yyyy="YYYY", day_name="Day"
    )
    formatted_columns = {
        name: format_timestamp("moment", pattern) for name, pattern in patterns.items()
    }
    return (
        filter_not_null(timestamps, "moment").distinct().withColumns(formatted_columns)
    )


def _load_facts_by_month(spark: SparkSession, data_dir: str) -> StoredTable:
    events, catalogue = read_staging(spark, data_dir)
    table = Warehouse.scratch(spark).create(facts.BATCHED_SONGPLAYS)
    for batch in monthly_batches(events):
        facts.append_facts(table, batch, catalogue)
    return table


def _write_and_read_table(
    spec: TableSpec, df: DataFrame, strict: bool = False
) -> DataFrame:
    table = Warehouse.scratch(df.sparkSession).create(spec)
    table.append(df, strict=strict)
    return table.read()
