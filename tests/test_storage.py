"""Tests for stored tables: constraints, commits, identity keys, partitioning and the catalog."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    at,
    create_catalogue_df,
    collect_sorted_rows,
    make_song,
)
from tunemart.operators.constraints import ConstraintViolation
from tunemart.plans.star import select_songs
from tunemart.schema import SONGPLAYS, SONGS, TIME, Field, TableSpec, text
from tunemart.session import session_settings
from tunemart.storage import layout
from tunemart.storage.manifest import ConcurrentWriteError, batch_id
from tunemart.storage.merge import compact, revise, upsert
from tunemart.storage.paths import SharedPath
from tunemart.storage.scratch import materialize, shared_root
from tunemart.storage.warehouse import Warehouse

NOTES_SPEC = TableSpec(
    "notes", (Field("id", "int", required=True), text("note", 3)), primary_key="id"
)


def create_notes_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, note string")


def create_facts_df(spark, num_rows):
    start_time_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id % 7) AS start_time"
    )
    return spark.range(num_rows).selectExpr(start_time_expr, "id AS user_id")


def test_length_limits_count_bytes_and_rejects_record_first_violation(spark, warehouse):
    table = warehouse.create(NOTES_SPEC)
    table.append(
        create_notes_df(
            spark, (1, "abc"), (2, None), (3, "éé"), (4, "ab  "), (None, "long")
        )
    )
    assert_rows_equal(table.read(), [(1, "abc"), (2, None)])
    assert_rows_equal(
        table.rejects().drop("raw_text"),
        [
            (3, "éé", "note", "too_long"),
            (4, "ab  ", "note", "too_long"),
            (None, "long", "id", "null_value"),
        ],
    )


def test_failed_strict_write_commits_nothing_and_reports_column(spark, warehouse):
    table = warehouse.create(SONGS)
    table.append(
        select_songs(create_catalogue_df(spark, [make_song(title="x" * 100)])),
        strict=True,
    )
    invalid_df = select_songs(
        create_catalogue_df(spark, [make_song(), make_song(title="x" * 101)])
    )
    with pytest.raises(ConstraintViolation, match="songs.title: too_long"):
        table.append(invalid_df, strict=True)
    assert_rows_equal(table.read(), [("SO1", "x" * 100, "AR1", 2001, Decimal(200))])
    assert table.rejects().isEmpty()


@pytest.mark.parametrize("spec", [NOTES_SPEC, replace(NOTES_SPEC, distribute_by="id")])
def test_strict_write_fails_fast_on_first_invalid_row(spark, warehouse, spec):
    huge_df = spark.range(10**13, numPartitions=1).selectExpr(
        "nullif(id % 1000, 0) AS id"
    )
    with pytest.raises(ConstraintViolation, match="notes.id: null_value"):
        warehouse.create(spec).append(huge_df, strict=True)
    assert not list(Path(str(warehouse.folder)).rglob("*.parquet"))


def test_violation_message_includes_row_with_special_characters(spark, warehouse):
    with pytest.raises(ConstraintViolation, match='too_long in {"id":1,"note":"<a> '):
        warehouse.create(NOTES_SPEC).append(
            create_notes_df(spark, (1, '<a> ${b} "}\\\n é')), strict=True
        )


def test_write_with_failed_tasks_commits_no_rows(spark, warehouse):
    table = warehouse.create(NOTES_SPEC)
    ids_df = spark.range(100, numPartitions=4)
    failing_df = ids_df.selectExpr("if(id = 99, raise_error('x'), id) AS id")
    with pytest.raises(PySparkException):
        table.append(failing_df, "load")
    assert table.read().isEmpty()
    assert table.append(create_notes_df(spark, (1, "a")), "load")


def test_task_retries_do_not_duplicate_rows_or_keys(spark, warehouse):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

    df = create_facts_df(spark, 1000)
    table = warehouse.create(replace(SONGPLAYS, distribute_by=None))
    table.append(df.mapInArrow(fail_on_first_attempt, df.schema))
    assert_rows_equal(table.read().select(*df.columns), collect_sorted_rows(df))
    assert table.read().select("songplay_id").distinct().count() == 1000


def test_append_is_idempotent_only_with_load_id(spark, warehouse):
    df = create_notes_df(spark, (1, "a"))
    assert warehouse.create(NOTES_SPEC).append(df, "first")
    reopened_table = Warehouse(spark, str(warehouse.folder)).table(NOTES_SPEC.name)
    assert not reopened_table.append(df, "first")
    assert reopened_table.append(df)
    assert warehouse.table(NOTES_SPEC.name).read().count() == 2


def test_append_resolves_columns_by_name_or_position(spark, warehouse):
    table = warehouse.create(NOTES_SPEC)
    table.append(spark.sql("SELECT 'a' AS note, 1L AS id"))
    table.append(spark.sql("SELECT 2 AS id"))
    table.append(spark.sql("SELECT '3' AS note, 'c' AS other"), by_position=True)
    assert_rows_equal(table.read(), [(1, "a"), (2, None), (3, "c")])
    with pytest.raises(ValueError, match="no column other"):
        table.append(spark.sql("SELECT 1 AS id, 2 AS other"))
    with pytest.raises(ValueError, match="takes 2 columns"):
        table.append(spark.sql("SELECT 1"), by_position=True)


def test_identity_keys_start_at_zero_and_increase_across_loads(spark, warehouse):
    table = warehouse.create(SONGPLAYS)
    for load_id, num_rows in (("a", 50), ("empty", 0), ("b", 30)):
        table.append(create_facts_df(spark, num_rows), load_id)
    first_keys, second_keys = (
        {row[0] for row in collect_sorted_rows(table.read(loads=[name]))}
        for name in "ab"
    )
    assert (len(first_keys), len(second_keys), min(first_keys)) == (50, 30, 0)
    assert min(second_keys) > max(first_keys)


def test_generated_identity_keys_exceed_explicit_keys(spark, warehouse):
    table = warehouse.create(SONGPLAYS)
    table.append(create_facts_df(spark, 1).withColumn("songplay_id", F.lit(1000)))
    table.append(create_facts_df(spark, 1).withColumn("songplay_id", F.lit(5)))
    table.append(create_facts_df(spark, 1), "drawn")
    assert table.read(loads=["drawn"]).first().songplay_id > 1000


def test_drop_and_create_are_idempotent_and_delete_no_files(spark, warehouse):
    table = warehouse.table(NOTES_SPEC.name)
    table.drop()
    warehouse.create(NOTES_SPEC).append(create_notes_df(spark, (1, "a")))
    before_df = warehouse.create(NOTES_SPEC).read()
    table.drop()
    table.drop()
    with pytest.raises(LookupError):
        table.read()
    assert warehouse.create(NOTES_SPEC).read().isEmpty()
    assert before_df.count() == 1
    assert [Path(path).is_dir() for path in table.unused_paths()] == [
        True,
        False,
        False,
        False,
    ]


def test_table_spec_is_persisted(spark, warehouse):
    warehouse.create(SONGPLAYS)
    assert (
        Warehouse(spark, str(warehouse.folder)).table(SONGPLAYS.name).spec == SONGPLAYS
    )


def test_conflicting_commit_raises_concurrent_write_error(spark, warehouse):
    def commit_concurrent_write(spec, written_df):
        warehouse.table(NOTES_SPEC.name).append(create_notes_df(spark, (2, "b")))

    slow_writer = Warehouse(
        spark, str(warehouse.folder), before_commit=commit_concurrent_write
    ).create(NOTES_SPEC)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(create_notes_df(spark, (1, "a")))
    assert_rows_equal(slow_writer.read(), [(2, "b")])


def test_publish_does_not_overwrite_after_stale_existence_check(
    spark, tmp_path, monkeypatch
):
    file = SharedPath(spark, str(tmp_path / "a b%20c" / "commit.json"))
    monkeypatch.setattr(SharedPath, "exists", lambda self: False)
    file.publish_text("first")
    assert [path.name for path in (tmp_path / "a b%20c").iterdir()] == ["commit.json"]
    with pytest.raises(FileExistsError):
        file.publish_text("second")
    assert file.read_text() == "first"


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.create(replace(NOTES_SPEC, section_by="id % 2"))
    upsert(table, create_notes_df(spark, (1, "a"), (2, "b"), (3, "c")))
    even_files = table.read(sections=["0"]).inputFiles()
    upsert(table, create_notes_df(spark, (3, "new"), (5, "e")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, "new"), (5, "e")])
    assert table.read(sections=["0"]).inputFiles() == even_files


def test_compaction_preserves_rows_keys_rejects_and_load_ids(spark, warehouse):
    table = warehouse.create(SONGPLAYS)
    null_time_df = create_facts_df(spark, 1).withColumn("start_time", F.lit(None))
    for load_id in "abc":
        table.append(create_facts_df(spark, 40).union(null_time_df), load_id)
    before_df = table.read()
    compact(table)
    compacted_files = table.read().inputFiles()
    assert len(compacted_files) * 3 == len(before_df.inputFiles())
    assert_rows_equal(table.read(), collect_sorted_rows(before_df))
    assert table.rejects().count() == 3 and not table.append(
        create_facts_df(spark, 1), "a"
    )
    compact(table)
    assert table.read().inputFiles() == compacted_files
    table.append(create_facts_df(spark, 40))
    assert table.read().select("songplay_id").distinct().count() == 160


def test_monthly_partitions_are_read_and_compacted_independently(spark, warehouse):
    table = warehouse.create(SONGPLAYS)
    january_df = create_facts_df(spark, 40)
    february_df = january_df.withColumn(
        "start_time", F.expr("start_time + INTERVAL 1 MONTH")
    )
    table.append(january_df.union(february_df))
    table.append(february_df)
    january_files = table.read(sections=["2024-01-01"]).inputFiles()
    assert spark.read.parquet(*january_files).count() == 40
    compact(table)
    assert table.read(sections=["2024-01-01"]).inputFiles() == january_files
    assert [load.sections for load in table.manifest.loads] == [
        ["2024-01-01"],
        ["2024-02-01"],
    ]
    assert table.read(sections=["2024-02-01"]).count() == 80


def test_sorted_table_file_ranges_overlap_only_on_hot_key(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layout, "_ONE_FILE_BYTES", 0)
    df = spark.range(9000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, id % 999, 500) AS id"
    )
    table = warehouse.create(replace(NOTES_SPEC, sort_by=("id",)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.append(df)
    file_stats = (
        table.read_with_positions()
        .groupBy("file")
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    ranges = collect_sorted_rows(file_stats.drop("file"))
    assert len(ranges) == 4 and max(num_rows for _, _, num_rows in ranges) < 3000
    assert all(
        previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
    )


def test_bucket_count_is_set_by_first_load_and_shared_across_tables(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tunemart.storage.warehouse._INPUT_BYTES_PER_BUCKET", 800)
    fact_table = warehouse.create(SONGPLAYS)
    time_table = warehouse.create(TIME)
    fact_table.append(create_facts_df(spark, 900))
    time_table.append(create_facts_df(spark, 1).select("start_time"))
    assert fact_table.manifest.buckets == time_table.manifest.buckets == 9


def test_merging_small_loads_preserves_latest_revisions_and_limits_load_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tunemart.storage.merge.LOADS_PER_MERGE", 2)
    table = warehouse.create(replace(NOTES_SPEC, revised_by=("id",)))
    revise(
        table,
        create_notes_df(spark, (0, "old"), (1, "old"), (2, "old")),
        batch_id("notes", 0),
    )
    for batch_no in range(1, 7):
        tombstone_df = create_notes_df(spark, (1, None)).withColumn(
            "is_removed", F.lit(True)
        )
        changes_df = (
            tombstone_df
            if batch_no == 4
            else create_notes_df(spark, (0, str(batch_no)))
        )
        revise(table, changes_df, batch_id("notes", batch_no))
    assert_rows_equal(table.read(), [(0, "6"), (2, "old")])
    assert [load.level for load in table.manifest.loads] == [2, 1, 0]
    with warehouse.registered() as database:
        assert_rows_equal(spark.table(f"{database}.notes"), [(0, "6"), (2, "old")])


def test_unused_paths_exclude_only_live_and_in_progress_files(spark, warehouse):
    def list_parquet_files(*folders):
        return {file.parts[-2:] for x in folders for file in Path(x).rglob("*.parquet")}

    def check_unused_paths(spec, written_df):
        active_dirs = {
            str(Path(x[5:]).parent) for x in table.read().union(written_df).inputFiles()
        }
        unused_files = list_parquet_files(*warehouse.unused_paths())
        assert len(unused_files) == 3
        assert list_parquet_files(
            str(warehouse.folder)
        ) - unused_files == list_parquet_files(*active_dirs)

    spec = replace(NOTES_SPEC, section_by="id % 2")
    for _ in range(2):
        warehouse.table(spec.name).drop()
        table = warehouse.create(spec)
        upsert(table, create_notes_df(spark, (1, "a"), (2, "b")))
    upsert(table, create_notes_df(spark, (1, "c")))
    warehouse_with_hook = Warehouse(
        spark, str(warehouse.folder), before_commit=check_unused_paths
    )
    assert warehouse_with_hook.table(spec.name).append(create_notes_df(spark, (4, "d")))


def test_temporary_registration_drops_database_and_preserves_files(spark, warehouse):
    table = warehouse.create(NOTES_SPEC)
    table.append(create_notes_df(spark, (1, "a")))
    with warehouse.registered() as database:
        assert spark.table(f"{database}.notes").count() == 1
    assert not spark.catalog.databaseExists(database)
    assert_rows_equal(table.read(), [(1, "a")])


def test_sql_reads_only_committed_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    table = warehouse.create(NOTES_SPEC)
    table.append(create_notes_df(spark, (1, "a"), (None, "b")))
    with pytest.raises(ConstraintViolation):
        table.append(create_notes_df(spark, (2, "c"), (None, "d")), strict=True)
    warehouse.create(SONGPLAYS).append(create_facts_df(spark, 2))
    for _ in range(2):
        warehouse.register("storage_test")
    join_clause = "storage_test.notes JOIN storage_test.songplays ON id = user_id"
    actual_df = spark.sql(f"SELECT note, start_time FROM {join_clause}")
    assert_rows_equal(actual_df, [("a", at("2024-01-01 00:00:01"))])
    assert_rows_equal(spark.table("storage_test.notes"), [(1, "a")])


def test_scratch_tables_are_written_under_shared_root(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert shared_root(spark).removeprefix("file:") in file
