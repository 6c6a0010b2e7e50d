"""Tests for the layout audit on a file too large for a single task, using synthetic users."""

import pyarrow.parquet as pq

from tests.support import assert_rows_equal, collect_task_metrics
from tunemart.audits.layout import check_file_layout
from tunemart.schema import USERS


def test_audit_splits_large_file_and_checks_order_across_splits(
    spark, warehouse, tmp_path
):
    row_count = 1_000_000
    split_boundary = 1 << 19
    users_table = warehouse.create(USERS)
    users_df = spark.range(row_count).selectExpr(
        "id", "'First'", "'Last'", "'X'", "'free'"
    )
    users_table.append(users_df, by_position=True)
    (file,) = (tmp_path / "warehouse/users").rglob("*.parquet")
    arrow_table = pq.ParquetFile(file).read()
    pq.write_table(
        arrow_table.take([*range(split_boundary), 0]),
        file.with_name("unsorted.parquet"),
    )

    def run_audit() -> None:
        actual_df = check_file_layout(users_table).drop(
            "table_name", "distribution_key", "sort_key"
        )
        assert_rows_equal(
            actual_df, [(row_count + split_boundary + 1, 2, row_count, 0, 1)]
        )

    assert collect_task_metrics(spark, run_audit).most_rows < row_count / 2
