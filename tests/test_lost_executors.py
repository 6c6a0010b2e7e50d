"""Tests that salted joins and surrogate keys remain correct when Spark recomputes a shuffle."""

from tests.support import assert_matches_sql, losing_shuffle_files, sample_dir
from tunemart.plain_sql import load_statement
from tunemart.plans.queries import identity_key
from tunemart.plans.star import select_songplays
from tunemart.schema import SONGPLAYS
from tunemart.sources.dataset import read_staging


def test_shuffle_recomputation_preserves_facts_and_key_uniqueness(
    spark, warehouse, without_broadcast
):
    data_dir = sample_dir("sf0.001")
    table = warehouse.create(SONGPLAYS)
    with losing_shuffle_files(spark):
        table.append(select_songplays(*read_staging(spark, data_dir)))
        numbered_df = identity_key(spark, data_dir)

    stored_df = table.read()
    assert_matches_sql(stored_df.drop("songplay_id"), data_dir, load_statement("facts"))
    assert stored_df.select("songplay_id").distinct().count() == stored_df.count()
    assert_matches_sql(numbered_df, data_dir, load_statement("identity_key"))
