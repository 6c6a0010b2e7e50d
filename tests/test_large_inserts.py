"""Tests for loading facts when neither events nor catalogue can be broadcast, using synthetic data."""

from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_catalogue_df,
    make_event,
    create_events_df,
    collect_sorted_rows,
    make_song,
    collect_task_metrics,
)
from tunemart.operators.shorthand import DictionaryEncoding
from tunemart.plans.inserts import insert_star_tables
from tunemart.session import session_settings
from tunemart.storage.scratch import materialize
from tunemart.storage.warehouse import Warehouse


def test_dictionary_encoding_round_trips_known_unknown_and_null_values(spark):
    values = ["", 'é"\\\n', "null", "unlisted", None]
    rows = [(a, b) for a in values for b in values]
    encoding = DictionaryEncoding({"a": values[:3], "b": values[1:2]})
    encoded_df = encoding.shorten(spark.createDataFrame(rows, "a string, b string"))
    assert_rows_equal(encoded_df.select("a").distinct(), [("unlisted",), (None,)])
    assert_rows_equal(encoding.expand(encoded_df), rows)


def test_frequent_songs_and_strings_are_not_shuffled(spark):
    generated_columns = {
        "song": F.expr(
            "md5(string(CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 1 END))"
        ),
        "user_agent": F.expr(
            "sha2(string(if(id % 100 = 0, id, pmod(hash(id), 60))), 512)"
        ),
        "location": F.expr("sha2(string(nullif(pmod(hash(-id), 60), 0)), 256)"),
    }
    events_df = (
        spark.range(30_000)
        .crossJoin(create_events_df(spark, [make_event()]))
        .withColumns(generated_columns)
    )
    catalogue_df = spark.range(4000).crossJoin(
        create_catalogue_df(spark, [make_song()])
    )
    catalogue_df = catalogue_df.withColumn("title", F.expr("md5(string(id % 3990))"))
    staging_dfs = [
        materialize(df.drop("id"), "staged") for df in (events_df, catalogue_df)
    ]

    def run_load(broadcast_threshold: str) -> tuple[int, list[tuple]]:
        warehouse = Warehouse.scratch(spark)
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            metrics = collect_task_metrics(
                spark, lambda: insert_star_tables(warehouse, *staging_dfs)
            )
        return metrics.shuffled, collect_sorted_rows(
            warehouse.table("songplays").read().drop("songplay_id")
        )

    (baseline_bytes, baseline_facts), (optimized_bytes, optimized_facts) = run_load(
        "-1"
    ), run_load("20k")
    assert optimized_facts == baseline_facts and len(baseline_facts) > 30_000
    assert optimized_bytes < 0.7 * baseline_bytes
