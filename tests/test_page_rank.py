"""Tests for the amount of data PageRank sends to the driver."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_task_metrics
from tunemart.operators.graphs import page_rank
from tunemart.session import session_settings


def test_scores_below_broadcast_threshold_are_not_broadcast_every_iteration(spark):
    num_nodes, iterations = 100_000, 10
    nodes_df = spark.range(num_nodes).toDF("node")
    edges_df = spark.range(2 * num_nodes).selectExpr(
        f"id % {num_nodes} AS source",
        f"pmod(xxhash64(id), {num_nodes}) AS target",
        "id % 7 + 1 AS weight",
    )

    def run_page_rank() -> None:
        scores_df = page_rank(nodes_df, edges_df, iterations, 0.85)
        assert scores_df.agg(F.sum("score")).first()[0] == pytest.approx(1)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert (
            collect_task_metrics(spark, run_page_rank).returned
            < 8 * num_nodes * iterations
        )
