"""Check that label propagation does not reshuffle the edges on each iteration."""

import random

import pytest

from tests.support import collect_task_metrics
from tunemart.operators.graphs import run_label_voting

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def test_extra_iteration_shuffles_less_than_one_byte_per_edge(spark, without_broadcast):
    edges = spark.range(300_000).selectExpr(
        "id % 1000 AS source", "pmod(xxhash64(id), 1000) AS target", "1L AS weight"
    )
    # High-weight self-loops keep all labels distinct, so votes from different nodes cannot be combined.
    edges = edges.union(spark.range(1000).selectExpr("id", "id", "1000L"))
    initial_labels = spark.range(1000).selectExpr("id AS node", "xxhash64(id) AS label")
    one_iteration = collect_task_metrics(
        spark, lambda: run_label_voting(edges, initial_labels, 1)
    )
    two_iterations = collect_task_metrics(
        spark, lambda: run_label_voting(edges, initial_labels, 2)
    )
    assert two_iterations.shuffled - one_iteration.shuffled < 300_000
