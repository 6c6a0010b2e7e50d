"""Graph algorithms implemented as iterative joins and aggregations.

Edges have the columns source, target and, for weighted algorithms, weight. Intermediate results
are checkpointed to shared storage, which keeps query plans short and limits recomputation after
an executor failure to a few iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.frames import cached, union_all
from tunemart.operators.graph_blocks import heaviest_label, pass_values
from tunemart.operators.joins import (
    SALT_COLUMN,
    Salting,
    get_broadcast_threshold,
    lookup_join,
)
from tunemart.operators.skew import get_shuffle_partitions
from tunemart.storage.scratch import materialize

_CHECKPOINT_INTERVAL = 5
_ALL_NODES_ID = -1
# Size of one (node, score) pair when collected to the driver.
_VALUE_BYTES = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that is connected to another node.

    Each iteration merges every node into its neighbour with the smallest hash. This contracts any
    graph, including a long chain, by a constant factor (Boegeholz, Brand and Todor, "In-database
    Connected Component Analysis", 2020). A component's id is that of an arbitrary member node.
    """
    mappings = []
    for iteration in count():
        edges = materialize(
            symmetrise_edges(edges.filter("source != target")).distinct(), "edges"
        )
        if mappings and edges.isEmpty():
            break
        # On odd iterations a node cannot choose itself, so all leaves of a hub merge at once.
        choice_expr = "target" if iteration % 2 else "explode(array(source, target))"
        choices = edges.selectExpr("source AS node", f"{choice_expr} AS choice")
        rank = F.struct(F.xxhash64(F.lit(iteration), "choice"), "choice")
        mapping = choices.groupBy("node").agg(F.min(rank)["choice"].alias("component"))
        mappings.append(materialize(mapping, "merges"))
        edges = _relabel(
            _relabel(edges, "source", mappings[-1], edges),
            "target",
            mappings[-1],
            edges,
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(
            _relabel(mapping, "component", components, mapping), "components"
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (node, score) after a fixed number of PageRank iterations from uniform scores.

    `nodes` must have a node column of non-negative ids. A dangling node (one without outgoing
    edges) distributes its score over all nodes. Together with teleportation, this accounts for the
    part of the total score of 1 that does not flow along edges. A virtual node linked to all others
    holds the per-node share of that mass, so each iteration is one join and one sum and does not
    wait for a global aggregate.
    """
    uniform = 1 / max(nodes.count(), 1)
    edges = materialize(edges, "edges")
    outflow = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow")), "outflow"
    )
    edge_shares = lookup_join(edges, outflow, ["source"], "inner").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    teleport_shares = nodes.selectExpr(
        f"{_ALL_NODES_ID} AS source", "node AS target", "1D AS share"
    )
    shares = union_all([edge_shares, teleport_shares])
    # Score that reaches a non-dangling node flows along its edges, so it is not redistributed.
    non_dangling_shares = lookup_join(
        shares,
        outflow.selectExpr("source AS target"),
        ["target"],
        "left_semi",
        skew_of=edges,
    )
    corrections = non_dangling_shares.groupBy("source").agg(
        F.lit(_ALL_NODES_ID).alias("target"),
        (-damping * uniform * F.sum("share")).alias("share"),
    )

    # A zero-weight self-loop preserves the virtual node when the graph has no edges.
    self_loop = nodes.sparkSession.range(1).selectExpr(
        f"{_ALL_NODES_ID} AS source", f"{_ALL_NODES_ID} AS target", "0D AS share"
    )

    def sum_scores(messages: DataFrame) -> DataFrame:
        base_score = F.when(F.col("node") == _ALL_NODES_ID, uniform).otherwise(0)
        inflow = F.sum(F.col("score") * F.col("share"))
        by_target = messages.withColumnRenamed("target", "node").groupBy("node")
        return by_target.agg((base_score + inflow).alias("score"))

    virtual_node = outflow.agg(
        F.lit(_ALL_NODES_ID), uniform * (1 - damping * uniform * F.count("*"))
    )
    initial = nodes.select("node", F.lit(uniform).alias("score")).union(virtual_node)
    scores = _pass_messages(
        union_all([shares, corrections, self_loop]), initial, sum_scores, iterations
    )
    return scores.filter(F.col("node") != _ALL_NODES_ID)


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return (node, label) for every node with an edge, by synchronous weighted label propagation.

    `edges` lists each undirected edge once. Each node starts with its own id as its label. It also
    votes for its current label with its maximum edge weight, which prevents two nodes from swapping
    labels indefinitely. Ties go to the smallest label.
    """
    edges = materialize(symmetrise_edges(edges), "edges")
    self_loops = materialize(
        edges.groupBy("source").agg(F.max("weight").alias("weight")), "loops"
    )
    voting_edges = union_all([edges, self_loops.selectExpr("*", "source AS target")])
    initial_labels = self_loops.selectExpr("source AS node", "source AS label")
    return run_label_voting(voting_edges, initial_labels, iterations)


def run_label_voting(
    edges: DataFrame,
    initial_labels: DataFrame,
    iterations: int,
    votes_per_share: int | None = None,
) -> DataFrame:
    """Iteratively assign each target the label with the highest total weight among its sources.

    Returns (node, label) for every target. `initial_labels` holds (node, label) for every source.
    Both columns are integers, and ties go to the smallest label. If `votes_per_share` is set,
    `initial_labels` must also have a divisor column, and each edge contributes
    floor(votes_per_share * weight / source's divisor) votes.
    """
    initial_values = initial_labels.withColumnRenamed("label", "value")
    labels = pass_values(
        edges, initial_values, heaviest_label(votes_per_share), iterations
    )
    return labels.withColumnRenamed("value", "label")


def _pass_messages(
    edges: DataFrame,
    initial: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Iteratively send node values along the edges and `aggregate` the messages into new values."""
    values = materialize(initial, "values")
    # Every broadcast passes through the driver, so their combined size must be small. The on-disk
    # size is misleading because the initial values are similar and compress to almost nothing.
    use_broadcast = (
        values.count() * _VALUE_BYTES * iterations
        <= get_broadcast_threshold(edges.sparkSession)
    )
    with _edge_joiner(materialize(edges, "edges"), use_broadcast) as join_edges:
        for completed in range(0, iterations, _CHECKPOINT_INTERVAL):
            for _ in range(min(_CHECKPOINT_INTERVAL, iterations - completed)):
                values = aggregate(
                    join_edges(values.withColumnRenamed("node", "source"))
                )
            values = materialize(values, "values")
    return values


@contextmanager
def _edge_joiner(
    edges: DataFrame, use_broadcast: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each source's value to its outgoing edges.

    The edges are partitioned once and never reshuffled. When the values are broadcast, edges are
    partitioned by target so that aggregation needs no shuffle; no target has more edges than there
    are values. Otherwise edges are partitioned by source, with hubs salted, and the values are
    shuffled to match.
    """
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    if use_broadcast:
        with cached(edges.repartition(num_partitions, "target")) as cached_edges:
            yield lambda values: cached_edges.join(F.broadcast(values), "source")
        return
    salting = Salting.measure(edges, ["source"])
    keys = ["source", SALT_COLUMN]
    by_source = (
        salting.salt(edges)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
    )
    with cached(by_source) as cached_edges:
        # Without the hint, Spark would still broadcast the values based on one iteration's size.
        yield lambda values: cached_edges.join(
            salting.replicate(values).hint("merge"), keys
        )


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, in a single pass."""
    endpoints = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return edges.selectExpr(endpoints, *edges.drop("source", "target").columns)


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, skew_of: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmapped nodes unchanged."""
    lookup_df = mapping.select(
        F.col("node").alias(column), F.col("component").alias("merged_into")
    )
    joined = lookup_join(df, lookup_df, [column], skew_of=skew_of)
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )
