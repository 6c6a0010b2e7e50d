"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split into pieces only if it exceeds the maximum sequence length (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Pieces are hash-partitioned into bounded-size shards,
and each shard is packed by best-fit decreasing across all bin sizes. When a piece fits in no open
bin, a bin of the lowest-cost size is opened. Finally, each bin is downsized to the cheapest size
that holds its contents. Planning shuffles only lengths, never text.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.llm.columns import document_key, text_bytes
from tunemart.llm.tokens import Tokenizer
from tunemart.operators.joins import lookup_join
from tunemart.operators.skew import HotKeys, get_shuffle_partitions
from tunemart.storage.scratch import materialize

PIECES_PER_SHARD = 8192
_BIN_BITS = 32


def training_cost(length: int, overhead: int = 128, model_width: int = 4096) -> float:
    """Estimate a sequence's cost in tokens: fixed overhead, length and quadratic attention."""
    return overhead + length + length**2 / (6 * model_width)


SEQUENCE_COSTS = {
    length: training_cost(length) for length in (512, 1024, 2048, 4096, 8192)
}


def plan_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build a packing plan with one row per document piece.

    A piece covers n_tokens from token_start in the document identified by doc_id and text_hash. It
    is placed at `position` in sequence sequence_id, whose length is `capacity`.

    Each document ends with an end-of-text token, so a null or empty text yields a one-token piece.
    Very long texts are split into full sequences and a remainder. Duplicate rows and rows with null
    or duplicate ids are all packed. Pieces of equal length are ordered by doc_id. Other columns are
    ignored. Empty input produces empty output.

    Args:
        costs: Cost per sequence, keyed by allowed sequence length.
        pieces_per_shard: Target average number of pieces packed together in one shard.
    """
    token_counts = docs.select(
        document_key().alias("doc"),
        tokenizer.count(text_bytes()).alias("length"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    token_counts = materialize(token_counts, "lengths")
    max_length = max(costs)
    length = F.col("length")
    start = F.col("token_start")
    pieces = token_counts.withColumn(
        "token_start", F.explode(F.sequence(F.lit(0), length - 1, F.lit(max_length)))
    )
    n_shards = max(math.ceil(pieces.count() / pieces_per_shard), 1)
    # Shard by content so that the plan does not depend on input partitioning.
    salt = F.when(HotKeys.measure(token_counts, ["doc"]).is_listed(), F.col("row_id"))
    sharded_df = pieces.select(
        F.pmod(F.xxhash64("doc", start, salt), F.lit(n_shards)).alias("shard"),
        "doc.doc_id",
        "doc.text_hash",
        start,
        F.least(length - start, F.lit(max_length)).alias("n_tokens"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "text_hash", "token_start")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
        bins, positions, capacities = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        base_id = shard["shard"][0].as_py() << _BIN_BITS
        return (
            shard.drop_columns("shard")
            .append_column(
                "sequence_id", pa.array([base_id + bin_id for bin_id in bins])
            )
            .append_column(
                "capacity", pa.array([capacities[bin_id] for bin_id in bins])
            )
            .append_column("position", pa.array(positions))
        )

    placement_columns = dict.fromkeys(
        ["sequence_id", "capacity", "position"], F.lit(None).cast("long")
    )
    by_shard = sharded_df.repartition(
        get_shuffle_partitions(docs.sparkSession), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(
        pack_shard, sharded_df.drop("shard").withColumns(placement_columns).schema
    )


def build_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the planned sequences: sequence_id, capacity, tokens (unpadded), doc_ids and positions.

    doc_ids and positions mark where each piece starts, for masking cross-document attention.
    """
    texts = docs.select(document_key().alias("doc"), "text").dropDuplicates(["doc"])
    keyed_plan = plan.withColumn(
        "doc",
        F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_hash"),
    )
    keyed_plan = materialize(keyed_plan, "plan")
    bounds = F.struct("token_start", "n_tokens")
    bounds_by_doc = keyed_plan.groupBy("doc").agg(F.collect_set(bounds).alias("cuts"))
    tokenized_df = texts.join(bounds_by_doc, "doc").withColumn(
        "tokens", tokenizer.encode(text_bytes())
    )

    def slice_piece(piece_bounds: Column) -> Column:
        tokens = F.slice(
            "tokens", piece_bounds["token_start"] + 1, piece_bounds["n_tokens"]
        )
        return F.struct(
            piece_bounds["token_start"].alias("token_start"), tokens.alias("tokens")
        )

    pieces = tokenized_df.select("doc", F.inline(F.transform("cuts", slice_piece)))
    assigned_pieces = lookup_join(keyed_plan, pieces, ["doc", "token_start"], "inner")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("position", "doc_id", "tokens"))
    )
    return (
        assigned_pieces.groupBy("sequence_id", "capacity")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "capacity",
            F.flatten("pieces.tokens").alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.position").alias("positions"),
        )
    )


class Packing(NamedTuple):
    """Packing result: each piece's bin index and offset, and each bin's size."""

    bins: list[int]
    positions: list[int]
    sizes: list[int]


def pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack pieces, already sorted by descending length, into bins of the allowed sizes.

    A bin size that is efficient when full can be expensive when underfilled, so this tries each
    size as the minimum for new bins and returns the packing with the lowest total cost.
    """
    packings = (
        _pack_with_min_size(min_size, lengths, costs) for min_size in sorted(costs)
    )
    return min(packings, key=lambda packing: sum(map(costs.get, packing.sizes)))


def _pack_with_min_size(
    min_size: int, lengths: Sequence[int], costs: Mapping[int, float]
) -> Packing:
    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))

    def find_cheapest_size(load: int) -> int:
        return next(size for size in sizes_by_cost if size >= load)

    def estimate_remaining_cost(size: int) -> float:
        """Estimate the cost of the remaining tokens in bins of `size`, downsizing the last bin."""
        n_full_bins, remainder = divmod(remaining_tokens, size)
        return n_full_bins * costs[size] + (
            costs[find_cheapest_size(remainder)] if remainder else 0
        )

    bins, positions, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            eligible_sizes = (
                size for size in sizes_by_cost if size >= max(length, min_size)
            )
            free_space = min(eligible_sizes, key=estimate_remaining_cost)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return Packing(bins, positions, [find_cheapest_size(load) for load in loads])
