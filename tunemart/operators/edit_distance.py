"""An exact edit-distance join that avoids all-pairs comparison within large blocks.

If a string is split into k + 1 segments, k edits must leave one intact (Li, Deng, Wang and Feng,
"Pass-Join", 2011). An oversized block is therefore partitioned by segment: a probe joins only the
targets with a segment that it contains at a feasible position. That segment is then removed from
both, and a block that is still oversized, for example because its titles share a prefix, is
partitioned again on the remaining text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.operators.frames import union_all
from tunemart.operators.joins import lookup_join
from tunemart.storage.scratch import materialize

BLOCK_SIZE = 128


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    text_columns: tuple[str, str],
    max_distance: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the distinct pairs with equal `keys` and an edit `distance` of at most `max_distance`.

    `text_columns` names the probe and target columns to compare. Blocks of at most `block_size`
    targets are compared directly; this setting affects performance only, never the result.
    """
    probe_column, target_column = text_columns
    block_keys = [*keys, "block"]
    probes = probes.withColumns(
        {"block": F.lit(0).cast("bigint"), "rest": F.col(probe_column)}
    )
    targets = targets.withColumns(
        {"block": F.lit(0).cast("bigint"), "rest": F.col(target_column)}
    )

    candidates = []
    while True:
        splittable_targets = targets.filter(F.length("rest") > max_distance)
        block_counts = splittable_targets.groupBy(*block_keys).count()
        oversized_blocks = materialize(
            block_counts.filter(F.col("count") > block_size).select(*block_keys),
            "blocks",
        )
        direct_targets = lookup_join(targets, oversized_blocks, block_keys, "left_anti")
        candidates.append(
            lookup_join(
                probes.drop("rest"), direct_targets.drop("rest"), block_keys, "inner"
            )
        )
        if oversized_blocks.isEmpty():
            break
        probes = _probe_segments(
            lookup_join(probes, oversized_blocks, block_keys, "left_semi"), max_distance
        )
        probes = materialize(probes, "probes")
        targets = _target_segments(
            lookup_join(targets, oversized_blocks, block_keys, "left_semi"),
            max_distance,
        )
        probe_blocks = probes.select(*block_keys).distinct()
        targets = materialize(
            lookup_join(targets, probe_blocks, block_keys, "left_semi"), "targets"
        )

    distance = F.levenshtein(probe_column, target_column, max_distance)
    pairs = union_all(candidates).drop("block").withColumn("distance", distance)
    return pairs.filter(F.col("distance") >= 0).distinct()


def _target_segments(targets: DataFrame, max_distance: int) -> DataFrame:
    segments = targets.withColumn("part", _explode_range(0, max_distance))
    return _extract_segment(segments, F.length("rest"), F.lit(0), max_distance).select(
        *targets.columns
    )


def _probe_segments(probes: DataFrame, max_distance: int) -> DataFrame:
    """Enumerate the probe substrings that could match a segment, for each feasible target length.

    There is always an intact segment p with at most p edits before it and at most
    max_distance - p after it, which bounds its shift relative to either end.
    """
    positions_sql = ", ".join(
        f"struct({length_diff} AS growth, {segment_index} AS part, {shift} AS shift)"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(max_distance + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    )
    target_length = F.length("rest") - F.col("growth")
    segments = probes.selectExpr("*", f"inline(array({positions_sql}))").filter(
        target_length >= 0
    )
    remainders = _extract_segment(segments, target_length, F.col("shift"), max_distance)
    return remainders.select(*probes.columns).distinct()


def _extract_segment(
    segments: DataFrame, target_length: Column, shift: Column, max_distance: int
) -> DataFrame:
    """Remove a segment from `rest` and hash it into `block`. A collision only adds candidates."""
    segment_index = F.col("part")
    remainder = F.col("rest")
    start = (
        F.floor(target_length * segment_index / (max_distance + 1)).cast("int") + shift
    )
    end = (
        F.floor(target_length * (segment_index + 1) / (max_distance + 1)).cast("int")
        + shift
    )
    return segments.filter((start >= 0) & (end <= F.length(remainder))).withColumns(
        {
            "block": F.xxhash64(
                "block",
                target_length,
                segment_index,
                remainder.substr(start + 1, end - start),
            ),
            "rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
        }
    )


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))
