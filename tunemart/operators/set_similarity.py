"""Exact Jaccard set-similarity self-join using prefix filtering.

With items sorted by ascending frequency, two similar sets must have overlapping prefixes (Xiao,
Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Candidate pairs
come only from prefix items, so popular items found in nearly all sets produce no candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.operators.dictionary import ITEM, Dictionary
from tunemart.operators.joins import lookup_join, materialise_for_size_estimate
from tunemart.operators.ordered import OrderedGroups
from tunemart.operators.ranking import assign_ids
from tunemart.storage.scratch import materialize

# Requiring more than one shared prefix item prunes nearly all coincidental candidate pairs.
_MIN_PREFIX_OVERLAP = 2
_SLICE_BITS = 16


def jaccard_self_join(
    df: DataFrame,
    owner_col: str,
    item_cols: Sequence[str],
    threshold: float,
    min_size: int,
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least `threshold`.

    Sets with fewer than `min_size` items are ignored. Returns (owner_a, owner_b, shared, jaccard),
    where owner_a < owner_b.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(str(threshold))
    members = _rank_set_items(
        df.select(F.col(owner_col).alias("owner"), *item_cols), item_cols, min_size
    )
    candidates = materialize(
        _find_candidate_pairs(members, exact_threshold, min_size), "candidates"
    )

    owner_items = lookup_join(
        members.select("owner", ITEM), candidates, ["owner"], "inner"
    )
    other_items = members.select(F.col("owner").alias("other"), ITEM)
    other_items = lookup_join(
        other_items, candidates.select("other").distinct(), ["other"], "left_semi"
    )
    union_size = F.col("size") + F.col("other_size") - F.col("count")
    return (
        owner_items.join(other_items, ["other", ITEM])
        .groupBy("owner", "other", "size", "other_size")
        .count()
        .filter(F.col("count") >= _min_overlap(exact_threshold))
        .select(
            F.least("owner", "other").alias("owner_a"),
            F.greatest("owner", "other").alias("owner_b"),
            F.col("count").alias("shared"),
            (F.col("count") / union_size).alias("jaccard"),
        )
    )


def _rank_set_items(
    df: DataFrame, item_cols: Sequence[str], min_size: int
) -> DataFrame:
    """Rank each set's items by ascending frequency.

    Returns (owner, size, item, later), where `later` counts the set's items after this one.
    """
    members = materialize(df.distinct(), "members")
    frequencies = members.groupBy(*item_cols).count()
    dictionary = Dictionary(
        assign_ids(frequencies, ["count", *item_cols], ITEM), item_cols
    )
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    eligible_sets = materialise_for_size_estimate(
        sizes.filter(F.col("size") >= min_size)
    )
    encoded = lookup_join(
        dictionary.encode(members), eligible_sets, ["owner"], "inner", skew_of=members
    )

    needs_slicing = F.col("size") > 1 << _SLICE_BITS
    slice_id = F.when(needs_slicing, F.shiftright(ITEM, _SLICE_BITS))
    sets = OrderedGroups(["owner"], [ITEM], slice_by=slice_id)
    ranked = sets.annotate(encoded, position=sets.running_sum(F.lit(1)))
    return materialize(
        ranked.selectExpr("owner", "size", ITEM, "size - position AS later"), "sets"
    )


def _find_candidate_pairs(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters, with the larger set as owner.

    Sets that share n items have at least n - k items left after the k-th shared item.
    """
    min_matches = min(_MIN_PREFIX_OVERLAP, ceil(threshold * max(min_size, 1)))
    size = F.col("size")
    max_overlap = F.col("later") + min_matches
    larger = members.filter(max_overlap >= _ceil_fraction(size, threshold))
    smaller = members.filter(
        max_overlap >= _ceil_fraction(size, 2 * threshold / (1 + threshold))
    ).selectExpr("owner AS other", "size AS other_size", ITEM, "later AS other_later")
    return (
        lookup_join(larger, smaller, [ITEM], "inner")
        .filter("size > other_size OR (size = other_size AND owner > other)")
        .filter(
            F.least("later", "other_later") + min_matches >= _min_overlap(threshold)
        )
        .groupBy("owner", "other", "size", "other_size")
        .count()
        .filter(F.col("count") >= min_matches)
        .drop("count")
    )


def _min_overlap(threshold: Fraction) -> Column:
    return _ceil_fraction(
        F.col("size") + F.col("other_size"), threshold / (1 + threshold)
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return `size * fraction`, rounded up to an integer."""
    return F.ceil(size * fraction.numerator / fraction.denominator)
