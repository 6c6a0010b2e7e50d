"""Hamming-distance similarity join on 64-bit fingerprints using the pigeonring principle.

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, some
segment starts a chain whose first l segments differ in at most l * d / m bits, for every l (Qin
and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). These budgets
force most segments of the chain to be equal, and those segments form the join keys. The budgets
also prune candidate pairs that share a key before the full distance is computed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.operators.frames import union_all
from tunemart.operators.joins import lookup_join
from tunemart.storage.scratch import materialize

MAX_BUCKET_SIZE = 64


@dataclass(frozen=True)
class SegmentRing:
    """The lowest `width` bits of an integer, split into a ring of segments."""

    width: int
    max_distance: int

    @property
    def size(self) -> int:
        """The number of segments, chosen so that every join key covers over half of the bits."""
        return max(2 * self.max_distance + 1, 2)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits in a chain's first `length` segments."""
        return length * self.max_distance // self.size

    def probes(self) -> list[tuple[int, list[int]]]:
        """Return each chain start paired with each maximal set of segments allowed to differ."""
        last_offset = self.size - 1
        return [
            (
                start,
                [(start + offset) % self.size for offset in (*offsets, last_offset)],
            )
            for start in range(self.size)
            for offsets in combinations(range(last_offset), self.budget(last_offset))
            if all(
                n_mismatches < self.budget(offset + 1)
                for n_mismatches, offset in enumerate(offsets)
            )
        ]

    def narrowed(self) -> SegmentRing:
        """Return a ring over the free bits, which a probe excludes from its join key."""
        widths = (
            sum(len(self._bits(segment)) for segment in free_segments)
            for _, free_segments in self.probes()
        )
        return SegmentRing(max(widths), self.max_distance)

    def buckets(self, parent_key: Column, bits: Column) -> Column:
        """Return the bucket key, chain start and packed free bits of `bits` for each probe."""

        def build_bucket(
            probe_index: int, start: int, free_segments: list[int]
        ) -> Column:
            return F.struct(
                F.xxhash64(
                    parent_key,
                    F.lit(probe_index),
                    bits.bitwiseOR(self._mask(free_segments)),
                ).alias("key"),
                F.lit(start).alias("start"),
                self._packed(bits, free_segments).alias("free_bits"),
            )

        return F.array(
            *(build_bucket(i, *probe) for i, probe in enumerate(self.probes()))
        )

    def chain_holds(self, start: Column, diff_bits: Column) -> Column:
        """Check that every prefix of the chain from segment `start` is within its budget."""

        def is_within_budget(length: int) -> Column:
            chains = (
                [(i + offset) % self.size for offset in range(length)]
                for i in range(self.size)
            )
            mask = F.array(*map(self._mask, chains))[start]
            return F.bit_count(diff_bits.bitwiseAND(mask)) <= self.budget(length)

        return reduce(and_, map(is_within_budget, range(1, self.size)))

    def _bits(self, segment: int) -> range:
        return range(
            segment * self.width // self.size, (segment + 1) * self.width // self.size
        )

    def _mask(self, segments: list[int]) -> Column:
        unsigned = sum(1 << bit for segment in segments for bit in self._bits(segment))
        return F.lit(int.from_bytes(unsigned.to_bytes(8), signed=True)).cast("long")

    def _packed(self, bits: Column, segments: list[int]) -> Column:
        packed = F.lit(0).cast("long")
        for span in map(self._bits, segments):
            value = F.shiftrightunsigned(bits, span.start).bitwiseAND(
                (1 << len(span)) - 1
            )
            packed = F.shiftleft(packed, len(span)).bitwiseOR(value)
        return packed


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs (source < target) of `fingerprint` values within `max_distance` bits.

    A pair may appear more than once. Only buckets of up to `max_bucket_size` members are compared
    pairwise. Members of a larger bucket can differ only in its free bits, so it is split further
    using a new ring over those bits. No pairs are missed, however skewed the fingerprints are.
    """
    members = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS bits", "0L AS parent"
    )
    ring, pair_dfs = SegmentRing(64, max_distance), []
    while True:
        bucketed_df = _assign_shared_buckets(members, ring)
        next_ring = ring.narrowed()
        should_split = (F.col("count") > max_bucket_size) & F.lit(
            next_ring.width < ring.width
        )
        pair_dfs.append(
            _find_pairs_within_buckets(bucketed_df.filter(~should_split), ring)
        )
        members = bucketed_df.filter(should_split).selectExpr(
            "fingerprint", "free_bits AS bits", "key AS parent"
        )
        if members.isEmpty():
            return union_all(pair_dfs)
        ring = next_ring


def _assign_shared_buckets(members: DataFrame, ring: SegmentRing) -> DataFrame:
    """Assign members to buckets, dropping singleton buckets and adding each bucket's `count`."""
    buckets = ring.buckets(F.col("parent"), F.col("bits"))
    bucketed_df = members.select("fingerprint", "bits", F.inline(buckets))
    shared_buckets = materialize(
        bucketed_df.groupBy("key").count().filter("count > 1"), "buckets"
    )
    return materialize(
        lookup_join(bucketed_df, shared_buckets, ["key"], "inner"), "placed"
    )


def _find_pairs_within_buckets(bucketed_df: DataFrame, ring: SegmentRing) -> DataFrame:
    left = bucketed_df.selectExpr("key", "start", "bits", "fingerprint AS source")
    right = bucketed_df.selectExpr("key", "bits AS other_bits", "fingerprint AS target")
    source, target = F.col("source"), F.col("target")
    is_candidate = ring.chain_holds(
        F.col("start"), F.col("bits").bitwiseXOR(F.col("other_bits"))
    )
    is_within_distance = F.bit_count(source.bitwiseXOR(target)) <= ring.max_distance
    return (
        left.join(right, "key")
        .filter((source < target) & is_candidate & is_within_distance)
        .select(source, target)
    )
