"""Tests for SimHash fingerprints, pigeonring pairs and groups against brute-force comparison."""

from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    create_df,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from tunemart.llm.pigeonring import SegmentRing, find_hamming_pairs
from tunemart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum((2 * sum(h >> n & 1 for h in hashes) > len(hashes)) << n for n in range(64))
    )


def reference_groups(docs):
    groups = []
    for doc_id, text in docs:
        member = (doc_id, reference_simhash(text))
        matches = [
            group
            for group in groups
            if any(hamming_distance(member[1], x) <= 2 for _, x in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            sum(matches, [member])
        ]
    return groups


def min_doc_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


@pytest.fixture
def corpus(rng):
    """Build a corpus of successive one-word edits, exact duplicates (a third) and unrelated texts."""
    words, docs = generate_text(rng, 1500).split(), []
    for n in range(40):
        words[rng.randrange(len(words))] = f"Changed{n}"
        docs.append((n, " ".join(words)))
    docs += [(100 + n % 20, "The same text, over and over") for n in range(40)]
    return (
        docs
        + [(200 + n, generate_text(rng, 30)) for n in range(30)]
        + EDGE_CASE_DOCUMENTS
    )


def test_simhash_handles_bit_ties_and_long_text(rng):
    for text in ("a b c d", "A  b", generate_text(rng, 70_000)):
        assert simhash(text.encode()) == reference_simhash(text)


def test_pairs_within_max_distance_share_bucket_and_pass_chain_filter(spark):
    xor_masks = [
        to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(a + 1)
    ]
    ring = SegmentRing(64, 2)
    parent = F.lit(0)
    bits = F.col("bits")
    buckets_df = create_df(
        spark, [(value,) for value in xor_masks], bits="int64"
    ).select(bits, F.inline(ring.buckets(parent, bits)))
    collides_with_zero = F.array_contains(
        ring.buckets(parent, F.lit(0).cast("long"))["key"], F.col("key")
    )
    actual = buckets_df.filter(
        collides_with_zero & ring.chain_holds(F.col("start"), bits)
    )
    assert actual.select(bits).distinct().count() == len(xor_masks)


def test_chain_filter_prunes_candidates_with_matching_segment(spark):
    ring = SegmentRing(64, 2)
    third_segment_masks = [F.lit(bits << 30).cast("long") for bits in (0b1, 0b11)]
    actual = spark.range(1).select(
        *(ring.chain_holds(F.lit(0), x) for x in third_segment_masks)
    )
    assert tuple(actual.first()) == (True, False)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 64), (1, 2), (2, 3), (2, 999), (3, 40)]
)
def test_hamming_pairs_are_exact_with_skewed_buckets(
    spark, rng, max_distance, max_bucket
):
    def perturb(centre, bit_positions):
        return {
            centre ^ sum(1 << bit for bit in rng.sample(bit_positions, 3))
            for _ in range(100)
        }

    values = (
        perturb(0, range(9))
        | perturb(2**64 - 1, range(0, 64, 7))
        | perturb(1, range(55, 64))
    )
    values = sorted(
        to_signed_int64(value) for value in values | {value ^ 1 for value in values}
    )
    actual = find_hamming_pairs(
        create_df(spark, zip(values), fingerprint="int64"), max_distance, max_bucket
    )
    expected = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert_rows_equal(actual.distinct(), expected)


def test_near_duplicate_groups_are_transitive(spark, corpus, without_broadcast):
    groups = reference_groups(corpus)
    assert any(
        hamming_distance(a[1], b[1]) > 2
        for group in groups
        for a, b in combinations(group, 2)
    )
    expected = [(*member, min_doc_id(group)) for group in groups for member in group]
    assert_rows_equal(find_near_duplicate_groups(documents(spark, corpus)), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs = documents(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(min_doc_id(group),) for group in reference_groups(corpus)],
    )
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_input(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []
