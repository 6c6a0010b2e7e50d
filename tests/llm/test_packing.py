"""Tests for best-fit bin packing and the round trip between documents and packed sequences."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_rows_equal, sort_rows, collect_sorted_rows
from tunemart.llm.columns import text_bytes
from tunemart.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    build_sequences,
    plan_sequences,
)
from tunemart.llm.tokens import Tokenizer

COSTS = {16: 20.0, 32: 34.0, 64: 90.0}
END_OF_TEXT = 50256


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


def test_best_fit_picks_tightest_bin_opens_cheapest_size_and_downsizes():
    bins, positions, sizes = pack_best_fit([40, 26, 20, 20, 14, 14, 14, 6, 4], COSTS)
    assert bins == [0, 1, 0, 2, 3, 3, 4, 1, 0]
    assert positions == [0, 0, 40, 0, 0, 14, 0, 26, 60]
    assert sizes == [64, 32, 32, 32, 16]
    assert pack_best_fit([17, 16, 15], {16: 30.0, 32: 34.0}) == (
        [0, 1, 0],
        [0, 0, 17],
        [32, 16],
    )


def test_uses_higher_cost_bin_size_when_cheapest_would_be_underfilled():
    assert pack_best_fit([1100] * 71, SEQUENCE_COSTS).sizes == [8192] * 10 + [2048]


def test_mixed_bin_sizes_cost_less_than_max_size_only(rng):
    sampled_lengths = (
        min(int(rng.lognormvariate(6, 1)) + 1, 8192) for _ in range(5000)
    )
    lengths = sorted(sampled_lengths, reverse=True)
    sizes = pack_best_fit(lengths, SEQUENCE_COSTS)[2]
    baseline_sizes = pack_best_fit(lengths, {8192: 1.0})[2]
    assert sum(lengths) / sum(sizes) > 0.995
    assert sum(map(SEQUENCE_COSTS.get, sizes)) < 0.92 * sum(
        map(SEQUENCE_COSTS.get, baseline_sizes)
    )


def test_encodes_special_token_strings_as_plain_text(spark, tokenizer):
    docs_df = documents(spark, [(1, "Hello world"), (2, None), (3, "<|endoftext|>")])
    plain_row, null_row, special_row = collect_sorted_rows(
        docs_df.select("doc_id", tokenizer.encode(text_bytes()))
    )
    assert (plain_row[1], null_row[1]) == ([15496, 995, END_OF_TEXT], [END_OF_TEXT])
    assert special_row[1].count(END_OF_TEXT) == 1


def test_encodes_very_long_whitespace_run(spark, tokenizer):
    docs_df = documents(spark, [(1, "a" + " " * 2_000_000)])
    assert collect_sorted_rows(docs_df.select(tokenizer.count(text_bytes()))) == [
        (2_000_002,)
    ]


def test_sequences_contain_every_token_exactly_once(spark, rng, tokenizer):
    rows = [(n, generate_text(rng, rng.randint(1, 25))) for n in range(200)]
    docs_df = documents(
        spark, [*rows, (200, generate_text(rng, 20_000)), *EDGE_CASE_DOCUMENTS]
    )
    plan_df = plan_sequences(docs_df, tokenizer, COSTS, pieces_per_shard=100)
    chunks = []
    for row in build_sequences(docs_df, plan_df, tokenizer).collect():
        assert row.capacity == min(size for size in COSTS if size >= len(row.tokens))
        end_offsets = [*row.positions[1:], len(row.tokens)]
        chunks += [
            (doc_id, row.tokens[a:b])
            for doc_id, a, b in zip(row.doc_ids, row.positions, end_offsets)
        ]
    assert sort_rows(chunks) == sort_rows(
        (doc_id, tokens[start : start + 64])
        for doc_id, tokens in collect_sorted_rows(
            docs_df.select("doc_id", tokenizer.encode(text_bytes()))
        )
        for start in range(0, len(tokens), 64)
    )
    assert_rows_equal(
        plan_sequences(docs_df.repartition(7), tokenizer, COSTS, 100),
        collect_sorted_rows(plan_df),
    )


def test_heavily_duplicated_row_does_not_skew_shards(spark, tokenizer):
    docs_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'text' AS text"
    )
    plan_df = plan_sequences(docs_df, tokenizer, COSTS, pieces_per_shard=500)
    shard_sizes = [
        size
        for _, size in collect_sorted_rows(
            plan_df.groupBy(F.shiftright("sequence_id", 32)).count()
        )
    ]
    assert sum(shard_sizes) == 9000 and max(shard_sizes) < 700


def test_empty_input(spark, tokenizer):
    docs_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            build_sequences(docs_df, plan_sequences(docs_df, tokenizer), tokenizer)
        )
        == []
    )
