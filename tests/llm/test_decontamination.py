"""Tests for the suffix array overlap search against a brute-force comparison of all positions."""

import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    create_df,
    generate_text,
)
from tests.support import assert_rows_equal, sort_rows, get_physical_plan
from tunemart.llm import decontamination
from tunemart.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    summarise_item_overlaps,
)
from tunemart.llm.suffix_array import SuffixArray
from tunemart.storage.scratch import materialize


def create_benchmark_df(spark, items):
    return create_df(spark, items, item_id="int64", text="string")


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(text, items, window):
    words = split_words(text)
    matched_positions = set()
    longest_matches = {}
    for item_id, item_words in (
        (str(item_id), split_words(text)) for item_id, text in items
    ):
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                pairs = [*zip(words[start:], item_words[item_start:]), (0, 1)]
                length = next(n for n, (a, b) in enumerate(pairs) if a != b)
                if length >= min(window, len(item_words)):
                    matched_positions.update(range(start, start + length))
                    if length > longest_matches.get(item_id, (item_id, 0))[1]:
                        longest_matches[item_id] = (item_id, length, start, item_start)
    return len(words), sorted(matched_positions), sorted(longest_matches.values())


def summary(row):
    matched_positions = sorted(
        {pos for span in row.spans for pos in range(span.start, span.end)}
    )
    return (
        row.doc_id,
        row.n_words,
        matched_positions,
        sorted((str(x[0]), *x[1:]) for x in row.matches),
    )


def test_suffixes_are_sorted(rng):
    for size in (1, 2, 5, 300):
        symbols = (
            [rng.choice([2, 2, 2, 3]) for _ in range(size)] + [0] + [2] * size + [1]
        )
        order = SuffixArray(np.array(symbols), depth=len(symbols)).order
        assert order.tolist() == sorted(
            range(len(symbols)), key=lambda start: symbols[start:]
        )


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 90, "shard_bytes": 150}])
def test_overlaps_match_brute_force_across_block_and_shard_sizes(spark, rng, sizes):
    items = [
        (n, generate_text(rng, rng.randint(3, 20), vocabulary=3)) for n in range(6)
    ]
    items += [(6, "wa " * 12), (7, "ONE!"), (8, ""), (9, None), (None, "greatest, ID")]
    docs = [
        (n, generate_text(rng, rng.randint(0, 40), vocabulary=3)) for n in range(40)
    ]
    docs += [(40, "WA, " * 30), (41, items[0][1].upper()), *EDGE_CASE_DOCUMENTS]
    overlaps_df = find_overlaps(
        documents(spark, docs), create_benchmark_df(spark, items + items), 6, **sizes
    )
    expected = [(doc_id, *reference_overlap(text, items, 6)) for doc_id, text in docs]
    assert sort_rows(map(summary, overlaps_df.collect())) == sort_rows(expected)


def test_additional_blocks_materialize_only_matching_documents(
    spark, rng, monkeypatch, without_broadcast
):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [generate_text(rng, 12) for _ in range(3)]
    clean_docs = [
        *((n, generate_text(rng, 30)) for n in range(200)),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = documents(
        spark, [*clean_docs, *enumerate(items), *[(None, " ".join(items))] * 100]
    )
    result_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, enumerate(items)), block_bytes=1
    )
    assert_rows_equal(result_df.select("doc_id", "text"), clean_docs)
    assert_columns_preserved(result_df, docs_df)
    assert [df.count() for df in materialized_dfs] == [2, 2, 3]


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "c d"), (3, "x y z w")]).coalesce(1)
    benchmark_df = create_benchmark_df(
        spark, [(1, "a b c d"), (2, "p q x y"), (3, "z w r s")]
    )
    assert find_overlaps(docs_df, benchmark_df, 3).filter("size(spans) > 0").isEmpty()


def test_locates_and_drops_contamination_at_end_of_long_text(spark, rng):
    benchmark_text = generate_text(rng, 40)
    nine_words, ten_words = (
        " ".join(benchmark_text.split()[5 : 5 + n]) for n in (9, 10)
    )
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(rng, 500_000)} {benchmark_text}"),
            (2, nine_words),
            (3, ten_words),
        ],
    )
    benchmark_df = create_benchmark_df(spark, [(7, benchmark_text)])
    assert_rows_equal(
        summarise_item_overlaps(find_overlaps(docs_df, benchmark_df)),
        [("7", 2, 40, 1, 500_000, 0)],
    )
    result_df = drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(result_df.select("doc_id"), [(2,)])
    assert_columns_preserved(result_df, docs_df)
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_tables(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    benchmark_df = create_benchmark_df(spark, [(1, "one")])
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert find_overlaps(documents(spark, []), benchmark_df).collect() == []
