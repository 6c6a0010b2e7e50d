"""Tests for winnowing-based line deduplication against a brute-force search of all line runs."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from tunemart.llm.line_dedup import dedupe_lines, drop_repeated_lines


def reference_dedupe(docs, min_lines, min_words):
    seen = set()
    for doc_id, text in docs:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[index].strip() for index in nonblank_indices[start:end]
                )
                is_long = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if is_long and run in seen:
                    removed.update(
                        range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                    )
                seen.add(run)
        yield doc_id, "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        ), len(removed)


@pytest.mark.parametrize(("min_lines", "min_words"), [(2, 1), (2, 50), (3, 6), (5, 9)])
def test_removed_lines_match_brute_force(
    spark, rng, without_broadcast, min_lines, min_words
):
    lines = ["menu"] * 6 + [
        "",
        " ",
        " menu\r",
        *(generate_text(rng, size) for size in (1, 1, 2, 3, 4, 7)),
    ]
    docs = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(150)
    ]
    result_df = dedupe_lines(documents(spark, docs[::-1]), min_lines, min_words)
    expected = reference_dedupe(docs, min_lines, min_words)
    assert_rows_equal(result_df.select("doc_id", "text", "n_removed_lines"), expected)


def test_removes_entire_duplicate_run_from_long_text(spark):
    first_lines = [f"line {n}" for n in range(50_000)]
    second_lines = ["own start", *first_lines[100:49_000], "own end", *first_lines[:2]]
    result_df = dedupe_lines(
        documents(spark, [(1, "\n".join(first_lines)), (2, "\n".join(second_lines))])
    )
    unchanged_row, deduped_row = result_df.orderBy("doc_id").collect()
    assert unchanged_row.text.split("\n") == first_lines
    assert deduped_row.text == "own start\nown end\nline 0\nline 1"
    assert deduped_row.removed_runs == [(1, 48_900)]


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark, rng):
    passage = generate_text(rng, 50)
    docs = [*EDGE_CASE_DOCUMENTS, (5, passage), (5, passage)]
    result_df = dedupe_lines(documents(spark, [(None, f"own\n{passage}"), *docs]))
    assert_rows_equal(result_df.select("doc_id", "text"), [(None, "own"), *docs])


def test_drops_emptied_documents_and_updates_n_chars(spark, rng):
    passage = generate_text(rng, 60)
    rows = [(1, passage), (2, f"é\n{passage}"), (3, None), (4, "")]
    rows += [(n, f"{passage}\n ") for n in range(5, 50)]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    result_df = drop_repeated_lines(docs_df)
    expected = [(1, passage, -1), (2, "é", 1), (3, None, -1), (4, "", -1)]
    assert_rows_equal(result_df.select("doc_id", "text", "n_chars"), expected)
    assert_columns_preserved(result_df, docs_df)


def test_empty_input(spark):
    assert collect_sorted_rows(dedupe_lines(documents(spark, []))) == []
