"""Tests for the corpus queries on sample, edge-case and empty tables."""

import zlib
from hashlib import sha256

import pytest

from tests.llm.support import run_sql
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
)
from tunemart.llm import queries
from tunemart.llm.chat import format_conversations
from tunemart.plain_sql import load_statement

PER_DOCUMENT_QUERIES = [
    queries.benchmark_overlap,
    queries.quality_verdicts,
    queries.simhash_groups,
    queries.predicted_languages,
    queries.license_notices,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.personal_data,
]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def chat_digests(spark, data_dir, **options):
    turns = queries.read_table(spark, data_dir, "conversations")
    return queries.compute_chat_checksums(format_conversations(turns, **options))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.quality_verdicts, "quality_measures"),
        (queries.license_notices, "exact_license_names"),
    ],
)
def test_queries_match_reference_sql(spark, odd_corpus, query, statement):
    for data_dir in (sample_dir("sf0.001"), odd_corpus):
        expected = run_sql(data_dir, load_statement(statement))
        actual = query(spark, data_dir).select(*expected.column_names).toArrow()
        assert actual.schema.types == expected.schema.types
        assert_rows_equal(actual, collect_sorted_rows(expected))


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_input_row(spark, odd_corpus, write_corpus, query):
    for data_dir in (odd_corpus, write_corpus()):
        actual = query(spark, data_dir).toArrow().select(["doc_id"])
        assert_rows_equal(
            actual,
            collect_sorted_rows(run_sql(data_dir, "SELECT doc_id FROM documents")),
        )


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.deduplicated_lines, chat_digests]
)
def test_plan_has_no_python_udfs(spark, odd_corpus, query):
    assert "Python" not in get_physical_plan(query(spark, odd_corpus))


@pytest.mark.parametrize("turns_per_part", [1, 256])
def test_chat_checksums_match_source(spark, odd_corpus, turns_per_part):
    actual = chat_digests(spark, odd_corpus, turns_per_part=turns_per_part)
    assert_rows_equal(
        actual.drop("formatted_chars", "escape_level"),
        [
            (1, 2, sha256_hex("\nx\nuser\n\n"), 0, sha256_hex("")),
            (None, 1, sha256_hex("assistant\n</s>\n"), 4, sha256_hex("</s>")),
        ],
    )


def test_pii_spans_are_ordered_by_type_then_offset(spark, write_corpus):
    text = "10.0.0.1, 4111 1111 1111 1111, a@b.example, SSN 000-12-3456"  # Synthetic test data.
    actual = queries.personal_data(spark, write_corpus(documents=[(1, text)]))
    base_spans = "email:31:42,ip:0:8,card:10:29"
    assert_rows_equal(
        actual,
        [(1, 1, 1, 1, 0, sha256_hex(base_spans), f"{base_spans},national_id:48:59")],
    )
    assert "Python" not in get_physical_plan(actual)


def test_held_out_languages_are_excluded_from_training(spark, write_corpus):
    docs = [
        (n, "some text", "seen" if zlib.crc32(b"%d" % n) % 5 else "held")
        for n in range(30)
    ]
    actual = queries.predicted_languages(spark, write_corpus(documents=docs))
    expected = [(doc_id, lang == "held", "seen") for doc_id, _, lang in docs]
    assert_rows_equal(actual.select("doc_id", "held_out", "lang_pred"), expected)
