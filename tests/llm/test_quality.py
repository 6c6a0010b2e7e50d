"""Tests for quality metrics against a pure Python reference, and for host-level filtering."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from tunemart.llm.quality import (
    BetaPrior,
    drop_low_quality,
    extract_host,
    evaluate_documents,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def create_docs_with_source(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, doc_id="int64", text="string", source="string")
    )


def reference_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + i for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark, rng):
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", "é\U0001f600 ", "#|", "\u00a0"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(150)
    ]
    docs += [(150, generate_text(rng, 200_000, vocabulary=15)), *EDGE_CASE_DOCUMENTS]
    evaluated_df = evaluate_documents(
        create_docs_with_source(
            spark, [(*doc, rng.choice(["a", None])) for doc in docs]
        )
    )
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in docs]
    assert_rows_equal(evaluated_df.select("doc_id", *METRIC_COLUMNS), expected)


def test_quality_rules_and_thresholds(spark, rng):
    repeated_ngram = "p q r s t"
    cases = {
        generate_text(rng, 10): [],
        generate_text(rng, 9): ["too_short"],
        f"{repeated_ngram} {generate_text(rng, 40)} {repeated_ngram}": [],
        f"{repeated_ngram} {generate_text(rng, 39)} {repeated_ngram}": ["repetitive"],
        generate_text(rng, 30).replace(" ", " | "): ["symbols"],
        "".join(f"menu\nhome\nmenu\n{generate_text(rng, 3)}\n" for _ in range(9)): [
            "duplicate_lines"
        ],
        " ".join(generate_text(rng, 8).replace(" ", "") for _ in range(12)): [
            "word_length"
        ],
    }
    evaluated_df = evaluate_documents(
        create_docs_with_source(
            spark, [(n, text, None) for n, text in enumerate(cases)]
        )
    )
    expected = [
        (n, failed_rules, not failed_rules)
        for n, failed_rules in enumerate(cases.values())
    ]
    assert_rows_equal(evaluated_df.select("doc_id", "failed_rules", "kept"), expected)


def test_host_filter_drops_large_low_quality_host_but_not_small_one(
    spark, rng, without_broadcast
):
    def make_pages(host, n_passing, n_failing):
        texts = [generate_text(rng, 20)] * n_passing + ["junk"] * n_failing
        return [
            (n, text, f"https://{host}.example/{n}") for n, text in enumerate(texts)
        ]

    rows = [row for n in range(30) for row in make_pages(f"site{n}", 18, 2)]
    rows += (
        make_pages("farm", 30, 270)
        + make_pages("unlucky", 1, 2)
        + [(0, generate_text(rng, 20), None)]
    )
    docs_df = create_docs_with_source(spark, rows)
    result_df = drop_low_quality(docs_df)
    counts_by_host = dict(
        collect_sorted_rows(result_df.groupBy(extract_host(F.col("source"))).count())
    )
    assert counts_by_host == {f"site{n}.example": 18 for n in range(30)} | {
        "unlucky.example": 1,
        None: 1,
    }
    assert_columns_preserved(result_df, docs_df)


def test_beta_prior_estimate_recovers_true_parameters(spark, rng):
    host_sizes = [rng.choice([1, 5, 20, 200]) for _ in range(8000)]
    counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in host_sizes
    ]
    prior = BetaPrior.estimate(
        create_df(spark, counts, n_docs="int64", n_failed="int64")
    )
    assert (prior.mean, prior.documents) == pytest.approx((0.2, 10), rel=0.2)


def test_extracts_host_from_urls_domains_and_names(spark):
    cases = {
        "HTTPS://user@WWW.Example.org:8080/a@b?c": "example.org",
        "blog.example.org./x": "blog.example.org",
        "crawl7": "crawl7",
        "": None,
        None: None,
    }
    sources_df = create_df(spark, [(source,) for source in cases], source="string")
    assert_rows_equal(
        sources_df.select("source", extract_host(F.col("source"))), cases.items()
    )


def test_empty_input(spark):
    assert drop_low_quality(create_docs_with_source(spark, [])).collect() == []
