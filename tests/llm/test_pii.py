"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows_equal, collect_sorted_rows
from tunemart.llm.pii.boosting import BoostedTrees, sigmoid, fit_platt_scaling
from tunemart.llm.pii.detector import PiiDetector
from tunemart.llm.pii.examples import generate_synthetic_annotations


def extract_digits(value):
    return [int(x) for x in value if x.isdigit()]


def passes_luhn(value):
    weighted = (
        digit * (1 + n % 2) for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(x, 10)) for x in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda x: all(int(octet) <= 255 for octet in x.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(extract_digits(x)) <= 15),
}


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_annotations(spark))


def run_detector(spark, detector, texts):
    return (
        detector.detect(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )


def test_verified_spans_match_reference_regexes(spark, detector, rng):
    fragments = [
        *"0123456789...--++  @@(_a\U0001f600",
        "a@b.c",
        "1.2.3",
        "0255",
        "4" + "1" * 15,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    seen_kinds = set()
    for text, row in zip(texts, run_detector(spark, detector, texts), strict=True):
        expected = {
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        }
        assert sorted(x[:3] for x in row.spans if x.verified) == sorted(expected), text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_RULES)


def test_model_detects_pii_missed_by_rules_and_ignores_hard_negatives(spark, detector):
    digest = "0123456789abcdef0123456789abcdef01234567"
    expected_redactions = {
        "Write to pat [at] example [dot] org today": "Write to [EMAIL] today",
        "My phone: (202) 555-0143.": "My phone: [PHONE].",
        "SSN 000-12-3456 on file": "SSN [NATIONAL_ID] on file",
        "Pay with card 4111 1111 1111 1112 now": "Pay with card [CARD] now",
        "IBAN XX00 1234 5678 9012 3456 78, thanks": "IBAN [IBAN], thanks",
        "from 2001:db8:85a3::8a2e:7334 again": "from [IP] again",
        f'token = "{digest}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        f"Fixed in commit {digest}.",
        "Your order 4111 1111 1111 1112 has shipped.",
        "On 2021-03-14 at 12:45:10 we sold 1500 items for $ 12 345 678, in version 2.0.",
        "ISBN 978-3-16-148410-0; pi is 3.141592653589794; look at example.org",
    ]
    results = run_detector(spark, detector, [*expected_redactions, *non_pii_texts])
    assert [row.redacted for row in results] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_held_out_annotations(spark, detector):
    held_out = (
        generate_synthetic_annotations(spark, 10_000)
        .exceptAll(generate_synthetic_annotations(spark))
        .collect()
    )
    predictions = run_detector(spark, detector, [row.text for row in held_out])
    true_spans, predicted_spans = (
        {(n, *span[:3]) for n, row in enumerate(rows) for span in row.spans}
        for rows in (held_out, predictions)
    )
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redaction_handles_overlaps_multibyte_characters_and_edge_case_rows(
    spark, detector
):
    docs = [
        (1, "\ufeff\U0001f600 a@10.0.0.1\ufeff, 1.2.3.4@b.c!"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = detector.detect(documents(spark, docs)).select("doc_id", "redacted")
    assert_rows_equal(
        result_df,
        [(1, "\ufeff\U0001f600 [EMAIL]\ufeff, [EMAIL]!"), *EDGE_CASE_DOCUMENTS],
    )


def test_handles_long_character_runs_and_many_spans(spark, detector):
    texts = ["a" * 1_000_000 + " @", "1 " * 300_000, "é x@y.z" * 20_000]
    letters_row, numbers_row, emails_row = run_detector(spark, detector, texts)
    assert (
        letters_row.spans == numbers_row.spans == []
        and emails_row.redacted == "é [EMAIL]" * 20_000
    )


def test_empty_tables(spark):
    untrained_detector = PiiDetector.fit(generate_synthetic_annotations(spark, 0))
    assert (
        run_detector(spark, untrained_detector, ["a@b.c has 12"])[0].redacted
        == "[EMAIL] has 12"
    )
    assert collect_sorted_rows(untrained_detector.detect(documents(spark, []))) == []


def test_boosted_trees_learn_feature_interaction_and_score_in_sql(spark):
    features = np.array([(a, b) for a in range(6) for b in range(6)])
    labels = (features[:, 0] > 1) != (features[:, 1] > 3)
    model = BoostedTrees.fit(features, np.full(36, 20), 20 * labels)
    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "n int, f array<int>"
    )
    assert_rows_equal(
        features_df.select("n", F.expr(model.margin_sql("f")) > 0),
        enumerate(labels.tolist()),
    )


def test_platt_scaling_corrects_overconfidence():
    margins = np.linspace(-8, 8, 33)
    counts = np.full(33, 10_000)
    coefficients = fit_platt_scaling(margins, counts, counts * sigmoid(margins / 2 - 1))
    assert coefficients == pytest.approx((0.5, -1), abs=0.01)
