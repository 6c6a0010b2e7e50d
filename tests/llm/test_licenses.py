"""Tests for the seeded license search against brute-force edit distance on synthetic notices."""

import pytest

from tests import brute_force
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_sorted_rows
from tunemart.llm.licenses import NOTICES, LicenseNotice, LicenseScanner, scan_licenses


def reference_matches(words, notice):
    spans = [
        (a, b)
        for a in range(len(words))
        for b in range(a + 1, min(a + 9, len(words)) + 1)
    ]
    scored_spans = [
        (brute_force.edit_distance(" ".join(words[a:b]), notice.phrase), a, b)
        for a, b in spans
    ]
    matched_positions = set()
    for edits, start, end in sorted(scored_spans):
        if edits <= notice.max_edits and matched_positions.isdisjoint(
            range(start, end)
        ):
            matched_positions.update(range(start, end))
            yield start, edits


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "x", "é", " "])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "notice", [*NOTICES[:3], LicenseNotice("echo", "aba aba", 2)], ids=str
)
def test_scan_matches_brute_force(rng, notice):
    scanner = LicenseScanner([notice])
    for _ in range(150):
        variants = (
            apply_random_edits(rng, notice.phrase, rng.randint(0, 4)) for _ in range(3)
        )
        text = rng.choice([" ", " and "]).join(variants)
        actual = [
            (word_index, edits)
            for word_index, _, _, edits, _, _ in scanner.scan(text.encode())[1]
        ]
        assert actual == sorted(reference_matches(text.split(), notice)), text


def test_span_offsets_refer_to_original_text(spark, rng):
    text = f"\U0001f600 {generate_text(rng, 300_000)} (GNU  Genera1\nPublic Licence); CC-BY-SA."
    row = scan_licenses(documents(spark, [(1, text)])).first()
    assert [(x.word, x.label, x.edits, text[x.start : x.end]) for x in row.notices] == [
        (300_001, "gpl", 2, "GNU  Genera1\nPublic Licence"),
        (300_005, "cc-by", 0, "CC-BY"),
        (300_005, "cc-by-sa", 0, "CC-BY-SA"),
    ]


def test_finds_no_notices_in_hard_negatives_or_edge_case_rows(spark):
    docs = [
        (1, "Submit license forms; does it license the acc by law?"),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert [row.notices for row in scan_licenses(documents(spark, docs)).collect()] == [
        []
    ] * 11
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []


def test_notice_phrase_must_be_longer_than_max_edits():
    with pytest.raises(ValueError):
        LicenseNotice("short", "cc", 2)
