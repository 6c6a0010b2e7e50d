"""Detect short license notices, using fuzzy matching to tolerate typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
A single Aho-Corasick pass over the text finds all seeds. Only a small window around each hit is
then verified with the `regex` library's bounded-error fuzzy matching.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tunemart.llm.batches import NORMALISATION_TABLE
from tunemart.llm.columns import text_bytes

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SCAN_SCHEMA = """struct<n_words: long, notices: array<struct<
    word: long, label: string, phrase: string, edits: int, start: long, end: long>>>"""


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, written as lowercase words separated by single spaces."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} cannot be found with {self.max_edits} edits"
            )

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into `max_edits` + 1 seeds and yield the offset and text of each."""
        n_seeds = self.max_edits + 1
        for index in range(n_seeds):
            start, end = (
                len(self.phrase) * bound // n_seeds for bound in (index, index + 1)
            )
            yield start, self.phrase[start:end]


# Names of the four most common license families. Names that are short, or one edit away from an
# everyday phrase, require an exact match.
CORE_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license"),
)
# Additional license names and the opening phrases of their notices.
NOTICES = (
    *CORE_NOTICES,
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "mit licence"),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return doc_id, n_words and the detected notices, ordered by position, for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; separators
    are ignored. A match is a sequence of whole words within a notice's `max_edits`. When matches of
    the same notice overlap, the one with the fewest edits is kept, with ties broken by earliest
    position. Each match has a label, phrase and edit distance, the index of its first `word`, and
    its `start` and `end` as code point offsets into the text.

    Null and empty texts have no words or notices. Text is never truncated. Duplicate rows and null
    or duplicate ids each produce an output row. Other columns are ignored, and empty input produces
    empty output.
    """
    return_type = DataType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(notices)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    return docs.select("doc_id", scan(text_bytes()).alias("scan")).select(
        "doc_id", "scan.*"
    )


class LicenseScanner:
    """Finds candidate notices by seed and verifies them with one fuzzy pattern per edit distance."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        entries_by_seed = defaultdict(list)
        for notice in notices:
            for offset, seed in notice.seeds():
                entries_by_seed[seed].append((notice, offset + len(seed) - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in entries_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()
        self._patterns = {
            notice: [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        }

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and a (word, label, phrase, edits, start, end) tuple per match."""
        words = text.translate(NORMALISATION_TABLE).split()
        normalised = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidates = defaultdict(set)
        for seed_end, entries in self._seeds.iter(normalised) if self._patterns else ():
            for notice, end_offset in entries:
                candidates[notice].add(seed_end - end_offset)
        matches = [
            (start, end, notice.label, notice.phrase, edits)
            for notice, positions in candidates.items()
            for edits, start, end in self._closest_matches(
                normalised, notice, positions
            )
        ]
        return len(words), (
            _map_to_source_offsets(text, normalised, sorted(matches)) if matches else []
        )

    def _closest_matches(
        self, normalised: str, notice: LicenseNotice, positions: set[int]
    ) -> Iterator[tuple]:
        """Yield (edits, start, end) for non-overlapping matches, preferring the lowest edit distance."""
        max_edits = notice.max_edits
        patterns = self._patterns[notice]

        def find_nearby_spaces(position: int) -> list[int]:
            window = range(
                max(position - max_edits, 0),
                min(position + max_edits + 1, len(normalised)),
            )
            return [index for index in window if normalised[index] == " "]

        spans = {
            (left + 1, right)
            for position in positions
            for left in find_nearby_spaces(position - 1)
            for right in find_nearby_spaces(position + len(notice.phrase))
            if right > left and patterns[-1].fullmatch(normalised[left + 1 : right])
        }
        scored_spans = (
            (
                next(
                    n
                    for n, x in enumerate(patterns)
                    if x.fullmatch(normalised[start:end])
                ),
                start,
                end,
            )
            for start, end in spans
        )
        covered: set[int] = set()
        for edits, start, end in sorted(scored_spans):
            if covered.isdisjoint(range(start, end)):
                covered.update(range(start, end))
                yield edits, start, end


def _map_to_source_offsets(
    text: bytes, normalised: str, matches: list[tuple]
) -> list[tuple]:
    """Map offsets in the normalised text to the original text. `matches` must be sorted by start."""
    spans = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    mapped, first_word, prev_start = [], -1, 0
    for start, end, *fields in matches:
        first_word = first_word + normalised.count(" ", prev_start, start)
        prev_start = start
        last_word = first_word + normalised.count(" ", start, end)
        mapped.append((first_word, *fields, spans[first_word][0], spans[last_word][1]))
    return mapped
