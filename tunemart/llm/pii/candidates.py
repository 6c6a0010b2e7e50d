"""Regex recognisers and feature extraction for candidate PII spans.

Every pattern runs in linear time: a match starts only at the beginning of a run of its characters,
and repeated groups never backtrack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemart.functions.arrays import array_sum, let, exclusive_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32

# Keywords that tend to precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach",
    "ip": "ip|address|host|client|login",
    "card": "card|visa|mastercard|amex|account|payment",
    "phone": "phone|tel|call|mobile|cell|fax",
    "national_id": "ssn|social security|taxpayer|insurance",
    "iban": "iban|bank|account|transfer",
    "secret": "token|secret|key|password|bearer",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|tracking|serial|part|version|build|commit|checksum|sha|pages"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda x: (x.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PatternRecogniser:
    """A regex whose leftmost non-overlapping matches become PII candidates.

    Attributes:
        hint: A cheap prefilter regex that matches every text that `pattern` matches.
        verify: Checks whether the format alone confirms a match as PII, regardless of model score.
    """

    kind: str
    hint: str
    pattern: str
    verify: Callable[[Column], Column] = lambda value: F.lit(False)


_DIGIT = "[0-9]"
_OBFUSCATED_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at|@) )"
_OBFUSCATED_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"
RECOGNISERS = (
    PatternRecogniser(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PatternRecogniser(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    PatternRecogniser("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PatternRecogniser("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
    PatternRecogniser(
        "email",
        r"(?i)[\[({ ](?:dot[\])} ]|at[\])}]|@ )",
        r"(?<![\w.%+-])[\w.%+-]++(?! (?i:at) [\w-]++\.)"
        rf"{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
    PatternRecogniser(
        "ip", _DIGIT, r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])"
    ),
    PatternRecogniser(
        "card", _DIGIT, r"(?<!\w)[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}+(?!\w)"
    ),
    PatternRecogniser(
        "phone",
        _DIGIT,
        r"(?<!\w)(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9](?:[ .-]?[0-9]){4,9}(?!\w)",
    ),
    PatternRecogniser(
        "national_id", _DIGIT, r"(?<!\w)[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)"
    ),
    PatternRecogniser(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    PatternRecogniser(
        "secret", _DIGIT, r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidates (kind, start, end, verified, features), with offsets in code points."""

    def match_with_prefilter(hint: str) -> Column:
        recogniser_indices = (i for i, x in enumerate(RECOGNISERS) if x.hint == hint)
        candidates = F.concat(*(_match_candidates(text, i) for i in recogniser_indices))
        return F.when(text.rlike(hint), candidates).otherwise(F.array())

    def add_features(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "verified")
        )
        return F.struct(*fields, _extract_features(span).alias("features"))

    hints = dict.fromkeys(recogniser.hint for recogniser in RECOGNISERS)
    return F.transform(F.concat(*map(match_with_prefilter, hints)), add_features)


def _match_candidates(text: Column, recogniser_index: int) -> Column:
    """Find one recogniser's matches, deriving offsets and context from the gaps between them."""
    recogniser = RECOGNISERS[recogniser_index]

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(offset: Column, i: Column) -> Column:
            start = offset + F.length(gaps[i])
            context_size = F.lit(CONTEXT_CHARS)
            return F.struct(
                F.lit(recogniser_index).alias("generator"),
                F.lit(recogniser.kind).alias("kind"),
                start.alias("start"),
                (start + F.length(matches[i])).alias("end"),
                matches[i].alias("value"),
                recogniser.verify(matches[i]).alias("verified"),
                F.right(
                    F.concat_ws("", F.get(matches, i - 1), gaps[i]), context_size
                ).alias("before"),
                F.left(
                    F.concat_ws("", gaps[i + 1], F.get(matches, i + 1)), context_size
                ).alias("after"),
            )

        widths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            exclusive_scan(widths, lambda acc, x: acc + x), build_candidate
        )

    def build_if_matched(matches: Column) -> Column:
        candidates = let(
            F.split(text, recogniser.pattern),
            lambda gaps: build_candidates(matches, gaps),
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), build_if_matched
    )


def _extract_features(span: Column) -> Column:
    """Return an integer feature vector describing a candidate's format and context."""
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)(?<![a-z])(?:{keywords})(?![a-z])")

    char_classes = ("[0-9]", "[0-9]++", "[a-z]", "[A-Z]", "[g-zG-Z]")
    separators = (" ", r"\.", "-", ":", "/", r"[(\[]")
    format_features = [
        span["generator"],
        span["verified"],
        F.length(value),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in char_classes + separators
        ),
        F.length(F.regexp_extract(value, "[0-9]++", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]++", 0)),
        value.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        value.startswith("0"),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(span["kind"] == kind, is_preceded_by(CONTEXT_KEYWORDS[kind]))
                for kind in PII_KINDS
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike("[$€£#] ?$"),
        before.rlike(r"(?:[\w+/]|[0-9][.,:-]|[0-9]\) ?)\z"),
        after.rlike(r"^(?:[\w/]|[.,:-][0-9])"),
    ]
    return F.array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )
