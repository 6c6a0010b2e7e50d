"""Render conversations as training text that is guaranteed to parse back into the same turns.

    conversation = "<s>" turn*
    turn         = "[SYS]" text "[/SYS]" | "[INST]" text "[/INST]" | "[RESP]" text "</s>"
                 | "[ROLE]" text "[/ROLE]" text "[/TURN]"

Text containing one of these control strings could inject a turn or shift the loss mask. Each
rendered conversation is therefore parsed and compared with its source, and the escape level is
raised until they match. Escaping inserts a backslash after the first character of a control string.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.arrays import let, exclusive_scan
from tunemart.llm.columns import text_or_empty
from tunemart.operators.joins import lookup_join, materialise_for_size_estimate
from tunemart.operators.ranking import number_rows
from tunemart.storage.scratch import materialize

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", "</s>"),
}
# Markers for any other role: before the role name, between the name and text, and after the text.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)
_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_TEXT_PATTERN = rf"((?:[^<\[]++|(?!{_CONTROL_PATTERN})[<\[])*+)"
_TURN_PATTERNS = [
    _TEXT_PATTERN.join(map(re.escape, pair)) for pair in ROLE_MARKERS.values()
]
_CUSTOM_TURN_PATTERN = _TEXT_PATTERN.join(map(re.escape, CUSTOM_ROLE_MARKERS))
_NEXT_TURN_PATTERN = rf"\G(?:{'|'.join([*_TURN_PATTERNS, _CUSTOM_TURN_PATTERN])})"


def _control_start_pattern(infix: str) -> str:
    """Build a regex matching a control string's first character when `infix` and the rest follow."""
    return "|".join(
        f"{re.escape(x[0])}(?={infix}{re.escape(x[1:])})" for x in CONTROL_STRINGS
    )


# Level 0 escapes nothing, level 1 control strings, and level 2 also text that already looks escaped.
_ESCAPE_LEVELS = (None, _control_start_pattern(""), _control_start_pattern(r"\\*+"))
_ESCAPE_PATTERN = "({})".format(_control_start_pattern(r"\\++")) + r"\\"


def format_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render turns (conv_id, turn, role, text) as training examples.

    Returns conv_id, part, n_parts, text, loss_spans and escape_level. loss_spans (start, end; in
    code points) cover exactly the assistant's text. Conversations are split into zero-indexed parts
    of up to `turns_per_part` turns. Each part is a standalone example, so no task has to hold a
    very long conversation in full.

    A null text or role is treated as empty. Null turn numbers sort last, and rows with a null
    conv_id form one conversation. Ties on turn number are broken by role, then text; duplicate rows
    are kept. Text is never truncated, and invalid UTF-8 is replaced with U+FFFD. Other columns are
    ignored, and empty input produces empty output.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("number"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    keyed_df = turns.select(F.struct("conv_id").alias("chat"), turn.alias("turn"))
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    parts_df = (
        _assign_parts(keyed_df, turns_per_part)
        .groupBy("chat", "part", "n_parts")
        .agg(sorted_turns)
    )
    source = F.transform("turns", lambda x: _turn_struct(x["role"], x["text"]))
    rendered = F.inline(F.array(let(source, _render_with_minimal_escaping)))
    return parts_df.select("chat.conv_id", "part", "n_parts", rendered)


def parse_turns(text: Column) -> Column:
    """Parse rendered text into unescaped (role, text) turns, or null if it violates the grammar."""

    def parse_turn(turn: Column) -> Column:
        def parse_as_role(role: str, opening: str, closing: str) -> Column:
            body = unescape(_strip_markers(turn, opening, closing))
            return F.when(turn.startswith(opening), _turn_struct(F.lit(role), body))

        role_cases = (parse_as_role(role, *pair) for role, pair in ROLE_MARKERS.items())
        custom_role, body = (
            unescape(F.regexp_extract(turn, _CUSTOM_TURN_PATTERN, group))
            for group in (1, 2)
        )
        return F.coalesce(*role_cases, _turn_struct(custom_role, body))

    def validate_and_parse(turns: Column) -> Column:
        is_full_match = F.concat(F.lit(BOS_TOKEN), F.array_join(turns, "")) == text
        return F.when(is_full_match, F.transform(turns, parse_turn))

    return let(
        F.regexp_extract_all(
            _strip_markers(text, BOS_TOKEN, ""), F.lit(_NEXT_TURN_PATTERN), 0
        ),
        validate_and_parse,
    )


def unescape(text: Column) -> Column:
    """Unescape control strings, skipping the regex in the common case of text with no backslash."""

    def unescape_if_needed(body: Column) -> Column:
        return F.when(
            body.contains("\\"), F.regexp_replace(body, _ESCAPE_PATTERN, "$1")
        ).otherwise(body)

    return let(text, unescape_if_needed)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts using a distributed sort; assign all others to part 0."""
    long_chats_df = materialize(
        df.groupBy("chat").count().filter(F.col("count") > turns_per_part), "long_chats"
    )
    single_part_exprs = ("*", "0L AS part", "1L AS n_parts")
    if long_chats_df.isEmpty():
        return df.selectExpr(*single_part_exprs)
    numbered_df = number_rows(
        lookup_join(df, long_chats_df, ["chat"], "inner"), ["chat", "turn"], "place"
    )
    starts_df = materialise_for_size_estimate(
        numbered_df.groupBy("chat").agg(F.min("place").alias("start"))
    )
    split_df = lookup_join(numbered_df, starts_df, ["chat"]).selectExpr(
        "chat",
        "turn",
        f"(place - start) DIV {turns_per_part}",
        f"(count - 1) DIV {turns_per_part} + 1",
    )
    return (
        lookup_join(df, long_chats_df, ["chat"], "left_anti")
        .selectExpr(*single_part_exprs)
        .union(split_df)
    )


def _render_with_minimal_escaping(source: Column) -> Column:
    """Render the turns at the lowest escape level that round-trips."""

    def try_render(level: int) -> Column:
        def check_round_trip(rendered: Column) -> Column:
            return F.when(parse_turns(rendered["text"]) == source, rendered)

        wrapped_turns = F.transform(source, lambda turn: _wrap_turn(turn, level))
        return let(
            let(wrapped_turns, lambda turns: _render_turns(turns, level)),
            check_round_trip,
        )

    attempts = map(try_render, range(len(_ESCAPE_LEVELS)))
    return F.coalesce(
        *attempts, F.raise_error("a conversation does not survive its round trip")
    )


def _wrap_turn(turn: Column, level: int) -> Column:
    """Build a struct of a turn's opening marker, escaped body, closing marker and training flag."""

    def escape(text: Column) -> Column:
        pattern = _ESCAPE_LEVELS[level]
        return F.regexp_replace(text, pattern, r"$0\\") if pattern else text

    def get_marker(index: int, default: Column) -> Column:
        role_cases = (
            F.when(turn["role"] == role, pair[index])
            for role, pair in ROLE_MARKERS.items()
        )
        return F.coalesce(*role_cases, default)

    role_start, role_end, turn_end = map(F.lit, CUSTOM_ROLE_MARKERS)
    return F.struct(
        get_marker(0, F.concat(role_start, escape(turn["role"]), role_end)).alias(
            "opening"
        ),
        escape(turn["text"]).alias("body"),
        get_marker(1, turn_end).alias("closing"),
        (turn["role"] == TRAINED_ROLE).alias("trained"),
    )


def _render_turns(turns: Column, level: int) -> Column:
    def build_loss_spans(offsets: Column) -> Column:
        def build_span(turn: Column, offset: Column) -> Column:
            start = len(BOS_TOKEN) + offset + F.length(turn["opening"])
            end = start + F.length(turn["body"])
            return F.when(
                turn["trained"], F.struct(start.alias("start"), end.alias("end"))
            )

        return F.filter(
            F.zip_with(turns, offsets, build_span), lambda span: span.isNotNull()
        )

    texts = F.transform(
        turns, lambda x: F.concat(x["opening"], x["body"], x["closing"])
    )
    offsets = exclusive_scan(
        F.transform(texts, lambda text: F.length(text)), lambda a, b: a + b
    )
    return F.struct(
        F.concat(F.lit(BOS_TOKEN), F.array_join(texts, "")).alias("text"),
        build_loss_spans(offsets).alias("loss_spans"),
        F.lit(level).alias("escape_level"),
    )


def _strip_markers(text: Column, opening: str, closing: str) -> Column:
    """Strip the opening and closing markers, slicing by bytes to avoid counting characters."""
    prefix_bytes = len(opening.encode())
    suffix_bytes = len(closing.encode())
    body_bytes = F.octet_length(text) - (prefix_bytes + suffix_bytes)
    return F.substr(text.cast("binary"), F.lit(prefix_bytes + 1), body_bytes).cast(
        "string"
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
