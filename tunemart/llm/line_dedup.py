"""Corpus-wide deduplication of repeated line sequences ("runs") using winnowing.

A window is a run long enough to remove: `min_lines` lines, or fewer lines with at least `min_words`
words. The minimum line hash in each window is its fingerprint, so duplicate runs are guaranteed to
share one (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Only fingerprints are shuffled.
Each occurrence is joined only to the earliest occurrence of its fingerprint, avoiding an all-pairs
join, and the match is extended line by line in both directions. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.arrays import index_range, let
from tunemart.functions.conversion import with_column_evaluated_once
from tunemart.llm.columns import (
    ASCII_WHITESPACE,
    WORD_PATTERN,
    document_key,
    row_struct,
    text_or_empty,
)
from tunemart.operators.joins import shuffle_hash_lookup_join
from tunemart.storage.scratch import materialize

MIN_LINES = 3
MIN_WORDS = 50


def dedupe_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return doc_id, the deduplicated text, n_removed_lines and removed_runs for each row.

    A line is removed if it belongs to a run of at least `min_lines` lines or `min_words` words that
    also starts earlier, either in a document with a lower id or in the same document. Lines are
    trimmed and compared by 64-bit hash. Blank lines do not count toward a run or interrupt it.
    removed_runs lists first_line and last_line as zero-based line numbers in the original text.

    Null and empty texts are unchanged, and long texts are never truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with identical id and text count as
    one document: each is returned with the same result. Other columns are ignored. Empty input
    produces empty output.
    """
    return _with_removed_line_numbers(
        docs.select("doc_id", "text"), min_lines, min_words
    ).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        F.size("removed").cast("long").alias("n_removed_lines"),
        let(F.col("removed"), _to_line_ranges).alias("removed_runs"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate text as in `dedupe_lines`, preserving all columns of `docs`.

    Documents that lose all their words are dropped. If present, n_chars is updated for changed rows.
    """
    is_changed = F.size("removed") > 0
    deduped_df = _with_removed_line_numbers(docs, min_lines, min_words).select(
        "row",
        is_changed.alias("changed"),
        F.explode(F.array(_remaining_text())).alias("text"),
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(F.col("changed"), length).otherwise(row["n_chars"])
        )
    filtered_df = deduped_df.filter(
        ~F.col("changed") | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def find_duplicate_runs(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return overlapping matches (doc, first_line, last_line) covering all repeats of earlier runs.

    A match extends up to `min_lines` - 1 lines on either side of its fingerprint. Longer runs have
    a fingerprint in every window, so their matches combine to cover the whole run.

    A common line may first occur in a different context from the duplicated run. Windows that do
    not match the earliest occurrence get a second pass, joined on fingerprint and window content.
    """
    if min_lines < 2:
        raise ValueError(
            "a run has two lines or more; min_words decides about single lines"
        )
    radius = min_lines - 1
    seeds = _select_fingerprints(lines, radius, min_words)
    first_pass_df = materialize(
        _extend_from_earliest(seeds, ["fingerprint"], radius), "matched"
    )

    unmatched_windows = F.filter("windows", lambda window: ~_is_matched(window))
    unmatched_df = first_pass_df.withColumn("window", F.explode(unmatched_windows))
    before = F.col("window.before")
    after = F.col("window.after")
    content_hash = F.xxhash64(
        F.slice("hashes", radius + 1 - before, before + after + 1)
    )
    retry_seeds = unmatched_df.withColumns(
        {"windows": F.array("window"), "content": content_hash}
    )
    second_pass_df = _extend_from_earliest(
        retry_seeds, ["fingerprint", "content"], radius
    )

    matches = first_pass_df.unionByName(second_pass_df.select(*first_pass_df.columns))
    return matches.filter(F.exists("windows", _is_matched)).select(
        "doc",
        F.col("numbers")[radius - F.col("same_before")].alias("first_line"),
        F.col("numbers")[radius + F.col("same_after")].alias("last_line"),
    )


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each row's `doc` key and the number, hash and word count of its `lines` with words."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(ASCII_WHITESPACE))).alias("hash"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
        )

    lines = F.filter(
        F.transform(F.split(text_or_empty(), "\n"), to_line_struct),
        lambda x: x["words"] > 0,
    )
    return docs.select(document_key().alias("doc"), lines.alias("lines"))


def _select_fingerprints(lines: DataFrame, radius: int, min_words: int) -> DataFrame:
    """Return one row per line that has the minimum hash in one or more `windows`.

    Ties go to the last line. `hashes` and `numbers` cover the line and `radius` lines on each side.
    """
    offsets = range(-radius, radius + 1)
    contexts = F.transform(
        "lines", lambda _, i: F.array(*(F.get("lines", i + x) for x in offsets))
    )
    line_at = {offset: F.col("near")[radius + offset] for offset in offsets}
    line_hash = line_at[0]["hash"]

    def emit_window_if_minimum(before: int, after: int) -> Column:
        conditions = [
            line_hash <= line_at[offset]["hash"] for offset in range(-before, 1)
        ]
        conditions += [
            line_hash < line_at[offset]["hash"] for offset in range(1, after + 1)
        ]
        if before + after < radius:
            n_words = reduce(
                add, (line_at[offset]["words"] for offset in range(-before, after + 1))
            )
            conditions.append(n_words >= min_words)
        window = F.struct(F.lit(before).alias("before"), F.lit(after).alias("after"))
        return F.when(reduce(and_, conditions), F.array(window)).otherwise(F.array())

    window_bounds = [
        (before, after)
        for before in range(radius + 1)
        for after in range(radius + 1 - before)
    ]
    windows = F.concat(*(emit_window_if_minimum(*bounds) for bounds in window_bounds))
    positions = lines.select("doc", F.explode(contexts).alias("near"))
    return (
        with_column_evaluated_once(positions, windows, "windows")
        .filter(F.size("windows") > 0)
        .select("doc", line_hash, "near.hash", "near.number", "windows")
        .toDF("doc", "fingerprint", "hashes", "numbers", "windows")
    )


def _extend_from_earliest(
    seeds: DataFrame, join_keys: Sequence[str], radius: int
) -> DataFrame:
    """Return each key's later occurrences, with counts of adjacent lines matching its earliest."""
    position = F.struct("doc", F.col("numbers")[radius].alias("number"), "hashes")
    key_stats = seeds.groupBy(*join_keys).agg(
        F.min(position).alias("earliest"), F.count("*").alias("n")
    )
    duplicate_keys = materialize(key_stats.filter("n > 1").drop("n"), "earliest")
    repeats = shuffle_hash_lookup_join(
        seeds, duplicate_keys, join_keys, "inner"
    ).filter(position > F.col("earliest"))

    def count_matching_lines(direction: int) -> Column:
        indices = (radius + direction * offset for offset in range(1, radius + 1))
        matches = (F.col("hashes")[i] == F.col("earliest.hashes")[i] for i in indices)
        mismatch_offsets = (
            F.when(~is_match.eqNullSafe(True), count)
            for count, is_match in enumerate(matches)
        )
        return F.coalesce(*mismatch_offsets, F.lit(radius))

    extended_df = repeats.withColumns(
        {"same_before": count_matching_lines(-1), "same_after": count_matching_lines(1)}
    )
    return extended_df.drop("earliest")


def _is_matched(window: Column) -> Column:
    return (window["before"] <= F.col("same_before")) & (
        window["after"] <= F.col("same_after")
    )


def _with_removed_line_numbers(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return each input `row` with its `removed` line numbers in ascending order."""
    lines = materialize(hash_lines(docs), "lines")
    runs = find_duplicate_runs(lines, min_lines, min_words)
    line_numbers = runs.select(
        "doc", F.explode(F.sequence("first_line", "last_line")).alias("number")
    )
    removals = line_numbers.groupBy("doc").agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )
    rows = docs.select(row_struct(), document_key().alias("doc"))
    joined_df = shuffle_hash_lookup_join(
        rows, materialize(removals, "removals"), ["doc"], skew_of=lines
    )
    return joined_df.select("row", F.coalesce("removed", F.array()).alias("removed"))


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), F.col("removed"))
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    text = F.col("row.text")
    return F.when(
        F.size("removed") > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _to_line_ranges(numbers: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers, lambda x, i: ~F.get(numbers, i + step).eqNullSafe(x + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: F.struct(a.alias("first_line"), b.alias("last_line")),
    )
