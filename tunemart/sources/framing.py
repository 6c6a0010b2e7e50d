"""Frame and number the records of text files that Spark reads in independent splits.

Input DataFrames have the columns file_path, arrived_at, split_start (the byte offset of the split)
and raw_text, with the rows of each split in file order.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.arrays import array_sum, index_range, let, exclusive_scan
from tunemart.operators.constraints import RAW_TEXT
from tunemart.operators.ordered import OrderedGroups
from tunemart.storage.scratch import materialize

# Matches an opening brace followed by a key. If the brace were inside a string, the quote would
# close that string and be followed by one of , : } ] and then a value or another terminator.
# Any other quote starts a key, so the brace is structural.
_BEGINS_WITH_KEY = r'^\{\s*+"(?!\s*+(?:[,:]\s*+(?:["\[\d-]|true|false|null|\z)|[}\]]\s*+(?:[,}\]]|\z)))'
_BEFORE_NESTED_VALUE = (":", "[", ",")


def split_lines(files_df: DataFrame) -> DataFrame:
    """Split whole files into numbered lines, using the same delimiters as Spark's line reader."""
    content = F.regexp_replace(RAW_TEXT, r"^\uFEFF|(?:\r\n|\r|\n)\z", "")
    lines = F.posexplode(F.split(content, r"\r\n|\r|\n")).alias("line_no", "line")
    return files_df.select("*", lines).selectExpr(
        f"* EXCEPT ({RAW_TEXT}, line_no, line)",
        "line_no + 1L AS line_no",
        f"line AS {RAW_TEXT}",
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based line_no that is consecutive across all splits of a file."""
    file_order = _file_order()
    numbered_df = file_order.annotate(
        _with_positions(lines_df), line_no=file_order.running_sum(F.lit(1))
    )
    return numbered_df.drop("position")


def assemble_objects(fragments_df: DataFrame) -> DataFrame:
    """Reassemble top-level JSON objects of any size from text split at every opening brace.

    Most record boundaries can be detected from local context: the brace is followed by a key and
    appears where no value is expected. Fragments are grouped between these boundaries, so no task
    has to scan a file from the start and a truncated object cannot absorb later ones. line_no is
    the record's 1-based position in its file; any text before the first brace is record 0.
    """
    file_order = _file_order()
    last_char = F.right(F.btrim(RAW_TEXT, F.lit(" \t\r\n")), F.lit(1))
    positioned_df = file_order.annotate(
        _with_positions(fragments_df), before=file_order.previous(last_char)
    )
    is_first = F.col("before").isNull()
    text = F.when(is_first, F.col(RAW_TEXT)).otherwise(F.concat(F.lit("{"), RAW_TEXT))
    expects_value = F.col("before").isin(*_BEFORE_NESTED_VALUE)
    is_boundary = is_first | (text.rlike(_BEGINS_WITH_KEY) & ~expects_value)
    flagged_df = materialize(
        positioned_df.withColumns({RAW_TEXT: text, "is_sure": is_boundary}), "pieces"
    )

    file_position = F.struct("split_start", "position")
    sorted_fragments = F.sort_array(F.collect_list(F.struct(file_position, RAW_TEXT)))[
        RAW_TEXT
    ]
    grouped_df = (
        file_order.annotate(
            flagged_df,
            start=file_order.running_max(F.when(F.col("is_sure"), file_position)),
        )
        .groupBy("file_path", "arrived_at", "start")
        .agg(sorted_fragments.alias("pieces"))
    )
    record_texts = F.when(F.size("pieces") == 1, F.col("pieces")).otherwise(
        _assemble_records(F.col("pieces"))
    )
    records_df = grouped_df.select(
        "file_path",
        "arrived_at",
        "start.*",
        F.posexplode(record_texts).alias("part", RAW_TEXT),
    )
    file_order = _file_order("part")
    return file_order.annotate(
        records_df, count=file_order.running_sum(F.lit(1))
    ).selectExpr("file_path", "arrived_at", "count - 1 AS line_no", RAW_TEXT)


def _assemble_records(fragments: Column) -> Column:
    """Concatenate an array of consecutive fragments into one string per record."""

    def build_records(start_indices: Column) -> Column:
        def build_record(start: Column, record_index: Column) -> Column:
            end = F.coalesce(F.get(start_indices, record_index + 1), F.size(fragments))
            return F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: fragments[i]), ""
            )

        return F.transform(start_indices, build_record)

    ends_in_brace = F.element_at(fragments, -1).rlike(r"\}\s*+\z")
    return let(
        let(
            _compute_depth_changes(fragments),
            lambda x: _find_record_starts(x, ends_in_brace),
        ),
        build_records,
    )


def _compute_depth_changes(fragments: Column) -> Column:
    """Return whether each fragment opens an object (`opens`) and its depth delta (`changes`).

    A brace is inside a string if an odd number of quotes separates it from the last brace that was
    followed by a key.
    """

    def count_quotes_since_last_key(quote_counts: Column) -> Column:
        counts_at_keys = F.zip_with(
            fragments,
            quote_counts,
            lambda x, n: n * x.rlike(_BEGINS_WITH_KEY).cast("int"),
        )
        return F.zip_with(
            quote_counts,
            exclusive_scan(counts_at_keys, F.greatest),
            lambda n, base: n - base,
        )

    def compute_depth_change(fragment: Column, quotes_before: Column) -> Column:
        in_string = (quotes_before % 2 == 1) & ~fragment.rlike(_BEGINS_WITH_KEY)
        delimiters = F.concat(
            F.when(in_string, '"').otherwise(""), _extract_delimiters(fragment)
        )
        opens_object = fragment.startswith("{") & ~in_string
        close_count = _count_occurrences(
            F.regexp_replace(delimiters, r'"[^"]*+"?', ""), "}"
        )
        return F.struct(
            opens_object.alias("opens"),
            (opens_object.cast("int") - close_count).alias("changes"),
        )

    quote_counts = exclusive_scan(
        F.transform(
            fragments, lambda x: _count_occurrences(_extract_delimiters(x), '"')
        ),
        add,
    )
    return F.zip_with(
        fragments, let(quote_counts, count_quotes_since_last_key), compute_depth_change
    )


def _find_record_starts(depth_changes: Column, ends_in_brace: Column) -> Column:
    """Return the indices of the first fragment and of those that open a top-level object.

    An object truncated right where a value was expected appears to contain the next object. So if
    a record is never closed, a complete object at its very end is treated as a separate record.
    """

    def find_start_indices(depth: Column) -> Column:
        object_starts = F.filter(
            index_range(F.size(depth_changes)), lambda i: depth_changes[i]["opens"]
        )
        top_level_starts = F.filter(object_starts, lambda i: depth["before"][i] <= 0)
        trailing_start = F.array_max(
            F.filter(object_starts, lambda i: depth["before"][i] == depth["final"])
        )
        extra_starts = F.array(
            F.lit(0), F.coalesce(F.when(ends_in_brace, trailing_start), F.lit(0))
        )
        return F.sort_array(F.array_union(top_level_starts, extra_starts))

    depths_before = exclusive_scan(depth_changes["changes"], add)
    final_depth = array_sum(depth_changes["changes"])
    return let(
        F.struct(depths_before.alias("before"), final_depth.alias("final")),
        find_start_indices,
    )


def _extract_delimiters(text: Column) -> Column:
    """Remove everything except unescaped quotes and closing braces."""
    return F.regexp_replace(text, r'(?s)\\.|[^"}\\]+', "")


def _file_order(*tiebreakers: str) -> OrderedGroups:
    return OrderedGroups(
        ["file_path"], ["position", *tiebreakers], slice_by=F.col("split_start")
    )


def _with_positions(df: DataFrame) -> DataFrame:
    """Materialize rows with their order in the split, as a re-read may split files differently."""
    return materialize(
        df.withColumn("position", F.monotonically_increasing_id()), "splits"
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))
