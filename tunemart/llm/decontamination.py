"""Detect benchmark contamination using suffix arrays built over the training corpus.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
benchmark suffix is binary-searched in every shard, giving the full length and position of each
exact match. The search needs no shuffle, so duplicates cause no data skew.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.conversion import with_column_evaluated_once
from tunemart.llm.batches import (
    SHARD_BYTES,
    expand_ranges,
    tokenize_words,
    group_into_lists,
    shards,
    to_struct_array,
)
from tunemart.llm.columns import document_key, text_bytes, row_struct
from tunemart.llm.suffix_array import SuffixArray
from tunemart.operators.frames import union_all
from tunemart.operators.joins import lookup_join
from tunemart.storage.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_BenchmarkItem = tuple[str | None, bytes]
_ARRAY_FIELDS = ("spans", "matches")
_OVERLAP_SCHEMA = """struct<
    n_words: long,
    spans: array<struct<start: long, end: long>>,
    matches: array<struct<item_id: string, length: long, doc_start: long, item_start: long>>>"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find benchmark overlaps, returning doc_id, n_words, spans and matches for each row of `docs`.

    A match is at least `window_words` consecutive words of a benchmark item, or the whole of a
    shorter item. `spans` (start, end) cover every matched word and may overlap if the benchmark
    has multiple blocks. `matches` (item_id as a string, length, doc_start, item_start) holds the
    longest match per item, with ties broken by earliest position. Word offsets are zero-based.

    Null and empty texts have no words or matches. Text is never truncated. Duplicate rows and null
    or duplicate ids each produce an output row. Benchmark items are deduplicated, and those without
    an id are reported with a null item_id. Other columns are ignored. An empty benchmark produces
    empty arrays, and empty `docs` produces empty output.

    Args:
        benchmark: DataFrame with item_id and text columns.
        block_bytes: Maximum bytes of benchmark text per broadcast, unless a single item is larger.
            Each additional block rescans the corpus and materialises only its matches.
        shard_bytes: Bytes of training text per suffix array. Each shard is searched for an entire
            block, so the block's size is used instead if it is larger.
    """
    texts_df = docs.select("doc_id", "text")
    overlaps_df = _with_overlaps(
        texts_df, benchmark, window_words, block_bytes, shard_bytes
    )
    return overlaps_df.select("row.doc_id", "overlap.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_overlaps` finds a match, preserving all columns."""
    overlaps_df = _with_overlaps(
        docs, benchmark, window_words, block_bytes, shard_bytes
    )
    return overlaps_df.filter(F.size("overlap.spans") == 0).select("row.*")


def summarise_item_overlaps(overlaps: DataFrame) -> DataFrame:
    """Aggregate `find_overlaps` output into the match count and longest match per benchmark item.

    Ties are broken by lowest doc_id.
    """
    matches_df = overlaps.select("doc_id", F.inline("matches"))
    match_struct = F.struct("length", "doc_id", "doc_start", "item_start")
    longest_match = F.min_by(
        match_struct, F.struct(-F.col("length"), F.col("doc_id").isNull(), match_struct)
    )
    summary_df = matches_df.groupBy("item_id").agg(
        F.count("*").alias("n_matches"), longest_match.alias("top")
    )
    return summary_df.select("item_id", "n_matches", "top.*")


def _with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Return each input `row` with its `overlap` combined across all benchmark blocks."""
    blocks = map(
        docs.sparkSession.sparkContext.broadcast,
        _iter_benchmark_blocks(benchmark, block_bytes),
    )
    first_overlap = _compute_block_overlap(
        next(blocks), window_words, shard_bytes
    ).alias("overlap")
    remaining_dfs = [
        _materialise_block_matches(docs, block, window_words, shard_bytes)
        for block in blocks
    ]
    if not remaining_dfs:
        return docs.select(row_struct(), first_overlap)

    agg_exprs = (
        F.sort_array(F.flatten(F.collect_list(name))).alias(name)
        for name in _ARRAY_FIELDS
    )
    merged_df = materialize(
        union_all(remaining_dfs).groupBy("doc").agg(*agg_exprs), "matches"
    )
    joined_df = lookup_join(
        docs.select(row_struct(), document_key().alias("doc"), first_overlap),
        merged_df,
        ["doc"],
    )
    array_cols = (
        F.concat(f"overlap.{x}", F.coalesce(x, F.array())).alias(x)
        for x in _ARRAY_FIELDS
    )
    return joined_df.select(
        "row", F.struct("overlap.n_words", *array_cols).alias("overlap")
    )


def _materialise_block_matches(
    docs: DataFrame,
    block: Broadcast[list[_BenchmarkItem]],
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Materialise doc, spans and matches for documents matching a block, then destroy its broadcast."""
    keyed_df = docs.select(document_key().alias("doc"), "text")
    overlaps_df = with_column_evaluated_once(
        keyed_df, _compute_block_overlap(block, window_words, shard_bytes), "overlap"
    )
    matched_df = overlaps_df.filter(F.size("overlap.spans") > 0).select(
        "doc", "overlap.*"
    )
    materialised_df = materialize(matched_df.dropDuplicates(["doc"]), "matches")
    block.destroy()
    return materialised_df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[_BenchmarkItem]]:
    """Yield one or more blocks of distinct items, fetching one partition at a time."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes()
    ).distinct()
    block, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_size = len(text) + len(item_id or "")
        if block and size + item_size > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += item_size
    yield block


def _compute_block_overlap(
    block: Broadcast[list[_BenchmarkItem]], window_words: int, shard_bytes: int
) -> Column:
    @F.arrow_udf(_OVERLAP_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _BenchmarkBlock(block.value, window_words)
        shard_size = max(shard_bytes, sum(len(text) for _, text in block.value))
        for texts in batches:
            yield pa.concat_arrays(
                [_TrainingShard(x).overlap(items) for x in shards(texts, shard_size)]
            )

    return search_shards(text_bytes())


class _ConcatenatedTexts:
    """Texts concatenated into one word sequence, with a terminator position after each text."""

    def __init__(self, texts: pa.Array):
        words = tokenize_words(texts)
        self.encoded = words.values.dictionary_encode()
        self.n_words = np.bincount(words.owners, minlength=len(texts))
        self.owners = np.repeat(np.arange(len(texts)), self.n_words + 1)
        self.firsts = np.cumsum(self.n_words + 1) - self.n_words - 1
        self.word_positions = np.arange(len(words.owners)) + words.owners

    def within_text(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.firsts[self.owners[positions]]


class _BenchmarkBlock(_ConcatenatedTexts):
    """A tokenized block of benchmark items."""

    def __init__(self, block: list[_BenchmarkItem], window_words: int):
        super().__init__(pa.array([text for _, text in block], pa.binary()))
        self.ids = pa.array([item_id for item_id, _ in block], pa.string())
        self.shortest_match = np.minimum(self.n_words, window_words)[self.owners]


class _TrainingShard(_ConcatenatedTexts):
    """A shard of training texts. Symbol n terminates text n; word symbols are numbered after those."""

    def overlap(self, items: _BenchmarkBlock) -> pa.Array:
        starts, item_starts, lengths = self._matches(items)
        return to_struct_array(
            n_words=self.n_words,
            spans=self._spans(starts, lengths),
            matches=self._longest(items, starts, item_starts, lengths),
        )

    def _matches(self, items: _BenchmarkBlock) -> np.ndarray:
        """Return the shard offset, benchmark block offset and length of maximal exact matches."""
        first_word_symbol = len(self.n_words)
        symbols = self.owners.copy()
        symbols[self.word_positions] = (
            self.encoded.indices.to_numpy() + first_word_symbol
        )
        symbol_lookup = pc.add(
            pc.index_in(items.encoded.dictionary, self.encoded.dictionary),
            first_word_symbol,
        )
        query = np.full(len(items.owners), -1)
        query[items.word_positions] = (
            symbol_lookup.fill_null(-1).take(items.encoded.indices).to_numpy()
        )

        index = SuffixArray(symbols, depth=items.n_words.max(initial=0))
        matches = [np.empty((3, 0), np.int64)]
        for length, query_starts, lows, highs in index.search(query):
            hits = np.flatnonzero(
                (lows < highs) & (length >= items.shortest_match[query_starts])
            )
            if not len(hits):
                continue
            # Deduplicate hits: repeated text within an item matches the same suffix array range.
            ranges = np.stack(
                [items.owners[query_starts[hits]], lows[hits], highs[hits]]
            )
            hits = hits[np.unique(ranges, axis=1, return_index=True)[1]]
            hit_indices, suffix_ranks = expand_ranges(lows[hits], highs[hits])
            starts = index.order[suffix_ranks]
            item_starts = query_starts[hits][hit_indices]
            is_left_maximal = symbols[starts - 1] != query[item_starts - 1]
            matches.append(
                np.stack([starts, item_starts, np.full_like(starts, length)])[
                    :, is_left_maximal
                ]
            )
        return np.concatenate(matches, axis=1)

    def _spans(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        size = len(self.owners)
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + lengths, minlength=size
        )
        bounds = np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False))
        spans = to_struct_array(
            start=self.within_text(bounds[::2]), end=self.within_text(bounds[1::2])
        )
        return group_into_lists(spans, self.owners[bounds[::2]], len(self.n_words))

    def _longest(
        self,
        items: _BenchmarkBlock,
        starts: np.ndarray,
        item_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> pa.Array:
        pair_keys = self.owners[starts] * len(items.ids) + items.owners[item_starts]
        order = np.lexsort((item_starts, starts, -lengths, pair_keys))
        best = order[np.diff(pair_keys[order], prepend=-1) != 0]
        matches = to_struct_array(
            item_id=items.ids.take(items.owners[item_starts[best]]),
            length=lengths[best],
            doc_start=self.within_text(starts[best]),
            item_start=items.within_text(item_starts[best]),
        )
        return group_into_lists(matches, self.owners[starts[best]], len(self.n_words))
