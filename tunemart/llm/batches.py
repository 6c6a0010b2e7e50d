"""Executor-side helpers for sharding and tokenizing Arrow batches of UTF-8 text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
SHARD_BYTES = 2 << 20


class WordBatch(NamedTuple):
    """The words from a batch of texts, in order, with the source text index of each word."""

    values: pa.Array
    owners: np.ndarray


def shards(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `shard_bytes` plus one text, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, shard_starts = np.unique(
        (np.cumsum(sizes) - sizes) // shard_bytes, return_index=True
    )
    for start, end in zip(shard_starts, [*shard_starts[1:], len(texts)]):
        yield texts[start:end]


def normalise_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of translated, space-terminated texts and the end offset of each."""
    data = b" ".join([*texts.to_pylist(), b""]).translate(translation_table)
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    return np.frombuffer(data, np.uint8), end_offsets


def tokenize_words(texts: pa.Array) -> WordBatch:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, text_ends = normalise_bytes(texts, NORMALISATION_TABLE)
    word_mask = data != SPACE
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    words = split_at_offsets(data[word_mask], np.append(0, np.cumsum(ends - starts)))
    return WordBatch(words, np.repeat(np.arange(len(texts)), word_counts))


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte strings between consecutive offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Return one list per group ID from 0 to `n_groups` - 1. `group_ids` must be sorted ascending."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(sizes) - sizes))[range_indices],
    )
