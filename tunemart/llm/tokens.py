"""Tokenization with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# GPT-2-style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Much longer whitespace runs overflow the regex engine's stack, so they are encoded in chunks.
_MAX_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class Tokenizer:
    """Encodes UTF-8 texts, appending an end-of-text token (id = last rank + 1) to each."""

    rank_file: Broadcast[bytes]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load and broadcast a tiktoken rank file, by default `DEFAULT_VOCABULARY` in $TOKENIZER_DIR."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(spark.sparkContext.broadcast(file.read_bytes()))

    def count(self, text: Column) -> Column:
        return self._map(text, len, "long", pa.int64())

    def encode(self, text: Column) -> Column:
        return self._map(text, list, "array<int>", pa.list_(pa.int32()))

    def _map(
        self,
        text: Column,
        postprocess: Callable,
        return_type: str,
        arrow_type: pa.DataType,
    ) -> Column:
        rank_file = self.rank_file

        @F.arrow_udf(return_type)
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _build_encoder(rank_file.value)
            for texts in batches:
                yield pa.array(
                    (postprocess(encode(text.as_py())) for text in texts), arrow_type
                )

        return tokenize(text)


def _build_encoder(rank_file: bytes) -> Callable[[bytes], list[int]]:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: bytes) -> list[int]:
        tokens = []
        for chunk in _split_text(text.decode(errors="replace")):
            tokens += encoding.encode_ordinary(chunk)
        tokens.append(len(ranks))
        return tokens

    return encode


def _split_text(text: str) -> Iterator[str]:
    start = 0
    if len(text) > _MAX_WHITESPACE_RUN:
        for whitespace in re.finditer(rf"\s{{1,{_MAX_WHITESPACE_RUN}}}", text):
            if len(whitespace[0]) == _MAX_WHITESPACE_RUN:
                yield text[start : whitespace.end()]
                start = whitespace.end()
    yield text[start:]
