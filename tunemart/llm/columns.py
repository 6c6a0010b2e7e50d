"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def document_key() -> Column:
    """Build a key that identifies documents and sorts them by id (nulls last), then by text hash.

    Rows with the same id and text share a key. It is never null, so it is safe as a join key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
