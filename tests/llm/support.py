"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

CORPUS_TABLES = {
    "documents": dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    ),
    "benchmark": dict(item_id="int64", text="string"),
    "labels": dict(doc_id="int64", quality="int32", toxic="int32"),
    "conversations": dict(conv_id="int64", turn="int64", role="string", text="string"),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc host kept overlap more fingerprint leader count removed changed lines spans features "
    "candidates score length shard part turns place best scan n_words toxic join_salt"
).split()

EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (903, "One"),
    (903, "Another text under the same id, and it has a few more words than ten."),
    (None, "No id. ÉCOLE İstanbul ΟΔΟΣ \U0001f600\u00a0x \u2028 a_b\x00c"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], **types: str) -> DataFrame:
    return spark.createDataFrame(table(rows, **types))


def table(rows: Iterable[tuple], **types: str) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that must not affect results."""
    return add_conflicting_columns(
        create_df(spark, rows, doc_id="int64", text="string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    dotted_map_col = F.create_map(F.lit(1), F.lit(2)).alias("a.b")
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS), dotted_map_col
    )


def assert_columns_preserved(result_df: DataFrame, source_df: DataFrame) -> None:
    assert result_df.dtypes == source_df.dtypes
    assert set(result_df.select(*CONFLICTING_COLUMNS).collect()) <= {
        tuple(CONFLICTING_COLUMNS)
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))
