import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    CORPUS_TABLES,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
)

# Synthetic test data, including the email address, IP address and phone number.
LICENSE_AND_PII_TEXT = "CC BY cc-by, the MIT\nLicense; write to a@b.example, 10.0.0.1 or +1 (202) 555-0143."


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def write_corpus(tmp_path_factory):
    """Return a factory that writes corpus tables with extra columns; omitted tables are empty."""

    def write(**tables) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, types in CORPUS_TABLES.items():
            extra_columns = {
                column: "string"
                for column in CONFLICTING_COLUMNS
                if column not in types
            }
            arrow_table = table(tables.get(name, []), **types, **extra_columns)
            pq.write_table(arrow_table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return write


@pytest.fixture(scope="session")
def odd_corpus(write_corpus):
    """Write a corpus with nulls in every column, duplicate rows and IDs, and empty and long texts."""
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 15)
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{generate_text(rng, 20_000)} {benchmark_text}"),
        (2, LICENSE_AND_PII_TEXT),
        (2, LICENSE_AND_PII_TEXT),
    ]
    return write_corpus(
        documents=[
            (*doc, rng.choice(["en", None]), rng.choice(["a", None]), None)
            for doc in docs
        ],
        benchmark=[
            (10, benchmark_text),
            (9, benchmark_text),
            (9, "one"),
            (None, "least id"),
            (3, None),
            (4, "?"),
        ],
        labels=[
            (1, 1, 0),
            (2, None, 1),
            (2, 0, None),
            (None, 1, 1),
            (900, 0, 1),
            (77, 1, 0),
        ],
        conversations=[
            (1, 0, "user", None),
            (1, 0, None, "x"),
            (None, None, "assistant", "</s>"),
        ],
    )
