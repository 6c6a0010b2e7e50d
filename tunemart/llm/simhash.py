"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before comparison, so exact duplicates add no search cost. Pigeonring
filtering finds similar pairs among the distinct fingerprints, and each connected component of the
resulting graph is a near-duplicate group.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.columns import document_key, text_bytes, row_struct
from tunemart.llm.pigeonring import find_hamming_pairs
from tunemart.operators.graphs import connected_components
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import top_n_per_group
from tunemart.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash fingerprint as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. component_id is
    the minimum doc_id in the row's connected component, including its own.

    Null and empty texts have fingerprint 0, which is matched like any other. Texts are never
    truncated. Duplicate rows and rows with null or duplicate ids are each returned; component_id
    is null only if every id in the group is null. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    grouped = _with_canonical_keys(docs, shingle_words, max_distance)
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all original columns.

    The row with the minimum doc_id is kept. Ties are broken by text hash, then by the row's JSON
    representation, both ascending.
    """
    grouped = _with_canonical_keys(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        "doc", (F.col("doc") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"), "surplus")
    keyed_rows = docs.select(row_struct(), document_key().alias("doc"))
    unique_rows = lookup_join(
        keyed_rows, duplicate_keys.select("doc"), ["doc"], "left_anti", skew_of=grouped
    )
    tied_canonical_keys = duplicate_keys.filter("leads").select("doc")
    if tied_canonical_keys.isEmpty():
        return unique_rows.select("row.*")
    tied_rows = lookup_join(
        keyed_rows, tied_canonical_keys, ["doc"], "left_semi", skew_of=grouped
    )
    deduplicated = top_n_per_group(tied_rows, ["doc"], [F.to_json("row")], 1)
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key `doc`, fingerprint, and its group's canonical (minimum) key `leader`."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed = docs.select(document_key(), compute_fingerprints(text_bytes())).toDF(
        "doc", "fingerprint"
    )
    hashed = materialize(hashed, "fingerprints")
    by_fingerprint = hashed.groupBy("fingerprint").agg(
        F.min("doc").alias("first"), F.count("*").alias("n")
    )
    distinct = materialize(by_fingerprint, "distinct")
    components = connected_components(find_hamming_pairs(distinct, max_distance))

    # Most groups are singletons, which need no entry in the canonical key lookup.
    members = (
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    members = materialize(members, "members")
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("leader"))
    key_lookup = lookup_join(members, canonical_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    joined = lookup_join(hashed, materialize(key_lookup, "leaders"), ["fingerprint"])
    return joined.withColumn("leader", F.coalesce("leader", "doc"))
