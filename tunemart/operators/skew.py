"""Hot key detection, so that only skewed keys incur the cost of being split across tasks."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
# A rare key can appear in the sample this many times by chance.
_SAMPLE_NOISE_COUNT = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of `keys`, identified by hash.

    `ways` maps each hash to its number of splits, and `rows` is the estimated total row count of
    the hot keys. The choice of hot keys affects only how work is partitioned, never the result.
    """

    keys: Sequence[str]
    ways: dict[int, int]
    rows: float

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Sample `df` to find all keys that exceed a quarter of an average shuffle partition.

        Their number is at most four times the partition count. Each split count is a power of two.
        """
        max_hot_keys = 4 * get_shuffle_partitions(df.sparkSession)
        sample = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
        counts = sample.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
        top_counts = dict(counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
        split_size = top_counts.pop(None, 0) / max_hot_keys
        threshold = max(split_size, _SAMPLE_NOISE_COUNT)
        hot_counts = {
            key: count for key, count in top_counts.items() if count > threshold
        }
        splits = {
            key: 1 << math.ceil(math.log2(count / split_size))
            for key, count in hot_counts.items()
        }
        return cls(keys, splits, sum(hot_counts.values()) / SAMPLE_FRACTION)

    def is_listed(self) -> Column:
        return self._is_among(list(self.ways))

    def ways_of_row(self) -> Column:
        """Return the number of splits for a row's key, or 1 if it is not a hot key."""
        by_splits = defaultdict(list)
        for key_hash, splits in self.ways.items():
            by_splits[splits].append(key_hash)
        cases = (
            F.when(self._is_among(hashes), splits)
            for splits, hashes in by_splits.items()
        )
        return F.when(self.is_listed(), F.coalesce(*cases, F.lit(1))).otherwise(1)

    def _is_among(self, hashes: list[int]) -> Column:
        hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in self.keys)})"
        literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
        return F.expr(f"{hash_expr} IN ({literals})" if hashes else "false")
