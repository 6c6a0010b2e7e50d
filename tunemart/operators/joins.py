"""Lookup joins that handle large dimensions and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.operators.frames import estimate_size_bytes, union_all
from tunemart.operators.skew import HotKeys
from tunemart.storage.scratch import materialize

SALT_COLUMN = "join_salt"
_KEY_HASH = "join_key_hash"
_FREQUENT_SAMPLE_FRACTION = 0.05
# On-disk size budget for the dimension rows of one frequent key.
_FREQUENT_KEY_BYTES = 128


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The cluster's `autoBroadcastJoinThreshold` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialise_for_size_estimate(summary: DataFrame) -> DataFrame:
    """Materialise an aggregate to get its actual size, unless it can already be broadcast."""
    return summary if can_broadcast(summary) else materialize(summary, "dimension")


@dataclass(frozen=True)
class Salting:
    """Salts hot keys to distribute their rows across several tasks of a shuffle join."""

    hot: HotKeys

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Salting:
        return cls(HotKeys.measure(df, keys))

    def salt(self, df: DataFrame) -> DataFrame:
        """Add the salt column to the large side. Null keys never match, so they can take any salt.

        The salt is derived from the input partition id, so identical rows are distributed as evenly
        as they were read. Unlike a random salt, it is deterministic across task retries.
        """
        has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in self.hot.keys))
        partition_id = F.spark_partition_id()
        salt = F.when(has_null_key, partition_id).otherwise(
            partition_id % self.hot.ways_of_row()
        )
        return df.withColumn(SALT_COLUMN, salt)

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row once for every possible salt value of its key."""
        salts = F.sequence(F.lit(0), self.hot.ways_of_row() - 1)
        return dimension.withColumn(SALT_COLUMN, F.explode(salts))


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    also: Column | None = None,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `df` to `dimension`, broadcasting a small dimension and otherwise salting hot keys.

    Without hot keys this is a plain join, which needs no shuffle if both sides are bucketed alike.

    Args:
        keys: Join keys, which must have the same types on both sides. Nulls never match.
        how: "left", "inner", "left_semi" or "left_anti".
        also: An additional join condition.
        skew_of: A DataFrame with the same key distribution as `df` that is cheaper to
            sample, such as the input of an earlier join.
    """
    if can_broadcast(dimension):
        return _join(df, F.broadcast(dimension), keys, how, also)
    return _salted_join(df, dimension, keys, how, also, skew_of)


def shuffle_hash_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` as a shuffle hash join.

    Intended for a narrow `lookup_df`, one row per key, that grows with `df` and so is never
    broadcast. Each task hashes its partition of `lookup_df`, which avoids sorting the wide side.
    """
    return _salted_join(df, lookup_df.hint("shuffle_hash"), keys, how, None, skew_of)


def versioned_lookup_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    as_of: tuple[str, str] | None = None,
) -> DataFrame:
    """Run a left `lookup_join` against a possibly skewed table with multiple versions per key.

    The versions of a hot key are distributed across tasks and joined to their rows separately. In
    the main join a placeholder replaces them, so that unmatched rows can still be identified.

    Args:
        as_of: A date column of `df` and one of `versions`. Later versions do not match.
    """
    also = F.col(as_of[0]) >= F.col(as_of[1]) if as_of else None
    if (
        can_broadcast(versions)
        or not (hot_keys := HotKeys.measure(versions, keys)).ways
    ):
        return _partial_broadcast_join(df, versions, keys, also)
    skewed = versions.filter(hot_keys.is_listed())
    unskewed = versions.filter(~hot_keys.is_listed())
    join_columns = [*keys, as_of[1]] if as_of else keys
    placeholders = skewed.select(
        *join_columns, F.lit(True).alias("stands_in")
    ).distinct()
    main_join = _partial_broadcast_join(
        df, union_all([unskewed, placeholders]), keys, also
    )
    skew_join = lookup_join(
        skewed, df.filter(hot_keys.is_listed()), keys, "inner", also=also
    )
    return (
        main_join.filter(F.col("stands_in").isNull())
        .drop("stands_in")
        .unionByName(skew_join)
    )


def _partial_broadcast_join(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], also: Column | None
) -> DataFrame:
    """Run a left `lookup_join` that shuffles only the rows with infrequent keys.

    Even if a dimension is too large to broadcast, its most frequently matched rows usually fit.
    Their keys are found by sampling; which keys are selected does not affect the result.
    """
    max_keys = get_broadcast_threshold(df.sparkSession) // _FREQUENT_KEY_BYTES
    if max_keys <= 0 or can_broadcast(dimension):
        return lookup_join(df, dimension, keys, also=also)
    sample = df.select(F.xxhash64(*keys).alias(_KEY_HASH)).sample(
        _FREQUENT_SAMPLE_FRACTION, 0
    )
    top_keys = (
        sample.groupBy(_KEY_HASH)
        .count()
        .orderBy(F.desc("count"), _KEY_HASH)
        .limit(max_keys)
    )
    top_hashes = F.broadcast(materialize(top_keys.select(_KEY_HASH), "frequent"))
    is_frequent = F.xxhash64(*keys) == F.col(_KEY_HASH)
    frequent_dim = materialize(
        dimension.join(top_hashes, is_frequent, "left_semi"), "dimension"
    )
    frequent_df = lookup_join(
        df.join(top_hashes, is_frequent, "left_semi"), frequent_dim, keys, also=also
    )
    rare_df = lookup_join(
        df.join(top_hashes, is_frequent, "left_anti"), dimension, keys, also=also
    )
    return frequent_df.unionByName(rare_df)


def _salted_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None,
    skew_of: DataFrame | None,
) -> DataFrame:
    if df.select(*keys).dtypes != dimension.select(*keys).dtypes:
        raise TypeError(
            f"both sides of a lookup must give {', '.join(keys)} the same types"
        )
    salting = Salting.measure(df if skew_of is None else skew_of, keys)
    if not salting.hot.ways:
        return _join(df, dimension, keys, how, also)
    salted = salting.salt(df)
    replicated = salting.replicate(dimension)
    return _join(salted, replicated, [*keys, SALT_COLUMN], how, also).drop(SALT_COLUMN)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None,
) -> DataFrame:
    if also is None:
        return left.join(right, list(keys), how)
    aliases = {key: f"matching_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), keys_match & also, how).drop(
        *aliases.values()
    )
