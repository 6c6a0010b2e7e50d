"""Exact co-occurrence counts for items in baskets, such as songs in sessions.

Pair generation is quadratic in basket size, so long baskets are pruned by prefix filtering. An item
that requires a support of n skips its n - 1 longest baskets: any pair with that support must also
co-occur in another (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). The
long baskets shared by each candidate pair are then counted exactly using bitmasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.operators.dictionary import ITEM, Dictionary
from tunemart.operators.frames import union_all
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import assign_ids, number_rows, top_n_per_group
from tunemart.operators.skew import get_shuffle_partitions
from tunemart.storage.scratch import materialize

LARGE_BASKET_SIZE = 256
MASK_BITS = 63


class Baskets:
    """An index of basket membership for counting co-occurrences with a minimum support.

    Args:
        df: Item occurrences; duplicates are ignored.
        basket_column: The integer column that identifies a basket.
        item_columns: The columns that identify an item.
        rarest_first: Order item ids by ascending basket count instead of by the item columns.
        long_basket: Size above which a basket counts as long. Pair generation for long baskets is
            split across tasks in tiles of this size.
        mask_bits: Number of long baskets per bitmask. Neither this nor `long_basket` affects results.

    Attributes:
        items: A dictionary encoding of all items, with each item's basket count in `baskets`.
    """

    def __init__(
        self,
        df: DataFrame,
        basket_column: str,
        item_columns: Sequence[str],
        min_support: int,
        *,
        rarest_first: bool = False,
        long_basket: int = LARGE_BASKET_SIZE,
        mask_bits: int = MASK_BITS,
    ):
        self.min_support = min_support
        self._mask_bits = mask_bits
        members = df.select(
            F.col(basket_column).cast("bigint").alias("basket"), *item_columns
        ).distinct()
        members = materialize(members, "members")
        long_baskets = (
            members.groupBy("basket").count().filter(F.col("count") > long_basket)
        )
        self._long = number_rows(
            long_baskets, [F.desc("count"), "basket"], "number"
        ).selectExpr(
            "basket",
            "number",
            f"number DIV {mask_bits} AS word",
            f"shiftleft(1L, int(number % {mask_bits})) AS bit",
            f"int(ceil(count / {long_basket})) AS tiles",
        )
        self._n_long = self._long.count()
        indexed_members = lookup_join(members, self._long, ["basket"])

        # `folded` is the bitwise OR of an item's masks; `kind` is a 128-bit hash of its long baskets.
        item_stats = indexed_members.groupBy(*item_columns).agg(
            F.count("*").alias("baskets"),
            F.count("number").alias("n_long"),
            F.zeroifnull(F.bit_or("bit")).alias("folded"),
            F.expr(f"struct({_set_hash_sql(1)}, {_set_hash_sql(2)})").alias("kind"),
        )
        order_by = ["baskets", *item_columns] if rarest_first else item_columns
        self.items = Dictionary(assign_ids(item_stats, order_by, ITEM), item_columns)

        frequent_items = Dictionary(
            self.items.entries.filter(F.col("baskets") >= min_support), item_columns
        )
        encoded = materialize(
            frequent_items.encode(indexed_members, "baskets", "n_long", "folded"),
            "encoded",
        )
        longest_first = Window.partitionBy(ITEM).orderBy("number")
        long_members = encoded.filter("number IS NOT NULL")
        self._in_short = encoded.filter("number IS NULL").selectExpr(
            "*", "int(NULL) AS place"
        )
        self._in_long = long_members.withColumn(
            "place", F.row_number().over(longest_first)
        )
        self._masks = long_members.groupBy(ITEM, "word").agg(
            F.bit_or("bit").alias("mask")
        )

    def pairs(self, one_in: int | None = None) -> DataFrame:
        """Return every pair item < other whose `shared` basket count meets the minimum support.

        If `one_in` is set, the pair must also occur in at least 1 / `one_in` of each item's baskets.
        """
        relative_threshold = f"(baskets - 1) DIV {one_in} + 1" if one_in else 0
        members = self._in_short.unionByName(self._in_long).withColumn(
            "needed", F.expr(f"greatest({self.min_support}, {relative_threshold})")
        )
        probes = members.filter("place IS NULL OR place >= needed")
        return self._count(_meetings(probes, probes).filter("item < other"))

    def baskets_of(self, pairs: DataFrame) -> DataFrame:
        """Return basket, item and other for each occurrence of the materialized `pairs`."""
        short_pairs = lookup_join(
            self._short_meetings(), pairs, [ITEM, "other"], "left_semi"
        )
        set_bits_sql = (
            f"filter(sequence(0, {self._mask_bits - 1}), n -> bit_get(mask, n) = 1)"
        )
        number_sql = f"explode(transform({set_bits_sql}, n -> word * {self._mask_bits} + n)) AS number"
        basket_numbers = self._common_masks(pairs).selectExpr(ITEM, "other", number_sql)
        long_pairs = lookup_join(basket_numbers, self._long, ["number"], "inner")
        return short_pairs.select("basket", ITEM, "other").union(
            long_pairs.select("basket", ITEM, "other")
        )

    def top_partners(self, limit: int) -> DataFrame:
        """Return each item's top co-occurring items, ranked in `place` by `shared` count, then id."""

        def rank_partners(*candidate_dfs: DataFrame) -> DataFrame:
            partners = union_all(candidate_dfs)
            if len(candidate_dfs) > 1:
                partners = partners.groupBy(ITEM, "other").agg(
                    F.max("shared").alias("shared")
                )
            return top_n_per_group(partners, [ITEM], [F.desc("shared"), "other"], limit)

        short_pairs = self._count(self._short_meetings()).selectExpr(
            "inline(array(struct(item, other), struct(other AS item, item AS other)))",
            "shared",
        )
        if self._n_long < self.min_support:
            return rank_partners(short_pairs)
        current_top = materialize(
            rank_partners(rank_partners(short_pairs), self._likely_partners(limit)),
            "partners",
        )
        return rank_partners(
            current_top, self._partners_in_long_baskets(current_top, limit)
        )

    def _likely_partners(self, limit: int) -> DataFrame:
        """Pair each item found in many long baskets with the most frequent items in one of them.

        These cheap candidates raise the support threshold, so the full search prunes more baskets.
        """
        members = self._in_long.withColumn("needed", F.lit(self.min_support))
        rank = F.row_number().over(
            Window.partitionBy("basket").orderBy(F.desc("n_long"), ITEM)
        )
        top_members = members.withColumn("rank", rank).filter(
            F.col("rank") <= 3 * limit
        )
        cooccurrences = _meetings(
            members.filter("place = n_long AND place > 2 * needed"), top_members
        )
        return self._count(cooccurrences.filter("item != other"))

    def _partners_in_long_baskets(
        self, current_top: DataFrame, limit: int
    ) -> DataFrame:
        """Find the partners that could enter `current_top` through long baskets alone.

        A candidate must at least tie the last entry of a full top-N list. Items with the same long
        baskets (equal `kind`) are interchangeable here and rank by id, so only the first few in each
        group can appear in any list, and one representative can probe for the whole group.
        """
        items = self.items.entries.filter(F.col("n_long") >= self.min_support)
        query_items = (
            items.join(current_top.filter(F.col("place") == limit), ITEM, "left")
            .withColumn("needed", F.coalesce("shared", F.lit(self.min_support)))
            .filter("n_long >= needed")
        )
        representatives = query_items.groupBy("kind").agg(
            *(F.min(x).alias(x) for x in (ITEM, "needed"))
        )
        representatives = materialize(representatives, "scouts")
        target_items = top_n_per_group(
            items.select(ITEM, "kind"), ["kind"], [ITEM], limit + 1
        )
        probes, targets = (
            self._in_long.join(side.select(ITEM, "needed"), ITEM).filter(
                "place >= needed"
            )
            for side in (
                representatives,
                target_items.withColumn("needed", F.lit(self.min_support)),
            )
        )
        pair_counts = self._count(_meetings(probes, targets))
        top_pairs = top_n_per_group(
            pair_counts, [ITEM], [F.desc("shared"), "other"], limit + 1
        )
        group_partners = materialize(
            top_pairs.join(representatives, ITEM).select("kind", "other", "shared"),
            "found",
        )
        partners = lookup_join(
            query_items.select(ITEM, "kind"),
            group_partners,
            ["kind"],
            "inner",
            skew_of=items,
        )
        return partners.filter("item != other").drop("kind")

    def _short_meetings(self) -> DataFrame:
        members = self._in_short.withColumn("needed", F.lit(self.min_support))
        return _meetings(members, members).filter("item < other")

    def _count(self, cooccurrences: DataFrame) -> DataFrame:
        """Return item, other and shared for the candidate pairs that meet their support threshold."""
        pairs = cooccurrences.groupBy(ITEM, "other", "needed", "n_long", "folded").agg(
            F.count_if("is_short").alias("shared")
        )
        if self._n_long <= self._mask_bits:
            pair_counts = pairs.withColumn(
                "shared", F.col("shared") + F.bit_count("folded")
            )
        else:
            candidates = pairs.filter("shared + if(folded = 0, 0, n_long) >= needed")
            candidates = materialize(candidates, "candidates")
            common_masks = self._common_masks(candidates.filter("folded != 0"))
            pair_counts = (
                union_all(
                    [candidates, common_masks.withColumn("shared", F.bit_count("mask"))]
                )
                .groupBy(ITEM, "other", "needed")
                .agg(F.sum("shared").alias("shared"))
            )
        return pair_counts.filter("shared >= needed").select(ITEM, "other", "shared")

    def _common_masks(self, pairs: DataFrame) -> DataFrame:
        """Intersect each materialized pair's bitmasks, returning the non-zero `mask` per `word`."""
        other_masks = self._masks.selectExpr(
            "item AS other", "word", "mask AS other_mask"
        )
        with_item_mask = lookup_join(pairs, self._masks, [ITEM], "inner")
        with_both_masks = lookup_join(
            with_item_mask, other_masks, ["other", "word"], "inner"
        )
        return with_both_masks.withColumn("mask", F.expr("mask & other_mask")).filter(
            "mask != 0"
        )


def _meetings(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per basket and (`item`, `other`) pair that could meet its support threshold.

    In the shortest basket a qualifying pair shares, both items have enough longer baskets to pass
    the prefix filter. A long basket's probes are salted into tiles to spread them across tasks.
    n_long and folded are upper bounds on the long baskets that the pair shares.
    """
    stat_columns = ("baskets", "n_long", "folded", "place", "needed")
    tile_sql = "int(pmod(xxhash64(item), coalesce(tiles, 1))) AS tile"
    all_tiles_sql = "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile"
    left = probes.selectExpr("basket", tile_sql, ITEM, *stat_columns)
    right = targets.selectExpr(
        "basket",
        all_tiles_sql,
        "item AS other",
        *(f"{name} AS other_{name}" for name in stat_columns),
    )
    n_partitions = get_shuffle_partitions(probes.sparkSession)
    join_keys = ["basket", "tile"]
    return (
        left.repartition(n_partitions, *join_keys)
        .join(right.repartition(n_partitions, *join_keys), join_keys)
        .withColumn("needed", F.greatest("needed", "other_needed"))
        .filter("least(baskets, other_baskets, place, other_place) >= needed")
        .selectExpr(
            "basket",
            ITEM,
            "other",
            "place IS NULL AS is_short",
            "needed",
            "least(n_long, other_n_long) AS n_long",
            "folded & other_folded AS folded",
        )
    )


def _set_hash_sql(seed: int) -> str:
    return f"bit_xor(xxhash64({seed}, number)) FILTER (WHERE number IS NOT NULL)"


def find_frequent_itemsets(baskets: Baskets, max_size: int) -> DataFrame:
    """Return frequent itemsets of size 2 to `max_size`, as `items` (ids) and `shared` (support).

    An itemset is counted in a basket only if both subsets that omit one of its last two items are
    frequent and occur there. With ids ordered rarest first, popular items come last in an itemset,
    so no prefix has many extensions.
    """
    pairs = materialize(baskets.pairs(), "pairs")
    levels = [pairs.selectExpr("array(item, other) AS items", "shared")]
    prefix = ["item_1"]
    occurrences = baskets.baskets_of(pairs).toDF("basket", "item_1", "item_2")
    for size in range(3, max_size + 1):
        last_item = f"item_{size - 1}"
        new_item = f"item_{size}"
        occurrences = materialize(occurrences, "occurrences").repartition(
            get_shuffle_partitions(pairs.sparkSession), "basket", *prefix
        )
        extensions = occurrences.withColumnRenamed(last_item, new_item)
        candidates = occurrences.join(extensions, ["basket", *prefix]).filter(
            f"{last_item} < {new_item}"
        )
        prefix.append(last_item)
        support_counts = candidates.groupBy(*prefix, new_item).agg(
            F.count("*").alias("shared")
        )
        frequent = materialize(
            support_counts.filter(F.col("shared") >= baskets.min_support), "sets"
        )
        levels.append(
            frequent.select(F.array(*prefix, new_item).alias("items"), "shared")
        )
        occurrences = lookup_join(
            candidates, frequent, [*prefix, new_item], "left_semi"
        )
    return union_all(levels)
