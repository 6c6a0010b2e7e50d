"""Tests comparing the generic operators with brute-force results on random data with skewed keys."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows
from tunemart.operators import baskets as basket_operators
from tunemart.operators import skew
from tunemart.operators.baskets import Baskets, find_frequent_itemsets
from tunemart.operators.edit_distance import edit_distance_join
from tunemart.operators.graphs import connected_components, page_rank
from tunemart.operators.joins import (
    SALT_COLUMN,
    Salting,
    lookup_join,
    versioned_lookup_join,
)
from tunemart.operators.ordered import OrderedGroups
from tunemart.operators.ranking import assign_ids, number_rows, range_partition_id
from tunemart.operators.set_similarity import jaccard_self_join
from tunemart.session import session_settings


@pytest.fixture
def rng():
    return random.Random(3)


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(30_000, numPartitions=12).selectExpr(key_expr, "id % 5 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, without_broadcast, how):
    df = create_skewed_df(spark)
    dimension_df = spark.range(600).selectExpr(
        "nullif(id % 400, 7) AS key", "id AS detail"
    )
    assert_rows_equal(
        lookup_join(df, dimension_df, ["key"], how),
        collect_sorted_rows(df.join(dimension_df, "key", how)),
    )


@pytest.mark.parametrize("as_of", [None, ("value", "since")])
def test_versioned_lookup_join_handles_skewed_dimension_key(
    spark, without_broadcast, as_of
):
    df = create_skewed_df(spark)
    versions_df = spark.range(900, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 11, nullif(id, 7)) AS key",
        "id % 4 + 1 AS since",
        "id AS detail",
    )
    df = df.union(spark.range(5).selectExpr("11L", "id"))
    as_of_condition = versions_df.since <= df.value if as_of else F.lit(True)
    expected_df = df.join(
        versions_df, (df.key == versions_df.key) & as_of_condition, "left"
    ).drop(versions_df.key)
    actual_df = versioned_lookup_join(df, versions_df, ["key"], as_of=as_of)
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        num_partitions = (
            actual_df.select("key", F.spark_partition_id())
            .filter("key = 11")
            .distinct()
            .count()
        )
    assert num_partitions > 2


def test_salts_only_hot_and_null_keys(spark):
    df = create_skewed_df(spark)
    salted_df = Salting.measure(df, ["key"]).salt(df)
    salt_counts = dict(
        collect_sorted_rows(salted_df.groupBy("key").agg(F.count_distinct(SALT_COLUMN)))
    )
    assert salt_counts.pop(0) >= 4 and salt_counts.pop(None) >= 4
    assert set(salt_counts.values()) == {1}


def test_splits_all_hot_keys_regardless_of_key_count(spark, without_broadcast):
    df = spark.range(60_000).selectExpr("id % 600 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        hot_keys = skew.HotKeys.measure(df, ["key"])
    assert_rows_equal(df.groupBy(hot_keys.ways_of_row()).count(), [(4, 60_000)])


@pytest.mark.parametrize("sliced_groups", ["all", "hot"])
def test_sliced_windows_match_native_window_functions(
    spark, rng, monkeypatch, sliced_groups
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    df = spark.createDataFrame(
        [
            (
                rng.choice([0, 0, rng.randint(1, 30)]),
                rng.randint(-60, 60),
                n,
                rng.choice([None, n]),
            )
            for n in range(400)
        ],
        "key int, at bigint, tie int, value int",
    )
    sort_key = F.col("at")
    value = F.col("value")
    tiebreaker = F.col("tie")
    make_groups = (
        OrderedGroups
        if sliced_groups == "all"
        else partial(OrderedGroups.slicing_hot, df)
    )
    groups = make_groups(["key"], ["at", "tie"], F.floor(sort_key / 7))
    actual_df = groups.annotate(
        df,
        before=groups.previous(value),
        after=groups.following(value),
        total=groups.running_sum(tiebreaker),
        peak=groups.running_max(value),
        later=groups.next_greater(sort_key),
    )
    window = Window.partitionBy("key").orderBy(sort_key, tiebreaker)
    following_window = (
        Window.partitionBy("key")
        .orderBy(sort_key)
        .rangeBetween(1, Window.unboundedFollowing)
    )
    expected_columns = (
        f.over(window)
        for f in (F.lag(value), F.lead(value), F.sum(tiebreaker), F.max(value))
    )
    assert_rows_equal(
        actual_df,
        collect_sorted_rows(
            df.select("*", *expected_columns, F.min(sort_key).over(following_window))
        ),
    )


def test_hot_group_in_narrow_time_range_is_spread_across_partitions(spark):
    df = spark.range(90_000).selectExpr(
        "id % 3 * id AS key", "if(key = 0, id, id * id) AS at"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        groups = OrderedGroups.slicing_hot(df, ["key"], ["at"], F.col("at"))
        numbered_df = groups.annotate(df, number=groups.running_sum(F.lit(1)))
        with_partition_df = numbered_df.select(
            "key", F.spark_partition_id().alias("task"), "number"
        )
        hot_key_rows = collect_sorted_rows(with_partition_df.filter("key = 0"))
    assert sorted(row[2] for row in hot_key_rows) == list(range(1, 30_001))
    assert max(Counter(row[1] for row in hot_key_rows).values()) < 10_000


def test_row_numbering_is_gapless_and_splits_ties_across_partitions(spark):
    df = spark.range(3000, numPartitions=12).selectExpr("if(id % 10 = 0, id, 1) AS key")
    keys = sorted((key for (key,) in collect_sorted_rows(df)), reverse=True)
    assert_rows_equal(
        number_rows(df, [F.desc("key")], "n").select("n", "key"), enumerate(keys)
    )
    # AQE would otherwise coalesce range partitions this small.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ties_df = assign_ids(df, ["key"], "n").filter("key = 1")
    assert ties_df.select(range_partition_id("n")).distinct().count() > 2


def test_connected_components_finds_chain_star_and_pair(spark, without_broadcast):
    chain = range(200)
    star = range(1000, 1300)
    pair = (2000, 2001)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        pair,
        pair,
        (9000, 9000),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    components = brute_force.group_by_key(
        collect_sorted_rows(actual_df.select("component", "node"))
    )
    assert sorted(map(sorted, components.values())) == [[*chain], [*star], [*pair]]


@pytest.mark.parametrize(
    ("edges", "iterations"),
    [
        ([], 3),
        ([(0, 1), (1, 2), (2, 3), (3, 0)], 2),
        ([(0, 1), (0, 1), (0, 2), (1, 0)], 7),
    ],
    ids=["no edges", "no dead end", "dead ends"],
)
def test_page_rank_matches_brute_force_on_small_graphs(spark, edges, iterations):
    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()]
    edges_df = spark.createDataFrame(
        weighted_edges, "source bigint, target bigint, weight bigint"
    )
    actual_df = page_rank(spark.range(4).toDF("node"), edges_df, iterations, 0.85)
    assert_rows_equal(
        actual_df, brute_force.page_rank(set(range(4)), edges, iterations, 0.85).items()
    )


@pytest.fixture
def baskets(rng):
    """Return many short baskets and five long ones that include items absent from the short ones."""
    short_baskets = [set(rng.sample(range(25), rng.randint(1, 6))) for _ in range(120)]
    long_baskets = [set(rng.sample(range(40), size)) for size in (36, 30, 22, 15, 15)]
    return dict(enumerate(short_baskets + long_baskets))


def build_baskets(spark, baskets, min_support, **options):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    df = spark.createDataFrame(rows + rows[::3], "id int, name int")
    basket_index = Baskets(df, "id", ["name"], min_support, long_basket=8, **options)
    return basket_index, dict(
        collect_sorted_rows(basket_index.items.entries.select("item", "name"))
    )


@pytest.mark.parametrize("mask_bits", [1, 3, 63])
def test_pairs_and_top_neighbors_match_brute_force_for_any_bitmask_width(
    spark, baskets, mask_bits
):
    basket_index, names = build_baskets(spark, baskets, 2, mask_bits=mask_bits)
    pair_counts = brute_force.count_frequent_itemsets(baskets.values(), 2, 2)
    pairs = collect_sorted_rows(basket_index.pairs().select("item", "other", "shared"))
    assert {(names[a], names[b]): support for a, b, support in pairs} == pair_counts

    neighbors = brute_force.group_by_key(
        (a, (-support, b))
        for pair, support in pair_counts.items()
        for a, b in (pair, pair[::-1])
    )
    top_neighbors = collect_sorted_rows(
        basket_index.top_partners(3).select("item", "place", "other", "shared")
    )
    assert [
        (names[a], rank, names[b], support) for a, rank, b, support in top_neighbors
    ] == [
        (item, rank, neighbor, -negated_support)
        for item in sorted(neighbors)
        for rank, (negated_support, neighbor) in enumerate(
            sorted(neighbors[item])[:3], start=1
        )
    ]


@pytest.mark.parametrize("mask_bits", [2, 63])
def test_frequent_itemsets_match_brute_force(
    spark, baskets, without_broadcast, mask_bits
):
    basket_index, names = build_baskets(
        spark, baskets, 3, mask_bits=mask_bits, rarest_first=True
    )
    itemsets = [
        (tuple(sorted(map(names.get, ids))), n)
        for ids, n in collect_sorted_rows(find_frequent_itemsets(basket_index, 4))
    ]
    expected = [
        brute_force.count_frequent_itemsets(baskets.values(), size, 3)
        for size in (2, 3, 4)
    ]
    assert all(expected)
    assert sorted(itemsets) == sorted(
        entry for level in expected for entry in level.items()
    )


@pytest.mark.parametrize("mask_bits", [2, 63])
def test_pairs_with_min_confidence_match_brute_force(spark, baskets, mask_bits):
    basket_index, names = build_baskets(spark, baskets, 2, mask_bits=mask_bits)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = brute_force.count_frequent_itemsets(baskets.values(), 2, 2)
    expected = {
        pair: n
        for pair, n in pair_counts.items()
        if 4 * n >= max(map(item_counts.get, pair))
    }
    assert {
        (names[a], names[b]): n
        for a, b, n in collect_sorted_rows(basket_index.pairs(one_in=4))
    } == expected
    assert 0 < len(expected) < len(pair_counts)


@pytest.fixture
def meetings(monkeypatch):
    """Record how many candidate pairs each pair-generation call produces from long baskets."""
    candidate_counts = []
    generate_candidates = basket_operators._meetings

    def generate_and_count(probe_df, target_df):
        candidate_counts.append(
            generate_candidates(probe_df, target_df).filter("NOT is_short").count()
        )
        return generate_candidates(probe_df, target_df)

    monkeypatch.setattr(basket_operators, "_meetings", generate_and_count)
    return candidate_counts


def test_top_neighbors_match_brute_force_on_many_long_baskets(spark, rng, meetings):
    item_baskets = {
        item: set(rng.sample(range(70), rng.randint(25, 45))) for item in range(150)
    }
    baskets = brute_force.group_by_key(
        (basket, item) for item in item_baskets for basket in item_baskets[item]
    )
    basket_index, names = build_baskets(spark, baskets, 2)
    top_neighbors = collect_sorted_rows(
        basket_index.top_partners(3).select("item", "place", "shared", "other")
    )
    assert [(names[a], -support, names[b]) for a, _, support, b in top_neighbors] == [
        (a, *neighbor)
        for a in item_baskets
        for neighbor in sorted(
            (-len(item_baskets[a] & item_baskets[b]), b) for b in item_baskets if b != a
        )[:3]
    ]
    assert sum(meetings) < sum(len(items) ** 2 for items in baskets.values()) / 3


def test_long_overlapping_baskets_generate_few_candidate_pairs(spark, meetings):
    """Without pruning, 100 baskets of 300 items (each in three baskets) yield 4.5 million pairs."""
    name_expr = "(id DIV 300 * 100 + id % 300) % 10000 AS name"
    long_baskets_df = spark.range(30_000).selectExpr("id DIV 300 AS id", name_expr)
    neighbors_df = Baskets(long_baskets_df, "id", ["name"], 2).top_partners(10)
    assert_rows_equal(neighbors_df.groupBy("shared").count(), [(3, 100_000)])

    # Items 2n and 2n + 1 also co-occur in seven short baskets.
    all_baskets_df = long_baskets_df.union(
        spark.range(70_000).selectExpr("100 + id DIV 2", "id % 10000")
    )
    for min_support, inverse_min_confidence in ((10, None), (2, 2)):
        pairs_df = Baskets(all_baskets_df, "id", ["name"], min_support).pairs(
            inverse_min_confidence
        )
        assert_rows_equal(pairs_df.groupBy("shared").count(), [(10, 5000)])
    assert sum(meetings) < 5000


def test_two_very_long_baskets_avoid_pair_explosion(spark):
    long_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS id", "id DIV 2 AS name"
    )
    neighbors_df = Baskets(long_baskets_df, "id", ["name"], 2).top_partners(2)
    assert_rows_equal(
        neighbors_df.groupBy("place", "shared").count(),
        [(1, 2, 100_000), (2, 2, 100_000)],
    )


@pytest.mark.parametrize(("block_size", "max_distance"), [(1000, 2), (4, 2), (4, 1)])
def test_edit_distance_join_matches_brute_force(spark, rng, block_size, max_distance):
    def generate_keyed_strings(count):
        suffixes = (
            "".join(rng.choices("abé\U0001f3b5", k=rng.randint(0, 6)))
            for _ in range(count)
        )
        return sorted(
            {
                (rng.randint(0, 1), rng.choice(["", "Suite "]) + suffix)
                for suffix in suffixes
            }
        )

    probes = generate_keyed_strings(60)
    targets = generate_keyed_strings(200)
    actual_df = edit_distance_join(
        spark.createDataFrame(probes, "key int, probe string"),
        spark.createDataFrame(targets, "key int, target string"),
        ["key"],
        ("probe", "target"),
        max_distance,
        block_size,
    )
    distances = [
        (probe_key, probe, target, brute_force.edit_distance(probe, target))
        for probe_key, probe in probes
        for target_key, target in targets
        if probe_key == target_key
    ]
    expected = [row for row in distances if row[3] <= max_distance]
    assert_rows_equal(actual_df.select("key", "probe", "target", "distance"), expected)


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 10), (0.3, 1), (1.0, 2)])
def test_jaccard_self_join_matches_brute_force(
    spark, rng, without_broadcast, threshold, min_size
):
    base_sets = [rng.sample(range(80), size) for size in (2, 12, 20, 20, 40)]
    items_by_user = {
        user_id: {0, *(item for item in rng.choice(base_sets) if rng.random() < 0.75)}
        for user_id in range(70)
    }
    rows = [
        (user_id, item) for user_id, items in items_by_user.items() for item in items
    ]
    df = spark.createDataFrame(rows + rows[:50], "user int, song int")
    expected = brute_force.similar_pairs(items_by_user, threshold, min_size)
    assert Counter(pair[3] for pair in expected)[threshold] > 0
    assert_rows_equal(
        jaccard_self_join(df, "user", ["song"], threshold, min_size), expected
    )
