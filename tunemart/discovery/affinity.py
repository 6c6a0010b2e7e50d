"""Session co-occurrence analysis: song pairs, frequent itemsets and artist communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import SONG_KEY_COLUMNS, plays
from tunemart.operators.baskets import Baskets, find_frequent_itemsets
from tunemart.operators.dictionary import ITEM
from tunemart.operators.graphs import propagate_labels
from tunemart.operators.joins import lookup_join, materialise_for_size_estimate

MIN_SHARED_SESSIONS = 2
# Two artists share an edge if they co-occur in at least 1/N of each artist's sessions.
_NEIGHBOUR_SESSIONS = 20


def find_cooccurring_songs(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each song's `top_n` co-occurring songs by shared sessions, with cosine similarity."""
    baskets = Baskets(
        plays(events, "session_id", *SONG_KEY_COLUMNS),
        "session_id",
        SONG_KEY_COLUMNS,
        MIN_SHARED_SESSIONS,
    )
    top_pairs = materialise_for_size_estimate(baskets.top_partners(top_n))
    norm = F.sqrt(F.col("baskets").cast("double") * F.col("other_baskets"))
    return baskets.items.decode(
        top_pairs, {ITEM: "", "other": "other_"}, "baskets"
    ).select(
        *SONG_KEY_COLUMNS,
        "place",
        "other_artist",
        "other_song",
        F.col("shared").alias("shared_sessions"),
        (F.col("shared") / norm).alias("cosine"),
    )


def find_frequent_artist_sets(
    events: DataFrame, min_sessions: int = 10, max_size: int = 4
) -> DataFrame:
    """Return all sets of 2 to `max_size` artists that occur in at least `min_sessions` sessions."""
    play_events = plays(events, "session_id", "artist")
    baskets = Baskets(
        play_events, "session_id", ["artist"], min_sessions, rarest_first=True
    )
    exploded_itemsets = find_frequent_itemsets(baskets, max_size).withColumn(
        ITEM, F.explode("items")
    )
    return (
        baskets.items.decode(exploded_itemsets, {ITEM: ""})
        .groupBy("items", "shared")
        .agg(F.sort_array(F.collect_list("artist")).alias("artists"))
        .select(
            "artists",
            F.size("artists").alias("set_size"),
            F.col("shared").alias("sessions"),
        )
    )


def artist_communities(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Use label propagation to assign each played artist to a community named after a member."""
    play_events = plays(events, "session_id", "artist")
    baskets = Baskets(play_events, "session_id", ["artist"], MIN_SHARED_SESSIONS)
    artists = baskets.items
    edges = baskets.pairs(one_in=_NEIGHBOUR_SESSIONS).toDF("source", "target", "weight")
    labels = propagate_labels(edges, iterations)
    community_sizes = labels.groupBy("label").agg(F.count("*").alias("members"))
    communities = lookup_join(
        labels, artists.decode(community_sizes, {"label": "label_"}), ["label"], "inner"
    )
    return artists.entries.join(
        communities.withColumnRenamed("node", ITEM), ITEM, "left"
    ).select(
        "artist",
        F.coalesce("label_artist", "artist").alias("community"),
        F.coalesce("members", F.lit(1)).alias("community_size"),
    )
