"""Entity resolution for catalogue artist ids that likely refer to the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.graphs import connected_components
from tunemart.operators.joins import lookup_join


def find_identity_groups(catalogue: DataFrame) -> DataFrame:
    """Group artist ids connected by shared names; return each with its group's minimum id and size."""
    artists = catalogue.select(
        "artist_id", F.lower(F.trim("artist_name")).alias("name")
    )
    named_artists = artists.filter(F.col("name") != "")
    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    shared_names = (
        named_artists.groupBy("name")
        .agg(
            F.min("artist_id").alias("least_id"),
            F.max("artist_id").alias("greatest_id"),
        )
        .filter(F.col("least_id") != F.col("greatest_id"))
    )
    edges = lookup_join(named_artists, shared_names, ["name"], "inner").select(
        F.col("artist_id").alias("source"), F.col("least_id").alias("target")
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = lookup_join(components, groups, ["component"], "inner").withColumnRenamed(
        "node", "artist_id"
    )
    return (
        catalogue.select("artist_id")
        .distinct()
        .join(grouped, "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("group_id", "artist_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
