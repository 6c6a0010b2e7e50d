"""Listener segmentation by time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import plays
from tunemart.storage.scratch import materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")


def segment_by_daypart(
    events: DataFrame, n_segments: int = 4, restarts: int = 3
) -> DataFrame:
    """Return each listener's share of plays per six-hour daypart and their k-means segment."""
    daypart = F.floor(F.hour("ts") / 6)
    shares = (
        plays(events, "ts", "user_id")
        .groupBy("user_id")
        .agg(
            *(
                (F.count_if(daypart == i) / F.count("*")).alias(name)
                for i, name in enumerate(DAY_PARTS)
            )
        )
    )
    shares = materialize(shares, "dayparts")
    profile = F.array(*DAY_PARTS)

    distinct_profiles = sorted(
        row[0] for row in shares.select(profile).distinct().take(n_segments + 1)
    )
    if len(distinct_profiles) <= n_segments:
        # Too few distinct profiles to cluster, so assign each its own segment.
        profile_array = F.lit(distinct_profiles).cast("array<array<double>>")
        return shares.withColumn(
            "segment", (F.array_position(profile_array, profile) - 1).cast("int")
        )

    features_df = shares.withColumn("features", array_to_vector(profile))
    kmeans = KMeans(k=n_segments, maxIter=100, predictionCol="segment")
    best_model = min(
        (kmeans.setSeed(seed).fit(features_df) for seed in range(restarts)),
        key=_model_selection_key,
    )
    return best_model.transform(features_df).drop("features")


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -non_empty_clusters, model.summary.trainingCost
