"""Segment workspaces by product feature usage with k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import EVENT_NAMES
from tallyhouse.session import run_concurrently, materialize, create_local_df


def build_usage_profiles(events: DataFrame) -> DataFrame:
    """Return each workspace's event count and a ``profile`` array with the share of each event name."""
    shares = (
        F.count_if(F.col("event_name") == name) / F.count("*") for name in EVENT_NAMES
    )
    return events.groupBy("workspace_id").agg(
        F.count("*").alias("event_count"), F.array(*shares).alias("profile")
    )


def cluster_workspaces(
    events: DataFrame, n_segments: int = 4, restarts: int = 8
) -> DataFrame:
    """Return each workspace's segment, numbered by descending size, and its squared distance to the centroid.

    K-means converges to local optima, so several models are fitted concurrently and the lowest-cost one is used.
    Returns fewer than ``n_segments`` segments only if there are fewer distinct profiles.
    """
    spark = events.sparkSession
    profiles = materialize(
        build_usage_profiles(events).withColumn(
            "features", array_to_vector(F.col("profile"))
        )
    )
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(n_segments + 1)
    ]
    if len(distinct_profiles) <= n_segments:
        all_profiles = F.lit(distinct_profiles).cast("array<array<double>>")
        assignments = profiles.withColumn(
            "prediction", F.array_position(all_profiles, F.col("profile"))
        )
    else:
        estimators = (
            KMeans(k=n_segments, seed=seed, initSteps=n_segments - 1, maxIter=100)
            for seed in range(restarts)
        )
        models = run_concurrently(
            spark, [partial(estimator.fit, profiles) for estimator in estimators]
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)

    centroid = F.array(*(F.avg(F.get("profile", i)) for i in range(len(EVENT_NAMES))))
    clusters = (
        assignments.groupBy("prediction")
        .agg(-F.count("*"), F.min("workspace_id"), centroid.alias("mean"))
        .collect()
    )
    segment_rows = [
        {"prediction": cluster.prediction, "segment": segment_id, "mean": cluster.mean}
        for segment_id, cluster in enumerate(
            sorted(clusters, key=lambda cluster: cluster[1:3])
        )
    ]
    segment_lookup = create_local_df(
        spark, segment_rows, "prediction int, segment int, mean array<double>"
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(F.broadcast(segment_lookup), "prediction").select(
        "workspace_id",
        "event_count",
        "segment",
        squared_distance.alias("squared_distance"),
    )
