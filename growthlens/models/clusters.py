"""Behavioural segmentation of users by k-means clustering on usage metrics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    collect_set,
    count,
    greatest,
    lit,
    ln,
    log1p,
    size,
    stddev_pop,
    struct,
    when,
)

from growthlens.operators.activity import distinct_active_sessions
from growthlens.runtime import cached, run_concurrently
from growthlens.sources.publishing import publish_tables

MEASURES = ("active_days", "avg_messages", "feature_share")


def usage_measures(sessions: DataFrame) -> DataFrame:
    """Compute `MEASURES` for each user with an active session, treating null or negative message counts as zero."""
    return (
        distinct_active_sessions(
            sessions, "user_id", "activity_date", "message_count", "feature_name"
        )
        .groupBy("user_id")
        .agg(
            size(collect_set("activity_date")).cast("long").alias("active_days"),
            avg(greatest("message_count", lit(0))).alias("avg_messages"),
            (count("feature_name") / count("*")).alias("feature_share"),
        )
    )


def behaviour_clusters(
    sessions: DataFrame, target: str, *, k: int = 3, restarts: int = 3
) -> DataFrame:
    """Assign every active user to one of `k` clusters, numbered in ascending order of active days.

    Runs k-means on the standardised measures, with the two counts log-scaled, and keeps the lowest-cost
    of `restarts` runs. Publishes `assignments` and cluster `profiles`, and returns the assignments.
    """
    with cached(usage_measures(sessions)) as usage:
        feature_vector = _standardised_vector(
            usage, [ln("active_days"), log1p("avg_messages"), F.col("feature_share")]
        )
        if feature_vector is None:
            assignments = usage.withColumn("cluster_no", lit(1).cast("long"))
        else:
            points = usage.withColumn("features", feature_vector)
            model = _fit_best_kmeans(points, k, restarts)
            centroids = [tuple(centroid) for centroid in model.clusterCenters()]
            cluster_ranks = lit(
                [sorted(centroids).index(centroid) + 1 for centroid in centroids]
            )
            cluster_no = cluster_ranks[F.col("prediction")].cast("long")
            assignments = model.transform(points).select(
                *usage.columns, cluster_no.alias("cluster_no")
            )
        profiles = assignments.groupBy("cluster_no").agg(
            count("*").alias("user_count"),
            *[avg(measure).alias(measure) for measure in MEASURES],
        )
        tables = {"assignments": assignments, "profiles": profiles}
        return publish_tables(sessions.sparkSession, target, tables)["assignments"]


def _standardised_vector(df: DataFrame, columns: list[Column]) -> Column | None:
    """Return a vector of `columns` scaled to zero mean and unit variance, or None if all are constant."""
    stat_exprs = [
        struct(avg(col), when(F.min(col) < F.max(col), stddev_pop(col)))
        for col in columns
    ]
    stats = df.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in stats):
        return None
    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(columns, stats)
    ]
    return array_to_vector(array(*scaled))


def _fit_best_kmeans(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=100, tol=0.005).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(restarts))
    return min(models, key=lambda model: model.summary.trainingCost)
