"""K-means clustering of latent vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.randomness import DEFAULT_SEED
from tastegrid.functions.vectors import squared_norm, vector_mean
from tastegrid.plans.scratch import materialize
from tastegrid.sources.tables import create_local_table


def cluster_vectors(
    factors: DataFrame, rank: int, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each vector's ``id``, ``cluster_no`` and ``squared_distance`` to its centroid.

    There are exactly ``k`` clusters, or one per distinct vector if there are fewer. Clusters are
    numbered from 0 in order of their smallest id. Identical vectors share a cluster.
    """
    points = factors.withColumn("point", array_to_vector("features"))
    if factors.isEmpty():
        labelled = factors.withColumn("label", F.lit(0))
    else:
        k_means = KMeans(featuresCol="point", predictionCol="label", k=k, seed=seed)
        labelled = materialize(k_means.fit(points).transform(points).drop("point"))
    centroids = _compute_centroids(labelled, rank)
    if 0 < len(centroids) < k:
        labelled = _fill_empty_clusters(
            _with_centroid(labelled, centroids), k - len(centroids)
        )
        centroids = _compute_centroids(labelled, rank)
    return _with_centroid(labelled, centroids).select(
        "id", "cluster_no", _squared_distance().alias("squared_distance")
    )


def _compute_centroids(labelled: DataFrame, rank: int) -> list[tuple]:
    """Return the label, number and centroid of each cluster."""
    clusters = labelled.groupBy("label").agg(
        F.min("id").alias("first_id"), vector_mean("features", rank).alias("centre")
    )
    sorted_clusters = sorted(clusters.collect(), key=lambda row: row.first_id)
    return [
        (row.label, cluster_no, row.centre)
        for cluster_no, row in enumerate(sorted_clusters)
    ]


def _with_centroid(labelled: DataFrame, centroids: list[tuple]) -> DataFrame:
    schema = "label int, cluster_no bigint, centre array<double>"
    return labelled.join(
        F.broadcast(create_local_table(labelled.sparkSession, centroids, schema)),
        "label",
    )


def _squared_distance() -> Column:
    return squared_norm(
        F.zip_with("features", "centre", lambda value, mean: value - mean)
    )


def _fill_empty_clusters(clustered: DataFrame, n_missing: int) -> DataFrame:
    """Reassign the vectors farthest from their centroids to the clusters k-means left empty.

    Each existing cluster keeps the vector nearest its centroid, so none becomes empty.
    """
    distinct_vectors = clustered.groupBy("label", "features").agg(
        F.min("id").alias("id"), F.min(_squared_distance()).alias("distance")
    )
    nearest_ids = distinct_vectors.groupBy("label").agg(
        F.min_by("id", F.struct("distance", "id")).alias("id")
    )
    outliers = (
        distinct_vectors.join(F.broadcast(nearest_ids), "id", "anti")
        .orderBy(F.desc("distance"), "id")
        .limit(n_missing)
        .select(
            "features", (-F.row_number().over(Window.orderBy("id"))).alias("own_label")
        )
    )
    return clustered.join(F.broadcast(outliers), "features", "left").select(
        "id", "features", F.coalesce("own_label", "label").alias("label")
    )
