"""Pairwise ranking agreement between a model's predictions and each user's ratings."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.pair_order import count_pairs
from tastegrid.model import FactorModel
from tastegrid.plans.joins import lookup_join
from tastegrid.plans.scratch import materialize

POINTS_PER_SLICE = 250_000
COUNTS = ("n_concordant", "n_discordant", "n_tied")
COUNT_SCHEMA = "user_id bigint, n_concordant bigint, n_discordant bigint, n_tied bigint"


def order_agreement(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Count each user's concordant, discordant and tied pairs of ratings with different scores.

    Each rating is a point with prediction ``x`` and score ``y``, and pairs are counted by sorting.
    A user with too many points for one task is range-partitioned into slices by ``x``. Pairs within
    a slice are counted locally. For cross-slice pairs, the slice index can replace ``x``, giving
    the same problem with fewer points, which the next iteration solves with the axes swapped.
    """
    points = model.predict(ratings).selectExpr(
        "user_id", "prediction AS x", "double(score) AS y", "1L AS weight"
    )
    rows_to_count = ratings
    max_points = POINTS_PER_SLICE
    level_counts = []
    while True:
        skewed_users = (
            rows_to_count.groupBy("user_id").count().filter(F.col("count") > max_points)
        )
        (n_skewed_points,) = skewed_users.agg(F.sum("count")).first()
        if not n_skewed_points:
            level_counts.append(
                _count_within_slices(points.withColumn("slice", F.lit(0)))
            )
            break
        joined = lookup_join(points, materialize(skewed_users), "user_id", "left")
        unskewed = (
            joined.filter(F.isnull("count")).withColumn("slice", F.lit(0)).drop("count")
        )
        sliced = _range_partition_points(
            joined.filter(F.isnotnull("count")), math.ceil(n_skewed_points / max_points)
        )
        level_counts.append(_count_within_slices(unskewed.unionByName(sliced)))
        rows_to_count = points = _merge_duplicate_points(
            sliced.selectExpr("user_id", "y AS x", "double(slice) AS y", "weight")
        )
        max_points *= 2

    # Equal predictions share a slice, so all ties are already counted at the first level.
    level_counts[1:] = [
        counts.withColumn("n_tied", F.lit(0)) for counts in level_counts[1:]
    ]
    n_pairs = sum(F.col(name) for name in COUNTS)
    return (
        reduce(DataFrame.unionByName, level_counts)
        .groupBy("user_id")
        .agg(*[F.sum(name).alias(name) for name in COUNTS])
        .filter(n_pairs > 0)
        .withColumn(
            "agreement", (F.col("n_concordant") + F.col("n_tied") / 2) / n_pairs
        )
    )


def _merge_duplicate_points(points: DataFrame) -> DataFrame:
    return points.groupBy("user_id", "x", "y").agg(F.sum("weight").alias("weight"))


def _range_partition_points(points: DataFrame, n_partitions: int) -> DataFrame:
    partitioned = _merge_duplicate_points(points).repartitionByRange(
        n_partitions, "user_id", "x"
    )
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def _count_within_slices(points: DataFrame) -> DataFrame:
    return (
        points.repartition("user_id", "slice")
        .sortWithinPartitions("user_id", "slice")
        .mapInArrow(count_pairs, COUNT_SCHEMA)
    )
