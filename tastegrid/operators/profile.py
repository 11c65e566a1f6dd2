"""Rating matrix profiling, used to size a model before training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.measures import total
from tastegrid.functions.sides import SIDES
from tastegrid.operators.ratings import count_ratings_per_id, usable_ratings

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def matrix_profile(rating_log: DataFrame) -> DataFrame:
    """Return one row with the log's row count and the statistics and density of its valid rows."""
    pair_stats = (
        usable_ratings(rating_log)
        .groupBy("user_id", "item_id")
        .agg(
            F.count("*").alias("n"),
            F.min("score").alias("low"),
            F.max("score").alias("high"),
            F.sum("score").alias("score_sum"),
        )
    )
    summary = pair_stats.agg(
        total("n").alias("n_used"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count("*").alias("n_pairs"),
        F.max("user_id").alias("max_user_id"),
        F.max("item_id").alias("max_item_id"),
        F.min("low").alias("min_score"),
        F.max("high").alias("max_score"),
        (F.sum("score_sum") / F.sum("n")).alias("mean_score"),
    )
    n_cells = F.col("n_users").cast("double") * F.col("n_items")
    return summary.select(
        rating_log.agg(F.count("*")).scalar().alias("n_rows"),
        "*",
        F.try_divide("n_pairs", n_cells).alias("density"),
    )


def monthly_profile_estimates(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users, items and pairs, per month and for ``all``."""
    rating_date = F.col("rated_at").cast("date")
    keys = {
        "users": F.col("user_id"),
        "items": F.col("item_id"),
        "pairs": F.xxhash64("user_id", "item_id"),
    }
    monthly_sketches = ratings.groupBy(
        F.year(rating_date).alias("year"), F.month(rating_date).alias("month")
    ).agg(
        F.count("*").alias("n"),
        *[F.hll_sketch_agg(key, SKETCH_BITS).alias(name) for name, key in keys.items()],
    )
    month_label = F.when(F.isnull("year"), "unknown").otherwise(
        F.format_string("%04d-%02d", "year", "month")
    )
    total_placeholder = ratings.sparkSession.sql("SELECT 'all' AS month_label")
    return (
        monthly_sketches.withColumn(
            "month_label", F.explode(F.array(month_label, F.lit("all")))
        )
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("month_label")
        .agg(
            total("n").alias("n_ratings"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"est_{name}")
                for name in keys
            ],
        )
    )


def hot_id_estimates(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``side``, ``id`` and ``est_ratings`` for ids with at least ``min_share`` of ratings.

    Uses one frequent-items sketch per side to avoid shuffling all ids. The estimation error is
    below a quarter of ``min_share``, so no id with less than half of ``min_share`` is reported.
    """
    top_k = math.ceil(2 / min_share)
    n_tracked = math.ceil(16 / min_share)
    sketches = ratings.agg(
        F.count("*").alias("n"),
        *[
            F.expr(f"approx_top_k({side}_id, {top_k}, {n_tracked})").alias(side)
            for side in SIDES
        ],
    )
    return (
        sketches.unpivot("n", list(SIDES), "side", "frequent")
        .select("n", "side", F.inline("frequent").alias("id", "est_ratings"))
        .filter(F.col("est_ratings") >= 0.75 * min_share * F.col("n"))
        .drop("n")
    )


def count_distribution(ratings: DataFrame) -> DataFrame:
    """Return a histogram of ratings per id for each side.

    Each row also has the number of ids with at least that many ratings and their share of ratings.
    """
    # The distinct counts sum to at most n ratings, so a window has fewer than sqrt(2 * n) rows.
    cumulative_window = Window.partitionBy("side").orderBy(F.desc("n_ratings"))
    total_ratings = F.sum(F.col("n_ratings") * F.col("n_ids"))
    return (
        count_ratings_per_id(ratings)
        .groupBy("side", "n_ratings")
        .agg(F.count("*").alias("n_ids"))
        .withColumns(
            {
                "n_ids_at_least": F.sum("n_ids").over(cumulative_window),
                "rating_share": total_ratings.over(cumulative_window)
                / total_ratings.over(Window.partitionBy("side")),
            }
        )
    )
