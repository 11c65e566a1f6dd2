"""Rating preparation: type casting, validation, train/test splitting and counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.randomness import DEFAULT_SEED, random_fraction
from tastegrid.functions.sides import SIDES, aggregate_by_id, explode_sides
from tastegrid.functions.vectors import is_finite
from tastegrid.plans.joins import join_users_and_items

DEFAULT_TRAIN_FRACTION = 0.8
MAX_DUPLICATES_PER_ARRAY = 1 << 16
VALIDATION_STATUSES = ("no_user", "no_item", "no_score", "not_finite", "ok")


def as_ratings(
    df: DataFrame,
    user: Column | str,
    item: Column | str,
    score: Column | str,
    *extra_cols: str,
) -> DataFrame:
    """Select and cast ``user_id``, ``item_id`` and ``score``, followed by ``extra_cols``."""
    renamed = df.select(user, item, score, *extra_cols).toDF(
        "user_id", "item_id", "score", *extra_cols
    )
    dtypes = {"user_id": "bigint", "item_id": "bigint", "score": "double"}
    return renamed.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that have a user, an item and a finite score. Duplicate pairs are kept."""
    return ratings.filter(
        F.isnotnull("user_id") & F.isnotnull("item_id") & is_finite(F.col("score"))
    )


def deduplicate_valid_events(events: DataFrame) -> DataFrame:
    """Deduplicate the valid rows of an at-least-once table or stream by ``event_id``."""
    # Redeliveries keep the original arrival time. Adding it to the key lets a watermark evict state.
    dedup_keys = ["event_id", "received_at"] if events.isStreaming else ["event_id"]
    return usable_ratings(events).dropDuplicates(dedup_keys)


def with_validation_status(ratings: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation check that the row fails, or ``ok``."""
    no_user, no_item, no_score, not_finite, ok = VALIDATION_STATUSES
    status = (
        F.when(F.isnull("user_id"), no_user)
        .when(F.isnull("item_id"), no_item)
        .when(F.isnull("score"), no_score)
        .when(~is_finite(F.col("score")), not_finite)
        .otherwise(ok)
    )
    return ratings.withColumn("verdict", status)


def with_rating_ids(ratings: DataFrame) -> DataFrame:
    """Return ``user_id``, ``item_id`` and ``score`` with a generated surrogate ``rating_id``.

    The id hashes the rating and its index among duplicates. Duplicates are therefore sampled
    independently in a split, and ids do not depend on row order, file layout or partitioning.
    """
    rating_cols = ["user_id", "item_id", "score"]
    chunk_size = MAX_DUPLICATES_PER_ARRAY
    return (
        ratings.groupBy(*rating_cols)
        .count()
        .selectExpr("*", f"explode(sequence(1L, count, {chunk_size})) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {chunk_size - 1}, count))) AS number",
        )
        .select(F.xxhash64(*rating_cols, "number").alias("rating_id"), *rating_cols)
    )


def split_ratings(
    ratings: DataFrame,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Randomly split ratings into training and test sets, independent of row order or partitioning.

    Each ``rating_id`` is sampled independently. Without that column, duplicates share a split.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(f"train_fraction must be from 0 to 1, not {train_fraction!r}")
    split_keys = (
        ["rating_id"]
        if "rating_id" in ratings.columns
        else ["user_id", "item_id", "score"]
    )
    in_training = random_fraction("split", seed, *split_keys) < train_fraction
    return ratings.filter(in_training), ratings.filter(~in_training)


def count_ratings_per_id(ratings: DataFrame) -> DataFrame:
    """Return ``side``, ``id`` and ``n_ratings`` for every user and item."""
    return (
        explode_sides(ratings)
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def with_rating_counts(ratings: DataFrame) -> DataFrame:
    """Add ``n_user`` and ``n_item``, the rating counts of each row's user and item."""
    user_counts, item_counts = (
        aggregate_by_id(ratings, side, F.count("*").alias("n")) for side in SIDES
    )
    return join_users_and_items(ratings, user_counts, item_counts).select(
        *ratings.columns,
        F.col("user_n").alias("n_user"),
        F.col("item_n").alias("n_item"),
    )
