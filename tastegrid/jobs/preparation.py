"""Jobs that validate, profile and prepare ratings for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.randomness import DEFAULT_SEED
from tastegrid.functions.sides import SIDES, filter_side, union_sides
from tastegrid.jobs.inputs import INPUTS_SQL, InputTables, resolve_output_dir
from tastegrid.operators import components, ids, profile
from tastegrid.operators.ratings import (
    VALIDATION_STATUSES,
    split_ratings,
    with_rating_counts,
    with_validation_status,
)
from tastegrid.sources.tables import create_local_table, write_table


def ratings_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ratings, quarantine invalid ones, and return row counts by validation status."""
    output_path = resolve_output_dir(spark, output_dir)
    validated = with_validation_status(InputTables(spark, data_dir).table("ratings"))
    is_valid = F.col("verdict") == "ok"
    accepted = write_table(
        validated.filter(is_valid).drop("verdict"), f"{output_path}/ratings"
    )
    quarantined = write_table(validated.filter(~is_valid), f"{output_path}/quarantine")
    return (
        accepted.withColumn("verdict", F.lit("ok"))
        .unionByName(quarantined)
        .unionByName(
            create_local_table(spark, zip(VALIDATION_STATUSES), "verdict string"),
            allowMissingColumns=True,
        )
        .groupBy("verdict")
        .agg(
            F.count("rating_id").alias("n_rows"),
            F.min("rating_id").alias("first_rating_id"),
        )
    )


RATINGS_VALIDATION_SQL = """
SELECT verdict, count(rating_id) AS n_rows, min(rating_id) AS first_rating_id
FROM (SELECT unnest(['no_user', 'no_item', 'no_score', 'not_finite', 'ok']) AS verdict)
LEFT JOIN ratings ON verdict = CASE WHEN user_id IS NULL THEN 'no_user'
    WHEN item_id IS NULL THEN 'no_item' WHEN score IS NULL THEN 'no_score'
    WHEN NOT isfinite(score) THEN 'not_finite' ELSE 'ok' END
GROUP BY verdict
"""


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings: row counts, distinct users, items and pairs, max ids, scores, density."""
    return profile.matrix_profile(InputTables(spark, data_dir).table("ratings"))


MATRIX_PROFILE_SQL = f"""{INPUTS_SQL}
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_used,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(DISTINCT (user_id, item_id)) AS n_pairs,
    max(user_id) AS max_user_id, max(item_id) AS max_item_id,
    min(score) AS min_score, max(score) AS max_score, avg(score::DOUBLE) AS mean_score,
    n_pairs / nullif(n_users::DOUBLE * n_items, 0) AS density
FROM used
"""


def approx_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, item and pair counts with sketches, per month and overall."""
    return profile.monthly_profile_estimates(InputTables(spark, data_dir).ratings)


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with a sketch: users and items with about 0.2% or more of all ratings."""
    return profile.hot_id_estimates(InputTables(spark, data_dir).ratings)


def rating_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of ratings per id, with the cumulative share of the most active ids."""
    return profile.count_distribution(InputTables(spark, data_dir).ratings)


RATING_COUNT_DISTRIBUTION_SQL = f"""{INPUTS_SQL}
SELECT side, n_ratings, count(*) AS n_ids, (sum(count(*)) OVER busier)::BIGINT AS n_ids_at_least,
    sum(sum(n_ratings)) OVER busier / (SELECT count(*) FROM used) AS rating_share
FROM id_counts GROUP BY side, n_ratings
WINDOW busier AS (PARTITION BY side ORDER BY n_ratings DESC)
"""


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a seeded random 80/20 train/test split of the ratings."""
    output_path = resolve_output_dir(spark, output_dir)
    splits = split_ratings(InputTables(spark, data_dir).ratings, seed=seed)
    train, test = (
        write_table(split, f"{output_path}/{name}").withColumn(
            "split_name", F.lit(name)
        )
        for name, split in zip(("train", "test"), splits)
    )
    return train.unionByName(test).drop("rated_at")


def ratings_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user and item rating counts, which weight the regularization, to each rating."""
    return with_rating_counts(InputTables(spark, data_dir).ratings.drop("rated_at"))


RATINGS_WITH_COUNTS_SQL = f"""{INPUTS_SQL}
SELECT rating_id, user_id, item_id, score,
    count(*) OVER (PARTITION BY user_id) AS n_user, count(*) OVER (PARTITION BY item_id) AS n_item
FROM used
"""


def dense_id_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated and unrated id ranges from 0 to the max id, showing a dense model's overhead."""
    return ids.domain_runs(ids.rated_ids(InputTables(spark, data_dir).ratings))


DENSE_ID_DOMAIN_SQL = f"""{INPUTS_SQL},
islands AS (
    SELECT side, id, id::HUGEINT - row_number() OVER (PARTITION BY side ORDER BY id) AS island
    FROM id_counts WHERE id >= 0
),
runs AS (SELECT side, min(id) AS low, max(id) AS high FROM islands GROUP BY side, island)
SELECT side, low AS first_id, high AS last_id, true AS rated FROM runs
UNION ALL
SELECT side, lag(high, 1, -1) OVER (PARTITION BY side ORDER BY low) + 1, low - 1, false
FROM runs QUALIFY low > 0
"""


def compact_id_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map users and items to contiguous ids from 0; write the mappings and reindexed ratings."""
    output_path = resolve_output_dir(spark, output_dir)
    ratings = InputTables(spark, data_dir).ratings
    mapping = ids.compact_ids(ids.rated_ids(ratings))
    users, items = (
        write_table(filter_side(mapping, side), f"{output_path}/{side}_ids")
        for side in SIDES
    )
    write_table(ids.renumber(ratings, users, items), f"{output_path}/ratings")
    return union_sides(users, items)


COMPACT_ID_MAPPING_SQL = f"""{INPUTS_SQL}
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS compact_id FROM id_counts
"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users and items by connected component. Cross-component predictions are meaningless."""
    return components.connected_components(InputTables(spark, data_dir).ratings)
