"""Recommendation explanations based on the most similar item that the user has liked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import is_zero
from tastegrid.kernels.reasons import GROUP_KEYS, closest_liked
from tastegrid.plans.joins import lookup_join
from tastegrid.plans.scratch import Scratch, materialize

ITEMS_PER_BUCKET = 1024
PAIR_KEY = ["user_id", "item_id"]
REASON_SCHEMA = """
    user_id bigint, item_id bigint, n_reasons bigint, reason_item_id bigint, similarity double,
    grade double
"""


def with_reasons(
    pairs: DataFrame, liked: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Add ``n_reasons``, ``reason_item_id`` and its ``similarity`` to user-item pairs.

    A pair's candidate reasons are the user's other items in ``liked``. The one with the highest
    cosine similarity to the pair's item (to 9 decimals) is chosen, with ties broken by smallest id.
    Items with a missing or zero vector are never candidates and get no reasons. If there are no
    candidates, ``reason_item_id`` and ``similarity`` are null.
    """
    vectors = item_factors.filter(~is_zero("features")).selectExpr(
        "id AS item_id", "features"
    )
    with Scratch(pairs.sparkSession) as scratch:
        tagged_pairs = pairs.selectExpr(*PAIR_KEY, "true AS asked").union(
            liked.selectExpr(*PAIR_KEY, "false")
        )
        valid_pairs = scratch.table(
            lookup_join(tagged_pairs.dropna().distinct(), vectors, "item_id", "semi")
        )
        bucketed_pairs = _split_into_buckets(valid_pairs, scratch)
        sort_key = F.struct(-F.col("grade"), "reason_item_id")
        best_reasons = materialize(
            lookup_join(bucketed_pairs, vectors, "item_id")
            .repartition(*GROUP_KEYS)
            .sortWithinPartitions(*GROUP_KEYS, "asked", "item_id")
            .mapInArrow(closest_liked, REASON_SCHEMA)
            .filter(F.col("n_reasons") > 0)
            .groupBy(F.struct(*PAIR_KEY).alias("_pair"))
            .agg(
                F.sum("n_reasons").alias("n_reasons"),
                F.min_by("reason_item_id", sort_key).alias("reason_item_id"),
                F.min_by("similarity", sort_key).alias("similarity"),
            )
            # lookup_join needs a single bigint join key, so pairs with colliding hashes share a row.
            .groupBy(F.xxhash64("_pair").alias("_hash"))
            .agg(F.collect_list(F.struct("*")).alias("_answers"))
        )
    joined = lookup_join(
        pairs.withColumn("_hash", F.xxhash64(*PAIR_KEY)), best_reasons, "_hash", "left"
    )
    reason = F.get(
        F.filter("_answers", lambda entry: entry["_pair"] == F.struct(*PAIR_KEY)), 0
    )
    return joined.select(
        *pairs.columns,
        F.zeroifnull(reason["n_reasons"]).alias("n_reasons"),
        *(reason[name].alias(name) for name in ("reason_item_id", "similarity")),
    )


def _split_into_buckets(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Hash each user's liked and requested items into buckets and form their Cartesian product.

    Most users have one bucket of each. Skewed users are spread over many groups of bounded size.
    """
    predicates = {"liked": ~F.col("asked"), "asked": F.col("asked")}
    count_exprs = (
        F.ceil(F.count_if(predicate) / ITEMS_PER_BUCKET).alias(f"n_{kind}")
        for kind, predicate in predicates.items()
    )
    bucket_counts = scratch.table(
        pairs.groupBy("user_id").agg(*count_exprs).filter("n_liked * n_asked > 0")
    )
    pairs = lookup_join(pairs, bucket_counts, "user_id")
    for kind, predicate in predicates.items():
        hash_bucket = F.array(F.pmod(F.xxhash64("item_id"), f"n_{kind}"))
        all_buckets = F.sequence(F.lit(0), F.col(f"n_{kind}") - 1)
        pairs = pairs.withColumn(
            f"{kind}_part",
            F.explode(F.when(predicate, hash_bucket).otherwise(all_buckets)),
        )
    return pairs.select(*GROUP_KEYS, "asked", "item_id")
