"""Scoring and reranking of user-item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.vectors import dot
from tastegrid.model import FactorModel
from tastegrid.plans.joins import HotKeys
from tastegrid.plans.numbering import with_row_number


def predict_with_means(
    pairs: DataFrame, model: FactorModel, ratings: DataFrame, keep_cold: bool = False
) -> DataFrame:
    """Add ``prediction`` and the ``user_mean``, ``item_mean`` and ``overall_mean`` of ``ratings``.

    A mean over no ratings is null. Cold-start pairs are dropped unless ``keep_cold`` is set.
    """
    mean_score = F.avg("score").alias("mean")
    return (
        model.with_figures(ratings, mean_score, "full" if keep_cold else "left")
        .predict(pairs, keep_cold)
        .withColumn("overall_mean", ratings.agg(mean_score).scalar())
    )


def predict_with_fallback(
    pairs: DataFrame, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """Add a ``prediction`` to every pair and record its source in ``basis``.

    Cold-start pairs fall back to the item mean, then the user mean, then the overall mean.
    """
    basis = (
        F.when(F.isnotnull("prediction"), "model")
        .when(F.isnotnull("item_mean"), "item_mean")
        .when(F.isnotnull("user_mean"), "user_mean")
        .otherwise("overall_mean")
    )
    return predict_with_means(pairs, model, ratings, keep_cold=True).select(
        *pairs.columns,
        F.coalesce("prediction", "item_mean", "user_mean", "overall_mean").alias(
            "prediction"
        ),
        basis.alias("basis"),
    )


def predict_with_status(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``prediction`` and a ``status`` indicating which vectors, if any, are missing."""
    is_cold_user = F.isnull("user_features")
    is_cold_item = F.isnull("item_features")
    status = (
        F.when(is_cold_user & is_cold_item, "cold_both")
        .when(is_cold_user, "cold_user")
        .when(is_cold_item, "cold_item")
        .otherwise("scored")
    )
    return model.with_vectors(pairs, keep_cold=True).select(
        *pairs.columns,
        status.alias("status"),
        dot("user_features", "item_features", model.rank).alias("prediction"),
    )


def rerank(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Rank distinct pairs per ``request_id`` as ``place``: highest score first, cold-start last."""
    candidates = requests.select("request_id", "user_id", "item_id").dropna().distinct()
    sort_cols = [F.desc_nulls_last("prediction"), "item_id", "user_id"]
    hot_keys = HotKeys(requests, *candidates.columns)
    scored = model.predict(candidates, keep_cold=True, hot=hot_keys)
    if hot_keys.any_in("request_id"):
        return with_row_number(scored, ["request_id"], sort_cols, "place")
    position = F.row_number().over(Window.partitionBy("request_id").orderBy(*sort_cols))
    return scored.withColumn("place", position.cast("bigint"))
