"""Helpers for DataFrames that hold both users and items, keyed by ``side`` and ``id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER = "user"
ITEM = "item"
SIDES = (USER, ITEM)
OTHER_SIDE = {USER: ITEM, ITEM: USER}


def explode_sides(pairs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode each row into a user row and an item row in a single scan."""
    side_and_id = F.expr(
        f"inline(array(('{USER}' side, user_id id), ('{ITEM}' side, item_id id)))"
    )
    return pairs.select(side_and_id, *passthrough_cols)


def aggregate_by_id(ratings: DataFrame, side: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate ratings by the given side's ``id``."""
    return ratings.groupBy(F.col(f"{side}_id").alias("id")).agg(*agg_exprs)


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item DataFrames with the same schema, adding a ``side`` column."""
    return users.select(F.lit(USER).alias("side"), "*").unionByName(
        items.select(F.lit(ITEM).alias("side"), "*")
    )


def filter_side(df: DataFrame, side: str) -> DataFrame:
    """Filter to one side and drop the ``side`` column."""
    return df.filter(F.col("side") == side).drop("side")


def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into user rows and item rows."""
    return filter_side(df, USER), filter_side(df, ITEM)
