"""Baseline for evaluating factor models: the global mean plus user and item biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.sides import (
    ITEM,
    OTHER_SIDE,
    SIDES,
    USER,
    aggregate_by_id,
    union_sides,
)
from tastegrid.plans.cells import JoinGrid
from tastegrid.plans.joins import HotKeys
from tastegrid.plans.scratch import Scratch, materialize
from tastegrid.plans.units import cores

# Broadcast a side's biases if at most this many pass through the driver across all steps.
MAX_BROADCAST_IDS = 2_000_000
STEPS_PER_WRITE = 7


def fit_biases(
    ratings: DataFrame, alternations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Fit item and user biases alternately; return ``side``, ``id``, ``n_ratings`` and ``bias``.

    Each step sets one side's biases to the sum of their rating residuals (score minus the global
    mean and the other side's bias), divided by the rating count plus ``damping``.
    """
    if alternations < 1:
        raise ValueError("alternations must be at least 1")
    spark = ratings.sparkSession
    stats = ratings.agg(
        F.avg("score").alias("mean"),
        *[F.approx_count_distinct(f"{side}_id").alias(side) for side in SIDES],
    ).first()
    grid = JoinGrid.sized_for(stats.asDict(), 1, cores(spark), HotKeys(ratings))
    broadcast_sides = {
        side for side in SIDES if stats[side] * alternations <= MAX_BROADCAST_IDS
    }
    # Caching preserves the partitioning, so each step shuffles only the biases, not the ratings.
    partitioned = grid.place(ratings.select("user_id", "item_id", "score")).persist()
    try:
        centred = partitioned.withColumn(
            "excess", F.col("score").cast("double") - (stats.mean or 0.0)
        )
        return _run_alternations(grid, centred, alternations, damping, broadcast_sides)
    finally:
        partitioned.unpersist()


def _run_alternations(
    grid: JoinGrid,
    ratings: DataFrame,
    alternations: int,
    damping: float,
    broadcast_sides: set[str],
) -> DataFrame:
    """Alternate bias updates, using broadcast joins for ``broadcast_sides``, else grid joins."""
    with Scratch(ratings.sparkSession) as scratch:
        initial_biases = _update_biases(
            ratings.withColumn("user_bias", F.lit(0.0)), ITEM, damping
        )
        biases = {ITEM: scratch.table(initial_biases)}
        steps = ([USER, ITEM] * alternations)[:-1]
        for step_no, side in enumerate(steps, 1):
            other_side = OTHER_SIDE[side]
            fixed_biases = biases[other_side].select("id", "bias")
            if other_side in broadcast_sides:
                fixed_biases = F.broadcast(
                    fixed_biases.toDF(f"{other_side}_id", f"{other_side}_bias")
                )
                joined = ratings.join(fixed_biases, f"{other_side}_id")
            else:
                joined = grid.attach(ratings, other_side, fixed_biases)
            biases[side] = _update_biases(joined, side, damping)
            # Always materialize the input of the last step, since the result reads it twice.
            if (
                side not in broadcast_sides
                or (len(steps) - step_no) % STEPS_PER_WRITE == 1
            ):
                biases[side] = scratch.table(biases[side])
        return materialize(union_sides(biases[USER], biases[ITEM]))


def _update_biases(ratings: DataFrame, side: str, damping: float) -> DataFrame:
    bias = f"sum(excess - {OTHER_SIDE[side]}_bias) / (count(*) + {damping}D)"
    return aggregate_by_id(
        ratings, side, F.count("*").alias("n_ratings"), F.expr(bias).alias("bias")
    )
