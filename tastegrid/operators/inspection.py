"""Data quality checks for a model's vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.measures import total
from tastegrid.functions.sides import union_sides
from tastegrid.functions.vectors import is_valid_vector, is_zero, squared_norm
from tastegrid.model import FactorModel


def summarise_model(model: FactorModel) -> DataFrame:
    """Count wrong-length, non-finite, zero and duplicate vectors per side.

    Also reports the mean and maximum norm of the valid vectors.
    """
    return union_sides(
        _summarise_factors(model.users, model.rank),
        _summarise_factors(model.items, model.rank),
    )


def _summarise_factors(factors: DataFrame, rank: int) -> DataFrame:
    n_ids = F.col("count")
    is_valid = F.col("usable")
    norm = F.col("norm")
    has_valid_length = F.size("features") == rank

    def count_ids_where(condition: Column) -> Column:
        return total(F.when(condition, n_ids))

    return (
        factors.groupBy("features")
        .count()
        .withColumn("usable", is_valid_vector("features", rank))
        .withColumn("norm", F.when(is_valid, F.sqrt(squared_norm("features"))))
        .agg(
            total(n_ids).alias("n_rows"),
            count_ids_where(~has_valid_length).alias("n_wrong_length"),
            count_ids_where(has_valid_length & ~is_valid).alias("n_not_finite"),
            count_ids_where(is_valid).alias("n_usable"),
            count_ids_where(is_valid & is_zero("features")).alias("n_zero"),
            count_ids_where(is_valid & (n_ids > 1)).alias("n_shared"),
            F.try_divide(F.sum(n_ids * norm), count_ids_where(is_valid)).alias(
                "mean_norm"
            ),
            F.max(norm).alias("max_norm"),
        )
    )
