"""Optimal low-rank approximation of a model by truncated SVD, without retraining.

The full prediction matrix is never materialized. Its singular value decomposition is derived from
the user and item Gram matrices, which are ``rank`` by ``rank`` regardless of the number of vectors.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.measures import root_mean_square
from tastegrid.functions.sides import SIDES
from tastegrid.kernels.projection import gram_terms, projected
from tastegrid.model import FactorModel
from tastegrid.plans.scratch import materialize

# Singular values below this fraction of the largest are treated as zero.
SINGULAR_VALUE_TOLERANCE = 1e-6


class PrincipalAxes(NamedTuple):
    """An equivalent model whose first ``r`` dimensions give the best rank-``r`` approximation."""

    model: FactorModel
    singular_values: np.ndarray

    @property
    def kept_shares(self) -> np.ndarray:
        """The fraction of summed squared predictions retained at each rank, starting from 1.

        Every fraction is 1 if all predictions are 0.
        """
        retained_energy = np.cumsum(self.singular_values**2)
        return (
            retained_energy / retained_energy[-1]
            if retained_energy[-1]
            else np.ones_like(retained_energy)
        )

    def rank_for(self, min_share: float) -> int:
        """Return the smallest rank that retains at least ``min_share``, which must not exceed 1."""
        return int(np.searchsorted(self.kept_shares, min_share)) + 1

    def truncated(self, rank: int) -> FactorModel:
        """Return the best least-squares approximation of the given rank."""
        leading_features = F.slice("features", 1, rank).alias("features")
        factors = (
            self.model.factors(side).select("id", leading_features) for side in SIDES
        )
        return FactorModel(rank, *factors)

    def rmse_by_rank(self, ratings: DataFrame) -> list[float | None]:
        """Compute the RMSE at every rank on ratings that have both vectors, using a single join."""
        residuals = self.model.with_vectors(ratings).withColumn(
            "residual_0", F.col("score")
        )
        ranks = range(1, self.model.rank + 1)
        for rank in ranks:
            term = F.get("user_features", rank - 1) * F.get("item_features", rank - 1)
            residuals = residuals.withColumn(
                f"residual_{rank}", F.col(f"residual_{rank - 1}") - term
            )
        rmse_exprs = (root_mean_square(F.col(f"residual_{rank}")) for rank in ranks)
        return list(residuals.agg(*rmse_exprs).first())


def compute_principal_axes(model: FactorModel) -> PrincipalAxes:
    """Project both sides onto the singular vectors, scaled by the singular values' square roots."""
    user_root, item_root = (
        _compute_gram_root(model.factors(side), model.rank) for side in SIDES
    )
    u, sigma, vt = np.linalg.svd(user_root @ item_root.T)
    sigma[sigma < SINGULAR_VALUE_TOLERANCE * sigma[0]] = 0
    scale = np.divide(1, np.sqrt(sigma), out=np.zeros_like(sigma), where=sigma > 0)
    projections = item_root.T @ vt.T * scale, user_root.T @ u * scale
    projected_factors = (
        model.factors(side)
        .select("id", "features")
        .mapInArrow(partial(projected, matrix), "id bigint, features array<double>")
        for side, matrix in zip(SIDES, projections, strict=True)
    )
    return PrincipalAxes(
        FactorModel(model.rank, *map(materialize, projected_factors)), sigma
    )


def _compute_gram_root(factors: DataFrame, rank: int) -> np.ndarray:
    """Return a square matrix with the same Gram matrix as the vectors."""
    terms = factors.select("features").mapInArrow(
        partial(gram_terms, rank), "entry bigint, value double"
    )
    gram = np.zeros((rank, rank))
    for flat_index, value in terms.groupBy("entry").sum("value").collect():
        gram.flat[flat_index] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return (eigenvectors * np.sqrt(eigenvalues.clip(0))).T
