"""The latent-factor model: one vector per user and per item, stored as two DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.sides import (
    ITEM,
    SIDES,
    USER,
    aggregate_by_id,
    split_sides,
    union_sides,
)
from tastegrid.functions.vectors import dot, is_valid_vector
from tastegrid.plans.cells import MIN_ROW_WIDTH, join_vectors
from tastegrid.plans.joins import HotKeys, join_users_and_items, is_broadcastable


@dataclass(frozen=True)
class FactorModel:
    """User and item tables with a unique ``id`` and ``features``, an array of ``rank`` numbers.

    A prediction is the dot product of the two vectors, without bias, centring or clipping.
    """

    rank: int
    users: DataFrame
    items: DataFrame

    @classmethod
    def from_vectors(cls, rank: int, vectors: DataFrame) -> FactorModel:
        """Build a model from a DataFrame of ``side``, ``id`` and ``features``."""
        return cls(rank, *split_sides(vectors.select("side", "id", "features")))

    @property
    def vectors(self) -> DataFrame:
        """User and item factors as one DataFrame of ``side``, ``id`` and ``features``."""
        return union_sides(self.users, self.items)

    def factors(self, side: str) -> DataFrame:
        """Return the user or item factors."""
        return {USER: self.users, ITEM: self.items}[side]

    def usable(self) -> FactorModel:
        """Return the model without vectors that have the wrong length or non-finite values."""
        is_valid = is_valid_vector("features", self.rank)
        return FactorModel(
            self.rank, self.users.filter(is_valid), self.items.filter(is_valid)
        )

    def is_sound(self) -> bool:
        """Return whether every vector consists of ``rank`` finite values."""
        return self.vectors.filter(~is_valid_vector("features", self.rank)).count() == 0

    def updated(self, vectors: DataFrame) -> FactorModel:
        """Return the model with the given ``features`` upserted by ``side`` and ``id``."""
        updates = vectors.select("side", "id", "features")
        unchanged = self.vectors.join(updates, ["side", "id"], "anti")
        return FactorModel.from_vectors(self.rank, unchanged.unionByName(updates))

    def narrowed_to(self, pairs: DataFrame) -> FactorModel:
        """Prune large factor tables to the ids in ``pairs``, if it is small, to reduce shuffling."""

        def prune_factors(side: str) -> DataFrame:
            if is_broadcastable(self.factors(side)) or not is_broadcastable(pairs):
                return self.factors(side)
            ids = pairs.selectExpr(f"{side}_id AS id").distinct()
            return self.factors(side).join(ids, "id", "semi")

        return FactorModel(self.rank, *map(prune_factors, SIDES))

    def with_figures(
        self, ratings: DataFrame, agg_expr: Column, how: str = "left"
    ) -> FactorModel:
        """Return the model with a per-id aggregate of ``ratings`` joined to each factor table.

        For an aggregate named ``x``, vector lookups then add ``user_x`` and ``item_x`` in the same
        join.
        """
        # A sort-merge join leaves the vectors partitioned by id, as the subsequent lookup requires.
        users, items = (
            self.factors(side).join(
                aggregate_by_id(ratings, side, agg_expr).hint("merge"), "id", how
            )
            for side in SIDES
        )
        return FactorModel(self.rank, users, items)

    def with_vectors(
        self, pairs: DataFrame, keep_cold: bool = False, hot: HotKeys | None = None
    ) -> DataFrame:
        """Add ``user_features`` and ``item_features`` to rows with ``user_id`` and ``item_id``.

        Cold-start pairs, which lack either vector, are dropped unless ``keep_cold`` is set. If the
        pairs are expensive to compute, pass the ``hot`` keys of their source table.
        """
        how = "left" if keep_cold else "inner"
        return join_vectors(pairs, self.users, self.items, self._row_width, how, hot)

    @property
    def _row_width(self) -> int:
        """The memory footprint of one factor row, measured in doubles."""
        feature_types = {dict(self.factors(side).dtypes)["features"] for side in SIDES}
        float_width = self.rank // 2 + MIN_ROW_WIDTH
        return (
            min(float_width, self.rank)
            if feature_types == {"array<float>"}
            else self.rank
        )

    def with_coverage(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_known`` and ``item_known`` flags indicating whether each has a vector."""
        known_ids = (
            self.factors(side).selectExpr("id", "true AS known") for side in SIDES
        )
        return join_users_and_items(pairs, *known_ids, "left").fillna(
            False, ["user_known", "item_known"]
        )

    def scorable(self, pairs: DataFrame) -> DataFrame:
        """Return the rows whose user and item both have a vector."""
        return join_users_and_items(
            pairs, self.users.select("id"), self.items.select("id"), "semi"
        )

    def predict(
        self, pairs: DataFrame, keep_cold: bool = False, hot: HotKeys | None = None
    ) -> DataFrame:
        """Add ``prediction``. Cold-start pairs are dropped, or get null if ``keep_cold`` is set."""
        joined = self.with_vectors(pairs, keep_cold, hot)
        agg_cols = joined.drop(*pairs.columns, "user_features", "item_features").columns
        prediction = dot("user_features", "item_features", self.rank)
        return joined.select(*pairs.columns, *agg_cols, prediction.alias("prediction"))

    def residuals(self, ratings: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add ``prediction`` and ``residual``, which is ``score`` minus the prediction."""
        return self.predict(ratings, keep_cold).withColumn(
            "residual", F.col("score") - F.col("prediction")
        )
