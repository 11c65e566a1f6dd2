"""Grid-partitioned lookup joins for user-item pairs that avoid shuffling a vector with each pair.

Two consecutive joins shuffle every pair together with the vector added by the first join. Instead,
users and items are each hashed into buckets, and a pair is shuffled once, to the grid *cell* for
its two buckets. Each id's lookup row is replicated to all cells of its bucket, where both joins run
without another shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.sides import ITEM, OTHER_SIDE, SIDES, USER
from tastegrid.plans.joins import HotKeys, join_users_and_items, is_broadcastable
from tastegrid.plans.units import cores, max_vectors_per_unit

# Per-row overhead makes even a narrow row use about as much memory as this many values.
MIN_ROW_WIDTH = 12


@dataclass(frozen=True)
class JoinGrid:
    """A grid with ``groups`` buckets per side. Pairs of a ``hot`` id are salted across buckets."""

    groups: Mapping[str, int]
    hot: HotKeys

    @classmethod
    def sized_for(
        cls, n_ids: Mapping[str, int], width: int, min_cells: int, hot: HotKeys
    ) -> JoinGrid:
        """Build a grid of at least ``min_cells`` task-sized cells for ``width`` values per id."""
        capacity = max_vectors_per_unit(max(width, MIN_ROW_WIDTH))
        n_buckets = dict.fromkeys(SIDES, 1)

        def ids_per_bucket(side: str) -> float:
            return n_ids[side] / n_buckets[side]

        while (
            n_buckets[USER] * n_buckets[ITEM] < min_cells
            or sum(map(ids_per_bucket, SIDES)) > capacity
        ):
            n_buckets[max(SIDES, key=ids_per_bucket)] += 1
        return cls(n_buckets, hot)

    @property
    def count(self) -> int:
        """The number of cells."""
        return self.groups[USER] * self.groups[ITEM]

    def of_pair(self) -> Column:
        """Return the cell id for a row's ``user_id`` and ``item_id``."""

        def salted_offset(side: str) -> Column:
            key = f"{side}_id"
            return self._offset(
                side, self.hot.salt(key) if self.hot.any_in(key) else F.lit(0)
            )

        return salted_offset(USER) + salted_offset(ITEM)

    def place(self, pairs: DataFrame) -> DataFrame:
        """Add a ``_cell`` column to the pairs and repartition them into one partition per cell."""
        return self._dealt(pairs, self.of_pair())

    def attach(
        self,
        partitioned_pairs: DataFrame,
        side: str,
        lookup_df: DataFrame,
        how: str = "inner",
    ) -> DataFrame:
        """Join like :func:`tastegrid.plans.joins.attach`, without reshuffling partitioned pairs."""
        key, other_side = f"{side}_id", OTHER_SIDE[side]
        n_salts = F.least(self.hot.salt_count(key), F.lit(self.groups[side]))
        replicated_df = (
            lookup_df.toDF(*[f"{side}_{column}" for column in lookup_df.columns])
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
            .withColumn(
                "_other",
                F.explode(F.sequence(F.lit(0), F.lit(self.groups[other_side] - 1))),
            )
        )
        cell_id = self._offset(side, F.col("_salt")) + F.col("_other") * self._stride(
            other_side
        )
        replicated_df = self._dealt(replicated_df, cell_id).drop("_salt", "_other")
        return partitioned_pairs.join(
            replicated_df.hint("shuffle_hash"), ["_cell", key], how
        )

    def _dealt(self, df: DataFrame, cell_id: Column) -> DataFrame:
        return df.withColumn("_cell", cell_id.cast("int")).repartitionById(
            self.count, "_cell"
        )

    def _offset(self, side: str, salt: Column) -> Column:
        id_hash = F.hash(F.col(f"{side}_id").cast("bigint")).cast("bigint")
        bucket = F.pmod(id_hash + salt, F.lit(self.groups[side]))
        return bucket * self._stride(side)

    def _stride(self, side: str) -> int:
        return self.groups[ITEM] if side == USER else 1


def join_vectors(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    width: int,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join user and item vectors of ``width`` values to each pair, minimising shuffled data.

    Uses a grid join unless plain joins shuffle less, as they do for few pairs or a small item table.
    """
    hot = hot or HotKeys(pairs)
    if is_broadcastable(items) or is_broadcastable(pairs):
        return join_users_and_items(pairs, users, items, how, hot)
    n_ids = {USER: users.count(), ITEM: items.count()}
    grid = JoinGrid.sized_for(n_ids, width, cores(pairs.sparkSession), hot)
    n_extra_replicas = sum(
        n_ids[side] * (grid.groups[OTHER_SIDE[side]] - 1) for side in SIDES
    )
    if n_extra_replicas >= hot.n_rows:
        return join_users_and_items(pairs, users, items, how, hot)
    with_users = grid.attach(grid.place(pairs), USER, users, how)
    return grid.attach(with_users, ITEM, items, how).drop("_cell")
