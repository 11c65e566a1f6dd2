"""Lookup joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 100_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 100_000
# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20


class HotKeys:
    """Skewed values of bigint key columns, including null, that have too many rows for one task.

    Hot keys are estimated lazily from a sample and cached. The estimate only affects how rows are
    distributed across tasks, never the query result.
    """

    def __init__(self, fact_df: DataFrame, *keys: str):
        self._facts = fact_df
        self._keys = keys or ("user_id", "item_id")

    @cached_property
    def n_rows(self) -> int:
        """The row count of the fact table."""
        return self._facts.count()

    @cached_property
    def _salts(self) -> dict[str, dict[int | None, int]]:
        salt_counts = {key: {} for key in self._keys}
        if is_broadcastable(self._facts):
            return salt_counts
        top_keys = (
            self._facts.select(*self._keys)
            .sample(SAMPLE_FRACTION, seed=0)
            .unpivot([], list(self._keys), "key", "value")
            .groupBy("key", "value")
            .agg((F.count("*") / (SAMPLE_FRACTION * ROWS_PER_SALT)).alias("load"))
            .filter(F.col("load") > 1)
            .orderBy(F.desc("load"))
            .take(MAX_HOT_KEYS)
        )
        for key, value, load in top_keys:
            salt_counts[key][value] = min(math.ceil(load), MAX_SALTS)
        return salt_counts

    def any_in(self, key: str) -> bool:
        """Return whether the key column has any hot values."""
        return bool(self._salts[key])

    def salt_count(self, key: str) -> Column:
        """Return the number of salts for each key value, which is 1 unless the value is hot."""
        salt_counts = dict(self._salts[key])
        n_salts = F.when(F.isnull(key), salt_counts.pop(None, 1))
        if salt_counts:
            counts_by_value = F.expr(
                f"map({', '.join(map(str, chain.from_iterable(salt_counts.items())))})"
            )
            n_salts = n_salts.when(
                F.col(key).isin(*salt_counts), counts_by_value[F.col(key)]
            )
        return n_salts.otherwise(1)

    def salt(self, key: str) -> Column:
        """Return the salt value for each row."""
        return F.pmod(F.hash(F.spark_partition_id(), *self._keys), self.salt_count(key))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a lookup table with one row per ``key`` (inner, left, semi or anti).

    Uses a plain join unless the lookup table is too large to broadcast and the fact table has hot
    keys. In that case, each hot key is salted across tasks and its lookup row is replicated to each.
    """
    if is_broadcastable(lookup_df):
        return fact_df.join(lookup_df, key, how)
    if (
        how == "inner"
        and is_broadcastable(fact_df)
        and _estimate_size_bytes(lookup_df) < ROW_GROUP_BYTES
    ):
        # Spark would broadcast the facts and run the join in the one task scanning the lookup table.
        return fact_df.join(lookup_df.hint("merge"), key, how)
    hot = hot or HotKeys(fact_df, key)
    if not hot.any_in(key):
        return fact_df.join(lookup_df, key, how)
    salted_df = fact_df.withColumn("_salt", hot.salt(key))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.salt_count(key) - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def attach(
    pairs: DataFrame,
    side: str,
    lookup_df: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join one side of each pair to a table keyed by ``id``, prefixing its columns with ``<side>_``."""
    prefixed_df = lookup_df.toDF(*[f"{side}_{column}" for column in lookup_df.columns])
    return lookup_join(pairs, prefixed_df, f"{side}_id", how, hot)


def join_users_and_items(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each pair to its user and item rows."""
    hot = hot or HotKeys(pairs)
    return attach(attach(pairs, "user", users, how, hot), "item", items, how, hot)
