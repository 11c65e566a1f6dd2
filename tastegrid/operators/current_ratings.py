"""A table of the latest rating for each user-item pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.sources.versions import KeyedTable

PAIR_KEYS = ["user_id", "item_id"]

# A pair's current rating is the one that sorts last by these columns. Null timestamps sort first.
RECENCY_COLUMNS = ("rated_at", "from_feed", "source_id")


class CurrentRatings:
    """Each pair's latest ``score``, :data:`RECENCY_COLUMNS`, and whether the pair is in the log."""

    SCHEMA = """
        user_id bigint, item_id bigint, score float,
        rated_at timestamp_ntz, from_feed boolean, source_id bigint, in_log boolean
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, self.SCHEMA, PAIR_KEYS)

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._table.read()

    def rebuild(self, ratings: DataFrame) -> None:
        """Overwrite the table with the latest logged rating for each pair."""
        latest = _get_latest_ratings(ratings, "rating_id", from_feed=False)
        self._table.replace(latest.withColumn("in_log", F.lit(True)))

    def merge(self, events: DataFrame) -> None:
        """Upsert events that are newer than their pair's current rating. This is idempotent."""
        current = self.read().select(
            *PAIR_KEYS, "in_log", F.struct(*RECENCY_COLUMNS).alias("current")
        )
        self._table.upsert(
            _get_latest_ratings(events, "event_id", from_feed=True)
            .join(current, PAIR_KEYS, "left")
            .filter(
                F.isnull("current") | (F.struct(*RECENCY_COLUMNS) > F.col("current"))
            )
            .drop("current")
            .fillna({"in_log": False})
        )


def _get_latest_ratings(
    ratings: DataFrame, source_id_col: str, from_feed: bool
) -> DataFrame:
    return (
        ratings.withColumns(
            {"from_feed": F.lit(from_feed), "source_id": F.col(source_id_col)}
        )
        .groupBy(*PAIR_KEYS)
        .agg(F.max(F.struct(*RECENCY_COLUMNS, "score")).alias("latest"))
        .select(*PAIR_KEYS, "latest.*")
    )
