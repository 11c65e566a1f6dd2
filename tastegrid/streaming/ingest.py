"""Streaming ingestion of ratings, processing each line and event exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.measures import total
from tastegrid.operators.ratings import count_ratings_per_id, deduplicate_valid_events
from tastegrid.sources.rating_text import RATING_COLUMNS, parse_rating_lines
from tastegrid.sources.versions import KeyedTable
from tastegrid.streaming.base import BatchPartitionedTable, StreamJob


class TextIngest(StreamJob):
    """Appends valid lines from incoming rating files to a table and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = BatchPartitionedTable(
            spark,
            f"{folder}/ratings",
            "user_id bigint, item_id bigint, score float, file_name string",
        )
        self.quarantine = BatchPartitionedTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, line_text string, fault string",
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_rating_lines(lines)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.isnull("fault")
        self.ratings.append(
            batch.filter(is_valid).select(*RATING_COLUMNS, "file_name"), batch_id
        )
        self.quarantine.append(batch.filter(~is_valid).drop(*RATING_COLUMNS), batch_id)

    def read(self) -> DataFrame:
        """Return the loaded and rejected line counts and the sum of loaded scores for each file."""
        return (
            self.ratings.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("score").alias("n_loaded"),
                F.count("fault").alias("n_rejected"),
                total("score").alias("score_sum"),
            )
        )


class RatingCounts(StreamJob):
    """Maintains historical, new and total rating counts for each id."""

    SCHEMA = "side string, id bigint, n_logged bigint, n_new bigint, n_ratings bigint"

    def __init__(self, spark: SparkSession, folder: str, historical_ratings: DataFrame):
        """Initialise version 0 from ``historical_ratings``. Each batch then adds a version."""
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/counts", self.SCHEMA, ["side", "id"])
        if self._table.versions.latest() is None:
            counts = count_ratings_per_id(historical_ratings)
            self._table.replace(
                counts.selectExpr("*", "n_ratings AS n_logged", "0L AS n_new")
            )

    def transform(self, events: DataFrame) -> DataFrame:
        return deduplicate_valid_events(events).select("user_id", "item_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        increments = count_ratings_per_id(batch).selectExpr(
            "*", "0L AS n_logged", "n_ratings AS n_new"
        )
        self._table.add(increments, batch_id + 1)

    def read(self) -> DataFrame:
        return self._table.read()


class LatestRatings(StreamJob):
    """Maintains each pair's event count and latest event by ``rated_at``, then ``event_id``."""

    SCHEMA = (
        "user_id bigint, item_id bigint, event_id bigint, score float, n_events bigint"
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/latest", self.SCHEMA, ["user_id", "item_id"]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        latest_event = F.max(F.struct("rated_at", "event_id", "score"))
        return (
            deduplicate_valid_events(events)
            .groupBy("user_id", "item_id")
            .agg(latest_event.alias("latest"), F.count("*").alias("n_events"))
            .select("user_id", "item_id", "latest.event_id", "latest.score", "n_events")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
