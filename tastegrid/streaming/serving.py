"""Streaming jobs that serve predictions from a fixed model and monitor their accuracy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.measures import total
from tastegrid.model import FactorModel
from tastegrid.operators.ratings import deduplicate_valid_events, usable_ratings
from tastegrid.operators.scoring import predict_with_status
from tastegrid.plans.scratch import materialize
from tastegrid.sources.versions import KeyedTable
from tastegrid.streaming.base import BatchPartitionedTable, StreamJob, has_watermark

ONE_DAY = timedelta(hours=24)


class PairScoring(StreamJob):
    """Appends a prediction, or a status explaining its absence, for each requested pair."""

    SCHEMA = "pair_id bigint, user_id bigint, item_id bigint, status string, prediction double"

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self._model = model
        self._answers = BatchPartitionedTable(spark, f"{folder}/answers", self.SCHEMA)

    def transform(self, requests: DataFrame) -> DataFrame:
        return requests.select("pair_id", "user_id", "item_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._answers.append(
            predict_with_status(batch, self._model.narrowed_to(batch)), batch_id
        )

    def read(self) -> DataFrame:
        return self._answers.read()


class DailyError(StreamJob):
    """Aggregates model error and coverage per day. Late events update the day they occurred on."""

    SCHEMA = "rated_day date, n_events bigint, n_late bigint, n_scored bigint, squared_error double"

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self._model = model
        self._days = KeyedTable(spark, f"{folder}/days", self.SCHEMA, ["rated_day"])

    def transform(self, events: DataFrame) -> DataFrame:
        return deduplicate_valid_events(events)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        increments = (
            self._model.narrowed_to(batch)
            .residuals(batch, keep_cold=True)
            .groupBy(
                F.coalesce("rated_at", "received_at").cast("date").alias("rated_day")
            )
            .agg(
                F.count("*").alias("n_events"),
                F.count_if(F.col("received_at") - ONE_DAY > F.col("rated_at")).alias(
                    "n_late"
                ),
                F.count("residual").alias("n_scored"),
                total(F.col("residual") * F.col("residual")).alias("squared_error"),
            )
        )
        combined = self._days.read(before=batch_id).unionByName(increments)
        sums = [F.sum(name).alias(name) for name in increments.columns[1:]]
        self._days.replace(
            combined.groupBy("rated_day").agg(*sums).coalesce(1), batch_id
        )

    def read(self) -> DataFrame:
        rmse = F.sqrt(F.try_divide("squared_error", "n_scored"))
        return self._days.read().withColumn("rmse", rmse).drop("squared_error")


class PredictionFeedback(StreamJob):
    """Joins served predictions to the pair's ratings in the next 24 hours and appends the matches.

    Either input may arrive arbitrarily late, so both are retained indefinitely. They are stored as
    tables and joined to each batch in bulk, since a state store would need several lookups per row.
    Watermarked streams use a stateful stream-stream join instead, which evicts old rows.
    """

    SCHEMA = "pair_id bigint, event_id bigint, prediction double, score float, residual double"
    REQUEST = ("pair_id", "user_id", "item_id", "requested_at")
    EVENT = ("event_id", "user_id", "item_id", "score", "received_at")

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self._model = model
        self._matches = BatchPartitionedTable(spark, f"{folder}/matches", self.SCHEMA)

    def transform(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        requests = requests.select(*self.REQUEST)
        events = events.select(*self.EVENT)
        if has_watermark(requests) or has_watermark(events):
            return _join_subsequent_events(requests, deduplicate_valid_events(events))
        valid_events = usable_ratings(events).withColumn("is_event", F.lit(True))
        requests = requests.withColumn("is_event", F.lit(False))
        return requests.unionByName(valid_events, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if "is_event" in batch.columns:
            batch = materialize(self._new_matches(batch, batch_id))
        scored = self._model.narrowed_to(batch).residuals(batch)
        self._matches.append(scored.drop("user_id", "item_id"), batch_id)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _new_matches(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's requests and events, and return the new matches they produce."""
        batch_requests = batch.filter("NOT is_event").select(*self.REQUEST)
        batch_events = batch.filter("is_event").select(*self.EVENT)
        request_log = BatchPartitionedTable(
            self.spark, f"{self.folder}/requests", batch_requests.schema.toDDL()
        )
        event_log = BatchPartitionedTable(
            self.spark, f"{self.folder}/events", batch_events.schema.toDDL()
        )
        prior_requests, prior_events = (
            log.read(0, batch_id - 1) for log in (request_log, event_log)
        )

        dedup_key = ["event_id", "received_at"]
        seen_events = prior_events.filter(
            _build_time_range_filter("received_at", batch_events, "received_at")
        )
        event_log.append(
            batch_events.dropDuplicates(dedup_key).join(seen_events, dedup_key, "anti"),
            batch_id,
        )
        request_log.append(batch_requests, batch_id)

        candidate_events = event_log.read(0, batch_id).filter(
            _build_time_range_filter("received_at", batch_requests, "requested_at")
        )
        candidate_requests = prior_requests.filter(
            _build_time_range_filter("requested_at", batch_events, "received_at")
        )
        new_events = event_log.read(batch_id, batch_id)
        return _join_subsequent_events(batch_requests, candidate_events).union(
            _join_subsequent_events(candidate_requests, new_events)
        )


def _build_time_range_filter(
    time_col: str, other_df: DataFrame, other_time_col: str
) -> Column:
    """Build a pushdown filter on ``time_col`` covering at least a day around ``other_df``'s rows."""
    day = F.unix_date(F.col(other_time_col).cast("date"))
    start_day, end_day = other_df.agg(F.min(day) - 2, F.max(day) + 3).first()
    time_type = other_df.schema[other_time_col].dataType
    return F.col(time_col).between(
        *(F.date_from_unix_date(F.lit(n)).cast(time_type) for n in (start_day, end_day))
    )


def _join_subsequent_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Join each request to events for the same user-item pair received in the next 24 hours."""
    # Adding the day to the join key limits comparisons to two days of a pair's history.
    requested_at = F.col("requested_at")
    received_at = F.col("received_at")
    days = F.array(received_at - ONE_DAY, received_at).cast("array<date>")
    return (
        requests.withColumn("day", requested_at.cast("date"))
        .join(events.withColumn("day", F.explode(days)), ["user_id", "item_id", "day"])
        .filter(received_at.between(requested_at, requested_at + ONE_DAY))
        .select("pair_id", "event_id", "user_id", "item_id", "score")
    )
