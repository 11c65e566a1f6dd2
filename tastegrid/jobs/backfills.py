"""Jobs that backfill each streaming query from the stored tables, restarting it mid-replay.

Results match batch processing of the full input, as defined by the reference SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs.inputs import (
    INPUTS_SQL,
    TEXT_INPUTS_SQL,
    InputTables,
    resolve_output_dir,
)
from tastegrid.streaming.ingest import LatestRatings, RatingCounts, TextIngest
from tastegrid.streaming.learning import OnlineTraining, UserAdaptation
from tastegrid.streaming.replay import LineArchive, TableArchive, replay
from tastegrid.streaming.serving import DailyError, PairScoring, PredictionFeedback


def _rating_feed_archive(inputs: InputTables) -> TableArchive:
    return TableArchive(inputs.table("rating_feed"), "event_id")


def _score_pairs_archive(inputs: InputTables) -> TableArchive:
    return TableArchive(inputs.table("score_pairs"), "pair_id")


def stream_text_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each line of incoming rating files exactly once and report per-file statistics."""
    archive = LineArchive(InputTables(spark, data_dir).table("rating_lines"), "line_id")
    return replay(TextIngest(spark, resolve_output_dir(spark, output_dir)), archive)


STREAM_TEXT_INGEST_SQL = f"""{TEXT_INPUTS_SQL}
SELECT file_name, count(*) - count(fault) AS n_loaded, count(fault) AS n_rejected,
    coalesce(sum(score::DOUBLE) FILTER (fault IS NULL), 0) AS score_sum
FROM parsed_ratings GROUP BY file_name
"""


def stream_rating_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running rating counts per user and per item, initialized from the rating log."""
    inputs = InputTables(spark, data_dir)
    job = RatingCounts(spark, resolve_output_dir(spark, output_dir), inputs.ratings)
    return replay(job, _rating_feed_archive(inputs))


STREAM_RATING_COUNTS_SQL = f"""{INPUTS_SQL},
new_counts AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM new_events GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*) FROM new_events GROUP BY item_id
)
SELECT side, id, coalesce(id_counts.n_ratings, 0) AS n_logged, coalesce(n, 0) AS n_new,
    n_logged + n_new AS n_ratings
FROM id_counts FULL JOIN new_counts USING (side, id)
"""


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user-item pair, handling late and duplicate events."""
    job = LatestRatings(spark, resolve_output_dir(spark, output_dir))
    return replay(job, _rating_feed_archive(InputTables(spark, data_dir)))


STREAM_LATEST_RATINGS_SQL = f"""{INPUTS_SQL}
SELECT user_id, item_id, event_id, score, count(*) OVER pair AS n_events FROM new_events
WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
"""


def stream_predict_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score user-item pairs as they arrive, flagging cold-start users and items."""
    inputs = InputTables(spark, data_dir)
    job = PairScoring(spark, resolve_output_dir(spark, output_dir), inputs.model)
    return replay(job, _score_pairs_archive(inputs))


STREAM_PREDICT_PAIRS_SQL = f"""{INPUTS_SQL}
SELECT pair_id, user_id, item_id,
    CASE WHEN p IS NULL AND q IS NULL THEN 'cold_both' WHEN p IS NULL THEN 'cold_user'
        WHEN q IS NULL THEN 'cold_item' ELSE 'scored' END AS status,
    prediction
FROM predicted_pairs
"""


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the stored model's RMSE and coverage by event date."""
    inputs = InputTables(spark, data_dir)
    return replay(
        DailyError(spark, resolve_output_dir(spark, output_dir), inputs.model),
        _rating_feed_archive(inputs),
    )


STREAM_DAILY_RMSE_SQL = f"""{INPUTS_SQL}
SELECT coalesce(rated_at, received_at)::DATE AS rated_day, count(*) AS n_events,
    count(*) FILTER (received_at > rated_at + INTERVAL 24 HOUR) AS n_late,
    count(residual) AS n_scored, sqrt(avg(residual * residual)) AS rmse
FROM predicted_events GROUP BY rated_day
"""


def stream_prediction_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join served predictions to ratings received in the next 24 hours to measure online error."""
    inputs = InputTables(spark, data_dir)
    job = PredictionFeedback(spark, resolve_output_dir(spark, output_dir), inputs.model)
    return replay(job, _score_pairs_archive(inputs), _rating_feed_archive(inputs))


STREAM_PREDICTION_FEEDBACK_SQL = f"""{INPUTS_SQL}
SELECT pair_id, event_id, prediction, score, score - prediction AS residual
FROM predicted_pairs JOIN new_events USING (user_id, item_id)
WHERE prediction IS NOT NULL
    AND received_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
"""


def stream_user_vector_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user vectors on each new rating, keeping the item vectors fixed."""
    inputs = InputTables(spark, data_dir)
    job = UserAdaptation(spark, resolve_output_dir(spark, output_dir), inputs.model)
    return replay(job, _rating_feed_archive(inputs))


def stream_online_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally train the stored model on new ratings, adding unseen users and items."""
    inputs = InputTables(spark, data_dir)
    job = OnlineTraining(spark, resolve_output_dir(spark, output_dir), inputs.model)
    return replay(job, _rating_feed_archive(inputs))
