"""Evaluation and error analysis jobs for the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs.inputs import INPUTS_SQL, InputTables, resolve_output_dir
from tastegrid.operators import evaluation, gradients
from tastegrid.operators.clusters import cluster_vectors
from tastegrid.operators.inspection import summarise_model
from tastegrid.operators.order_agreement import order_agreement
from tastegrid.operators.rank_reduction import compute_principal_axes
from tastegrid.sources.model_store import save_model
from tastegrid.sources.tables import create_local_table
from tastegrid.training.settings import DEFAULT_PENALTY

ERROR_PERCENTILES = (25, 50, 75, 90, 95, 99)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored vectors: invalid, zero and duplicate counts, and norm statistics."""
    return summarise_model(InputTables(spark, data_dir).unchecked_model)


MODEL_SUMMARY_SQL = f"""{INPUTS_SQL},
usable AS (
    SELECT side, id, sqrt(list_dot_product(features, features)) AS norm,
        count(*) OVER (PARTITION BY side, features) AS n_equal
    FROM vectors
)
SELECT side, count(id) AS n_rows, count(*) FILTER (len(features) <> 32) AS n_wrong_length,
    count(*) FILTER (len(features) = 32 AND norm IS NULL) AS n_not_finite, count(norm) AS n_usable,
    count(*) FILTER (norm = 0) AS n_zero, count(*) FILTER (n_equal > 1) AS n_shared,
    avg(norm) AS mean_norm, max(norm) AS max_norm
FROM (SELECT unnest(['user', 'item']) AS side)
LEFT JOIN stored USING (side) LEFT JOIN usable USING (side, id)
GROUP BY side
"""


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE on the rating log and count the ratings it cannot score."""
    inputs = InputTables(spark, data_dir)
    return evaluation.rmse(inputs.ratings, inputs.model)


MODEL_RMSE_SQL = f"""{INPUTS_SQL}
SELECT count(*) AS n_scored, (SELECT count(*) FROM used) - count(*) AS n_dropped,
    sqrt(avg(residual * residual)) AS rmse, sqrt(sum(k * residual * residual) / sum(k)) AS pair_rmse
FROM (SELECT residual, count(*) OVER (PARTITION BY user_id, item_id) AS k FROM scored)
"""


def rating_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction, residual, loss derivative and squared error per scorable rating."""
    inputs = InputTables(spark, data_dir)
    return evaluation.loss_terms(inputs.ratings, inputs.model).drop("score", "rated_at")


RATING_RESIDUALS_SQL = f"""{INPUTS_SQL}
SELECT rating_id, user_id, item_id, prediction, residual, -2 * residual AS loss_slope,
    residual * residual AS squared_error
FROM scored
"""


def predictions_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new rating's prediction to all new scores for the same user-item pair."""
    inputs = InputTables(spark, data_dir)
    return evaluation.match_actuals(inputs.events, inputs.model, "event_id")


PREDICTIONS_VS_ACTUALS_SQL = f"""{INPUTS_SQL}
SELECT predicted.event_id AS predicted_event_id, actual.event_id AS actual_event_id,
    user_id, item_id, prediction, actual.score
FROM predicted_events predicted JOIN new_events actual USING (user_id, item_id)
WHERE prediction IS NOT NULL
"""


def training_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's regularized training loss, broken down by term."""
    inputs = InputTables(spark, data_dir)
    return gradients.objective(inputs.ratings, inputs.model, DEFAULT_PENALTY)


TRAINING_OBJECTIVE_SQL = f"""{INPUTS_SQL}
SELECT *, squared_error + user_penalty + item_penalty AS objective FROM (
    SELECT count(*) AS n_ratings, coalesce(sum(residual * residual), 0) AS squared_error,
        (SELECT 0.02 * coalesce(sum(list_dot_product(p, p)), 0) FROM users
            WHERE user_id IN (SELECT user_id FROM scored)) AS user_penalty,
        (SELECT 0.02 * coalesce(sum(list_dot_product(q, q)), 0) FROM items
            WHERE item_id IN (SELECT item_id FROM scored)) AS item_penalty
    FROM scored
)
"""


def objective_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rated vector's full loss gradient; a large norm indicates poor convergence."""
    inputs = InputTables(spark, data_dir)
    return gradients.objective_gradient(inputs.ratings, inputs.model, DEFAULT_PENALTY)


OBJECTIVE_GRADIENT_SQL = f"""{INPUTS_SQL},
terms AS (
    SELECT 'user' AS side, user_id AS id, residual,
        unnest(range(32)) AS axis, unnest(p) AS own, unnest(q) AS other
    FROM scored
    UNION ALL SELECT 'item', item_id, residual, unnest(range(32)), unnest(q), unnest(p) FROM scored
),
slopes AS (
    SELECT side, id, axis, count(*) AS n, 0.04 * min(own) - 2 * sum(residual * other) AS slope
    FROM terms GROUP BY side, id, axis
)
SELECT side, id, min(n) AS n_ratings, list(slope ORDER BY axis) AS gradient,
    sqrt(sum(slope * slope)) AS gradient_norm
FROM slopes GROUP BY side, id
"""


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new ratings by whether the stored model has vectors for the user and the item."""
    inputs = InputTables(spark, data_dir)
    return evaluation.cold_start_coverage(inputs.events, inputs.model)


COLD_START_COVERAGE_SQL = f"""{INPUTS_SQL}
SELECT p IS NOT NULL AS user_known, q IS NOT NULL AS item_known, count(*) AS n_events,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(*) / (SELECT count(*) FROM new_events) AS event_share
FROM predicted_events GROUP BY user_known, item_known
"""


def baseline_rmse_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's error on new ratings with historical mean-score baselines."""
    inputs = InputTables(spark, data_dir)
    return evaluation.compare_with_means(inputs.events, inputs.model, inputs.ratings)


BASELINE_RMSE_COMPARISON_SQL = f"""{INPUTS_SQL},
tests AS (
    SELECT score, prediction, user_mean, item_mean, (SELECT avg(score) FROM used) AS mean
    FROM predicted_events
    LEFT JOIN (SELECT user_id, avg(score) AS user_mean FROM used GROUP BY user_id) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(score) AS item_mean FROM used GROUP BY item_id) USING (item_id)
    WHERE prediction IS NOT NULL
),
errors AS (
    SELECT predictor, score - CASE predictor WHEN 'model' THEN prediction
        WHEN 'user_mean' THEN coalesce(user_mean, mean)
        WHEN 'item_mean' THEN coalesce(item_mean, mean) ELSE mean END AS miss
    FROM (SELECT unnest(['model', 'overall_mean', 'user_mean', 'item_mean']) AS predictor)
    LEFT JOIN tests ON true
)
SELECT predictor, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY predictor
"""


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored model's error, bucketed by user and item rating counts."""
    inputs = InputTables(spark, data_dir)
    return evaluation.error_by_activity(inputs.ratings, inputs.model)


ERROR_BY_ACTIVITY_SQL = f"""{INPUTS_SQL},
bands AS (SELECT side, id, pow(10, length(n_ratings::VARCHAR) - 1)::BIGINT AS band FROM id_counts)
SELECT u.band AS user_band, i.band AS item_band, count(*) AS n_scored,
    sqrt(avg(residual * residual)) AS rmse, avg(residual) AS mean_residual
FROM scored
JOIN bands u ON u.side = 'user' AND u.id = user_id
JOIN bands i ON i.side = 'item' AND i.id = item_id
GROUP BY u.band, i.band
"""


def worst_fit_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 items that contribute most to the stored model's squared error."""
    inputs = InputTables(spark, data_dir)
    return evaluation.worst_fit_items(inputs.ratings, inputs.model, 100)


WORST_FIT_ITEMS_SQL = f"""{INPUTS_SQL}
SELECT item_id,
    row_number() OVER (ORDER BY round(sum(residual * residual), 6) DESC, item_id) AS place,
    count(*) AS n_scored, sum(residual * residual) AS squared_error,
    sqrt(avg(residual * residual)) AS rmse, avg(residual) AS mean_residual
FROM scored GROUP BY item_id QUALIFY place <= 100
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual scores in half-point buckets to show prediction bias."""
    inputs = InputTables(spark, data_dir)
    return evaluation.calibration(inputs.ratings, inputs.model)


PREDICTION_CALIBRATION_SQL = f"""{INPUTS_SQL}
SELECT least(greatest(floor(2 * prediction), 0), 10)::BIGINT AS band_no, count(*) AS n_scored,
    avg(prediction) AS mean_prediction, avg(score) AS mean_score,
    sqrt(avg(residual * residual)) AS rmse
FROM scored GROUP BY band_no
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored model's absolute error percentiles to show the tail that RMSE hides."""
    inputs = InputTables(spark, data_dir)
    return evaluation.error_quantiles(inputs.ratings, inputs.model, ERROR_PERCENTILES)


def user_order_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user pairwise concordance between stored model predictions and actual scores."""
    inputs = InputTables(spark, data_dir)
    return order_agreement(inputs.ratings, inputs.model)


USER_ORDER_AGREEMENT_SQL = f"""{INPUTS_SQL},
points AS (SELECT user_id, score, prediction FROM scored)
SELECT user_id, count(*) FILTER (high.prediction > low.prediction) AS n_concordant,
    count(*) FILTER (high.prediction < low.prediction) AS n_discordant,
    count(*) FILTER (high.prediction = low.prediction) AS n_tied,
    (n_concordant + n_tied / 2) / count(*) AS agreement
FROM points high JOIN points low USING (user_id) WHERE high.score > low.score
GROUP BY user_id
"""


def item_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item vectors into 16 clusters to show what the model has learned."""
    model = InputTables(spark, data_dir).model
    return cluster_vectors(model.items, model.rank, 16).withColumnRenamed(
        "id", "item_id"
    )


def model_rank_reduction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kept_share: float = 0.999,
) -> DataFrame:
    """Report retained share and RMSE by rank, and save the smallest model meeting the target."""
    inputs = InputTables(spark, data_dir)
    axes = compute_principal_axes(inputs.model)
    selected_rank = axes.rank_for(kept_share)
    save_model(
        axes.truncated(selected_rank), f"{resolve_output_dir(spark, output_dir)}/model"
    )
    rank_metrics = zip(
        axes.singular_values, axes.kept_shares, axes.rmse_by_rank(inputs.ratings)
    )
    return create_local_table(
        spark,
        [
            (rank, *metrics, rank == selected_rank)
            for rank, metrics in enumerate(rank_metrics, 1)
        ],
        "kept_rank bigint, singular_value double, kept_share double, rmse double, chosen boolean",
    )
