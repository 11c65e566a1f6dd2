"""Jobs that train a new model or update the stored model."""

from __future__ import annotations

import logging
import math
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.blocks import random_blocks
from tastegrid.functions.measures import root_mean_square
from tastegrid.functions.randomness import DEFAULT_SEED
from tastegrid.functions.vectors import to_double_vector
from tastegrid.jobs.inputs import (
    INPUTS_SQL,
    STORED_RANK,
    InputTables,
    resolve_output_dir,
)
from tastegrid.operators.gradients import gradient_steps
from tastegrid.operators.ratings import split_ratings
from tastegrid.operators.recommend import recommend_items
from tastegrid.plans.scratch import temporary_results
from tastegrid.sources.model_store import save_model
from tastegrid.sources.tables import create_local_table, write_table
from tastegrid.sources.versions import replace_table
from tastegrid.training import least_squares, ordered, selection
from tastegrid.training.application import train_and_evaluate
from tastegrid.training.biases import fit_biases
from tastegrid.training.fit import Variant, fit
from tastegrid.training.settings import (
    DEFAULT_BLOCKS,
    DEFAULT_ITERATIONS,
    DEFAULT_PENALTY,
    DEFAULT_RANK,
    DEFAULT_STEP_DECAY,
    DEFAULT_STEP_OFFSET,
    PLAIN_METHOD_SETTINGS,
    DeterministicSettings,
    SgdSettings,
)
from tastegrid.training.start import uniform_factors, uniform_vector

logger = logging.getLogger(__name__)

# Assumed update count for the stored model; keeps the learning rate low in further training.
STORED_UPDATES = 10_000

TUNED_RANKS = (5, 100)
TUNED_PENALTIES = (0.02, 1.0)


def train_evaluate_from_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SgdSettings = SgdSettings(),
) -> DataFrame:
    """Read the rating files, train on 80%, export counts and factors, and evaluate on the rest."""
    with temporary_results(spark), InputTables(spark, data_dir).rating_files() as lines:
        return train_and_evaluate(
            lines, resolve_output_dir(spark, output_dir), settings
        )


def init_factors(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, dense: bool = False
) -> DataFrame:
    """Initialize a seeded random factor vector for each id in the ratings.

    With ``dense``, also initialize the unrated ids between 0 and the maximum id.
    """
    return uniform_factors(
        InputTables(spark, data_dir).ratings, DEFAULT_RANK, seed, dense
    )


def fit_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SgdSettings = SgdSettings(),
) -> DataFrame:
    """Train a model on all ratings, save it, and return its factor vectors."""
    fitted = fit(InputTables(spark, data_dir).ratings, settings)
    save_model(
        fitted.model, f"{resolve_output_dir(spark, output_dir)}/model", asdict(settings)
    )
    return fitted.vectors.select(
        "side", "id", "n_ratings", to_double_vector("features")
    )


def fit_resampled_diagonals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on a resampled diagonal stratum per iteration; save the model and stratum sizes."""
    output_path = resolve_output_dir(spark, output_dir)
    settings = SgdSettings(strata="resample")
    fitted = fit(InputTables(spark, data_dir).ratings, settings)
    save_model(fitted.model, f"{output_path}/model", asdict(settings))
    stratum_sizes = create_local_table(
        spark, enumerate(fitted.n_selected), "iteration bigint, n_selected bigint"
    )
    write_table(stratum_sizes.coalesce(1), f"{output_path}/iterations")
    return fitted.vectors.select(
        "side", "id", "n_ratings", "n_updates", to_double_vector("features")
    )


def fit_plain_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = DEFAULT_RANK,
    blocks: int = DEFAULT_BLOCKS,
    iterations: int = DEFAULT_ITERATIONS,
    step_decay: float = DEFAULT_STEP_DECAY,
    penalty: float = DEFAULT_PENALTY,
    earlier_updates: int = STORED_UPDATES,
) -> DataFrame:
    """Train from scratch without step clipping or averaging; return the data to replay the run.

    Each iteration resamples the blocks and processes the ratings whose user and item blocks match,
    in ascending ``rating_id`` order. ``earlier_updates`` offsets the learning rate schedule; 0
    gives the largest steps. Initial factors are uniform, with an upper bound chosen so that
    initial predictions approximate the mean score.
    """
    ratings = InputTables(spark, data_dir).ratings
    (mean_score,) = ratings.agg(F.round(F.avg("score"), 1)).first()
    settings = SgdSettings(
        rank,
        blocks,
        iterations,
        step_decay,
        penalty,
        step_offset=DEFAULT_STEP_OFFSET + earlier_updates,
        start_limit=2 * math.sqrt(abs(mean_score or 1) / max(rank, 1)),
        **PLAIN_METHOD_SETTINGS,
    )
    fitted = fit(ratings, settings)
    save_model(
        fitted.model, f"{resolve_output_dir(spark, output_dir)}/model", asdict(settings)
    )
    return fitted.vectors.select(
        "side",
        "id",
        "n_ratings",
        uniform_vector(rank, settings.seed, settings.start_limit).alias(
            "start_features"
        ),
        random_blocks("side", "id", range(iterations), blocks, settings.seed).alias(
            "blocks"
        ),
        "n_updates",
        "features",
    )


def fit_predict_new_ratings(
    spark: SparkSession, data_dir: str, settings: SgdSettings = SgdSettings()
) -> DataFrame:
    """Train on historical ratings and predict later ones for out-of-time validation."""
    inputs = InputTables(spark, data_dir)
    events = inputs.events.select("event_id", "user_id", "item_id", "score")
    return fit(inputs.ratings, settings).model.predict(events, keep_cold=True)


def fit_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SgdSettings = SgdSettings(),
) -> DataFrame:
    """Train and save a new model, then publish each user's top 10 unrated items."""
    output_path = resolve_output_dir(spark, output_dir)
    inputs = InputTables(spark, data_dir)
    model = fit(inputs.ratings, settings).model
    save_model(model, f"{output_path}/model", asdict(settings))
    recommendations = recommend_items(model, 10, seen=inputs.table("ratings"))
    return replace_table(recommendations, f"{output_path}/recommendations")


def fit_early_stopping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with early stopping on holdout error, save the best model, and report each epoch."""
    train, holdout = split_ratings(InputTables(spark, data_dir).ratings)
    return _save_selected_model(
        selection.fit_until_no_gain(train, holdout, SgdSettings()), output_dir
    )


def tune_rank_and_penalty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search two ranks and two penalties on one train/test split, and save the best model."""
    train, test = split_ratings(InputTables(spark, data_dir).ratings)
    variants = [Variant(*params) for params in product(TUNED_RANKS, TUNED_PENALTIES)]
    return _save_selected_model(
        selection.tune(train, test, SgdSettings(), variants), output_dir
    )


def _save_selected_model(
    selected: selection.Selection, output_dir: str | None
) -> DataFrame:
    output_path = resolve_output_dir(selected.report.sparkSession, output_dir)
    save_model(selected.model, f"{output_path}/model", asdict(selected.settings))
    return selected.report


def cross_validated_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run 5-fold cross-validation at rank 5; write out-of-fold predictions and per-fold RMSE."""
    output_path = resolve_output_dir(spark, output_dir)
    settings = SgdSettings(rank=5, penalty=1.0)
    out_of_fold = selection.cross_validate(
        InputTables(spark, data_dir).ratings, settings
    )
    predictions = write_table(
        out_of_fold.select("rating_id", "score", "fold_no", "prediction"),
        f"{output_path}/predictions",
    )
    fold_metrics = predictions.groupBy("fold_no").agg(
        F.count("prediction").alias("n_scored"),
        root_mean_square(F.col("score") - F.col("prediction")).alias("rmse"),
    )
    for fold in sorted(
        write_table(fold_metrics, f"{output_path}/fold_errors").collect()
    ):
        logger.info("fold %d: %d ratings scored, RMSE %s", *fold)
    return predictions


def retrain_with_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start from the stored model, train on ratings and feed events, and publish a version."""
    inputs = InputTables(spark, data_dir)
    events = inputs.events.withColumnRenamed("event_id", "rating_id").drop(
        "received_at"
    )
    settings = SgdSettings(rank=STORED_RANK)
    fitted = fit(
        inputs.ratings.unionByName(events), settings, warm_start=inputs.model.vectors
    )
    save_model(
        fitted.model, f"{resolve_output_dir(spark, output_dir)}/model", asdict(settings)
    )
    origin = (
        F.when(~F.col("warm"), "new")
        .when(F.col("n_ratings") == 0, "kept")
        .otherwise("updated")
    )
    return fitted.vectors.select(
        "side", "id", "n_ratings", origin.alias("origin"), "features"
    )


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute updated user and item factors per event, treating each as the first SGD step."""
    inputs = InputTables(spark, data_dir)
    settings = DeterministicSettings()
    initial_step_size = (settings.step_offset + 1) ** -settings.step_decay
    return gradient_steps(
        inputs.events, inputs.model, initial_step_size, settings.penalty
    ).select("event_id", "residual", "new_user_features", "new_item_features")


GRADIENT_STEP_SQL = f"""{INPUTS_SQL},
counted AS (
    SELECT *, 2 * pow(101, -0.5) AS rate,
        count(*) OVER (PARTITION BY user_id) AS n_user,
        count(*) OVER (PARTITION BY item_id) AS n_item
    FROM predicted_events
),
moved AS (
    SELECT *, list_transform(p, lambda x, j: x + rate * (residual * q[j] - 0.02 * x / n_user)) AS p2
    FROM counted WHERE residual IS NOT NULL
)
SELECT event_id, residual, p2 AS new_user_features,
    list_transform(q, lambda x, j: x + rate * (residual * p2[j] - 0.02 * x / n_item))
        AS new_item_features
FROM moved
"""


def sgd_stratum_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored factors after one deterministic SGD pass over the diagonal stratum."""
    inputs = InputTables(spark, data_dir)
    return ordered.single_pass(
        inputs.ratings, _initial_progress(inputs), DeterministicSettings()
    )


def sgd_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training error after each of 20 deterministic iterations on the stored model."""
    inputs = InputTables(spark, data_dir)
    initial_state = _initial_progress(inputs)
    return ordered.training_curve(
        inputs.ratings, initial_state, DEFAULT_ITERATIONS, DeterministicSettings()
    )


def sgd_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 10,
) -> DataFrame:
    """Train the stored model for 20 deterministic iterations across two runs, and save the result.

    The second run resumes solely from the checkpoint written by the first.
    """
    output_path = resolve_output_dir(spark, output_dir)
    inputs = InputTables(spark, data_dir)
    settings = DeterministicSettings()
    checkpoint_path = f"{output_path}/state"
    ordered.train_resumably(
        inputs.ratings, checkpoint_path, stop_after, settings, _initial_progress(inputs)
    )
    final_state = ordered.train_resumably(
        inputs.ratings, checkpoint_path, DEFAULT_ITERATIONS, settings
    )
    save_model(final_state.model, f"{output_path}/model", asdict(settings))
    return final_state.vectors


def _initial_progress(inputs: InputTables) -> ordered.Progress:
    return ordered.Progress.starting_from(inputs.model, STORED_UPDATES)


def alternating_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the stored model with five exact ALS iterations as a baseline for SGD."""
    inputs = InputTables(spark, data_dir)
    refitted = least_squares.refit(
        inputs.ratings, inputs.model, DEFAULT_PENALTY, alternations=5
    )
    save_model(refitted.model, f"{resolve_output_dir(spark, output_dir)}/model")
    return refitted.history


def fold_in_cold_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Solve for the factors of cold-start ids in the feed, and save the extended model."""
    inputs = InputTables(spark, data_dir)
    new_factors = least_squares.fold_in(inputs.events, inputs.model, DEFAULT_PENALTY)
    save_model(
        inputs.model.updated(new_factors),
        f"{resolve_output_dir(spark, output_dir)}/model",
    )
    return new_factors.withColumnRenamed("n_ratings", "n_events")


def bias_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item biases relative to the global mean as a baseline for factor models."""
    return fit_biases(InputTables(spark, data_dir).ratings)
