"""Jobs that load, export and store ratings and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.measures import root_mean_square
from tastegrid.functions.sides import SIDES, filter_side, aggregate_by_id, union_sides
from tastegrid.jobs.inputs import (
    EXPORTED_RANK,
    INPUTS_SQL,
    TEXT_INPUTS_SQL,
    InputTables,
    resolve_output_dir,
)
from tastegrid.model import FactorModel
from tastegrid.operators.current_ratings import CurrentRatings
from tastegrid.operators.ratings import usable_ratings
from tastegrid.plans.scratch import materialize
from tastegrid.sources import count_text, factor_text, model_store, rating_text
from tastegrid.sources.tables import write_table


def ratings_text_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating files into a typed table and quarantine malformed lines."""
    base_dir = resolve_output_dir(spark, output_dir)
    with InputTables(spark, data_dir).rating_files() as lines:
        result = rating_text.load_ratings(
            lines, f"{base_dir}/ratings", f"{base_dir}/quarantine"
        )
    return result.ratings.select(*rating_text.RATING_COLUMNS)


RATINGS_TEXT_LOAD_SQL = f"""{TEXT_INPUTS_SQL}
SELECT user_id, item_id, score FROM parsed_ratings WHERE fault IS NULL
"""


def ratings_text_strict_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_on_fault: bool = False,
) -> DataFrame:
    """Load only the rating files with no malformed lines and report parse errors per file.

    If ``fail_on_fault`` is set, any malformed line fails the entire load instead.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/ratings"
    with InputTables(spark, data_dir).rating_files() as lines:
        return rating_text.load_clean_files(lines, path, fail_on_fault)


RATINGS_TEXT_STRICT_LOAD_SQL = f"""{TEXT_INPUTS_SQL}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (fault = 'short') AS n_short,
    count(*) FILTER (fault = 'bad_id') AS n_bad_id,
    count(*) FILTER (fault = 'bad_score') AS n_bad_score,
    count(fault) = 0 AS accepted,
    CASE WHEN count(fault) = 0 THEN count(*) ELSE 0 END AS n_loaded
FROM parsed_ratings GROUP BY file_name
"""


def rating_counts_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the number of ratings per user and per item as text, and read both exports back."""
    base_dir = resolve_output_dir(spark, output_dir)
    ratings = InputTables(spark, data_dir).ratings
    for side in SIDES:
        counts = aggregate_by_id(ratings, side, F.count("*").alias("n_ratings"))
        count_text.write_counts(counts, f"{base_dir}/{side}_counts")
    return union_sides(
        *(count_text.read_counts(spark, f"{base_dir}/{side}_counts") for side in SIDES)
    )


RATING_COUNTS_EXPORT_SQL = f"{INPUTS_SQL} SELECT * FROM id_counts"


def factors_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored vectors as text sorted by id, and read the records back in order."""
    base_dir = resolve_output_dir(spark, output_dir)
    model = InputTables(spark, data_dir).model
    exported_dfs = []
    for side in SIDES:
        path = f"{base_dir}/{side}_vectors"
        factor_text.write_factor_text(model.factors(side), side, path)
        exported_dfs.append(factor_text.read_factor_text(spark, path, model.rank))
    return union_sides(*exported_dfs).select(
        "side", "id", "record_no", "line_text", "features"
    )


def factors_text_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a text-format model into typed tables and quarantine malformed lines."""
    base_dir = resolve_output_dir(spark, output_dir)
    lines = InputTables(spark, data_dir).table("factor_lines")
    parsed = factor_text.parse_factor_lines(lines, EXPORTED_RANK)
    write_table(
        parsed.filter(~F.col("valid")).select(lines.columns), f"{base_dir}/quarantine"
    )
    vectors = materialize(factor_text.last_valid_vectors(parsed))
    for side in SIDES:
        write_table(filter_side(vectors, side), f"{base_dir}/{side}_factors")
    return vectors


FACTORS_TEXT_IMPORT_SQL = f"{TEXT_INPUTS_SQL} SELECT * FROM imported"


def exported_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exported model's RMSE per raw rating file, without loading either into tables."""
    inputs = InputTables(spark, data_dir)
    parsed_factors = factor_text.parse_factor_lines(
        inputs.table("factor_lines"), EXPORTED_RANK
    )
    vectors = materialize(factor_text.last_valid_vectors(parsed_factors))
    parsed_ratings = rating_text.parse_rating_lines(inputs.table("rating_lines"))
    # Malformed lines are missing an id or a score, so their residual is null.
    return (
        FactorModel.from_vectors(EXPORTED_RANK, vectors)
        .residuals(parsed_ratings, keep_cold=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("fault")).alias("n_valid"),
            F.count("residual").alias("n_scored"),
            root_mean_square(F.col("residual")).alias("rmse"),
        )
    )


EXPORTED_MODEL_RMSE_SQL = f"""{TEXT_INPUTS_SQL},
errors AS (
    SELECT file_name, fault, CASE WHEN fault IS NULL
        THEN score - list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) END AS residual
    FROM parsed_ratings
    LEFT JOIN imported u ON u.side = 'user' AND u.id = user_id
    LEFT JOIN imported i ON i.side = 'item' AND i.id = item_id
)
SELECT file_name, count(*) - count(fault) AS n_valid, count(residual) AS n_scored,
    sqrt(avg(residual * residual)) AS rmse
FROM errors GROUP BY file_name
"""


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stored model in double precision, reload it and return its vectors."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/model"
    model_store.save_model(InputTables(spark, data_dir).model, model_dir)
    loaded_model = model_store.load_model(spark, model_dir)
    rank = F.lit(loaded_model.rank).cast("bigint").alias("model_rank")
    return loaded_model.vectors.select("side", "id", rank, "features")


MODEL_SAVE_LOAD_SQL = f"""{INPUTS_SQL}
SELECT side, id, 32::BIGINT AS model_rank, features FROM vectors
"""


def ratings_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a table of each user-item pair's latest rating from the log, then upsert the feed."""
    inputs = InputTables(spark, data_dir)
    target = CurrentRatings(
        spark, f"{resolve_output_dir(spark, output_dir)}/current_ratings"
    )
    target.rebuild(inputs.ratings)
    target.merge(usable_ratings(inputs.table("rating_feed")))
    outcome = F.when(~F.col("in_log"), "inserted").when(F.col("from_feed"), "updated")
    return target.read().select(
        "user_id", "item_id", "score", outcome.otherwise("kept").alias("outcome")
    )


RATINGS_FEED_UPSERT_SQL = f"""{INPUTS_SQL},
offered AS (
    SELECT user_id, item_id, score, rated_at, false AS from_feed, rating_id AS source_id FROM used
    UNION ALL SELECT user_id, item_id, score, rated_at, true, event_id FROM new_events
)
SELECT user_id, item_id, score,
    CASE WHEN bool_and(from_feed) OVER pair THEN 'inserted'
        WHEN from_feed THEN 'updated' ELSE 'kept' END AS outcome
FROM offered
WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY row_number() OVER (
    pair ORDER BY rated_at DESC NULLS LAST, from_feed DESC, source_id DESC
) = 1
"""
