"""Input tables and output directory resolution for jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.sides import SIDES
from tastegrid.model import FactorModel
from tastegrid.operators.ratings import deduplicate_valid_events, usable_ratings
from tastegrid.plans.scratch import Scratch, new_scratch_path
from tastegrid.sources.lines import read_archived_lines, write_archived_lines

STORED_RANK = 32
EXPORTED_RANK = 10

# Timestamps are UTC, stored without a time zone.
SCHEMAS = {
    "ratings": """
        rating_id bigint, user_id bigint, item_id bigint, score float, rated_at timestamp_ntz
    """,
    "rating_feed": """
        event_id bigint, user_id bigint, item_id bigint, score float,
        rated_at timestamp_ntz, received_at timestamp_ntz
    """,
    "score_pairs": """
        pair_id bigint, request_id bigint, user_id bigint, item_id bigint,
        requested_at timestamp_ntz
    """,
    "user_factors": "user_id bigint, features array<float>",
    "item_factors": "item_id bigint, features array<float>",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "factor_lines": "line_id bigint, side string, line_text string",
}


@dataclass(frozen=True)
class InputTables:
    """Reader for the tables in :data:`SCHEMAS`, stored as ``<data_dir>/<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    @property
    def ratings(self) -> DataFrame:
        """Valid rows from the ratings table."""
        return usable_ratings(self.table("ratings"))

    @property
    def events(self) -> DataFrame:
        """Valid, deduplicated events from the rating feed."""
        return deduplicate_valid_events(self.table("rating_feed"))

    @property
    def unchecked_model(self) -> FactorModel:
        """The stored model, including any invalid factor vectors."""
        factor_tables = (
            self.table(f"{side}_factors").toDF("id", "features") for side in SIDES
        )
        return FactorModel(STORED_RANK, *factor_tables)

    @property
    def model(self) -> FactorModel:
        """The stored model, filtered to valid factor vectors."""
        return self.unchecked_model.usable()

    @contextmanager
    def rating_files(self) -> Iterator[DataFrame]:
        """Restore the archived rating files for the ``with`` block, and yield their lines."""
        with Scratch(self.spark) as scratch:
            temp_dir = scratch.folder()
            lines = self.table("rating_lines")
            write_archived_lines(lines, temp_dir)
            file_names = scratch.table(lines.select("file_name").distinct())
            yield read_archived_lines(self.spark.read, temp_dir, file_names)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


# Equivalent inputs as DuckDB CTEs, used as the prefix of the jobs' SQL definitions.
INPUTS_SQL = """
WITH RECURSIVE
used AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
),
new_events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
),
stored AS (
    SELECT 'user' AS side, user_id AS id, features::DOUBLE[] AS features FROM user_factors
    UNION ALL SELECT 'item', item_id, features::DOUBLE[] FROM item_factors
),
vectors AS (
    SELECT * FROM stored
    WHERE len(features) = 32 AND len(list_filter(features, lambda x: isfinite(x))) = 32
),
users AS (SELECT id AS user_id, features AS p FROM vectors WHERE side = 'user'),
items AS (SELECT id AS item_id, features AS q FROM vectors WHERE side = 'item'),
id_counts AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings FROM used GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*) FROM used GROUP BY item_id
),
scored AS (
    SELECT *, list_dot_product(p, q) AS prediction, score - prediction AS residual
    FROM used JOIN users USING (user_id) JOIN items USING (item_id)
),
predicted_pairs AS (
    SELECT *, list_dot_product(p, q) AS prediction
    FROM score_pairs LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
),
predicted_events AS (
    SELECT *, list_dot_product(p, q) AS prediction, score - prediction AS residual
    FROM new_events LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
)
"""

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

TEXT_INPUTS_SQL = f"""
WITH
parsed_ratings AS (
    SELECT file_name, string_split(line_text, chr(9)) AS fields,
        CASE WHEN regexp_full_match(fields[1], '{_INTEGER_PATTERN}') THEN TRY_CAST(fields[1] AS BIGINT) END
            AS user_id,
        CASE WHEN regexp_full_match(fields[2], '{_INTEGER_PATTERN}') THEN TRY_CAST(fields[2] AS BIGINT) END
            AS item_id,
        CASE WHEN regexp_full_match(fields[3], ' *{_NUMBER_PATTERN} *')
            THEN TRY_CAST(fields[3] AS FLOAT) END AS score,
        CASE WHEN len(fields) < 3 THEN 'short'
            WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
            WHEN isfinite(score) IS NOT TRUE THEN 'bad_score' END AS fault
    FROM rating_lines
),
parsed_factors AS (
    SELECT side, line_id, TRY_CAST(split_part(line_text, ':', 1) AS BIGINT) AS id,
        TRY_CAST(string_split(trim(split_part(line_text, ':', 2)), ' ') AS FLOAT[]) AS features
    FROM factor_lines WHERE regexp_full_match(line_text, '{_INTEGER_PATTERN}:( {_NUMBER_PATTERN}){{10}} ?')
),
imported AS (
    SELECT side, id, arg_max(features, line_id) AS features FROM parsed_factors
    WHERE id IS NOT NULL AND len(list_filter(features, lambda x: isfinite(x))) = 10
    GROUP BY side, id
)
"""
