"""Jobs that report how training is partitioned into blocks, strata and steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.randomness import DEFAULT_SEED
from tastegrid.jobs.inputs import INPUTS_SQL, InputTables
from tastegrid.operators import strata
from tastegrid.operators.ids import rated_ids
from tastegrid.training.settings import (
    DEFAULT_BLOCKS,
    DEFAULT_ITERATIONS,
    DEFAULT_STEP_DECAY,
    DEFAULT_STEP_OFFSET,
)

COMPARED_BLOCK_COUNTS = (4, 8, 16, 32, 64)

_CELLS_SQL = f"""{INPUTS_SQL},
cells AS (
    SELECT *, user_id & 15 AS user_block, item_id & 15 AS item_block,
        (item_block - user_block) & 15 AS stratum
    FROM used
)
"""


def block_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the block assigned to each user and item in each iteration of resampled training."""
    ids = rated_ids(InputTables(spark, data_dir).ratings)
    return strata.draw_blocks(ids, DEFAULT_BLOCKS, DEFAULT_ITERATIONS, seed)


def diagonal_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ratings whose user and item blocks match; these blocks can train in parallel."""
    return strata.select_stratum(
        InputTables(spark, data_dir).ratings.drop("rated_at"), DEFAULT_BLOCKS
    )


DIAGONAL_STRATUM_SQL = f"""{_CELLS_SQL}
SELECT rating_id, user_id, item_id, score, user_block AS block_no FROM cells WHERE stratum = 0
"""


def block_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, ids and stored vectors in each cell of the block grid."""
    inputs = InputTables(spark, data_dir)
    return strata.cell_workload(inputs.ratings, inputs.model, DEFAULT_BLOCKS)


BLOCK_WORKLOAD_SQL = f"""{_CELLS_SQL},
grid AS (SELECT range // 16 AS user_block, range % 16 AS item_block FROM range(256))
SELECT user_block, item_block, (item_block - user_block) & 15 AS stratum,
    count(rating_id) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(rating_id) FILTER (p IS NULL OR q IS NULL) AS n_unmatched,
    (SELECT count(*) FROM users u WHERE u.user_id & 15 = grid.user_block) AS n_user_vectors,
    (SELECT count(*) FROM items i WHERE i.item_id & 15 = grid.item_block) AS n_item_vectors
FROM grid LEFT JOIN cells USING (user_block, item_block)
LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
GROUP BY user_block, item_block
"""


def stratum_update_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings selected per iteration, with the running total used for step decay."""
    ratings = InputTables(spark, data_dir).ratings
    return strata.iteration_totals(ratings, DEFAULT_BLOCKS, DEFAULT_ITERATIONS)


STRATUM_UPDATE_TOTALS_SQL = f"""{_CELLS_SQL},
sizes AS (SELECT stratum, count(*) AS n FROM cells GROUP BY stratum, user_block),
iterations AS (
    SELECT range AS iteration, range % 16 AS stratum,
        coalesce(sum(n), 0)::BIGINT AS n_selected, coalesce(max(n), 0) AS largest_block
    FROM range(20) LEFT JOIN sizes ON sizes.stratum = range % 16 GROUP BY range
)
SELECT *, (sum(n_selected) OVER (ORDER BY iteration) - n_selected)::BIGINT AS updates_before
FROM iterations
"""


def visit_step_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's position within its cell and its step size for one ordered epoch."""
    ratings = InputTables(spark, data_dir).ratings
    return strata.visit_schedule(
        ratings, DEFAULT_BLOCKS, DEFAULT_STEP_OFFSET, DEFAULT_STEP_DECAY
    )


VISIT_STEP_SCHEDULE_SQL = f"""{_CELLS_SQL}
SELECT rating_id, stratum, user_block,
    row_number() OVER (PARTITION BY stratum, user_block ORDER BY rating_id) AS visit_no,
    rank() OVER (ORDER BY stratum) - 1 AS updates_before,
    pow(100 + updates_before + visit_no, -0.5) AS step_size
FROM cells
"""


def block_count_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the parallel speedup for several block counts, accounting for cell size skew."""
    return strata.block_count_balance(
        InputTables(spark, data_dir).ratings, COMPARED_BLOCK_COUNTS
    )


BLOCK_COUNT_BALANCE_SQL = f"""{INPUTS_SQL},
choices AS (SELECT unnest([4, 8, 16, 32, 64])::BIGINT AS n_blocks, n_blocks - 1 AS mask),
cells AS (
    SELECT n_blocks, user_id & mask AS user_block,
        ((item_id & mask) - (user_id & mask)) & mask AS stratum, count(*) AS n
    FROM used, choices GROUP BY ALL
),
strata AS (
    SELECT n_blocks, count(*) AS filled, max(n) AS largest, sum(n) AS n
    FROM cells GROUP BY n_blocks, stratum
)
SELECT n_blocks, coalesce(sum(filled), 0)::BIGINT AS n_filled_cells,
    coalesce(max(largest), 0) AS largest_cell, coalesce(sum(largest), 0)::BIGINT AS sweep_length,
    sum(n) / sum(largest) AS speedup
FROM choices LEFT JOIN strata USING (n_blocks) GROUP BY n_blocks
"""
