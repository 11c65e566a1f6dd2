"""Work units that hold a bounded set of rows in memory while streaming any number of other rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.kernels.units import UnitKernel, feed_units

# Memory budget for the vectors of one work unit, in bytes.
UNIT_BYTES = 256 << 20


def cogroup_by_unit(
    resident: DataFrame,
    streamed: DataFrame,
    kernel: UnitKernel,
    schema: StructType | str,
    n_tasks: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Cogroup two DataFrames on their ``unit`` column without loading the second into memory.

    ``kernel`` receives a unit's resident rows as one batch and its streamed rows as an iterator of
    batches sorted by ``order``. The built-in cogroup would load both sides, whereas here the
    streamed side stays in Spark's external sort, which can spill to disk. Units without resident
    rows are skipped. Either input may consist of packed rows (slabs), which are unpacked for
    ``kernel``.

    Units are assigned to tasks round-robin. Hash partitioning a few units would leave some tasks
    idle, and adaptive query execution would coalesce partitions that are small but compute-heavy.
    """
    column_types = dict(resident.dtypes + streamed.dtypes)
    combined_df = resident.selectExpr(
        "false AS streamed", *_pad_missing_columns(resident, column_types)
    ).union(
        streamed.selectExpr(
            "true AS streamed", *_pad_missing_columns(streamed, column_types)
        )
    )
    return (
        combined_df.repartitionById(n_tasks, F.expr(f"int(pmod(unit, {n_tasks}))"))
        .sortWithinPartitions("unit", "streamed", *order)
        .mapInArrow(
            partial(feed_units, kernel, resident.columns, streamed.columns), schema
        )
    )


def _pad_missing_columns(side: DataFrame, column_types: dict[str, str]) -> list[str]:
    """Return select expressions for all columns, with placeholders for those missing from ``side``.

    Array placeholders are empty, since converting a run of null arrays to Arrow takes quadratic time.
    """
    placeholders = {
        name: f"cast({'array()' if dtype.startswith('array') else 'null'} AS {dtype}) AS {name}"
        for name, dtype in column_types.items()
    }
    return [
        name if name in side.columns else placeholder
        for name, placeholder in placeholders.items()
    ]


def cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def compute_num_tasks(spark: SparkSession, rows: int, most_rows_per_task: int) -> int:
    """Return a multiple of the core count that keeps tasks within ``most_rows_per_task`` rows."""
    parallelism = cores(spark)
    return parallelism * max(1, math.ceil(rows / most_rows_per_task / parallelism))


def max_vectors_per_unit(rank: int) -> int:
    """Return the number of double-precision vectors that fit in a unit's memory budget."""
    return max(1, UNIT_BYTES // (8 * rank))


def compute_num_shards(
    n_ratings: int, n_sharded_ids: int, n_replicated_ids: int, capacity: int
) -> int:
    """Return the minimum number of rating shards such that each needs at most ``capacity`` vectors.

    Ratings are sharded by the ids of one side. A shard needs vectors for its share of those ids,
    plus either all vectors of the other side or one per rating in the shard, whichever is fewer.
    """
    n_shards = (n_sharded_ids + n_ratings) / capacity
    if n_replicated_ids < capacity:
        n_shards = min(n_shards, n_sharded_ids / (capacity - n_replicated_ids))
    return max(1, math.ceil(n_shards))
