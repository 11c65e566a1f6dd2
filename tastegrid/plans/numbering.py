"""Scalable row numbering within groups of any size.

A window function sorts each group in a single task. This module range-partitions the rows instead,
so a large group spans many tasks and the window only runs over its per-partition row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.plans.scratch import materialize


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. Group columns must not be null."""
    # Range bounds are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    return with_row_number_from_slices(
        partitioned_df, group_cols, ["_slice"], "_serial", output_col
    ).drop("_slice", "_serial")


def with_row_number_from_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_cols: Sequence[str],
    sequence_col: str,
    output_col: str,
) -> DataFrame:
    """Add row numbers across ordered slices. ``sequence_col`` must be consecutive in each slice."""
    cumulative_window = Window.partitionBy(*group_cols).orderBy(*slice_cols)
    offsets = (
        df.groupBy(*group_cols, *slice_cols)
        .agg(F.count("*").alias("_size"), F.max(sequence_col).alias("_last"))
        .withColumn("_offset", F.sum("_size").over(cumulative_window) - F.col("_last"))
        .drop("_size", "_last")
    )
    return (
        df.join(offsets, [*group_cols, *slice_cols])
        .withColumn(output_col, F.col(sequence_col) + F.col("_offset"))
        .select(*df.columns, output_col)
    )
