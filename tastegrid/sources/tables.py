"""Write Parquet tables and create small DataFrames from local values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vector values and packed rows (slabs) rarely repeat and are never filtered on, so dictionary
# encoding and column statistics only add overhead.
VECTOR_PARQUET_OPTIONS = {
    f"parquet.{feature}#{column}": "false"
    for feature in ("enable.dictionary", "column.statistics.enabled")
    for column in ("features.list.element", "history.list.element", "slab")
}


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.options(**VECTOR_PARQUET_OPTIONS).parquet(
        path, "overwrite", list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it runs no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
