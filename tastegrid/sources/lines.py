"""Read text files as DataFrames of lines, and write archived lines back to text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Readers strip a byte order mark (BOM) at the start of a file. Any line may come first in a part
# file, so lines that start with a BOM or the escape character are escaped on write.
BYTE_ORDER_MARK = "\ufeff"
ESCAPE = "\\"


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line at ``path``.

    Pass ``spark.read`` for a batch read, or ``spark.readStream`` to monitor a directory.
    """
    # Spark URI-encodes the name but leaves plus signs literal, so escape them before decoding.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return reader.text(path).select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )


def write_archived_lines(lines: DataFrame, folder: str) -> None:
    """Append the archived ``lines`` to ``folder`` as headerless text files.

    Each ``file_name`` gets its own partition directory, so many tasks can write a large file.
    The partition value is a hash of the name, so long or unusual names work on any file system.
    """
    line = F.col("line_text")
    needs_escape = line.startswith(BYTE_ORDER_MARK) | line.startswith(ESCAPE)
    escaped = (
        F.when(needs_escape, F.concat(F.lit(ESCAPE), line))
        .otherwise(line)
        .alias("line_text")
    )
    lines.select(_file_partition_column(), escaped).write.mode("append").partitionBy(
        "file"
    ).text(folder)


def read_archived_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, file_names: DataFrame
) -> DataFrame:
    """Read lines written by :func:`write_archived_lines`, given each distinct ``file_name``."""
    partition_value = F.substring_index(
        F.substring_index("_metadata.file_path", "/file=", -1), "/", 1
    )
    value = F.col("value")
    line = F.when(value.startswith(ESCAPE), F.substr(value, F.lit(2))).otherwise(value)
    return (
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(partition_value.alias("file"), line.alias("line_text"))
        .join(file_names.select(_file_partition_column(), "file_name"), "file", "left")
        .select("file_name", "line_text")
    )


def _file_partition_column() -> Column:
    return F.concat(F.lit("x"), F.left(F.sha2("file_name", 256), F.lit(32))).alias(
        "file"
    )
