"""Versioned outputs with atomic commits, so readers never see partial writes.

Data is written to a new directory and committed as a numbered version by renaming a small manifest
that points to it. An interrupted write leaves the previous version current. A single writer is
assumed, and cleanup of old versions is left to the owner's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.sources import files
from tastegrid.sources.tables import create_local_table, write_table


class VersionStore:
    """Stores numbered versions under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest published version id, optionally limited to ids below ``before``."""
        if before and files.exists(self.spark, self._manifest(before - 1)):
            return before - 1
        manifest_names = files.list_dir(self.spark, f"{self.root}/versions")
        version_ids = (int(name.removesuffix(".json")) for name in manifest_names)
        candidates = (
            version_id
            for version_id in version_ids
            if before is None or version_id < before
        )
        return max(candidates, default=None)

    def next_number(self) -> int:
        """Return the next version id, or 0 if nothing has been published."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def facts(self, version_id: int) -> dict:
        """Read a version's metadata from its manifest."""
        return files.read_manifest(self.spark, self._manifest(version_id))

    def folder(self, version_id: int) -> str:
        """Return a version's data directory."""
        return f"{self.root}/{self.facts(version_id)['folder']}"

    @contextmanager
    def publish(self, version_id: int, **metadata) -> Iterator[str]:
        """Yield a new data directory and publish it if the ``with`` block succeeds.

        An already published version keeps its data, which makes retries idempotent.
        """
        data_dir = f"data/{version_id}-{uuid.uuid4().hex}"
        yield f"{self.root}/{data_dir}"
        if not files.exists(self.spark, self._manifest(version_id)):
            files.publish_manifest(
                self.spark, self._manifest(version_id), {**metadata, "folder": data_dir}
            )

    def publish_table(self, version_id: int, df: DataFrame, **metadata) -> None:
        """Publish a version that consists of one table."""
        with self.publish(
            version_id, schema=df.schema.jsonValue(), **metadata
        ) as data_dir:
            write_table(df, data_dir)

    def table(self, version_id: int) -> DataFrame:
        """Read a version written by :meth:`publish_table`."""
        schema = StructType.fromJson(self.facts(version_id)["schema"])
        return self.spark.read.schema(schema).parquet(self.folder(version_id))

    def _manifest(self, version_id: int) -> str:
        return f"{self.root}/versions/{version_id}.json"


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Publish a DataFrame as the next version under ``root`` and read it back."""
    store = VersionStore(df.sparkSession, root)
    store.publish_table(store.next_number(), df)
    return read_latest_table(df.sparkSession, root)


def read_latest_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest table published under ``root``."""
    store = VersionStore(spark, root)
    if (version_id := store.latest()) is None:
        raise FileNotFoundError(f"{root} holds no published table")
    return store.table(version_id)


class KeyedTable:
    """A merge-on-read table with one row per key and atomic upserts.

    An upsert writes only the changed rows as a delta, so its cost does not grow with the table.
    Readers merge the deltas with the last full snapshot. Once ``max_layers`` deltas have
    accumulated, the next upsert compacts the table into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        max_layers: int = 16,
    ):
        self.versions = VersionStore(spark, root)
        self.key = list(key)
        self.max_layers = max_layers
        self._empty = create_local_table(spark, [], schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        version_id = self.versions.latest(before)
        if version_id is None:
            return self._empty
        return self._overlay(
            [self.versions.table(layer) for layer in self._layers(version_id)]
        )

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows matching ``keys``. With few keys, the table is scanned but not shuffled."""
        return self.read(before).join(keys, self.key, "semi")

    def upsert(self, updates: DataFrame, version_id: int | None = None) -> None:
        """Insert or replace the rows in ``updates``, whose keys must be unique and non-null."""
        version_id = self.versions.next_number() if version_id is None else version_id
        previous_id = self.versions.latest(version_id)
        existing_layers = [] if previous_id is None else self._layers(previous_id)
        updates = updates.to(self._empty.schema)
        if len(existing_layers) > self.max_layers:
            updates = self._overlay(
                [*map(self.versions.table, existing_layers), updates]
            )
            existing_layers = []
        self.versions.publish_table(
            version_id, updates, layers=[*existing_layers, version_id]
        )

    def add(self, increments: DataFrame, version_id: int) -> None:
        """Add ``increments`` to the non-key columns by key and upsert the sums as ``version_id``."""
        sums = [F.sum(name).alias(name) for name in self._empty.drop(*self.key).columns]
        combined_df = increments.unionByName(
            self.rows_for(increments, before=version_id)
        )
        self.upsert(combined_df.groupBy(*self.key).agg(*sums), version_id)

    def replace(self, df: DataFrame, version_id: int | None = None) -> None:
        """Overwrite the table by publishing ``df`` as a full snapshot."""
        version_id = self.versions.next_number() if version_id is None else version_id
        self.versions.publish_table(
            version_id, df.to(self._empty.schema), layers=[version_id]
        )

    def _layers(self, version_id: int) -> list[int]:
        return self.versions.facts(version_id)["layers"]

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        snapshot, *deltas = layers
        if not deltas:
            return snapshot
        updates = deltas[0] if len(deltas) == 1 else self._newest(deltas)
        return (
            snapshot.join(updates, self.key, "anti")
            .unionByName(updates)
            .select(snapshot.columns)
        )

    def _newest(self, deltas: list[DataFrame]) -> DataFrame:
        deltas_with_age = [
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(reversed(deltas))
        ]
        row_number = F.row_number().over(Window.partitionBy(*self.key).orderBy("_age"))
        return (
            reduce(DataFrame.unionByName, deltas_with_age)
            .withColumn("_place", row_number)
            .filter(F.col("_place") == 1)
            .drop("_age", "_place")
        )
