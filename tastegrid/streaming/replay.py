"""Backfill a streaming job from archived tables.

Rows are written to an input directory in order, in batches of bounded size. After each write the
job restarts from its checkpoint, processes one micro-batch and stops, as in a scheduled run.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.plans.scratch import materialize
from tastegrid.sources import files
from tastegrid.sources.lines import read_archived_lines, write_archived_lines
from tastegrid.streaming.base import StreamJob

ROWS_PER_BATCH = 20_000_000
MIN_DELIVERIES = 2
# Streaming state for this many rows takes at most about 1 GB across all executors.
MAX_HEAP_STATE_ROWS = 2_000_000


class TableArchive:
    """A table replayed as Parquet files by ascending ``order``, a non-null integer column."""

    def __init__(self, df: DataFrame, order: str):
        self.rows = df
        self.order = order

    @cached_property
    def n_rows(self) -> int:
        """The number of rows."""
        return self.rows.count()

    def cuts(self, n_batches: int) -> list[int]:
        """Return ``order`` boundaries for ``n_batches`` batches, equal in size to within 2%."""
        if n_batches == 1:
            return []
        quantiles = [i / n_batches for i in range(1, n_batches)]
        (bounds,) = self.rows.agg(
            F.percentile_approx(self.order, quantiles, 100 * n_batches)
        ).first()
        return bounds or [0] * (n_batches - 1)

    def portion(self, bounds: Sequence[int], index: int) -> DataFrame:
        """Return the rows of batch ``index`` (lower bound exclusive, upper bound inclusive)."""
        df, order_col = self.rows, F.col(self.order)
        df = df.filter(order_col > bounds[index - 1]) if index else df
        return df.filter(order_col <= bounds[index]) if index < len(bounds) else df

    def deliver(self, batch_df: DataFrame, folder: str) -> None:
        """Append a batch's files to ``folder``."""
        batch_df.write.parquet(folder, mode="append")

    def follow(self, folder: str) -> DataFrame:
        """Return a streaming DataFrame over the files written to ``folder``."""
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema)
        return reader.parquet(folder, recursiveFileLookup=True)


class LineArchive(TableArchive):
    """Archived lines replayed as their original text files."""

    @cached_property
    def _names(self) -> DataFrame:
        return materialize(self.rows.select("file_name").distinct())

    def deliver(self, batch_df: DataFrame, folder: str) -> None:
        write_archived_lines(batch_df, folder)

    def follow(self, folder: str) -> DataFrame:
        return read_archived_lines(
            self.rows.sparkSession.readStream, folder, self._names
        )


def replay(
    job: StreamJob, *archives: TableArchive, batch_rows: int = ROWS_PER_BATCH
) -> DataFrame:
    """Replay the archives, one per input stream, through the job and return its result.

    Each batch has up to about ``batch_rows`` rows and is committed atomically, exactly once. An
    interrupted backfill can therefore be resumed by rerunning it on the same archives; it reuses
    the batch boundaries recorded by the first run.
    """
    sources = {f"{job.folder}/inbox/{i}": archive for i, archive in enumerate(archives)}
    n_rows = sum(archive.n_rows for archive in archives)
    plan_file = f"{job.folder}/inbox/cuts.json"
    if not files.exists(job.spark, plan_file):
        n_batches = max(MIN_DELIVERIES, math.ceil(n_rows / batch_rows))
        plan = {
            "count": n_batches,
            "cuts": [archive.cuts(n_batches) for archive in archives],
        }
        files.publish_manifest(job.spark, plan_file, plan)
    plan = files.read_manifest(job.spark, plan_file)
    for batch_index in range(plan["count"]):
        for (input_dir, archive), bounds in zip(
            sources.items(), plan["cuts"], strict=True
        ):
            if not files.exists(job.spark, f"{input_dir}/{batch_index}"):
                staging_dir = f"{job.folder}/inbox/drafts/{uuid.uuid4().hex}"
                archive.deliver(archive.portion(bounds, batch_index), staging_dir)
                files.commit_path(job.spark, staging_dir, f"{input_dir}/{batch_index}")
        streams = [archive.follow(input_dir) for input_dir, archive in sources.items()]
        job.start(
            *streams, small_state=n_rows <= MAX_HEAP_STATE_ROWS
        ).awaitTermination()
    return job.read()
