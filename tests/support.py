"""Helpers for reading test tables, running jobs on them and comparing results."""

from __future__ import annotations

import inspect
import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from tastegrid import jobs
from tastegrid.jobs.inputs import INPUTS_SQL, SCHEMAS

Vectors = dict[tuple[str, int], np.ndarray]

SQL_DEFINITIONS = {
    name: sql
    for name, job in jobs.get_job_registry().items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


class InputTables:
    """DuckDB views of the standard tables. ``learnable`` means scores reflect real preferences."""

    def __init__(self, folder: Path, learnable: bool):
        self.path = str(folder)
        self.learnable = learnable
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def sql(self, query: str) -> list[tuple]:
        return self._database.sql(query).fetchall()

    def columns(self, query: str) -> list[str]:
        return list(self._database.sql(query).columns)

    def select(self, query: str) -> list[tuple]:
        """Run a query that can reference the CTEs for valid ratings, events and vectors."""
        return self.sql(f"{INPUTS_SQL} {query}")

    @cached_property
    def ratings(self) -> list[tuple[int, int, float]]:
        return self.select(
            "SELECT user_id, item_id, score FROM used ORDER BY rating_id"
        )

    @cached_property
    def events(self) -> list[tuple[int, int, float]]:
        return self.select(
            "SELECT user_id, item_id, score FROM new_events ORDER BY event_id"
        )

    @cached_property
    def counts(self) -> dict[tuple[str, int], int]:
        return {(side, id_): n for side, id_, n in self.select("FROM id_counts")}

    @property
    def vectors(self) -> Vectors:
        return {
            (side, id_): np.array(values)
            for side, id_, values in self.select("FROM vectors")
        }


class JobResult(NamedTuple):
    """A job's collected result and its output directory."""

    columns: list[str]
    rows: list[Row]
    folder: Path


def run_job(
    spark: SparkSession, name: str, tables: InputTables, folder: Path
) -> JobResult:
    result = jobs.run(name, spark, tables.path, str(folder))
    return JobResult(result.columns, result.collect(), folder)


def extract_vectors(rows: Iterable) -> Vectors:
    """Return each row's ``features`` keyed by ``(side, id)``, which must be unique."""
    rows = list(rows)
    vectors = {(row.side, row.id): np.array(row.features) for row in rows}
    assert len(vectors) == len(rows)
    return vectors


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        str(value) for value in row if not isinstance(value, float | list | np.ndarray)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, tuple | list | np.ndarray):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
