"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def root_mean_square(value: Column) -> Column:
    """Return the root mean square of the non-null values, or null if there are none."""
    return F.sqrt(F.avg(value * value))
