"""Built-in jobs that run on a directory of standard tables; see :mod:`tastegrid.jobs.inputs`.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also
take ``output_dir``. If a job can be expressed in SQL, an adjacent ``*_SQL`` constant holds the
DuckDB reference query that the tests compare it against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs import (
    assessment,
    backfills,
    blocking,
    exchange,
    fitting,
    preparation,
    serving,
)

MODULES = (exchange, preparation, blocking, fitting, assessment, serving, backfills)


def get_job_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run(name: str, spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run the named job, writing any output under ``output_dir``."""
    job = get_job_registry()[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir)
    return job(spark, data_dir)
