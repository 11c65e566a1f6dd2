"""Shared fixtures for the Spark session, input tables and job results."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastegrid.plans import joins
from tests import made_up
from tests.support import JobResult, InputTables, run_job

# Planning and scheduling dominate run time on small tables, so run several jobs concurrently.
MAX_CONCURRENT_JOBS = 5
C1_ONLY_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="a folder of TEST_DATA_DIR to run the job tests on, instead of the usual three",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables", None) or [
            "sf0.001",
            "awkward",
            "empty",
        ]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The queries are too short to benefit from the JVM's optimising (C2) compiler.
        .config("spark.driver.extraJavaOptions", C1_ONLY_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        # Results must not depend on the session time zone or on Arrow batch boundaries.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> InputTables:
    """Tables from ``TEST_DATA_DIR``, synthetic edge-case tables, or empty tables."""
    if request.param in ("awkward", "empty"):
        folder = tmp_path_factory.mktemp(request.param)
        made_up.write_tables(
            folder, made_up.make_edge_case_rows() if request.param == "awkward" else {}
        )
        return InputTables(folder, learnable=False)
    return InputTables(
        Path(os.environ["TEST_DATA_DIR"]) / request.param, learnable=True
    )


@pytest.fixture(scope="session")
def outcomes(request, spark, tables, tmp_path_factory) -> dict[str, Future]:
    """Run each job named in a selected test's marker and return the completed futures by name."""
    job_names = {
        mark.args[0]
        for test in request.session.items
        for mark in test.iter_markers("job")
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            name: pool.submit(
                run_job, spark, name, tables, tmp_path_factory.mktemp(name)
            )
            for name in sorted(job_names)
        }


@pytest.fixture
def outcome(request, outcomes) -> JobResult:
    """The return value and written output of the job named in the test's ``job`` marker."""
    return outcomes[request.node.get_closest_marker("job").args[0]].result()


@pytest.fixture(scope="session")
def supplied() -> InputTables:
    """The smallest dataset in ``TEST_DATA_DIR``."""
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", learnable=True)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_hot_keys(monkeypatch, no_broadcast):
    """Treat every key with more than three rows as a hot key that needs salting."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
