"""Tests for every job on empty input, and for the command-line interface."""

import pytest

from tastegrid.llm import jobs
from tastegrid.llm.__main__ import main
from tests.llm import corpus


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return corpus.write_corpus_tables(
        spark, [], tmp_path_factory.mktemp("no_documents")
    )


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_cli_writes_job_output(spark, tmp_path):
    output = f"{tmp_path}/fingerprints"
    main(
        [
            "document_fingerprints",
            "--data",
            corpus.get_test_data_dir(),
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == len(corpus.read_test_data_rows())
