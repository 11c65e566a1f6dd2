"""Tests for the command-line interface."""

import json

import pytest

from tastegrid import cli

PATH_ARGS = ["--input", "in", "--output", "out"]


def test_defaults():
    options = cli.build_parser().parse_args(["train", *PATH_ARGS])
    defaults = (
        options.rank,
        options.blocks,
        options.iterations,
        options.step_decay,
        options.penalty,
    )
    assert defaults == (100, 16, 20, 0.5, 0.02)


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["train", "--input", "in"],
        ["train", "--output", "out"],
        ["train", "--input", "in", "--output", ""],
        ["train", *PATH_ARGS, "--rank", "0"],
        ["train", *PATH_ARGS, "--blocks", "two"],
        ["train", *PATH_ARGS, "--iterations", "1.5"],
        ["train", *PATH_ARGS, "--penalty", "-1"],
        ["train", *PATH_ARGS, "--step-decay", "nan"],
        ["train", *PATH_ARGS, "--strata", "shuffle"],
        ["train", *PATH_ARGS, "--train-fraction", "1.2"],
        ["run", "no_such_job", "--data", "in", "--output", "out"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_run_writes_job_result(spark, supplied, tmp_path):
    cli.main(
        [
            "run",
            "stream_latest_ratings",
            "--data",
            supplied.path,
            "--output",
            str(tmp_path),
        ]
    )
    n_pairs = len({rating[:2] for rating in supplied.events})
    assert spark.read.parquet(f"{tmp_path}/result").count() == n_pairs
