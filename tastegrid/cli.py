"""Command-line interface: ``train`` runs end-to-end training and ``run`` runs a built-in job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tastegrid import jobs
from tastegrid.operators.ratings import DEFAULT_TRAIN_FRACTION
from tastegrid.plans.scratch import temporary_results
from tastegrid.sources.lines import read_lines
from tastegrid.sources.tables import write_table
from tastegrid.training.application import train_and_evaluate
from tastegrid.training.settings import CHOICES, SgdSettings

SETTING_HELP = {
    "rank": "length of the vectors",
    "blocks": "blocks per side, which can train in parallel",
    "iterations": "sweeps over the ratings, or diagonals if strata are resampled",
    "step_decay": "exponent by which steps shrink",
    "penalty": "weight of the squared vector values",
    "strata": "take all strata in turn, or draw a new diagonal for each iteration",
    "schedule": "shrink steps with each sweep, or with each update",
    "step_offset": "added to the count of updates in the update schedule",
    "start": "start from each id's mean score, or from uniform values; see --start-limit",
    "start_limit": (
        "largest uniform starting value; unless it is near 2 * sqrt(mean score / rank), a short "
        "run may predict worse than the mean score does"
    ),
    "id_domain": "give vectors to the rated ids, or to all from 0 to the largest",
    "steps": "shorten steps that would overshoot, or take them as they are and risk divergence",
    "visit_order": "visit a cell's ratings in a random order, or by their ids",
    "precision": "precision of the arithmetic",
    "split_above": "train an id as one copy for every so many of its ratings; 0 splits none",
    "merge_every": "sweeps after which the copies of an id are averaged",
    "seed": "decides the split, starting vectors, blocks and visiting order",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid arguments exit the process before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    if args.command == "run":
        with temporary_results(spark := _create_spark_session(args.job)):
            result = jobs.run(args.job, spark, args.data, args.output)
            write_table(result, f"{args.output}/result").show()
        return
    try:
        settings = SgdSettings(**{name: getattr(args, name) for name in SETTING_HELP})
    except ValueError as error:
        parser.error(str(error))
    with temporary_results(spark := _create_spark_session("train")):
        lines = read_lines(spark.read, args.input)
        report = train_and_evaluate(lines, args.output, settings, args.train_fraction)
    print(json.dumps(report.first().asDict()))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``train`` and ``run`` commands."""
    parser = argparse.ArgumentParser(prog="tastegrid")
    subparsers = parser.add_subparsers(dest="command", required=True)

    train = subparsers.add_parser(
        "train", help="train on rating text and report the test error"
    )
    train.add_argument(
        "--input", required=True, type=_path, help="tab-separated rating files"
    )
    train.add_argument(
        "--output", required=True, type=_path, help="folder for counts and vectors"
    )
    train.add_argument(
        "--train-fraction",
        type=_parse_fraction,
        default=DEFAULT_TRAIN_FRACTION,
        help="share of the ratings to train on (default: %(default)s)",
    )
    for setting in fields(SgdSettings):
        train.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=type(setting.default),
            default=setting.default,
            choices=CHOICES.get(setting.name),
            help=f"{SETTING_HELP[setting.name]} (default: %(default)s)",
        )

    run = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of standard tables"
    )
    job_parsers = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.get_job_registry().items():
        command = job_parsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        command.add_argument(
            "--data", required=True, type=_path, help="folder of the tables"
        )
        command.add_argument(
            "--output", required=True, type=_path, help="folder for all outputs"
        )
    return parser


def _create_spark_session(command: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"tastegrid {command}")
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def _path(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _parse_fraction(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise argparse.ArgumentTypeError("must be above 0 and at most 1")
    return float(text)
