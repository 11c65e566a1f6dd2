"""``python -m tastegrid.llm JOB --data FOLDER --output FOLDER`` runs a job on documents."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tastegrid.llm.jobs import JOBS
from tastegrid.plans.scratch import temporary_results


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet. The output directory must not already exist."""
    parser = argparse.ArgumentParser(prog="tastegrid.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("--data", required=True, help="folder of the tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    with temporary_results(spark):
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
