"""Command-line interface for the corpus jobs: `python -m tablemill.llm <job> <data> <output>`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablemill.llm import queries
from tablemill.session import get_session
from tablemill.sources import scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tablemill.llm")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            summary = job.__doc__.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(name, help=summary)
            subparser.add_argument("data", help="the folder of input tables")
            subparser.add_argument("output", help="a new Parquet folder for the result")
            subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    with scratch.scope(spark):
        options.job(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
