"""Command-line interface. Run ``python -m tidemark --help`` to list the jobs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import tidemark
from tidemark.cli import census, messages, queries, streams
from tidemark.reporting import logger


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(prog="tidemark", description=tidemark.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for command_module in (census, messages, streams, queries):
        command_module.add_commands(subparsers)
    return parser.parse_args(argv)


def execute(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a CLI command in an existing Spark session."""
    args = parse_args(argv)
    args.handler(tidemark.configure(spark), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in its own Spark session, stopping the session even if the command fails."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    with tidemark.build_session(f"tidemark {args.command}") as spark:
        args.handler(spark, args)
