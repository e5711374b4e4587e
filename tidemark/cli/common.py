"""Shared helpers for CLI commands."""

import argparse
import signal
import threading
from collections.abc import Callable

from pyspark.sql import SparkSession

from tidemark.schemas import CLASSES
from tidemark.streaming.job import StreamJob, run, running

Handler = Callable[[SparkSession, argparse.Namespace], None]

LOG_HELP = "the log: a folder that ingest writes, or kafka://host:port"


def add_subcommand(
    subparsers, name: str, handler: Handler, **path_args: str
) -> argparse.ArgumentParser:
    """Register a subcommand with required path arguments, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    for arg_name, help_text in path_args.items():
        parser.add_argument(arg_name, type=_validate_location, help=help_text)
    return parser


def add_classes_option(parser: argparse.ArgumentParser) -> None:
    """Add the ``--classes`` option for datasets with non-default class labels."""
    parser.add_argument(
        "--classes",
        nargs=2,
        default=CLASSES,
        metavar=("LOW", "HIGH"),
        help="the two labels",
    )


def add_once_option(parser: argparse.ArgumentParser) -> None:
    """Add the ``--once`` flag used by :func:`run_streaming_job`."""
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all input that has arrived is processed",
    )


def run_streaming_job(job: StreamJob, once: bool) -> None:
    """Run a streaming job until failure, SIGINT or SIGTERM. With ``once``, process the available input and stop."""
    if once:
        with running(job):
            job.catch_up()
        return
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        run(job, until=stop_event.is_set)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _validate_location(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text
