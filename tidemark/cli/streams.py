"""CLI commands for streaming jobs. A job restarted with the same directory resumes from its checkpoint."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.cli.common import (
    LOG_HELP,
    Handler,
    add_subcommand,
    add_once_option,
    run_streaming_job,
)
from tidemark.jobs.ingest import IngestSinks
from tidemark.sources.log import LATEST, START_POSITIONS, open_log
from tidemark.streaming import distinct, windows
from tidemark.streaming.ingest import ingest_job
from tidemark.streaming.scoring import service_job


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = add_subcommand(
        subparsers,
        "ingest-stream",
        _ingest,
        posts="the folder in which Parquet files of posts arrive",
        output="the folder for log, store, quarantine and the job's position",
    )
    parser.add_argument("--log", help=f"{LOG_HELP}; by default <output>/log")
    add_once_option(parser)

    _add_subscriber_command(subparsers, "score", _score, models="the models' folder")
    parser = _add_subscriber_command(subparsers, "tail", _tail)
    parser.add_argument(
        "--partition", type=int, default=0, help="the partition to follow"
    )
    parser = _add_subscriber_command(subparsers, "distinct", _distinct)
    parser.add_argument(
        "--memory",
        help="drop retries too, but only for this long, for example '10 minutes'",
    )
    parser = _add_subscriber_command(subparsers, "count", _count)
    parser.add_argument(
        "--lateness",
        default=windows.ALLOWED_LATENESS,
        help="how long a window stays open",
    )


def _add_subscriber_command(
    subparsers, name: str, handler: Handler, **path_args: str
) -> ArgumentParser:
    parser = add_subcommand(
        subparsers,
        name,
        handler,
        log=LOG_HELP,
        **path_args,
        folder="the job's position and output",
    )
    parser.add_argument(
        "--topics", nargs="+", help="the topics to subscribe to; by default all"
    )
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default=LATEST,
        help="where a new job starts on the log",
    )
    parser.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for Spark's file or Kafka source, such as maxBytesPerTrigger",
    )
    add_once_option(parser)
    return parser


def _subscribe(spark: SparkSession, options: Namespace) -> DataFrame:
    log = open_log(spark, options.log, **dict(options.source_option))
    return log.subscribe(options.topics, options.folder, options.start)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest posts as they arrive."""
    posts_df = (
        spark.readStream.schema(schemas.POSTS)
        .option("recursiveFileLookup", "true")
        .parquet(options.posts)
    )
    sinks = IngestSinks.under(spark, options.output, options.log)
    run_streaming_job(
        ingest_job(posts_df, sinks, f"{options.output}/job"), options.once
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score the log with the latest model, counting total and correct predictions per key and four-minute window."""
    run_streaming_job(
        service_job(_subscribe(spark, options), options.models, options.folder),
        options.once,
    )


def _tail(spark: SparkSession, options: Namespace) -> None:
    """Tail one log partition, appending every record to a table."""
    run_streaming_job(
        distinct.tail_job(
            _subscribe(spark, options), options.folder, options.partition
        ),
        options.once,
    )


def _distinct(spark: SparkSession, options: Namespace) -> None:
    """Append log records to a table, deduplicating redeliveries."""
    records_df = _subscribe(spark, options)
    if options.memory:
        run_streaming_job(
            distinct.distinct_messages_job(records_df, options.folder, options.memory),
            options.once,
        )
    else:
        run_streaming_job(
            distinct.distinct_records_job(records_df, options.folder), options.once
        )


def _count(spark: SparkSession, options: Namespace) -> None:
    """Append each key's count per four-minute window to a table when the window closes."""
    run_streaming_job(
        windows.closed_windows_job(
            _subscribe(spark, options), options.folder, options.lateness
        ),
        options.once,
    )
