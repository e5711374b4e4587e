"""Batch CLI commands for posts, the log, the message store and the topic table."""

import datetime
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tidemark import reporting, schemas
from tidemark.cli.common import LOG_HELP, add_classes_option, add_subcommand
from tidemark.jobs import archive, ingest, topics
from tidemark.operators import store
from tidemark.operators.retention import RetentionPolicy
from tidemark.sources.log import read_log

_STORE = "the message store, which ingest writes"
_TOPIC_PLACES = {
    "requests": "Parquet files of request_id and topic_name",
    "table": "the folder of the topic table",
}


def add_commands(subparsers) -> None:
    """Register the batch message and topic subcommands."""
    parser = add_subcommand(
        subparsers,
        "ingest",
        _ingest,
        posts="Parquet files of posts",
        output="the folder for log, store and quarantine",
    )
    parser.add_argument("--log", help=f"{LOG_HELP}; by default <output>/log")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many messages to show"
    )

    parser = add_subcommand(subparsers, "messages", _messages, store=_STORE)
    parser.add_argument("--topic", help="show one topic instead of all")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many messages to show"
    )

    add_subcommand(subparsers, "repair", _repair, log=LOG_HELP, store=_STORE)

    parser = add_subcommand(
        subparsers,
        "backfill",
        _backfill,
        log=LOG_HELP,
        output="the table of window counts",
    )
    parser.add_argument(
        "--days",
        type=datetime.date.fromisoformat,
        nargs="+",
        default=(),
        help="by default all",
    )
    add_classes_option(parser)

    parser = add_subcommand(
        subparsers,
        "trim",
        _trim,
        log=LOG_HELP,
        output="the folder for versions of the trimmed log",
    )
    parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        required=True,
        help="entries before this time, in UTC, are old",
    )
    parser.add_argument(
        "--compact",
        nargs="+",
        default=(),
        help="topics that keep each key's latest; others expire",
    )

    add_subcommand(subparsers, "load-topics", _load_topics, **_TOPIC_PLACES)
    add_subcommand(
        subparsers,
        "merge-topics",
        _merge_topics,
        **_TOPIC_PLACES,
        quarantine="the folder for blank requests",
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Validate and clean posts, write them to the log and the store, and show messages from the affected topics."""
    sinks = ingest.IngestSinks.under(spark, options.output, options.log)
    start_position = sinks.store.position()
    ingest.ingest(spark.read.schema(schemas.POSTS).parquet(options.posts), sinks)
    row_counts = (table.read().count() for table in (sinks.store, sinks.quarantine))
    reporting.logger.info(
        "The store now holds %d messages, and the quarantine %d posts", *row_counts
    )
    messages_df = store.filter_to_shared_topics(
        sinks.store.read(), sinks.store.read(after=start_position)
    )
    reporting.show(
        "Messages of the topics posted to",
        messages_df.orderBy("topic", "message_id"),
        options.rows,
    )


def _messages(spark: SparkSession, options: Namespace) -> None:
    """Show the first stored messages, ordered by topic and message ID."""
    messages_df = store.filter_by_topic(
        ingest.open_store(spark, options.store).read(), options.topic
    )
    reporting.show(
        "Stored messages",
        messages_df.orderBy(asc_nulls_last("topic"), "message_id"),
        options.rows,
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the store with the log by inserting missing messages."""
    inserted_df = ingest.repair_store(
        read_log(spark, options.log), ingest.open_store(spark, options.store)
    )
    reporting.logger.info("Inserted %d messages", inserted_df.count())


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill counts per topic, key and four-minute window from the log, partitioned by day."""
    archive.backfill_windows(
        read_log(spark, options.log), options.output, options.days, options.classes
    )


def _trim(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of the log without its expired and superseded entries."""
    topic_policies = dict.fromkeys(options.compact, RetentionPolicy.COMPACT)
    retained_df = archive.apply_retention(
        read_log(spark, options.log),
        options.output,
        topic_policies,
        RetentionPolicy.EXPIRE,
        options.cutoff,
    )
    reporting.logger.info("Kept %d entries", retained_df.count())


def _parse_timestamp(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


def _load_topics(spark: SparkSession, options: Namespace) -> None:
    """Insert a topic for every requested name, without normalisation."""
    reporting.show(
        "First new topics",
        topics.load(_read_topic_requests(spark, options), options.table),
    )


def _merge_topics(spark: SparkSession, options: Namespace) -> None:
    """Normalise the requested topic names and insert those not already in the table."""
    reporting.show(
        "First new topics",
        topics.merge(
            _read_topic_requests(spark, options), options.table, options.quarantine
        ),
    )


def _read_topic_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(schemas.TABLES["topic_requests"]).parquet(options.requests)
