"""CLI commands that read from a data directory, where each table is stored as ``<name>.parquet``."""

import dataclasses
import datetime
from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from tidemark import reporting
from tidemark.cli.common import add_subcommand
from tidemark.jobs.chain import run_chain
from tidemark.learning.boosting import STANDARD
from tidemark.operators.windows import newest_first
from tidemark.plans.catalog import get_queries_by_name
from tidemark.plans.inputs import SCORING_TOPIC, read_complete_census
from tidemark.sources.tables import read_table, write_new_table

_DATA = "the folder of tables"


def add_commands(subparsers) -> None:
    """Register the ``chain`` and ``query`` subcommands."""
    parser = add_subcommand(
        subparsers,
        "chain",
        _chain,
        data=_DATA,
        output="a new folder for the output of every stage",
    )
    parser.add_argument("--topic", default=SCORING_TOPIC, help="the topic to post to")
    parser.add_argument(
        "--rounds", type=int, default=STANDARD.rounds, help="the number of trees"
    )

    queries = get_queries_by_name()
    parser = add_subcommand(subparsers, "query", _query, data=_DATA)
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--output", help="a new folder for the whole result")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )


def _chain(spark: SparkSession, options: Namespace) -> None:
    """Train on census data, replay census lines as posts starting now, ingest them and score the new log."""
    census_df = read_complete_census(spark, options.data)
    lines_df = read_table(spark, options.data, "census_lines")
    now = datetime.datetime.now(datetime.UTC)
    settings = dataclasses.replace(STANDARD, rounds=options.rounds)
    totals_df = run_chain(
        census_df, lines_df, options.output, options.topic, now, settings
    )
    reporting.show("Newest windows", totals_df.orderBy(newest_first()))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query and show its first rows."""
    result_df = get_queries_by_name()[options.name](spark, options.data)
    reporting.show(
        options.name,
        write_new_table(result_df, options.output) if options.output else result_df,
    )
