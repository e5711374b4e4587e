"""CLI commands for census data processing, model training and prediction."""

import dataclasses
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from tidemark import reporting
from tidemark.cli.common import LOG_HELP, add_classes_option, add_subcommand
from tidemark.functions.splits import DEFAULT_SEED, TEST, TRAIN, VALIDATE
from tidemark.jobs import census, promotion, training
from tidemark.learning.boosting import (
    FOLDS,
    STANDARD,
    TreeSettings,
    build_settings_grid,
)
from tidemark.learning.model import Model
from tidemark.sources.census_csv import read_inferred
from tidemark.sources.log import read_log
from tidemark.sources.split_folders import filter_split, read_splits

_CSV = "a census CSV file, or a folder of them"
_MODEL_PLACES = {"prepared": "the output of prepare", "models": "the models' folder"}
_HELD_OUT = {"validation": VALIDATE, "test": TEST}


def add_commands(subparsers) -> None:
    """Register the census and model subcommands."""
    add_subcommand(subparsers, "inspect", _inspect, csv=_CSV)
    add_subcommand(
        subparsers,
        "load",
        _load,
        csv=_CSV,
        output="the folder for the typed table and the quarantine",
    )

    parser = add_subcommand(
        subparsers,
        "prepare",
        _prepare,
        csv=_CSV,
        output="the folder for preparation and splits",
    )
    add_classes_option(parser)
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides the draw of the splits"
    )

    parser = add_subcommand(subparsers, "model", _model, **_MODEL_PLACES)
    parser.add_argument(
        "--only", choices=("train", "validate"), help="do one step instead of both"
    )
    _add_grid_options(parser)
    parser.add_argument(
        "--folds",
        type=int,
        default=FOLDS,
        help="folds of the cross-validation; 0 skips it",
    )
    parser.add_argument(
        "--split",
        choices=_HELD_OUT,
        default="validation",
        help="the split to evaluate the model on",
    )

    parser = add_subcommand(
        subparsers, "retrain", _retrain, **_MODEL_PLACES, log=LOG_HELP
    )
    parser.add_argument(
        "--topic", required=True, help="the topic with the labelled messages"
    )
    parser.add_argument(
        "--rounds", type=int, default=STANDARD.rounds, help="the number of trees"
    )

    parser = add_subcommand(
        subparsers, "challenge", _challenge, **_MODEL_PLACES, log=LOG_HELP
    )
    parser.add_argument(
        "--topic", required=True, help="the topic with the labelled messages"
    )
    _add_grid_options(parser)

    add_subcommand(
        subparsers,
        "predict",
        _predict,
        csv=_CSV,
        models="the models' folder",
        output="a new table of outcomes",
    )

    parser = add_subcommand(
        subparsers, "replay", _replay, csv=_CSV, output="a new folder for the messages"
    )
    parser.add_argument("--topic", required=True, help="the topic of every message")
    parser.add_argument(
        "--key", default=census.REPLAY_KEY, help="the key of every message"
    )


def _add_grid_options(parser: ArgumentParser) -> None:
    for name, default in dataclasses.asdict(STANDARD).items():
        flag = f"--{name.replace('_', '-')}"
        help_text = f"the values to try; by default {default}"
        parser.add_argument(
            flag, type=type(default), nargs="+", default=[default], help=help_text
        )


def _build_grid(options: Namespace) -> tuple[TreeSettings, ...]:
    return build_settings_grid(
        **{name: getattr(options, name) for name in dataclasses.asdict(STANDARD)}
    )


def _inspect(spark: SparkSession, options: Namespace) -> None:
    """Show the inferred schema and the first rows of CSV files."""
    df = read_inferred(spark, options.csv)
    reporting.log_table("Inferred types", ("column", "type"), df.dtypes)
    reporting.show("First rows", df)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load census CSV files into a typed table and quarantine malformed lines."""
    reporting.show(
        "First loaded records", census.load(spark, options.csv, options.output)
    )


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Fit feature preprocessing on census CSV files and save it with the training, validation and test splits."""
    splits_df = census.prepare_files(
        spark, options.csv, options.output, options.classes, options.seed
    )
    reporting.show(
        "Records per split", splits_df.groupBy("split_key").count().orderBy("split_key")
    )


def _model(spark: SparkSession, options: Namespace) -> None:
    """Cross-validate, train and save a boosted tree model, then reload and evaluate it."""
    if options.only != "validate":
        version = training.train(
            spark, options.prepared, options.models, _build_grid(options), options.folds
        )
        reporting.logger.info("Saved model version %d", version)
    if options.only != "train":
        metrics_df = training.validate(
            spark, options.prepared, options.models, _HELD_OUT[options.split]
        )
        reporting.show(f"Quality on the {options.split} split", metrics_df)


def _retrain(spark: SparkSession, options: Namespace) -> None:
    """Retrain on the training split plus labelled messages from the log, and save a new model version."""
    splits_version, preprocessor, train_df = training.load_training_set(
        spark, options.prepared
    )
    log_df = read_log(spark, options.log)
    labelled_df = training.materialize_labelled_entries(
        log_df.filter(log_df.topic == options.topic), preprocessor.classes
    )
    settings = dataclasses.replace(STANDARD, rounds=options.rounds)
    version = training.retrain(
        train_df,
        labelled_df,
        options.models,
        settings,
        preprocessor.classes,
        splits_version,
    )
    reporting.logger.info("Saved model version %d", version)


def _challenge(spark: SparkSession, options: Namespace) -> None:
    """Run a grid search and save the best challenger as a new version if it outperforms the latest model on the log."""
    splits_df = read_splits(
        spark, options.prepared, Model.load(spark, options.models).splits_version
    )
    log_df = read_log(spark, options.log)
    datasets = (
        filter_split(splits_df, TRAIN),
        filter_split(splits_df, VALIDATE),
        log_df.filter(log_df.topic == options.topic),
    )
    grid = _build_grid(options)
    reporting.show(
        "The contest",
        promotion.run_champion_challenger(*datasets, options.models, grid),
        len(grid) + 1,
    )


def _predict(spark: SparkSession, options: Namespace) -> None:
    """Predict the label of every record in census CSV files with the latest model."""
    outcomes_df = census.predict(spark, options.csv, options.models, options.output)
    reporting.show(
        "Lines per outcome", outcomes_df.groupBy("outcome").count().orderBy("outcome")
    )


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Replay census CSV files as keyed JSON messages, ready for ingestion."""
    published_df = census.replay(
        spark, options.csv, options.output, options.topic, options.key
    )
    reporting.logger.info("Published %d messages", published_df.count())
