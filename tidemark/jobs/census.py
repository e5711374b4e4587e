"""Jobs that load census CSV files, preprocess them for training, predict their labels, or replay them as messages."""

import datetime
import secrets
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    timestamp_add,
    when,
)

from tidemark import reporting
from tidemark.functions.splits import DEFAULT_SEED, random_split
from tidemark.learning.model import Model
from tidemark.learning.preparation import Preprocessor
from tidemark.operators import lines, posts, scoring
from tidemark.operators.records import is_complete
from tidemark.schemas import CLASSES, FIELDS
from tidemark.sources import versions
from tidemark.sources.census_csv import read_csv
from tidemark.sources.split_folders import write_splits
from tidemark.sources.tables import read_folder, write_new_table

REPLAY_KEY = "census"

LOADED, QUARANTINED = "loaded", "quarantined"


def load(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Write typed records to ``outcome=loaded`` and malformed lines to ``outcome=quarantined``.

    Both lie in ``<output>/<version>``, which replaces that of an earlier run. Returns the records as read back.
    """
    return _write_partitioned_by_outcome(read_csv(spark, csv_path), output)


def prepare_files(
    spark: SparkSession,
    csv_path: str,
    output: str,
    classes: Sequence[str] = CLASSES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """:func:`load` CSV files to ``<output>/lines``, quarantining incomplete records too, and :func:`prepare` them."""
    reason = coalesce("reason", when(~is_complete(classes), "incomplete"))
    valid_df = _write_partitioned_by_outcome(
        read_csv(spark, csv_path).withColumn("reason", reason), f"{output}/lines"
    )
    return prepare(valid_df, output, classes, seed)


def prepare(
    valid_df: DataFrame,
    output: str,
    classes: Sequence[str] = CLASSES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the preprocessor on all complete records, then split them randomly.

    The preprocessor and ``splits/key=1|2|3`` are saved together under ``<output>/<version>``, which replaces the
    previous run's version, so the saved vectors always match the saved preprocessor. The files contain category codes
    and sparse vectors. Returns the splits read back from storage, with all :meth:`Preprocessor.with_vectors` columns.
    """
    preprocessor = Preprocessor.fit(valid_df, classes)
    reporting.logger.info("Labels in index order: %s", ", ".join(preprocessor.labels))
    split_key = random_split(col("record_id"), seed).alias("split_key")
    encoded_df = preprocessor.with_codes(valid_df.select("record_id", *FIELDS))
    training_cols = ["indexed_label", "l1_norm", preprocessor.vector_fields()]
    prepared_df = preprocessor.with_vectors(encoded_df).select(
        *encoded_df.columns, *training_cols, split_key
    )
    splits_df = write_splits(
        prepared_df, output, partial(preprocessor.write_into, valid_df.sparkSession)
    )
    return preprocessor.with_vectors(splits_df)


def predict(spark: SparkSession, csv_path: str, models: str, output: str) -> DataFrame:
    """Score with the latest model, write each data line and its outcome to a new table, and return that table."""
    scored_df = scoring.line_outcomes(
        read_csv(spark, csv_path), Model.load(spark, models), "source_file", "line_text"
    )
    return write_new_table(scored_df, output)


def replay(
    spark: SparkSession, csv_path: str, output: str, topic: str, key: str = REPLAY_KEY
) -> DataFrame:
    """Publish each well-formed line as a keyed JSON message to a new folder, and return the written messages.

    Each message has an ID and the replay timestamp, so the ingest job can read the folder as posts.
    """
    return _publish(
        lines.get_valid_records(read_csv(spark, csv_path)),
        output,
        topic,
        key,
        current_timestamp(),
    )


def replay_at_fixed_rate(
    lines_df: DataFrame, output: str, topic: str, start: datetime.datetime
) -> DataFrame:
    """Replay a table of lines like :func:`replay`, timestamped at one line per second per file from ``start``."""
    records_df = lines.get_valid_records(
        lines.with_typed_fields(lines.get_data_lines(lines_df)), "line_no"
    )
    return _publish(
        records_df,
        output,
        topic,
        REPLAY_KEY,
        timestamp_add("SECOND", col("line_no"), lit(start)),
    )


def _write_partitioned_by_outcome(validated_df: DataFrame, folder: str) -> DataFrame:
    """Write all lines in one pass. Each gets a unique ID so that duplicates are assigned to splits independently."""
    spark = validated_df.sparkSession
    is_valid = col("reason").isNull()
    output_df = validated_df.withColumns(
        {
            "record_id": monotonically_increasing_id(),
            "line_text": when(~is_valid, col("line_text")),
            "outcome": when(is_valid, LOADED).otherwise(QUARANTINED),
        }
    )
    version = versions.save(
        spark, folder, output_df.write.partitionBy("outcome").parquet
    )
    _, path = versions.resolve_version(spark, folder, version)
    return (
        read_folder(spark, path, output_df.schema)
        .filter(col("outcome") == LOADED)
        .select("record_id", *FIELDS)
    )


def _publish(
    records_df: DataFrame, output: str, topic: str, key: str, received_at: Column
) -> DataFrame:
    # Use a random ID offset per replay, or ingest would drop these posts as duplicates of an earlier replay.
    post_id = monotonically_increasing_id() + secrets.randbits(62)
    posts_df = posts.from_records(
        records_df,
        topic,
        key,
        post_id.alias("post_id"),
        received_at.alias("received_at"),
    )
    return write_new_table(posts_df, output)
