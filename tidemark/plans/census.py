"""Queries on the census CSV files and census table, from ingestion to feature engineering."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tidemark.frames import repartition_if_small, union_all
from tidemark.functions import splits
from tidemark.jobs import census
from tidemark.learning.boosting import STANDARD
from tidemark.learning.preparation import Preprocessor
from tidemark.operators import lines, records
from tidemark.plans.inputs import (
    SCORING_TOPIC,
    read_complete_census,
    fit_and_reload_preparation,
)
from tidemark.schemas import CATEGORIES
from tidemark.sources.census_csv import write_csv
from tidemark.sources.split_folders import filter_split, write_splits
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import new_folder


def _write_csv_files(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_folder(spark, "csv")
    write_csv(
        repartition_if_small(read_table(spark, data_dir, "census_lines")), csv_dir
    )
    return csv_dir


def _with_stable_split(complete_df: DataFrame) -> DataFrame:
    return complete_df.withColumn("split_key", splits.stable_split(col("record_id")))


def census_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census CSV files into a typed table, quarantining malformed lines."""
    return census.load(
        spark, _write_csv_files(spark, data_dir), new_folder(spark, "loaded")
    ).drop("record_id")


def census_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that do not match the census schema, with their location and rejection reason."""
    typed_df = lines.with_typed_fields(
        lines.get_data_lines(read_table(spark, data_dir, "census_lines"))
    )
    return lines.get_malformed_lines(typed_df, "file_id", "line_no")


def census_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values to detect schema drift."""
    return lines.infer_types(read_table(spark, data_dir, "census_lines"))


def census_replay_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the census CSV files as keyed JSON messages for the scoring topic."""
    published_df = census.replay(
        spark,
        _write_csv_files(spark, data_dir),
        new_folder(spark, "published"),
        SCORING_TOPIC,
    )
    return published_df.select("topic", "msg_key", "message")


def census_prepare_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the CSV files, save the preprocessor and splits, and return the records read back."""
    prepared_df = census.prepare_files(
        spark, _write_csv_files(spark, data_dir), new_folder(spark, "prepared")
    )
    return prepared_df.select(
        "label", "indexed_label", "features", "norm_features", "split_key"
    )


def census_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, missing count, distinct count and min/max of each field in the census table."""
    return records.profile(read_table(spark, data_dir, "census"))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-frequency bin edges for each numeric feature, using the tree model's ``max_bins``."""
    return records.compute_bin_edges(
        read_complete_census(spark, data_dir), STANDARD.max_bins
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all labels by frequency to reveal unexpected ones before training."""
    return records.index_labels(read_table(spark, data_dir, "census"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index assigned to each value of the seven categorical features."""
    return records.index_categories(read_complete_census(spark, data_dir))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features of complete records, dropping each feature's last category."""
    complete_df = read_complete_census(spark, data_dir)
    return (
        Preprocessor.fit(complete_df)
        .transform(complete_df)
        .select("record_id", *(f"{name}_vec" for name in CATEGORIES))
    )


def feature_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete record's numeric and one-hot encoded features into a single vector."""
    complete_df = read_complete_census(spark, data_dir)
    return (
        Preprocessor.fit(complete_df)
        .transform(complete_df)
        .select("record_id", "features")
    )


def feature_category_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value-to-code mapping for each vector slot with at most four distinct values."""
    return Preprocessor.fit(read_complete_census(spark, data_dir)).category_maps(spark)


def feature_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete record's label index and normalized vector, using a saved and reloaded preprocessor."""
    prepared_df = fit_and_reload_preparation(spark, data_dir).transform(
        read_complete_census(spark, data_dir)
    )
    return prepared_df.select("record_id", "indexed_label", "l1_norm", "norm_features")


def features_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split only and transform all splits. Records with an ``unseen`` value get nulls."""
    complete_df = _with_stable_split(read_complete_census(spark, data_dir))
    preprocessor = Preprocessor.fit(
        complete_df.filter(col("split_key") == splits.TRAIN)
    )
    all_values_seen = col("l1_norm").isNotNull() & col("indexed_label").isNotNull()
    return preprocessor.transform(complete_df).select(
        "record_id",
        "split_key",
        (~all_values_seen).alias("unseen"),
        *(
            when(all_values_seen, col(name)).alias(name)
            for name in ("indexed_label", "norm_features")
        ),
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each record to a split, with probabilities of 64%, 16% and 20%."""
    split_key = splits.random_split(col("record_id"))
    return read_table(spark, data_dir, "census").select(
        "record_id", split_key.alias("split_key")
    )


def split_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a split by the MD5 hash of its id, so that other systems can reproduce the result."""
    bucket = splits.stable_bucket(col("record_id"))
    buckets_df = read_table(spark, data_dir, "census").select(
        "record_id", bucket.alias("bucket")
    )
    return buckets_df.withColumn("split_key", splits.bucket_to_split(col("bucket")))


def split_folders_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stable splits, read each back separately, and report their sizes and label distributions."""
    splits_df = write_splits(
        _with_stable_split(read_complete_census(spark, data_dir)),
        new_folder(spark, "splits"),
    )
    reloaded_df = union_all(
        filter_split(splits_df, split_key) for split_key in splits.SPLITS
    )
    counts_df = reloaded_df.groupBy("split_key", "label").agg(count("*").alias("n"))
    with_totals_df = counts_df.withColumn(
        "split_rows", F.sum("n").over(Window.partitionBy("split_key"))
    )
    return with_totals_df.withColumn("label_share", col("n") / col("split_rows"))
