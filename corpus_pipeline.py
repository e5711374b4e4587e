"""From raw documents to training sequences: filter by quality, de-duplicate twice, mix and pack.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input schema. Nulls and duplicates are handled as documented by each stage's operator, and empty input
produces empty output.

``spark-submit corpus_pipeline.py DATA OUTPUT`` reads a data directory and writes the sequences to a new directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tidemark import build_session
from tidemark.llm import mixing, queries, repeats, rows, simhash
from tidemark.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels table and filter out documents scoring below the threshold."""
    docs = queries.repartition_small_file(docs)
    model = queries.train_quality_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        queries.repartition_small_file(docs),
        queries.SHINGLE_WORDS,
        queries.MAX_DIFFERING_BITS,
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``. Drop documents that lose all their words."""
    findings_col = rows.private("findings")
    deduped_df = repeats.remove_repeats(
        queries.repartition_small_file(docs), queries.REPEAT_LENGTHS, findings_col
    )
    n_words = col(findings_col).n_words
    n_removed = col(findings_col).n_removed
    n_chars = when(n_removed > 0, length("text")).otherwise(col("n_chars"))
    return (
        deduped_df.filter((n_removed == 0) | (n_removed < n_words))
        .withColumn("n_chars", n_chars)
        .drop(findings_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights in shuffled shards. A document sampled twice yields two rows."""
    shard_col = rows.private("shard")
    epoch_col = rows.private("epoch")
    mix_result = mixing.mix(
        queries.repartition_small_file(docs),
        queries.build_mix_settings(docs),
        shard=shard_col,
        epoch=epoch_col,
    )
    return mix_result.documents.drop(shard_col, epoch_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences with power-of-two lengths and return them with their token IDs."""
    return queries.build_training_sequences(queries.repartition_small_file(docs))


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output before the next one reads it."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline in its own SparkSession and write the sequences as Parquet, partitioned by length."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run_pipeline(spark, args.data).write.partitionBy("length").parquet(
            args.output, compression="zstd"
        )


if __name__ == "__main__":
    main()
