"""Read and write token ids as ORC files.

Each row holds one document. ORC stores its token ids as a run-length encoded integer stream, in stripes that tasks read
in parallel. Documents are sorted by ``doc_id``, and every row group has min/max statistics and a Bloom filter for it,
so a filter on ``doc_id`` can skip files, stripes and row groups using their metadata.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from tidemark.frames import create_small_df
from tidemark.llm.arrays import iter_batch_slices
from tidemark.llm.encoding import Vocabulary, encodable_text
from tidemark.llm.rows import broadcast_if_small
from tidemark.sources import files

_ENCODED_SCHEMA = (
    "doc_id bigint, start_in_part bigint, n_tokens bigint, token_ids array<int>"
)
_PART_STARTS_SCHEMA = "part int, part_start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control the granularity of file splits and data skipping."""

    stripe_bytes: int = 32 * 2**20
    rows_per_index_entry: int = 1000
    false_positive_rate: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.rows.between.memory.checks": min(self.rows_per_index_entry, 1000),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


def write_token_files(
    documents: DataFrame,
    directory: str,
    vocabulary: Vocabulary,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode every ``text``, append ``end_id`` and write the token ids in ``doc_id`` order to a new directory.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Null ids sort first. Rows with the
    same id are all written, ordered by text hash. Other columns are ignored, and empty input gives an empty table.

    Texts are sorted before encoding because they are smaller than their token ids. The shuffle is skipped if the
    partitions already have disjoint ``doc_id`` ranges, as in a corpus whose ids were assigned at write time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                token_ids, offsets = (
                    vocabulary.encoder()
                    .encode(batch["text"][batch_slice])
                    .ended_by(end_id)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice],
                        "start_in_part": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": pa.ListArray.from_arrays(
                            offsets, token_ids.view(np.int32)
                        ),
                    }
                )
                tokens_written += len(token_ids)

    def write(sorted_df: DataFrame, path: str) -> list[Row]:
        encoded_df = sorted_df.select("doc_id", encodable_text()).mapInArrow(
            encode, _ENCODED_SCHEMA
        )
        encoded_df.withColumn("part", spark_partition_id()).write.options(
            **layout.options()
        ).orc(path)
        return _collect_partition_stats(
            _read_parts(spark, path), col("part"), col("n_tokens")
        )

    spark = documents.sparkSession
    sort_keys = ["doc_id", xxhash64("text")]
    texts_df, partition_stats = (
        documents.select(col("doc_id").cast("bigint"), "text"),
        None,
    )
    if _sort_if_disjoint(
        _collect_partition_stats(texts_df, spark_partition_id(), lit(0))
    ):
        # Spark may partition the rows differently when it reads the text column, so recheck the written files.
        with files.draft(spark, directory) as staging_path:
            if partition_stats := _sort_if_disjoint(
                write(texts_df.sortWithinPartitions(sort_keys), staging_path)
            ):
                files.move(spark, staging_path, f"{directory}/parts")
    partition_stats = partition_stats or write(
        texts_df.orderBy(sort_keys), f"{directory}/parts"
    )
    partition_offsets = zip(
        (row.part for row in partition_stats),
        itertools.accumulate((row.size for row in partition_stats), initial=0),
    )
    create_small_df(spark, partition_offsets, _PART_STARTS_SCHEMA).coalesce(
        1
    ).write.orc(f"{directory}/starts")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the tokenized documents as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the total token count of all preceding documents. Filters on ``doc_id`` are pushed down to ORC indexes.
    """
    offsets_df = spark.read.schema(_PART_STARTS_SCHEMA).orc(f"{directory}/starts")
    joined_df = _read_parts(spark, f"{directory}/parts").join(
        broadcast_if_small(offsets_df, offsets_df.count()), "part"
    )
    start = col("part_start") + col("start_in_part")
    return joined_df.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(path)


def _collect_partition_stats(
    df: DataFrame, partition_id: Column, size: Column
) -> list[Row]:
    """Collect each partition's ``first`` and ``last`` id, ``size`` and whether it has null ids, in partition order."""
    aggregations = [
        F.min("doc_id"),
        F.max("doc_id"),
        F.sum(size),
        bool_or(isnull("doc_id")),
    ]
    stats_df = df.withColumn("part", partition_id).groupBy("part").agg(*aggregations)
    return sorted(stats_df.toDF("part", "first", "last", "size", "has_nulls").collect())


def _sort_if_disjoint(partition_stats: list[Row]) -> list[Row] | None:
    """Return the partition stats sorted by id range, or None if ranges overlap or any id is null."""
    if any(stats.has_nulls for stats in partition_stats):
        return None
    sorted_stats = sorted(partition_stats, key=lambda stats: stats.first)
    return (
        sorted_stats
        if all(
            prev.last < curr.first for prev, curr in itertools.pairwise(sorted_stats)
        )
        else None
    )
