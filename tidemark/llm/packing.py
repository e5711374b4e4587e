"""Pack documents into training sequences using power-of-two decomposition.

A document of 2,323 tokens becomes sequences of 1024, 1024, 256, 16, 2 and 1. Sequences of equal length form a bucket,
from which a trainer builds batches with no padding and no cross-document attention (Pouransari et al., "Dataset
Decomposition", 2024). Each document is split independently, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tidemark.llm.arrays import counts_to_offsets, unflatten_bytes, iter_batch_slices
from tidemark.llm.encoding import Vocabulary, encodable_text

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, token_ids binary, length bigint"
)

# Sequences are almost always unique, so dictionary encoding and column statistics on token_ids would be wasted work.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#token_ids": "false",
    "parquet.column.statistics.enabled#token_ids": "false",
}


def pack_sequences(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_length: int = 1024,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the sequences to a new directory, grouped by bucket.

    Returns the output as read by :func:`read_sequences`. Each token belongs to exactly one sequence, regardless of
    text length. Null or empty text yields one sequence containing only ``end_id``. All rows are packed, including
    those with a null or duplicate ``doc_id``. Other columns are ignored, and empty input yields no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                token_ids, doc_offsets = (
                    vocabulary.encoder()
                    .encode(batch["text"][batch_slice])
                    .ended_by(end_id)
                )
                doc_lengths = np.diff(doc_offsets)
                doc_indices, sequence_lengths = decompose_lengths(
                    doc_lengths, max_length
                )
                sequence_offsets = counts_to_offsets(sequence_lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(doc_indices),
                        "start": sequence_offsets[:-1] - doc_offsets[doc_indices],
                        "doc_tokens": doc_lengths[doc_indices],
                        "token_ids": unflatten_bytes(
                            token_ids,
                            sequence_offsets * token_ids.itemsize,
                            pa.binary(),
                        ),
                        "length": sequence_lengths,
                    }
                )

    pieces = documents.select(
        col("doc_id").cast("bigint"), encodable_text()
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
    sequences = pieces.withColumn("sequence_id", monotonically_increasing_id())
    # One file per bucket per task would create many small files, so each task writes one file sorted by bucket.
    sequences.sortWithinPartitions("length", "sequence_id").write.options(
        **_PARQUET_OPTIONS
    ).parquet(output_dir)
    return read_sequences(documents.sparkSession, output_dir)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read the packed sequences. Filtering on ``length`` skips the Parquet pages of other buckets.

    ``sequence_id`` is unique but not consecutive. ``token_ids`` holds ``length`` little-endian uint32 ids, beginning
    at token offset ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens in total.
    """
    return spark.read.schema(f"sequence_id bigint, {_PIECES_SCHEMA}").parquet(path)


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each power-of-two sequence, longest first within each document."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] %= 2
    return np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(doc_lengths)), counts.ravel()
    )
