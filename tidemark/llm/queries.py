"""Queries that run each corpus operator with its production settings over a full table in a data directory."""

import hashlib
import itertools
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    xxhash64,
)

from tidemark.llm import (
    classifier,
    mixing,
    packing,
    quality_rules,
    repeats,
    rows,
    search,
    simhash,
    token_counts,
)
from tidemark.llm.encoding import Vocabulary
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.url_filter import Rule, RuleTrie, apply_url_rules
from tidemark.session import configure
from tidemark.sources import files
from tidemark.sources.tables import table_path
from tidemark.sources.workspace import materialize, new_folder

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.7

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
REPEAT_LENGTHS = repeats.MatchLengths(window=35)

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# A Parquet file up to this size may well be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Configure the session for this library and read a table from the data directory."""
    return configure(spark).read.parquet(table_path(sf_dir, name))


def repartition_small_file(df: DataFrame) -> DataFrame:
    """Repartition a scan of a single small file across all cores. Return any other scan unchanged."""
    # Keep the file list in the JVM; PySpark's inputFiles() would fetch it one path at a time.
    spark = configure(df.sparkSession)
    paths = df._jdf.inputFiles()
    is_single_small_file = (
        len(paths) == 1 and files.size(spark, unquote(paths[0])) <= _ROW_GROUP_BYTES
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if is_single_small_file
        else df
    )


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> classifier.QualityModel:
    """Train the quality classifier on all labels except the 25% of ids in the holdout set."""
    return classifier.train(documents, labels.filter(~_is_held_out()))


def build_mix_settings(documents: DataFrame) -> mixing.MixSettings:
    """Configure a mix of 150% of the corpus that uses each document at most twice. The null source sorts last."""
    # Collecting one source over the limit is enough for validation to reject the settings.
    source_rows = documents.select("source").distinct().take(mixing.MAX_SOURCES + 1)
    sources = sorted(
        (row.source for row in source_rows), key=lambda source: (source is None, source)
    )
    return mixing.MixSettings(
        dict(zip(sources, itertools.cycle(SOURCE_WEIGHTS))), scale=1.5, max_passes=2
    )


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 1,024 byte-level tokens, each with a checksum of its token ids."""
    spark = documents.sparkSession
    packed = packing.pack_sequences(
        documents,
        new_folder(spark, "sequences"),
        Vocabulary.load(spark, BYTE_VOCABULARY),
        end_id=0,
    )
    # Each sequence holds a single piece of one document, so the piece's offset is always 0.
    offset = lit(0).cast("bigint").alias("offset")
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "token_ids",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, after quantizing to ``floor(256 * x)``."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding"), 256).alias("vector")
    )
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    documents = _read_documents(spark, sf_dir).select("doc_id", "text")
    scored = train_quality_model(
        documents, read_corpus_table(spark, sf_dir, "labels")
    ).score(documents)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and by which rule. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"), RuleTrie(URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC, then read back each document's offset, length and checksum."""

    def with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = (
                batch["token_ids"].values.to_numpy(),
                batch["token_ids"].offsets.to_numpy().tolist(),
            )
            checksums = [
                zlib.crc32(token_ids[start:end])
                for start, end in itertools.pairwise(offsets)
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    output_dir = new_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, sf_dir),
        output_dir,
        Vocabulary.load(spark, WORD_VOCABULARY),
        end_id=1,
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_token_files(spark, output_dir).mapInArrow(with_checksums, schema)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    components = simhash.find_near_duplicates(
        _read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and per line. A token spanning lines is assigned to the line it overlaps most."""
    documents = _read_documents(spark, sf_dir)
    lines = token_counts.line_sections(col("text"))
    counts = token_counts.count_tokens(
        documents, lines, Vocabulary.load(spark, BYTE_VOCABULARY)
    )
    line_tokens = col("section_tokens").cast("array<bigint>").alias("line_tokens")
    return counts.select("doc_id", "source", "n_tokens", "n_crossing", line_tokens)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining words."""

    @arrow_udf("string")
    def hash_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(b" ".join(text.as_py().split())).hexdigest()
                for text in texts
            ],
            pa.string(),
        )

    deduplicated = repeats.remove_repeats(
        _read_documents(spark, sf_dir).select("doc_id", "text"), REPEAT_LENGTHS
    )
    checksum = hash_words(rows.text_bytes()).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "findings.n_words", "findings.n_removed", checksum
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, threshold check result and outlier status within its language and source."""
    verdicts = quality_rules.evaluate_document_quality(_read_documents(spark, sf_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metadata for the power-of-two-length sequences that packing splits each document into."""
    return build_training_sequences(_read_documents(spark, sf_dir)).drop("token_ids")


def mixed_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document, along with its source's size and target."""
    size = rows.word_count(rows.text()).alias("size")
    identity = xxhash64("doc_id", "text").alias("identity")
    word_counts = _read_documents(spark, sf_dir).select(
        "doc_id", "source", size, identity
    )
    word_counts = materialize(
        word_counts.withColumn("row", monotonically_increasing_id()), "word-counts"
    )
    mix_result = mixing.mix(
        word_counts, build_mix_settings(word_counts), col("size"), col("identity")
    )
    sampled_counts = mix_result.documents.groupBy("row").agg(
        F.sum("size").alias("taken")
    )
    sources = broadcast(mix_result.sources.withColumnRenamed("source", "name"))
    report = word_counts.join(sampled_counts, "row", "left").join(
        sources, col("source").eqNullSafe(col("name"))
    )
    return report.fillna({"taken": 0}).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_file(read_corpus_table(spark, sf_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
