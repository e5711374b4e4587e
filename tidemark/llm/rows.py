"""Column expressions and DataFrame helpers shared by the corpus operators."""

import functools
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    replace,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    xxhash64,
)

from tidemark.functions.text import WHITE_SPACE

WORD = r"[^\x20\x09-\x0D]+"

# Broadcasting this many rows of a few numeric columns takes about 50 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum Bloom filter size in 64-bit words. Each key sets three bits in a single word.
_FILTER_WORDS = 1_000_000

_PRIVATE_SUFFIX = uuid.uuid4().hex[:8]


def private(name: str) -> str:
    """Return a temporary column name that does not collide with the caller's columns."""
    return f"{name}_{_PRIVATE_SUFFIX}"


DOCUMENT_KEY = [private("id"), private("digest")]


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, on which ``bytes.split`` yields exactly the words that :data:`WORD` matches."""
    return text().cast("binary")


def split_words(value: Column) -> Column:
    """Split text into words on ASCII whitespace. Normalizing to a single delimiter first avoids a regex split."""
    for char in WHITE_SPACE.replace(" ", ""):
        value = replace(value, lit(char), lit(" "))
    return array_remove(split(value, " "), "")


def word_count(value: Column) -> Column:
    """Count the words in a text."""
    return size(split_words(value)).cast("bigint")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add :data:`DOCUMENT_KEY`, the key for joining results back to rows even if ``doc_id`` is null or duplicated.

    Rows that share a key have the same text, so the same results apply to them.
    """
    key_exprs = coalesce("doc_id", lit(-1)).cast("bigint"), xxhash64(text())
    return documents.withColumns(dict(zip(DOCUMENT_KEY, key_exprs)))


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same name."""
    temp_col = private("record")
    return (
        rows.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def repartition_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Add a separate shuffle after an aggregation. Without it, Spark cannot split skewed keys in a downstream join."""
    return aggregated.hint("rebalance")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if the table is small, or else a sort-merge join. Assumes only a few numeric columns."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def join_selected_documents(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Inner join on ``doc_id`` with a narrow numeric table that covers only a subset of the documents.

    If that table is too large to broadcast, :func:`bloom_filter_documents` prefilters the documents before the shuffle.
    """
    row_count = selection.count()
    candidates = (
        documents
        if row_count <= MAX_BROADCAST_ROWS
        else bloom_filter_documents(documents, selection)
    )
    return candidates.join(broadcast_if_small(selection, row_count), "doc_id")


def bloom_filter_documents(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``wanted``, plus false positives, via a fixed-size broadcast Bloom filter.

    The false positive rate is about 1% for five million ids and 25% for twenty million.
    """
    id_hash = xxhash64(col("doc_id").cast("string"))
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(id_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    key_mask = functools.reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    word_index = shiftrightunsigned(id_hash, 18) % _FILTER_WORDS
    index_col = private("word")
    bits_col = private("marks")
    bloom_filter = wanted.groupBy(word_index.alias(index_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )
    might_contain = (word_index == col(index_col)) & (
        key_mask.bitwiseAND(bitwise_not(bits_col)) == 0
    )
    return documents.join(broadcast(bloom_filter), might_contain, "left_semi")
