"""SimHash near-duplicate detection (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Texts are read once. After that only fingerprints are shuffled, and identical ones are combined map-side, so a
large group of duplicates costs the same as one document.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnull, struct
from xxhash import xxh64_intdigest

from tidemark.llm import rows
from tidemark.llm.components import connected_components
from tidemark.llm.hamming import PivotTableSettings, find_near_edges
from tidemark.sources.workspace import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is a space-joined word n-gram with ASCII letters lowercased. Repeated shingles count each time. A
    text with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    table_settings: PivotTableSettings = PivotTableSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`fingerprint` and ``component_id``, its connected component's smallest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts are not truncated. Null and
    empty texts have fingerprint 0 and are matched like any other. Matching uses only the text, so duplicate rows
    produce duplicate results and sharing an id does not connect rows. ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    representatives_df = _get_fingerprint_representatives(
        fingerprints_df, max_distance, table_settings
    ).select("fingerprint", col("doc_id").alias("component_id"))
    return fingerprints_df.join(representatives_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    table_settings: PivotTableSettings = PivotTableSettings(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the smallest ``doc_id`` is kept. Ties are broken by a hash of the text.
    """
    representatives_df = _get_fingerprint_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance, table_settings
    )
    roots_df = representatives_df.filter(col("fingerprint") == col("root"))
    has_duplicates_col = rows.private("repeated")
    keys_df = roots_df.select(
        *rows.DOCUMENT_KEY, (col("n_rows") > 1).alias(has_duplicates_col)
    )
    matched_df = rows.with_document_key(documents).join(
        rows.broadcast_if_small(keys_df, roots_df.count()), rows.DOCUMENT_KEY
    )
    # Only rows with an identical id and text need the dropDuplicates shuffle.
    deduplicated_df = matched_df.filter(~col(has_duplicates_col)).unionByName(
        matched_df.filter(has_duplicates_col).dropDuplicates(rows.DOCUMENT_KEY)
    )
    return deduplicated_df.drop(has_duplicates_col, *rows.DOCUMENT_KEY)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    columns = [
        "doc_id",
        *rows.DOCUMENT_KEY,
        fingerprint_udf(rows.text_bytes()).alias("fingerprint"),
    ]
    return materialize(
        rows.with_document_key(documents).select(columns), "fingerprints"
    )


def _get_fingerprint_representatives(
    fingerprints_df: DataFrame, max_distance: int, table_settings: PivotTableSettings
) -> DataFrame:
    """Map each distinct fingerprint to its component's ``root`` and first document (id, key and ``n_rows``)."""
    counts_df = fingerprints_df.groupBy(fingerprints_df.columns).agg(
        count("*").alias("n_rows")
    )
    first_doc = F.min(
        struct(
            isnull("doc_id").alias("unnamed"), "doc_id", *rows.DOCUMENT_KEY, "n_rows"
        )
    )
    distinct_df = materialize(
        counts_df.groupBy("fingerprint").agg(first_doc.alias("first")),
        "distinct-fingerprints",
    )

    roots_df = connected_components(
        find_near_edges(distinct_df, max_distance, table_settings)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    first_docs_df = materialize(
        components_df.groupBy("root").agg(F.min("first").alias("first")), "components"
    )
    return materialize(
        components_df.drop("first")
        .join(first_docs_df, "root")
        .select("fingerprint", "root", "first.*"),
        "leaders",
    )
