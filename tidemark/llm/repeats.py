"""Remove long duplicate passages from a corpus using seed-and-extend matching.

A *window* is a run of consecutive words of the minimum match length.

1. **Seed.** Winnowing selects the n-gram with the minimum hash in each window as its *anchor* (Schleimer et al.,
   "Winnowing", 2003). Identical windows select the same anchor, so no duplicate is missed. About ten adjacent windows
   share an anchor; together they form a *seed*, and only seeds are shuffled.
2. **Join and extend.** Seeds are matched on their anchor, extended in both directions to cover all their windows. If
   the extensions match, all those windows are duplicates; if the anchor is unique, none are. This resolves the
   interior of every long duplicate passage.
3. If seeds share an anchor but their extensions differ, the match ends nearby. Each distinct seed is expanded into
   its individual windows, covering every alignment around the anchor, and those windows are matched.
4. Matched windows are merged into maximal duplicate spans.

Seeds are matched by counting, never pairwise, and counts are partially aggregated before the shuffle. Only *unique*
windows are joined back to their document, so even a passage found in a third of all documents causes no skew.

Word sequences are compared using two 64-bit hashes: one of the anchor and one of the whole sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from tidemark.llm import rows
from tidemark.llm.arrays import concat_ranges, run_starts, iter_batch_slices
from tidemark.llm.rows import DOCUMENT_KEY
from tidemark.sources.workspace import materialize

# The odd base of the rolling hash, and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

_POSITION_MASK = np.uint64(2**32 - 1)

# A run of windows is encoded as one integer: start word index * _RUN_UNIT + window count.
_RUN_UNIT = 2**16

_SEED_FIELDS = ["anchor", "extension", "run", "n"]
_SEEDS_SCHEMA = ", ".join(f"{name} bigint" for name in (*DOCUMENT_KEY, *_SEED_FIELDS))
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_SPAN_TYPE),
        "rest": pa.binary(),
    }
)


@dataclass(frozen=True)
class MatchLengths:
    """Minimum match length and anchor length, in words.

    The anchor length does not affect the result. Shorter anchors produce fewer seeds but more coincidental matches.
    """

    window: int = 35
    anchor: int = 12

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window < _RUN_UNIT:
            raise ValueError(f"Need 1 <= anchor <= window < {_RUN_UNIT}, not {self}")


def remove_repeats(
    documents: DataFrame,
    lengths: MatchLengths = MatchLengths(),
    output_col: str = "findings",
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs elsewhere, in any document.

    All occurrences are removed, and matching is based on the original input. The remaining text keeps its spacing and
    line breaks. Other columns pass through, and the struct column ``output_col`` is added or replaced:

    - ``n_words``, ``n_removed``: the original word count and the number of words removed.
    - ``repeats``: the maximal removed spans, as zero-based ``(start, end)`` word offsets with an exclusive end.

    Returns one row per input row. Null, empty and short texts are unchanged, and long texts are searched in full. Rows
    with a null or duplicate ``doc_id`` are treated as regular documents, so a duplicate row counts as repeated text.
    """
    keyed_docs = rows.with_document_key(documents)
    seeds = materialize(_count_seeds(_generate_seeds(keyed_docs, lengths)), "seeds")

    anchor_stats = seeds.groupBy("anchor").agg(
        count("*").alias("kinds"), F.min("n").alias("rarest")
    )
    ambiguous_anchors = materialize(
        anchor_stats.where("kinds > 1 AND rarest = 1").select(
            "anchor", lit(True).alias("fork")
        ),
        "forks",
    )
    seeds = seeds.join(
        rows.broadcast_if_small(ambiguous_anchors, ambiguous_anchors.count()),
        "anchor",
        "left",
    )
    window_counts = _count_seeds(
        _expand_seed_windows(keyed_docs, seeds.where("fork"), lengths)
    )

    unique_runs_col = rows.private("single")
    resolved_seeds = seeds.where("fork IS NULL").drop("fork").unionByName(window_counts)
    unique_runs_by_doc = (
        resolved_seeds.where("n = 1")
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list("run").alias(unique_runs_col))
    )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans(texts: pa.Array, unique_runs: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_repeated_spans(text.as_py(), _list_to_numpy(runs), lengths)
                for text, runs in zip(texts, unique_runs)
            ],
            _REMOVAL_RESULT_TYPE,
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    removal_result = remove_spans.asNondeterministic()(
        rows.text_bytes(), unique_runs_col
    )
    result = keyed_docs.join(
        rows.repartition_for_skew_join(unique_runs_by_doc), DOCUMENT_KEY, "left"
    ).withColumn(output_col, removal_result)
    remaining_text = coalesce(col(output_col).rest.cast("string"), "text")
    return result.withColumns(
        {"text": remaining_text, output_col: col(output_col).dropFields("rest")}
    ).drop(unique_runs_col, *DOCUMENT_KEY)


class _RollingHash:
    """Prefix sums over a text's word hashes, used to hash any span of words in constant time."""

    def __init__(self, text: bytes):
        word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(len(word_hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._scales = np.full(
            len(word_hashes), _HASH_BASE_INVERSE, np.uint64
        ).cumprod()

    def hashes(self, starts: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        return (
            (self._sums[starts + n_words] - self._sums[starts]) * self._scales[starts]
        ).view(np.int64)

    def winnow(self, lengths: MatchLengths) -> np.ndarray:
        """Return the start of each window's anchor: the n-gram with the minimum hash, taking the leftmost on ties."""
        positions = np.arange(len(self._scales) - lengths.anchor + 1)
        minima = (
            self.hashes(positions, lengths.anchor).view(np.uint64) & ~_POSITION_MASK
        ) | positions.view(np.uint64)
        n_candidates = lengths.window - lengths.anchor + 1
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        return (minima & _POSITION_MASK).view(np.int64)


def _generate_seeds(keyed_docs: DataFrame, lengths: MatchLengths) -> DataFrame:
    """Generate the seeds of every document, each extended to cover all its windows."""

    def compute_seeds(text: pa.Scalar) -> np.ndarray:
        rolling_hash = _RollingHash(text.as_py())
        anchor_starts = rolling_hash.winnow(lengths)
        starts = run_starts(anchor_starts)
        counts = np.concatenate((starts[1:], [len(anchor_starts)])) - starts
        anchors = rolling_hash.hashes(anchor_starts[starts], lengths.anchor)
        extensions = rolling_hash.hashes(starts, counts + lengths.window - 1)
        return np.array(
            (anchors, extensions, starts * _RUN_UNIT + counts, np.ones_like(starts))
        )

    def generate_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield _build_seed_batch(
                    batch[batch_slice],
                    list(map(compute_seeds, batch["text"][batch_slice])),
                )

    return keyed_docs.select(*DOCUMENT_KEY, rows.text_bytes().alias("text")).mapInArrow(
        generate_seed_batches, _SEEDS_SCHEMA
    )


def _expand_seed_windows(
    keyed_docs: DataFrame, seeds: DataFrame, lengths: MatchLengths
) -> DataFrame:
    """Expand seeds into one row per window. Windows of a known duplicate seed get a count of 2."""

    def compute_windows(
        text: pa.Scalar, unique_runs: pa.Scalar, repeated_runs: pa.Scalar
    ) -> np.ndarray:
        rolling_hash = _RollingHash(text.as_py())
        start_groups = [
            _decode_window_runs(_list_to_numpy(runs))
            for runs in (unique_runs, repeated_runs)
        ]
        starts = np.concatenate(start_groups)
        weights = np.repeat([1, 2], list(map(len, start_groups)))
        anchors = rolling_hash.hashes(
            rolling_hash.winnow(lengths)[starts], lengths.anchor
        )
        return np.array(
            (
                anchors,
                rolling_hash.hashes(starts, lengths.window),
                starts * _RUN_UNIT + 1,
                weights,
            )
        )

    def generate_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[batch_slice] for batch_slice in iter_batch_slices(batch["text"])
            ):
                yield _build_seed_batch(
                    chunk,
                    list(
                        map(
                            compute_windows,
                            chunk["text"],
                            chunk["single"],
                            chunk["repeated"],
                        )
                    ),
                )

    runs_by_doc = seeds.groupBy(DOCUMENT_KEY).agg(
        collect_list(when(col("n") == 1, col("run"))).alias("single"),
        collect_list(when(col("n") > 1, col("run"))).alias("repeated"),
    )
    # Keep all document columns so this shuffle matches the one in the final join and Spark can reuse the exchange.
    other_columns = struct(keyed_docs.colRegex("`(?!text$).*`")).alias("others")
    columns = [
        *DOCUMENT_KEY,
        rows.text_bytes().alias("text"),
        runs_by_doc["single"],
        runs_by_doc["repeated"],
        other_columns,
    ]
    return (
        keyed_docs.join(rows.repartition_for_skew_join(runs_by_doc), DOCUMENT_KEY)
        .select(columns)
        .mapInArrow(generate_window_batches, _SEEDS_SCHEMA)
    )


def _count_seeds(seeds: DataFrame) -> DataFrame:
    """Deduplicate seeds by anchor and extension, with the total occurrence count in ``n``."""
    first_values = [first(name).alias(name) for name in (*DOCUMENT_KEY, "run")]
    return (
        seeds.groupBy("anchor", "extension")
        .agg(F.sum("n").alias("n"), *first_values)
        .drop("extension")
    )


def _build_seed_batch(
    documents: pa.RecordBatch, seeds_per_doc: list[np.ndarray]
) -> pa.RecordBatch:
    doc_indices = np.repeat(
        np.arange(len(seeds_per_doc)), [seeds.shape[1] for seeds in seeds_per_doc]
    )
    keys = [
        documents[name].take(doc_indices)
        for name in documents.schema.names[: len(DOCUMENT_KEY)]
    ]
    return pa.record_batch(
        [*keys, *np.hstack(seeds_per_doc)],
        [*documents.schema.names[: len(keys)], *_SEED_FIELDS],
    )


def _list_to_numpy(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy() if values.is_valid else np.empty(0, np.int64)


def _decode_window_runs(runs: np.ndarray) -> np.ndarray:
    return concat_ranges(*np.divmod(runs, _RUN_UNIT))


def _remove_repeated_spans(
    text: bytes, unique_runs: np.ndarray, lengths: MatchLengths
) -> tuple:
    """Return the :data:`_REMOVAL_RESULT_TYPE` fields. ``rest`` is null for unchanged text to avoid serializing it."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    n_words = len(word_starts)
    is_repeat = np.ones(max(n_words - lengths.window + 1, 0), bool)
    is_repeat[_decode_window_runs(unique_runs)] = False
    window_starts = np.flatnonzero(is_repeat)
    if not len(window_starts):
        return n_words, 0, [], None

    has_gap = np.diff(window_starts) > lengths.window
    starts = window_starts[np.append(True, has_gap)]
    ends = window_starts[np.append(has_gap, True)] + lengths.window
    byte_offsets = np.append(word_starts, len(text))
    retained_ranges = zip(
        [0, *byte_offsets[ends].tolist()], [*byte_offsets[starts].tolist(), len(text)]
    )
    remaining_text = b"".join(text[start:end] for start, end in retained_ranges)
    spans = list(zip(starts.tolist(), ends.tolist()))
    return (
        n_words,
        int((ends - starts).sum()),
        spans,
        remaining_text.rstrip() if ends[-1] == n_words else remaining_text,
    )
