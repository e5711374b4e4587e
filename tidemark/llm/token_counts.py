"""Count the tokens in each field or section of a document.

Encoding sections separately produces different tokens from those a model sees. Instead, the full text is encoded once,
token character spans are joined to section spans, and an explicit policy attributes tokens that span several sections.
"""

from collections.abc import Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from tidemark.llm import rows
from tidemark.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_starts,
    iter_batch_slices,
)
from tidemark.llm.encoding import TokenBatch, Vocabulary, encodable_text

_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, section_tokens array<double>"
)


class BoundaryTokenPolicy(StrEnum):
    """How to attribute a token that spans several sections."""

    FIRST = "first"
    LAST = "last"
    # Assign it to the section with the largest character overlap; ties go to the first.
    MAJORITY = "majority"
    # Split it across the sections in proportion to their character overlap.
    PROPORTIONAL = "proportional"


def line_sections(text: Column) -> Column:
    """Return one section per line of text, including its trailing newline."""
    lines = regexp_extract_all(text, lit(r"[^\n]*+\n|[^\n]++"), 0)
    return transform(lines, lambda line: _section_struct(lit(0), F.length(line)))


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text columns and a section for each. Nulls count as empty; sections exclude separators."""
    values = [coalesce(field, lit("")) for field in fields]
    sections = [
        _section_struct(lit(len(separator) if i else 0), F.length(value))
        for i, value in enumerate(values)
    ]
    return concat_ws(separator, *values), array(*sections)


def count_tokens(
    documents: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    policy: BoundaryTokenPolicy = BoundaryTokenPolicy.MAJORITY,
) -> DataFrame:
    """Add token counts for ``text``, replacing any columns of the same names. No shuffle is needed.

    ``sections`` is an array of ``(gap, length)`` in code points: each section starts ``gap`` characters after the
    previous one ends. Null and negative values are treated as 0, and sections are clipped to the end of the text.

    - ``n_tokens``: total tokens in the text, without truncation.
    - ``section_tokens``: tokens attributed to each section. These are whole numbers unless the policy is proportional.
    - ``n_outside``: tokens that overlap no section. Together with ``section_tokens`` they sum to ``n_tokens``.
    - ``n_crossing``: tokens that span several sections and were attributed by the policy.

    A null or empty text has no tokens, and null ``sections`` is treated as an empty array. Rows are counted
    independently, including duplicates.
    """
    policy = BoundaryTokenPolicy(policy)

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(texts: pa.Array, section_lists: pa.Array) -> pa.Array:
        encoder = vocabulary.encoder(with_spans=True)
        batch_counts = (
            _attribute_tokens(
                texts[batch_slice],
                section_lists[batch_slice],
                encoder.encode(texts[batch_slice]),
                policy,
            )
            for batch_slice in iter_batch_slices(texts)
        )
        return pa.concat_arrays(list(batch_counts))

    fields = ["n_tokens", "n_crossing", "n_outside", "section_tokens"]
    section_lists = sections.cast("array<struct<gap:bigint,length:bigint>>")
    return rows.with_struct_fields(
        documents, count_tokens_udf(encodable_text(), section_lists), fields
    )


def _section_struct(gap: Column, length: Column) -> Column:
    return struct(gap.alias("gap"), length.alias("length"))


def _attribute_tokens(
    texts: pa.Array,
    section_lists: pa.Array,
    tokens: TokenBatch,
    policy: BoundaryTokenPolicy,
) -> pa.StructArray:
    starts, ends, section_offsets = _spans(texts, section_lists)
    # Tokens are in text order, so those that overlap a section form a contiguous range.
    first_token_idx = np.searchsorted(tokens.ends, starts, side="right")
    n_overlapping = np.where(
        ends > starts, np.searchsorted(tokens.starts, ends) - first_token_idx, 0
    ).clip(min=0)
    token_idx = concat_ranges(first_token_idx, n_overlapping)
    section_idx = np.repeat(np.arange(len(starts)), n_overlapping)
    n_sections = np.bincount(token_idx, minlength=len(tokens.ids))

    crosses_boundary = n_sections[token_idx] > 1
    token_idx = token_idx[crosses_boundary]
    section_idx = section_idx[crosses_boundary]
    overlap = np.minimum(tokens.ends[token_idx], ends[section_idx]) - np.maximum(
        tokens.starts[token_idx], starts[section_idx]
    )
    overcount = np.bincount(
        section_idx,
        1 - _compute_token_weights(token_idx, section_idx, overlap, policy),
        minlength=len(starts),
    )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), tokens.bounds))

    return pa.record_batch(
        {
            "n_tokens": np.diff(tokens.bounds),
            "n_crossing": count_per_text(n_sections > 1),
            "n_outside": count_per_text(n_sections == 0),
            "section_tokens": pa.ListArray.from_arrays(
                section_offsets, n_overlapping - overcount.astype(float)
            ),
        }
    ).to_struct_array()


def _spans(
    texts: pa.Array, section_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return section starts and ends within the concatenated texts, and the list offsets of each text's sections."""
    text_offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    n_sections = section_lists.value_lengths().fill_null(0).to_numpy()
    section_offsets = counts_to_offsets(n_sections)
    text_idx = np.repeat(np.arange(len(texts)), n_sections)
    gaps, lengths = (
        field.fill_null(0).to_numpy().clip(0, text_offsets[-1])
        for field in section_lists.flatten().flatten()
    )
    cumulative_chars = counts_to_offsets(gaps + lengths)
    ends = (
        text_offsets[text_idx]
        + cumulative_chars[1:]
        - cumulative_chars[section_offsets[text_idx]]
    )
    return (
        np.minimum(ends - lengths, text_offsets[text_idx + 1]),
        np.minimum(ends, text_offsets[text_idx + 1]),
        section_offsets,
    )


def _compute_token_weights(
    token_idx: np.ndarray,
    section_idx: np.ndarray,
    overlap: np.ndarray,
    policy: BoundaryTokenPolicy,
) -> np.ndarray:
    """Return the fraction of the token attributed to the section for each (token, section) pair."""
    if policy is BoundaryTokenPolicy.PROPORTIONAL:
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    precedence = {
        BoundaryTokenPolicy.FIRST: section_idx,
        BoundaryTokenPolicy.LAST: -section_idx,
        BoundaryTokenPolicy.MAJORITY: -overlap,
    }[policy]
    order = np.lexsort((section_idx, precedence, token_idx))
    weights = np.zeros(len(token_idx))
    weights[order[run_starts(token_idx[order])]] = 1
    return weights
