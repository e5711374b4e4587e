"""Text tokenization using a vocabulary file from the ``tokenizers`` library.

A BPE tokenizer spends most of its time on words it has already seen. When its definition guarantees that no token can
span certain boundaries, texts are split there with vectorized operations and only uncached pieces are tokenized. The
result is identical to tokenizing the whole text. All other tokenizers receive the texts unsplit.
"""

import hashlib
import itertools
import json
import os
import threading
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tidemark.llm import rows
from tidemark.llm.arrays import counts_to_offsets, unflatten_bytes, flatten_bytes
from tidemark.llm.piece_memory import PieceCache, Tokenized

_WORDS_PER_CALL = 256
_IDLE_SECONDS = 20

# The character that represents a space in a byte-level vocabulary.
_SPACE = "\u0120"

# Tokenizer pipeline steps that never depend on context across a split boundary.
_CHUNK_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CHUNK_SAFE_PRE_TOKENIZERS = (
    [_BYTE_LEVEL_CONFIG | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL_CONFIG | {"use_regex": False},
    ],
)


class TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts. Text ``i`` occupies ``bounds[i]:bounds[i + 1]``."""

    ids: np.ndarray
    bounds: np.ndarray
    # Each token's start (inclusive) and end (exclusive) character offsets in the concatenated texts.
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def ended_by(self, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with ``eos_id`` appended to each text, and the updated offsets."""
        return np.insert(self.ids, self.bounds[1:], eos_id), self.bounds + np.arange(
            len(self.bounds)
        )


class CachingEncoder:
    """A tokenizer that caches the tokens of each piece. It adds no special tokens, and does not pad or truncate."""

    def __init__(
        self, definition: str, with_spans: bool = False, specials_as_text: bool = False
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._with_spans = with_spans
        self._memory = PieceCache(3 if with_spans else 1)
        self.cuts_texts = _supports_chunking(json.loads(definition))

        # Word boundaries are marked either by a suffix on the last token or by a space on the first.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks_word[list(vocabulary.values())] = [
            (self._suffix or _SPACE) in token for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Tokenize an array of texts, which must not contain nulls."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_texts:
            is_boundary[1:-1] = _find_safe_boundaries(data)
            # The lookahead from a text's last byte reads the next text, so it must not trigger a split.
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = unflatten_bytes(data, piece_offsets, pa.string())

        tokens, counts = self._memory.tokens(pieces, self._tokenize)
        token_offsets = counts_to_offsets(counts)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        if not self._with_spans:
            return TokenBatch(tokens[:, 0], token_offsets)
        char_offsets = np.repeat(
            counts_to_offsets(pc.utf8_length(pieces).to_numpy())[:-1], counts
        )
        return TokenBatch(
            tokens[:, 0],
            token_offsets,
            char_offsets + tokens[:, 1],
            char_offsets + tokens[:, 2],
        )

    def _tokenize(self, pieces: list[str], join_words: bool = True) -> Tokenized:
        """Tokenize pieces. To amortize call overhead, plain words are encoded together and split at word markers."""
        can_join = join_words and self.cuts_texts
        is_word = np.array(
            [can_join and piece[0] == " " and piece[1:].isalpha() for piece in pieces],
            bool,
        )
        words, non_words = (
            list(itertools.compress(pieces, mask.tolist()))
            for mask in (is_word, ~is_word)
        )
        joined = list(map("".join, itertools.batched(words, _WORDS_PER_CALL)))
        tokens, input_offsets = self._call([*joined, *non_words])

        markers = np.flatnonzero(
            self._marks_word[tokens[: input_offsets[len(joined)], 0]]
        )
        if len(markers) != len(words):
            return self._tokenize(pieces, join_words=False)
        offsets = np.append(
            np.append(0, markers + 1)[:-1] if self._suffix else markers,
            input_offsets[len(joined) :],
        )
        if self._with_spans:
            char_offsets = counts_to_offsets(list(map(len, words)))[:-1]
            char_offsets -= char_offsets[
                np.arange(len(words)) // _WORDS_PER_CALL * _WORDS_PER_CALL
            ]
            tokens[: offsets[len(words)], 1:] -= np.repeat(
                char_offsets, np.diff(offsets)[: len(words)]
            )[:, None]
        original_order = np.argsort(np.argsort(~is_word, kind="stable"))
        return tokens, offsets[original_order], np.diff(offsets)[original_order]

    def _call(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Run the tokenizer and return one row per token (id and optional span), plus each text's row offsets."""
        encode = (
            self._tokenizer.encode_batch
            if self._with_spans
            else self._tokenizer.encode_batch_fast
        )
        encodings = encode(texts, add_special_tokens=False)
        flatten = itertools.chain.from_iterable
        tokens = np.fromiter(flatten(encoded.ids for encoded in encodings), np.int64)[
            :, None
        ]
        if self._with_spans:
            spans = np.fromiter(
                flatten(flatten(encoded.offsets for encoded in encodings)), np.int64
            )
            tokens = np.hstack((tokens, spans.reshape(-1, 2)))
        return tokens, counts_to_offsets(list(map(len, encodings)))


class _WorkerEncoder:
    """A cache of one encoder per Python worker, reused across tasks and evicted after an idle timeout."""

    def __init__(self):
        self._held: dict[tuple, CachingEncoder] = {}
        self._release: threading.Timer | None = None

    def get(self, key: tuple, factory: Callable[[], CachingEncoder]) -> CachingEncoder:
        if self._release:
            self._release.cancel()
        if (encoder := self._held.get(key)) is None:
            self._held.clear()
            encoder = self._held[key] = factory()
        self._release = threading.Timer(_IDLE_SECONDS, self._held.clear)
        self._release.daemon = True
        self._release.start()
        return encoder


_worker_encoder = _WorkerEncoder()


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, read on the driver and broadcast so that executors do not need the file."""

    definition: Broadcast
    digest: str
    specials_as_text: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, specials_as_text: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer file, resolving a relative path against the ``TOKENIZER_DIR`` environment variable.

        Special token strings in a text are encoded as special tokens unless ``specials_as_text`` is set.
        """
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        digest = hashlib.sha256(definition.encode()).hexdigest()
        return cls(spark.sparkContext.broadcast(definition), digest, specials_as_text)

    def encoder(self, with_spans: bool = False) -> CachingEncoder:
        """Return this worker's encoder, which retains the pieces cached by recent tasks."""
        key = (self.digest, with_spans, self.specials_as_text)
        return _worker_encoder.get(
            key,
            lambda: CachingEncoder(
                self.definition.value, with_spans, self.specials_as_text
            ),
        )


def encodable_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(rows.text()).alias("text")


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:]`` of the bytes at which the tokenizer is guaranteed to start a new word."""
    prev_byte = data[:-1]
    byte = data[1:]
    next_byte = np.append(data, np.uint8(0))[2:]
    # In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
    next_is_visible = (
        (next_byte > 0x20) & (next_byte != 0xC2) & ~_within(next_byte, "\xe1", "\xe3")
    )
    return (
        ((byte == ord(" ")) & next_is_visible)
        | ((byte == ord("\n")) & _within(prev_byte, "!", "~"))
        | (_within(byte, "!", "/") & _within(prev_byte | 0x20, "a", "z"))
    )


def _within(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _supports_chunking(definition: dict) -> bool:
    def get_steps(component: str) -> list[dict]:
        step = definition.get(component)
        return (
            step.get("normalizers", step.get("pretokenizers", [step])) if step else []
        )

    def is_chunk_safe(token: dict) -> bool:
        depends_on_context = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return (
            not depends_on_context
            and not _find_safe_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
        )

    return (
        all(step in _CHUNK_SAFE_NORMALIZERS for step in get_steps("normalizer"))
        and get_steps("pre_tokenizer")
        in (
            _CHUNK_SAFE_PRE_TOKENIZERS[1:]
            if get_steps("normalizer")
            else _CHUNK_SAFE_PRE_TOKENIZERS
        )
        and not get_steps("post_processor")
        and not definition["model"].get("dropout")
        and all(map(is_chunk_safe, definition.get("added_tokens", [])))
    )
