"""A fixed-size tokenization cache for short pieces of text, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import flatten_bytes, concat_ranges

# Token fields (one row per token), followed by each piece's row offset and row count.
Tokenized = tuple[np.ndarray, np.ndarray, np.ndarray]

# A key is a piece's bytes padded with 0xFF, which never occurs in UTF-8. Longer pieces are not cached.
_KEY_BYTES = 24
_FILLINGS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD1B54A32D192ED03], np.uint64
)

# The hash table uses 64 MB and the token pool 32 MB.
SLOT_BITS = 21
POOL_FIELDS = 2**23


class PieceCache:
    """A direct-mapped cache: a collision evicts the older entry, and a full token pool clears the whole cache."""

    def __init__(self, fields_per_token: int):
        # Each slot stores a key, followed by its tokens' pool offset and count packed as two 32-bit values.
        self._slots = np.zeros((2**SLOT_BITS, len(_MIXERS) + 1), np.uint64)
        self._pool = np.empty(
            (POOL_FIELDS // fields_per_token, fields_per_token), np.uint32
        )
        self._used = 0

    def tokens(
        self, pieces: pa.Array, tokenize: Callable[[list[str]], Tokenized]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token fields and the token count per piece, calling ``tokenize`` on cache misses."""
        keys, is_cacheable = _cache_keys(pieces)
        slot_indices = ((keys @ _MIXERS) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slot_indices, axis=0)
        is_hit = np.logical_and.reduce(
            [
                is_cacheable,
                *(requested == cached for requested, cached in zip(keys.T, entries.T)),
            ]
        )
        pool_ranges = entries[:, -1].copy()

        miss_indices = np.flatnonzero(~is_hit)
        distinct_misses = pieces.take(miss_indices).dictionary_encode()
        fields, offsets, counts = tokenize(
            distinct_misses.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        new_ranges = (
            np.column_stack((offsets + self._used, counts))
            .astype(np.uint32)
            .view(np.uint64)
        )
        pool_ranges[miss_indices] = new_ranges[distinct_misses.indices.to_numpy(), 0]
        if self._used + len(fields) <= len(self._pool):
            pool = self._pool
            insert_indices = miss_indices[is_cacheable[miss_indices]]
            pool[self._used : self._used + len(fields)] = fields
            self._slots[slot_indices[insert_indices]] = np.column_stack(
                (keys[insert_indices], pool_ranges[insert_indices])
            )
            self._used += len(fields)
        else:
            pool = np.concatenate((self._pool[: self._used], fields))
            self._slots.fill(0)
            self._used = 0
        offsets, counts = pool_ranges.view(np.uint32).reshape(-1, 2).T
        return pool.take(concat_ranges(offsets, counts), axis=0), counts


def _cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key and whether the whole piece fits in it."""
    data, offsets = flatten_bytes(pieces)
    padded = np.concatenate((data, np.zeros(_KEY_BYTES, np.uint8)))
    sliding_windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=1)
    keys = sliding_windows[offsets[:-1]].view(np.uint64).reshape(-1, len(_MIXERS))
    lengths = np.diff(offsets)
    keys |= _FILLINGS.take(lengths, axis=0, mode="clip")
    return keys, lengths < _KEY_BYTES
