"""Pretrained tokenizer file lookup and cached encoding of pre-tokenized text."""

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cartpath.llm.batches import binary_array, to_byte_buffer, factorize, gather_spans

# The cache has 2 ** _SLOT_BITS slots for pieces of up to _KEY_BYTES, and is reset once it exceeds _MAX_IDS token IDs.
_SLOT_BITS = 21
_KEY_BYTES = 15
_MAX_IDS = 2**24


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the local TOKENIZER_DIR.

    Operators read the file once and ship it with their tasks, so executors do not need a local copy.
    """
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


class CachingPieceEncoder:
    """Encodes each piece of a text independently, calling `encode` only on cache misses.

    The cache is direct-mapped: each slot stores the latest piece that hashed to it and the span of its token IDs.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._forget()

    def __call__(
        self, pieces: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets, given flattened pieces and per-text offsets into them."""
        if len(self._ids) > _MAX_IDS:
            self._forget()
        head, tail, is_cacheable = _keys(pieces)
        slots = (head * 0x2545F4914F6CDD1D + tail * 0x5851F42D4C957F2D) >> (
            64 - _SLOT_BITS
        )
        cached_head, cached_tail, spans = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero((cached_head != head) | (cached_tail != tail))

        codes, uniques = factorize(pieces.take(misses))
        spans[misses] = np.fromiter(
            map(self._new_span, uniques.to_numpy(zero_copy_only=False)), np.int64
        )[codes]
        to_cache = misses[is_cacheable[misses]]
        self._slots[slots[to_cache]] = np.column_stack(
            [head[to_cache], tail[to_cache], spans[to_cache]]
        )

        ids, id_offsets = gather_spans(
            np.frombuffer(self._ids, np.int32), spans >> 32, spans & 0xFFFFFFFF
        )
        return ids, id_offsets[offsets]

    def _new_span(self, piece: str) -> int:
        start, ids = len(self._ids), self._encode(piece)
        self._ids.fromlist(ids)
        return start << 32 | len(ids)

    def _forget(self) -> None:
        self._slots, self._ids = np.zeros((2**_SLOT_BITS, 3), np.int64), array("i")


def split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at each text boundary and `is_start` byte, returning zero-copy pieces and per-text offsets into them."""
    is_start[offsets[offsets < len(data)]] = True
    starts = np.append(np.flatnonzero(is_start), len(data))
    return binary_array(data, starts).view(pa.string()), np.searchsorted(
        starts, offsets
    )


def _keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each piece's prefix and length into a cache key of two int64s, and flag the pieces that fit entirely."""
    data, offsets = to_byte_buffer(pieces)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    int64_windows = np.ndarray(
        len(data) + 9, "<i8", data.tobytes() + bytes(16), strides=1
    )
    prefix_masks = np.array([*((1 << 8 * n_bytes) - 1 for n_bytes in range(8)), -1])
    head = int64_windows[starts] & prefix_masks[np.minimum(lengths, 8)]
    tail = (
        int64_windows[starts + 8] & prefix_masks[np.clip(lengths - 8, 0, 7)]
        | lengths << 56
    )
    return head, tail, lengths <= _KEY_BYTES
