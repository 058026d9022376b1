"""Executor-side text helpers: size-bounded Arrow batches, with their bytes and words as NumPy arrays.

Ragged data is stored as a flat array with `offsets`: row `i` is the slice `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

SLICE_BYTES = 2**20

# Fixed per-row overhead, so that slices of empty strings are also bounded.
_BYTES_PER_ROW = 256


def sanitize_text(col_name: str = "text") -> Column:
    """Sanitize a text column for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `size` bytes of `col_name`. An oversized row gets its own slice."""
    for batch in batches:
        cumulative_bytes = lengths_to_offsets(
            pc.binary_length(batch[col_name]).to_numpy() + _BYTES_PER_ROW
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        cumulative_bytes, cumulative_bytes[start] + size, "right"
                    )
                )
                - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null strings, and their offsets."""
    _, offset_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and return the non-empty words and their row offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    return (
        (tokens, offsets)
        if is_word.all()
        else (tokens.filter(is_word), lengths_to_offsets(is_word)[offsets])
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning integer codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's elements, returning 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row. Faster than `row_sums` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def gather_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the given spans of `values` and return the result with its offsets."""
    output_offsets = lengths_to_offsets(lengths)
    return (
        values[
            np.repeat(starts - output_offsets[:-1], lengths)
            + np.arange(output_offsets[-1])
        ],
        output_offsets,
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets. Inverse of `list_array`."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
