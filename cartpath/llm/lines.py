"""Exact per-line word, character and repetition counts for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartpath.llm.batches import (
    to_byte_buffer,
    factorize,
    offsets_to_row_indices,
    row_counts,
    row_sums,
    split_words,
)

# Byte classes to count. Trailing bytes are UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
    "n_trailing_bytes": bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            code
            for code, members in enumerate(_BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class LineStats:
    """Per-line statistics for a batch of texts split on line feeds. Every text has at least one line.

    In addition to the byte classes, `counts` holds for each line:
      n_words, word_chars   number of words, and of code points in those words
      n_repeat_words        number of words in a trigram that occurs more than once in the text
      n_echoes              number of words equal to the preceding word
      n_dup_lines           1 if the line has a word and duplicates an earlier line of the text
      n_recurring_lines     1 if the line has a word and duplicates any other line of the text
    """

    offsets: np.ndarray
    counts: dict[str, np.ndarray]

    def totals(self) -> dict[str, np.ndarray]:
        """Sum the per-line counts for each text."""
        return {
            name: row_sums(values, self.offsets) for name, values in self.counts.items()
        }


def compute_line_stats(texts: pa.Array) -> LineStats:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_offsets = lines_by_text.offsets.to_numpy().astype(np.int64)
    words, word_offsets = split_words(lines)
    counts = _count_byte_classes(lines)
    counts["n_words"] = np.diff(word_offsets)
    counts["word_chars"] = (
        np.diff(to_byte_buffer(words)[1][word_offsets]) - counts["n_trailing_bytes"]
    )

    in_repeated_trigram, equals_previous = _flag_repeated_words(
        words, word_offsets[line_offsets]
    )
    counts["n_repeat_words"] = row_counts(in_repeated_trigram, word_offsets)
    counts["n_echoes"] = row_counts(equals_previous, word_offsets)

    line_keys = factorize(lines)[0] * len(texts) + offsets_to_row_indices(line_offsets)
    _, first_idx, inverse, key_counts = np.unique(
        line_keys, return_index=True, return_inverse=True, return_counts=True
    )
    counts["n_dup_lines"] = (counts["n_words"] > 0) & (
        first_idx[inverse] != np.arange(len(lines))
    )
    counts["n_recurring_lines"] = (counts["n_words"] > 0) & (key_counts[inverse] > 1)
    return LineStats(line_offsets, counts)


def shape_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute language-independent style features from line or text counts, each roughly in [0, 1].

    Denominators are smoothed to avoid extreme ratios when there are only a few words.
    """
    words = counts["n_words"] + 3
    chars = counts["word_chars"] + 15
    per_word = ("n_symbols", "n_exclamations", "n_stops", "n_repeat_words", "n_echoes")
    return np.column_stack(
        [
            *(np.minimum(counts[name] / words, 1) for name in per_word),
            *(counts[name] / chars for name in ("n_symbols", "n_capitals", "n_digits")),
            np.abs(np.log(chars / words / 5)),
            np.log(words) / 10,
        ]
    )


def _count_byte_classes(lines: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(lines)
    class_codes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    matched_indices = np.flatnonzero(class_codes > 0)
    class_codes, offsets = class_codes[matched_indices], np.searchsorted(
        matched_indices, offsets
    )
    return {
        name: row_counts(class_codes == code, offsets)
        for code, name in enumerate(_BYTE_CLASSES, 1)
    }


def _flag_repeated_words(
    words: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for words in a trigram repeated within their text, and for words equal to the preceding word."""
    ids, vocabulary = factorize(words)
    doc_idx = offsets_to_row_indices(offsets)
    equals_previous = np.zeros(len(ids), bool)
    equals_previous[1:] = (ids[1:] == ids[:-1]) & (doc_idx[1:] == doc_idx[:-1])

    # A trigram can only repeat if its leading bigram does, which prunes most candidates.
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    bigrams = factorize(
        (doc_idx[starts] * len(vocabulary) + ids[starts]) * len(vocabulary)
        + ids[starts + 1]
    )[0]
    is_repeated_bigram = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated_bigram]
    trigrams = factorize(
        bigrams[is_repeated_bigram] * len(vocabulary) + ids[starts + 2]
    )[0]
    in_repeated_trigram = np.zeros(len(ids), bool)
    in_repeated_trigram[
        starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
    ] = True
    return in_repeated_trigram, equals_previous
