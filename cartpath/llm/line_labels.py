"""Quality filtering with a conditional random field (CRF) that labels each line as content or boilerplate.

The model is a linear-chain CRF over the lines of a text (Lafferty et al., ICML 2001). Style features give each line
an emission score, which its neighbours can override through the transition scores: a two-word paragraph within prose
is content, while a normal-looking line within spam is not. A document is kept if enough of it is content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from cartpath.llm.batches import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    slice_batches,
    sanitize_text,
    flatten_list_array,
)
from cartpath.llm.fitting import sample_labelled_docs, minimize
from cartpath.llm.lines import LineStats, compute_line_stats, shape_features

MAX_TRAINING_DOCUMENTS = 2_000
MAX_TRAINING_LINES = 200_000

# Training splits texts into runs of consecutive lines and concatenates the runs into chains. Decoding uses whole texts.
_LINES_PER_RUN = 5
_RUNS_PER_CHAIN = 6

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineCRF:
    """Linear-chain CRF over lines. A label sequence scores `weights @ features` for each content line, plus
    `transitions[a, b]` for each transition from label a to label b (0 = boilerplate, 1 = content).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each chain using the Viterbi algorithm. Ties resolve to content."""
        (stay_out, enter), (leave, stay_in) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        labels = [True] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            outside = 0.0
            inside = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        inside + leave >= outside + stay_out,
                        inside + stay_in >= outside + enter,
                    )
                )
                outside, inside = max(inside + leave, outside + stay_out), max(
                    inside + stay_in, outside + enter
                )
                inside += emission
            labels[end - 1] = inside >= outside
            for line in range(end - 1, start, -1):
                labels[line - 1] = backpointers[line - start - 1][labels[line]]
        return np.array(labels, bool)


def line_features(lines: LineStats) -> np.ndarray:
    """Build one feature row per line: style features, recurring/blank/first/last indicators and a bias term."""
    counts = lines.counts
    indicators = np.zeros((len(counts["n_words"]), 3))
    indicators[lines.offsets[:-1], 0] = indicators[lines.offsets[1:] - 1, 1] = (
        indicators[:, 2]
    ) = 1
    return np.column_stack(
        [
            shape_features(counts),
            counts["n_recurring_lines"],
            counts["n_words"] == 0,
            indicators,
        ]
    )


def fit_linear_chain_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float = 0.1
) -> LineCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood, using forward-backward for gradients."""
    n_lines, n_features = features.shape
    chain_ids = offsets_to_row_indices(offsets)
    position = np.arange(n_lines) - offsets[chain_ids]
    successors = np.flatnonzero(position > 0)
    lines_by_step = [
        np.flatnonzero(position == step)
        for step in range(1, position.max(initial=0) + 1)
    ]
    transition_counts = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])

    def loss_and_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = theta[n_features:].reshape(2, 2)
        emissions = np.column_stack([np.zeros(n_lines), features @ theta[:n_features]])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in lines_by_step:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + transitions, axis=1
            )
        for idx in reversed(lines_by_step):
            backward[idx - 1] = np.logaddexp.reduce(
                transitions + (emissions[idx] + backward[idx])[:, None], axis=2
            )
        log_z = np.logaddexp.reduce(forward[offsets[1:] - 1], axis=1)
        backward -= log_z[chain_ids, None]
        edges = (
            forward[successors - 1, :, None]
            + transitions
            + (emissions + backward)[successors, None]
        )
        expected = np.concatenate(
            [
                np.exp(forward + backward)[:, 1] @ features,
                np.exp(edges).sum(axis=0).ravel(),
            ]
        )
        return (
            log_z.sum() - observed @ theta + penalty / 2 * (theta @ theta),
            expected - observed + penalty * theta,
        )

    fitted = minimize(loss_and_gradient, n_features + 4, tolerance=1e-6)
    return LineCRF(fitted[:n_features], fitted[n_features:].reshape(2, 2))


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LineCRF:
    """Train the CRF from document-level labels: `labels` has `doc_id` and `quality` (0 or 1).

    All lines of a low-quality document count as boilerplate, as do lines that recur in a high-quality one, such as
    headers and footers. These labels rarely change within a text, so training chains are built by concatenating runs
    of lines from different documents. The sample has at most `max_documents` documents and `max_lines` lines.
    Without labels the model marks everything as content. For hand-labelled lines, use `fit_linear_chain_crf`.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = compute_line_stats(batch["text"])
            features = line_features(lines)
            doc_idx = offsets_to_row_indices(lines.offsets)
            is_content = (batch["label"].to_numpy() > 0)[doc_idx] & ~lines.counts[
                "n_recurring_lines"
            ]
            position = np.arange(len(doc_idx)) - lines.offsets[doc_idx]
            starts = np.flatnonzero(position % _LINES_PER_RUN == 0)
            offsets = np.append(starts, len(doc_idx))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx[starts]),
                    "position": position[starts],
                    "features": list_array(
                        features.ravel(), offsets * features.shape[1]
                    ),
                    "labels": list_array(is_content.astype(np.int64), offsets),
                }
            )

    sample = sample_labelled_docs(docs, labels, "quality", max_documents)
    sample = sample.select(
        col("doc_id").cast("bigint"), col("label").cast("int"), "text"
    )
    runs = sample.mapInArrow(
        extract_runs,
        "doc_id bigint, position bigint, features array<double>, labels array<bigint>",
    )
    runs = (
        runs.orderBy(xxhash64("doc_id", "position"))
        .limit(max_lines // _LINES_PER_RUN)
        .toArrow()
    )
    n_features = line_features(compute_line_stats(pa.array([""]))).shape[1]
    if not len(runs):
        return LineCRF(np.zeros(n_features), np.zeros((2, 2)))
    features = flatten_list_array(runs["features"].combine_chunks())[0].reshape(
        -1, n_features
    )
    is_content, offsets = flatten_list_array(runs["labels"].combine_chunks())
    return fit_linear_chain_crf(
        features, is_content, np.append(offsets[:-1:_RUNS_PER_CHAIN], offsets[-1])
    )


def label_lines(
    docs: DataFrame,
    model: LineCRF,
    *,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Label every line of every `text` and flag the documents to keep, without a shuffle.

    Each input row, including duplicates and null ids, yields one row; other columns are ignored.
      n_words .. n_repeat_words   exact counts, as described in `LineStats`
      base_failed                 fewer than `min_words` words, or over `max_repeat_percent` in repeated trigrams
      kept                        not base_failed, and `content_share` at least `min_content_share`
      content_share               fraction of word characters in content lines; 0 if there are no words
      boilerplate_lines           zero-based indices of the boilerplate lines
    A null text is treated as empty and therefore fails.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = compute_line_stats(batch["text"])
            totals = lines.totals()
            is_content = model.decode(line_features(lines), lines.offsets)
            line_idx = (
                np.arange(len(is_content))
                - lines.offsets[offsets_to_row_indices(lines.offsets)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{name: totals[name] for name in _COUNT_COLUMNS},
                    "content_chars": row_sums(
                        lines.counts["word_chars"] * is_content, lines.offsets
                    ),
                    "boilerplate_lines": list_array(
                        line_idx[~is_content],
                        lengths_to_offsets(~is_content)[lines.offsets],
                    ),
                }
            )

    numeric_ddl = ", ".join(
        f"{name} bigint" for name in ("doc_id", *_COUNT_COLUMNS, "content_chars")
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    labelled = texts.mapInArrow(
        label_batches, f"{numeric_ddl}, boilerplate_lines array<bigint>"
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    content_share = col("content_chars") / greatest("word_chars", lit(1))
    return labelled.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (content_share >= min_content_share)).alias("kept"),
        content_share.alias("content_share"),
        "boilerplate_lines",
    )
