"""Score texts with a subword unigram model, marginalized over all segmentations.

The pieces of an existing vocabulary that match within a word form a lattice, and the forward algorithm sums
the probabilities of all its paths in log space (Kudo, "Subword Regularization", ACL 2018). No piece crosses
a word boundary, so the marginal probability of a text is the product of its token probabilities.
The algorithm therefore runs once per distinct word in the corpus, regardless of frequency.

Only ASCII letters are lowercased. A text's tokens are its words, followed by one end-of-sequence (EOS) token.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from cartpath.llm.batches import (
    list_array,
    factorize,
    row_sums,
    slice_batches,
    sanitize_text,
    split_words,
)
from cartpath.operators.joins import union_by_name
from cartpath.sources import files
from cartpath.sources.scratch import Workspace, materialize

# Prefix that marks a piece as the start of a word.
WORD_START = "\u2581"

# Additive smoothing constant for word and piece counts.
SMOOTHING = 0.1

# Scores for up to this many frequent words are broadcast; the rest are joined. A word takes one slot per
# `_BYTES_PER_WORD` bytes, which bounds the broadcast size.
FREQUENT_WORDS = 2**18
_BYTES_PER_WORD = 64

_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class UnigramModel:
    """Natural log probabilities of the pieces, the EOS token, and the 256 fallback bytes used to encode
    out-of-vocabulary characters."""

    pieces: Mapping[str, float]
    end: float
    single_bytes: tuple[float, ...]


class Lattice:
    """Matches a model's pieces in a word and sums the probabilities of all segmentations."""

    def __init__(self, model: UnigramModel):
        self._single_bytes = model.single_bytes
        self._alphabet = {piece for piece in model.pieces if len(piece) == 1}
        self._matcher = ahocorasick.Automaton()
        for piece, score in model.pieces.items():
            self._matcher.add_word(piece, (len(piece) - 1, score))
        self._matcher.make_automaton()

    def log_marginal(self, word: str) -> float:
        prefixed_word = WORD_START + word
        edges = self._matcher.iter(prefixed_word)
        if not self._alphabet.issuperset(prefixed_word):
            edges = sorted(chain(edges, self._byte_edges(prefixed_word)))
        log1p, exp = math.log1p, math.exp
        forward = [0.0] + [-math.inf] * len(prefixed_word)
        for end_index, (lookback, score) in edges:
            new = forward[end_index - lookback] + score
            old = forward[end_index + 1]
            forward[end_index + 1] = (
                new + log1p(exp(old - new))
                if new > old
                else old + log1p(exp(new - old))
            )
        return forward[-1]

    def _byte_edges(
        self, prefixed_word: str
    ) -> Iterator[tuple[int, tuple[int, float]]]:
        for position, character in enumerate(prefixed_word):
            if character not in self._alphabet:
                yield position, (
                    0,
                    sum(self._single_bytes[byte] for byte in character.encode()),
                )


def score_texts(
    docs: DataFrame,
    vocabulary: UnigramModel | str,
    held_out: Column,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Score the full `text` of every row, training on the rows where `held_out` is false or null.

    `vocabulary` is a fitted model or the path to a SentencePiece file. Only the pieces of a file are used, since
    BPE scores are just ranks; their probabilities are estimated from the training texts.

      n_tokens, n_known   number of tokens in the text, and how many of them occur in the training texts
      train_tokens        total number of tokens in the training texts
      base_score          baseline log10 probability under a smoothed word-level unigram model
      score               log10 of the marginal probability under the subword model

    Every input row, including duplicates and null ids, is counted and yields one row; other columns are ignored. A null
    or empty text has only the EOS token. Without training texts all counts are 0 and only smoothing contributes.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text(),
    )
    n_eos = texts.filter(~F.col("held_out")).count()
    with Workspace() as workspace:
        counts, totals = workspace.write_with_totals(
            _count_words(texts),
            n_words=F.sum("count"),
            n_distinct=count_if(F.col("count") > 0),
        )
        n_tokens = (totals["n_words"] or 0) + n_eos
        n_distinct = totals["n_distinct"] + (n_eos > 0)
        denominator = n_tokens + SMOOTHING * (n_distinct + 1)
        model = (
            fit_piece_scores(counts, n_eos, vocabulary)
            if isinstance(vocabulary, str)
            else vocabulary
        )
        words = _with_marginals(counts, model).withColumns(
            {
                "n_known": (F.col("count") > 0).cast("bigint"),
                "base_score": log10((F.col("count") + SMOOTHING) / denominator),
            }
        )
        words = materialize(words)

    # Broadcast the frequent words, which cover most tokens and all hot keys, so only rare words are shuffled.
    partial = _sum_frequent_word_scores(
        texts, _collect_frequent_words(words, frequent_words)
    )
    partial = materialize(partial.withColumn("row", monotonically_increasing_id()))
    rare = (
        partial.select("row", explode("rare_words").alias("word"))
        .join(words, "word")
        .select("row", *_SUM_COLUMNS)
    )
    doc_cols = ("doc_id", "held_out", "n_words")
    sums = union_by_name((partial.drop("rare_words"), rare)).groupBy("row")
    sums = sums.agg(
        *(F.max(col).alias(col) for col in doc_cols),
        *(F.sum(col).alias(col) for col in _SUM_COLUMNS),
    )
    return sums.select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_eos > 0)).alias("n_known"),
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + math.log10((n_eos + SMOOTHING) / denominator)).alias(
            "base_score"
        ),
        (F.col("score") + model.end / math.log(10)).alias("score"),
    )


def fit_piece_scores(word_counts: DataFrame, n_eos: int, path: str) -> UnigramModel:
    """Estimate smoothed log probabilities for a SentencePiece file's pieces from `word_counts` (`word`, `count`)."""
    spark = word_counts.sparkSession
    proto_broadcast = spark.sparkContext.broadcast(files.read_bytes(spark, path))

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=proto_broadcast.value)
        counts = np.zeros(len(tokenizer), np.int64)
        for batch in slice_batches(batches, "word", 2**22):
            ids = tokenizer.encode(batch["word"].to_pylist(), num_threads=1)
            occurrences = np.repeat(batch["count"].to_numpy(), list(map(len, ids)))
            np.add.at(
                counts, np.fromiter(chain.from_iterable(ids), np.int64), occurrences
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    train_words = word_counts.filter(F.col("count") > 0).select("word", "count")
    tokenizer = SentencePieceProcessor(model_proto=proto_broadcast.value)
    counts = np.full(len(tokenizer), SMOOTHING)
    partial_counts = train_words.mapInArrow(count_pieces, "piece bigint, count bigint")
    for piece, count in partial_counts.groupBy("piece").sum("count").collect():
        counts[piece] += count
    total = counts.sum() + n_eos + SMOOTHING
    scores = np.log(counts / total).tolist()
    is_special = (tokenizer.is_control, tokenizer.is_unknown, tokenizer.is_byte)
    return UnigramModel(
        {
            tokenizer.id_to_piece(id_): score
            for id_, score in enumerate(scores)
            if not any(f(id_) for f in is_special)
        },
        math.log((n_eos + SMOOTHING) / total),
        tuple(scores[tokenizer.piece_to_id(f"<0x{byte:02X}>")] for byte in range(256)),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each `word` in the training texts (`count`) and in all texts (`uses`)."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=2**23):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            word_ids, vocabulary = factorize(words)
            is_held_out = np.repeat(
                batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            total_counts = np.bincount(word_ids, minlength=len(vocabulary))
            held_out_counts = np.bincount(
                word_ids[is_held_out], minlength=len(vocabulary)
            )
            yield pa.record_batch(
                {
                    "word": vocabulary,
                    "count": total_counts - held_out_counts,
                    "uses": total_counts,
                }
            )

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_batch_words, "word string, count bigint, uses bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def _with_marginals(words: DataFrame, model: UnigramModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model)
        for batch in batches:
            marginals = np.fromiter(
                map(lattice.log_marginal, batch["word"].to_pylist()), np.float64
            )
            yield batch.append_column("score", pa.array(marginals / math.log(10)))

    return words.mapInArrow(
        score_batches, "word string, count bigint, uses bigint, score double"
    )


def _collect_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    """Collect the words with the highest frequency per slot that fit in `limit` slots, using a histogram cutoff."""
    slots = ceil(octet_length("word") / _BYTES_PER_WORD)
    bin_id = floor(log2(F.col("uses") / slots) * 8)
    histogram = sorted(words.groupBy(bin_id).agg(F.sum(slots)).collect(), reverse=True)
    n_bins = np.searchsorted(
        np.cumsum([n_slots for _, n_slots in histogram]), limit, "right"
    )
    return (
        words.filter(bin_id.isin([value for value, _ in histogram[:n_bins]]))
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )


def _sum_frequent_word_scores(texts: DataFrame, frequent_scores: pa.Table) -> DataFrame:
    """Sum each text's frequent-word scores using a broadcast lookup, and list its remaining words in `rare_words`."""
    scores_broadcast = texts.sparkSession.sparkContext.broadcast(
        frequent_scores.combine_chunks()
    )

    def sum_batch_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words = scores_broadcast.value["word"].combine_chunks()
        values = {
            name: np.append(scores_broadcast.value[name].to_numpy(), 0)
            for name in _SUM_COLUMNS
        }
        for batch in slice_batches(batches, size=2**23):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            lookup_indices = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
            rare_indices = np.flatnonzero(lookup_indices < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_words": np.diff(offsets),
                    **{
                        name: row_sums(column[lookup_indices], offsets)
                        for name, column in values.items()
                    },
                    "rare_words": list_array(
                        words.take(rare_indices), np.searchsorted(rare_indices, offsets)
                    ),
                }
            )

    sums_ddl = "n_words bigint, n_known bigint, base_score double, score double"
    return texts.mapInArrow(
        sum_batch_scores,
        f"doc_id bigint, held_out boolean, {sums_ddl}, rare_words array<string>",
    )
