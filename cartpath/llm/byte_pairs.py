"""Byte-level BPE over overlapping chunks, producing the same token ids as encoding each text in a single pass.

A regex first splits the text into pre-tokens, and BPE merges never cross their boundaries. Long texts are split
into overlapping chunks that are pre-tokenised in parallel. A chunk may start in the middle of a pre-token, but
the pattern has no lookbehind, so consecutive scans agree from their first common boundary onwards. The scans
are merged at that boundary and the resulting pieces are encoded. A text that fits in one chunk needs no merging
and is encoded in its input partition, without a shuffle.
"""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
)

from cartpath.llm.batches import (
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    slice_batches,
    sanitize_text,
    flatten_list_array,
)
from cartpath.llm.vocabularies import CachingPieceEncoder, split_into_pieces
from cartpath.sources import files

# Pre-tokenisation pattern for GPT-2-style byte-level vocabularies (about 50,000 tokens).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# A boundary this close to the end of a chunk may be a truncation artefact, e.g. if the chunk ends inside "'re".
_LOOKAHEAD = 3

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


@dataclass(frozen=True)
class BpeVocabulary:
    """Token bytes indexed by id (which is also the merge rank), plus the pre-tokenisation pattern.

    The pattern must match every character, use no lookbehind, and need at most three characters of lookahead.
    """

    tokens: Broadcast
    pattern: str = SPLIT_PATTERN

    def piece_encoder(self) -> CachingPieceEncoder:
        ranks = {
            token: rank
            for rank, token in enumerate(self.tokens.value)
            if token is not None
        }
        encoding = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        return CachingPieceEncoder(encoding.encode_ordinary)


def read_ranks(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> BpeVocabulary:
    """Load a vocabulary from a rank file with one base64-encoded token and its rank per line."""
    fields = files.read_bytes(spark, path).split()
    tokens_by_rank = {
        int(rank): base64.b64decode(token)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    return BpeVocabulary(
        spark.sparkContext.broadcast(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        ),
        pattern,
    )


def encode(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Tokenise each row's full `text` without special tokens, returning `doc_id` and `ids`.

    Each input row produces one output row, including duplicates and rows with a null id. Other columns are
    ignored. A null or empty text produces no ids. Chunk and overlap sizes never affect the result: if two scans
    share no boundary within their overlap, e.g. inside a very long word, the earlier scan is extended until they do.
    """
    input_df = docs.select(col("doc_id").cast("bigint"), "text")
    is_long = coalesce(octet_length("text"), lit(0)) > chunk_chars + overlap_chars

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_regex = regex.compile(vocabulary.pattern)
        encoder = vocabulary.piece_encoder()
        for batch in slice_batches(batches):
            pieces = [
                split_regex.findall(text, concurrent=False)
                for text in batch["text"].to_pylist()
            ]
            flat_pieces = pa.array(list(chain.from_iterable(pieces)), pa.string())
            ids = list_array(
                *encoder(flat_pieces, lengths_to_offsets(list(map(len, pieces))))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    encoded_short_df = (
        input_df.filter(~is_long)
        .select("doc_id", sanitize_text())
        .mapInArrow(encode_short_docs, _ENCODED_SCHEMA)
    )
    chunks_df = _split_into_chunks(input_df.filter(is_long), chunk_chars, overlap_chars)
    return encoded_short_df.unionByName(
        _merge_and_encode_chunks(
            _pretokenize_chunks(chunks_df, vocabulary), vocabulary, chunk_chars
        )
    )


def decode(encoded_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Add or replace the binary column `decoded` with the concatenated token bytes of each row's `ids`.

    The result may not be valid UTF-8, since a token can end mid-character. Null or empty `ids` decode to empty
    bytes. A row containing a null or out-of-vocabulary id decodes to null.
    """

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array([*vocabulary.tokens.value, None], pa.binary())
        is_unknown = tokens.is_null().to_numpy(zero_copy_only=False)
        unknown_id = len(tokens) - 1
        for batch in batches:
            decoded_rows = []
            for start in range(0, len(batch), 256):
                id_lists = batch.slice(start, 256)
                ids, offsets = flatten_list_array(
                    list_array(
                        id_lists.flatten().fill_null(-1),
                        lengths_to_offsets(_list_lengths(id_lists)),
                    )
                )
                ids = np.minimum(ids.view(np.uint32), unknown_id)
                data, byte_offsets = to_byte_buffer(tokens.take(ids))
                invalid_rows = set(
                    np.searchsorted(offsets, np.flatnonzero(is_unknown[ids]), "right")
                    - 1
                )
                spans = enumerate(
                    zip(
                        byte_offsets[offsets[:-1]].tolist(),
                        byte_offsets[offsets[1:]].tolist(),
                    )
                )
                decoded_rows += [
                    None if row in invalid_rows else data[begin:end].tobytes()
                    for row, (begin, end) in spans
                ]
            yield pa.array(decoded_rows, pa.binary())

    return encoded_df.withColumn("decoded", decode_ids(col("ids").cast("array<int>")))


def merge_chunk_scans(
    split_regex: "regex.Pattern", text: str, scans: Iterable[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return the pre-token end offsets in `text`, given ordered (chunk start, pre-token lengths) pairs."""
    merged_ends, position = [], 0
    for start, lengths in scans:
        boundaries = start + lengths_to_offsets(lengths)
        if boundaries[-1] < len(text):
            boundaries = boundaries[boundaries <= boundaries[-1] - _LOOKAHEAD]
        while (merge_index := np.searchsorted(boundaries, position)) < len(
            boundaries
        ) and boundaries[merge_index] != position:
            position = split_regex.match(text, position).end()
            merged_ends.append([position])
        if merge_index < len(boundaries):
            merged_ends.append(boundaries[merge_index + 1 :])
            position = int(boundaries[-1])
    return np.concatenate(merged_ends)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _split_into_chunks(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Chunk texts and shuffle them across the cluster. Duplicate rows share chunks and are counted in `n_rows`."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            chunk_starts = [
                (row, start)
                for row, text in enumerate(texts)
                for start in range(0, len(text), chunk_chars)
            ]
            keys = batch.select(["doc_id", "digest"]).take(
                [row for row, _ in chunk_starts]
            )
            chunks = pa.array(
                [
                    texts[row][start : start + chunk_chars + overlap_chars]
                    for row, start in chunk_starts
                ]
            )
            yield keys.append_column(
                "start", pa.array([start for _, start in chunk_starts])
            ).append_column("text", chunks)

    keyed_df = docs.select("doc_id", sha2("text", 256).alias("digest"), sanitize_text())
    chunks_df = keyed_df.mapInArrow(
        chunk_batches, "doc_id bigint, digest string, start bigint, text string"
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(count("*").alias("n_rows"))


def _pretokenize_chunks(chunks_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Add a `lengths` column with each chunk's pre-token lengths."""
    pattern = vocabulary.pattern

    def pretokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_regex = regex.compile(pattern)
        for batch in slice_batches(batches):
            lengths = [
                list(map(len, split_regex.findall(text, concurrent=False)))
                for text in batch["text"].to_pylist()
            ]
            yield batch.append_column(
                "lengths", pa.array(lengths, pa.list_(pa.int32()))
            )

    return chunks_df.mapInArrow(
        pretokenize_batches,
        chunks_df.withColumn("lengths", lit(None).cast("array<int>")).schema,
    )


def _merge_and_encode_chunks(
    pretokenized_df: DataFrame, vocabulary: BpeVocabulary, chunk_chars: int
) -> DataFrame:
    """Group chunks by document, then merge their scans and encode the pieces, one document at a time."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            keys = zip(
                *(batch[name].to_pylist() for name in ("doc_id", "digest", "n_rows"))
            )
            lengths, offsets = flatten_list_array(batch["lengths"])
            scans = np.split(lengths, offsets[1:-1])
            yield from zip(
                keys, batch["start"].to_pylist(), scans, batch["text"].to_pylist()
            )

    def merge_and_encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_regex = regex.compile(vocabulary.pattern)
        encoder = None
        for (doc_id, _, n_rows), chunks in groupby(iter_chunks(batches), itemgetter(0)):
            encoder = encoder or vocabulary.piece_encoder()
            _, starts, lengths, chunk_texts = zip(*chunks)
            text = "".join(chunk_text[:chunk_chars] for chunk_text in chunk_texts)
            piece_ends = merge_chunk_scans(split_regex, text, zip(starts, lengths))
            data, offsets = to_byte_buffer(pa.array([text]))
            is_piece_start = np.zeros(len(data), bool)
            is_piece_start[np.flatnonzero(data & 0xC0 != 0x80)[piece_ends[:-1]]] = True
            ids = list_array(
                *encoder(*split_into_pieces(data, offsets, is_piece_start))
            )
            for _ in range(n_rows):
                yield pa.record_batch(
                    {"doc_id": pa.array([doc_id], pa.int64()), "ids": ids}
                )

    sorted_df = pretokenized_df.repartition("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest", "start"
    )
    return sorted_df.mapInArrow(merge_and_encode, _ENCODED_SCHEMA)
