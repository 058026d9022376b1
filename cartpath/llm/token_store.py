"""Compressed on-disk storage for token ids, with random access to individual documents.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all frames share
one dictionary, trained on the serialised token ids of a sample. A store is a folder containing:

    dictionary.zstd    the compression dictionary
    part-*.tokens      the shards, which contain all documents in ascending doc_id order
    manifest/          Parquet, one row per shard: name, first_id, last_id, n_docs, n_tokens, and start, the
                       number of tokens in all preceding shards

A shard consists of a header (`_HEADER_FORMAT`), the frames, one index entry per document (`_INDEX_ENTRY_DTYPE`), and
a footer with the document count (`_FOOTER_FORMAT`). The header contains the SHA-256 of the dictionary and the token id
width (two or four bytes). All numbers are little-endian.
"""

import codecs
import hashlib
import re
import struct
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, octet_length, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from cartpath.llm import shards
from cartpath.llm.batches import (
    binary_array,
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    slice_batches,
    sanitize_text,
)
from cartpath.llm.vocabularies import CachingPieceEncoder, split_into_pieces
from cartpath.sources import files
from cartpath.sources.literals import create_local_dataframe

DICTIONARY_BYTES = 110 * 2**10
MAX_SAMPLE_DOCUMENTS = 2_000

# The dictionary mainly benefits short documents, so only texts up to this size are sampled to train it.
SHORT_TEXT_BYTES = 8_192

_MAGIC = b"TOKZDIC1"
_HEADER_FORMAT = "<8s32sB"
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_FOOTER_FORMAT = "<q"
_MANIFEST_SCHEMA = (
    "name string, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint"
)

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# Limited to Latin and Cyrillic letters, which are classified the same way in every Unicode version.
_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# Approximate number of token ids per Arrow batch returned to Spark.
_IDS_PER_BATCH = 2**20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eod_token_id: int,
    *,
    level: int = 3,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_sample_documents: int = MAX_SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Tokenize each row's full `text`, append `eod_token_id`, write a new token store and return its manifest.

    `tokenizer_path` is a `tokenizers` JSON file. No special tokens are added, and any that appear in the input are
    encoded as ordinary text. Null or empty text is stored as just `eod_token_id`. Every row is stored: null ids sort
    first, and rows with the same id are ordered by text hash. Other columns are ignored. Empty input writes no shards.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    tokenizer_json = files.read_text(spark, tokenizer_path)
    max_token_id = max(
        eod_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    # Workers reuse their copy of a broadcast across tasks, so storing the encoder in it also preserves its word cache.
    encoder_state = spark.sparkContext.broadcast({"definition": tokenizer_json})
    id_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch in slice_batches(batches):
            if "encode" not in encoder_state.value:
                encoder_state.value["encode"] = build_text_encoder(
                    encoder_state.value["definition"]
                )
            ids, offsets = encoder_state.value["encode"](batch["text"])
            data = np.insert(ids.astype(id_dtype), offsets[1:], eod_token_id).tobytes()
            byte_offsets = (offsets + np.arange(len(offsets))) * id_dtype.itemsize
            yield from zip(
                batch["doc_id"].to_pylist(),
                (data[start:end] for start, end in pairwise(byte_offsets.tolist())),
            )

    dictionary = _train_dictionary(
        texts, encode_documents, dictionary_bytes, max_sample_documents, level
    )
    files.write_bytes_atomically(spark, f"{folder}/dictionary.zstd", dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encode_documents(batches)
        if first := next(documents, None):
            yield _write_shard(
                folder, chain([first], documents), dictionary, id_dtype.itemsize, level
            )

    # Include the text hash so that a heavily skewed doc_id can be split across several shards.
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    written_shards = sorted(
        sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).collect()
    )
    starts = lengths_to_offsets([shard.n_tokens for shard in written_shards]).tolist()
    rows = ((*shard, start) for shard, start in zip(written_shards, starts))
    return shards.write_manifest(
        create_local_dataframe(
            spark, rows, f"{_MANIFEST_SCHEMA}, start bigint"
        ).coalesce(1),
        folder,
    )


def read_tokens(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read the `doc_id`, `start` (global token offset) and token `ids` of each stored document.

    `ids` is an array or, if `packed`, binary little-endian 32-bit integers. If `doc_ids` is given, shards are pruned by
    id range and only the matching frames are read. A mismatched dictionary or corrupt frame raises an error.
    """
    folder = files.qualify_path(spark, folder)
    dictionary = files.read_bytes(spark, f"{folder}/dictionary.zstd")
    manifest = shards.read_manifest(spark, folder)
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        requested_ids_col = lit(requested_ids).cast("array<bigint>")
        manifest = manifest.filter(
            exists(
                requested_ids_col,
                lambda doc_id: doc_id.between(col("first_id"), col("last_id")),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{folder}/{shard['name']}",
                shard["start"],
                dictionary,
                requested_ids,
                packed,
            )

    ids_type = "binary" if packed else "array<int>"
    return shards.repartition_by_shard(manifest).mapInArrow(
        read_partition, f"doc_id bigint, start bigint, ids {ids_type}"
    )


def build_text_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into token ids and offsets, matching the tokenizer's output.

    A plain byte-level tokenizer always starts a new pre-token at a space next to a visible character, after a line feed
    between two visible characters, and where an ASCII letter is followed by an ASCII non-letter. For such tokenizers,
    texts are split at these boundaries so that repeated words can be cached. A piece consisting of a single word is
    already a complete pre-token and is passed directly to the tokenizer's model.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    tokenize = tokenizer.model.tokenize

    def encode_piece(piece: str) -> list[int]:
        if is_plain_byte_level and _WORD_PATTERN.fullmatch(piece):
            return [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(piece.encode(), "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    encoder = CachingPieceEncoder(encode_piece)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        is_start = np.zeros(len(data), bool)
        if is_plain_byte_level:
            is_visible = (data > 0x20) & (data < 0x7F)
            is_letter = (data | 0x20) - ord("a") < 26
            # Mask each text's first byte so it cannot trigger a split at the previous text's trailing space.
            is_visible[offsets[offsets < len(data)]] = False
            is_start[1:-1] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
            is_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_start[2:] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
        return encoder(*split_into_pieces(data, offsets, is_start))

    return encode


def _train_dictionary(
    texts: DataFrame,
    encode_documents: Callable,
    size: int,
    max_documents: int,
    level: int,
) -> bytes:
    def encode_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "ids": pa.array(
                    [ids for _, ids in encode_documents(batches)], pa.binary()
                )
            }
        )

    fraction = min(1.0, max_documents / max(texts.count(), 1))
    short_texts = texts.sample(fraction, seed=0).filter(
        octet_length("text") <= SHORT_TEXT_BYTES
    )
    samples = sorted(
        bytes(row.ids)
        for row in short_texts.limit(max_documents)
        .mapInArrow(encode_samples, "ids binary")
        .collect()
    )
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on. Use them as a raw-content dictionary, since their bytes are most likely to recur.
        return bytes(8) + b"".join(samples)[-size:]


def _write_shard(
    folder: str,
    documents: Iterable[tuple[int | None, bytes]],
    dictionary: bytes,
    bytes_per_id: int,
    level: int,
) -> pa.RecordBatch:
    """Stream documents into a new shard, keeping only the index in memory, and return its manifest row."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(level=level)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True, write_dict_id=False
    )
    name = shards.shard_name(".tokens")
    entries = []
    offset = struct.calcsize(_HEADER_FORMAT)
    with shards.created(folder, name) as file:
        file.write(
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                hashlib.sha256(dictionary).digest(),
                bytes_per_id,
            )
        )
        for doc_id, ids in documents:
            n_bytes = file.write(compressor.compress(ids))
            entries.append(
                (
                    doc_id or 0,
                    doc_id is not None,
                    offset,
                    n_bytes,
                    len(ids) // bytes_per_id,
                )
            )
            offset += n_bytes
        index = np.array(entries, _INDEX_ENTRY_DTYPE)
        file.write(index.tobytes() + struct.pack(_FOOTER_FORMAT, len(index)))
    non_null_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    stats = {
        "first_id": non_null_ids[0],
        "last_id": non_null_ids[-1],
        "n_docs": len(index),
        "n_tokens": index["n_tokens"].sum(),
    }
    return pa.record_batch(
        {
            "name": [name],
            **{key: pa.array([value], pa.int64()) for key, value in stats.items()},
        }
    )


def _read_shard(
    path: str,
    start: int,
    dictionary: bytes,
    requested_ids: list[int] | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    with shards.open_input_file(path) as file:
        magic, dictionary_hash, bytes_per_id = struct.unpack(
            _HEADER_FORMAT, file.read_at(struct.calcsize(_HEADER_FORMAT), 0)
        )
        if (magic, dictionary_hash) != (_MAGIC, hashlib.sha256(dictionary).digest()):
            raise ValueError(
                f"{path} is not a token shard written with this dictionary"
            )
        index_end = file.size() - struct.calcsize(_FOOTER_FORMAT)
        index_bytes = (
            struct.unpack(
                _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), index_end)
            )[0]
            * _INDEX_ENTRY_DTYPE.itemsize
        )
        index = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), _INDEX_ENTRY_DTYPE
        )
        starts = start + lengths_to_offsets(index["n_tokens"])[:-1]
        if requested_ids is not None:
            is_requested = index["has_id"] & np.isin(index["doc_id"], requested_ids)
            index, starts = index[is_requested], starts[is_requested]
        batch_boundaries = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(index["n_tokens"])[:-1] // _IDS_PER_BATCH)
            )
            + 1
        )
        for entries, entry_starts in zip(
            np.split(index, batch_boundaries), np.split(starts, batch_boundaries)
        ):
            frames = map(
                file.read_at, entries["n_bytes"].tolist(), entries["offset"].tolist()
            )
            ids = np.frombuffer(
                b"".join(map(decompressor.decompress, frames)), f"<u{bytes_per_id}"
            )
            ids, offsets = ids.astype("<i4"), lengths_to_offsets(entries["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": entry_starts,
                    "ids": (
                        binary_array(ids, 4 * offsets)
                        if packed
                        else list_array(ids, offsets)
                    ),
                }
            )
