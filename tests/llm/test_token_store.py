import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cartpath.llm import queries, vocabularies
from cartpath.llm.batches import list_array
from cartpath.llm.token_store import read_tokens, build_text_encoder, write_tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose, read_sample_rows


@pytest.fixture(scope="module")
def path(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    encode = build_text_encoder(tokenizer.to_str())

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(st.lists(st.text(" \n\t 　aZéíª漢's7!@["), min_size=1))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert list_array(*encode(pa.array(texts))).to_pylist() == expected

    assert_ids_match()


def test_piece_encoder_handles_hash_collisions_and_cache_resets(monkeypatch):
    monkeypatch.setattr(vocabularies, "_SLOT_BITS", 2)
    monkeypatch.setattr(vocabularies, "_MAX_IDS", 3000)
    pieces = [
        "a" * length + suffix
        for length in range(20)
        for suffix in ("b", "c", "\x00", "é")
    ]
    encode = vocabularies.CachingPieceEncoder(lambda piece: list(piece.encode()))
    for order in (
        np.random.default_rng(seed).permutation(len(pieces)) for seed in range(8)
    ):
        ids, offsets = encode(pa.array(pieces).take(order), np.arange(len(pieces) + 1))
        assert list_array(ids, offsets).to_pylist() == [
            list(pieces[index].encode()) for index in order
        ]


def test_edge_case_rows_round_trip_in_order_with_32_bit_token_ids(
    spark, path, plain_ids, tmp_path
):
    store_dir = f"{tmp_path}/a store 100%"
    eos_id = 70_000
    write_tokens(make_documents(spark, EDGE_CASE_ROWS), store_dir, path, eos_id)
    stored = sorted(read_tokens(spark, store_dir).collect(), key=lambda row: row.start)
    expected = Counter(
        (doc_id, *plain_ids(text), eos_id) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *row.ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(n for n, _ in EDGE_CASE_ROWS if n is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )


def test_dictionary_compression_saves_space_allows_lookup_and_rejects_wrong_dictionary(
    spark, path, plain_ids, tmp_path
):
    texts = [prose(n, 30) for n in range(400)]
    write_tokens(
        make_documents(spark, enumerate(texts)),
        str(tmp_path),
        path,
        2,
        dictionary_bytes=4096,
    )
    baseline_bytes = sum(
        len(zstandard.compress(np.array([*plain_ids(text), 2], "<u2").tobytes()))
        for text in texts
    )
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("*.tokens"))
        < 0.9 * baseline_bytes
    )

    selected = read_tokens(spark, str(tmp_path), [399, 7, 5000]).select("doc_id", "ids")
    assert_same_rows(selected, [(n, [*plain_ids(texts[n]), 2]) for n in (7, 399)])

    (tmp_path / ".dictionary.zstd.crc").unlink(missing_ok=True)
    (tmp_path / "dictionary.zstd").write_bytes(bytes(100))
    with pytest.raises(PythonException, match="with this dictionary"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_store(spark, path, tmp_path):
    assert write_tokens(make_documents(spark, []), str(tmp_path), path, 2).isEmpty()
    assert not read_tokens(spark, str(tmp_path)).collect()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sample_round_trips_across_multiple_shards(spark, sample_dir, plain_ids):
    expected, offset = [], 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_store_round_trip(spark, sample_dir), expected)
