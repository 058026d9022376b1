import base64
import hashlib
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartpath.llm import queries
from cartpath.llm.byte_pairs import SPLIT_PATTERN, decode, encode, merge_chunk_scans
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, read_sample_rows

FRAGMENTS = [
    "'",
    "'re",
    "'ll",
    "l",
    "r",
    "e",
    " ",
    "   ",
    "\n",
    " ",
    "é",
    "漢",
    "7",
    "123456789",
    "!",
    "aaaaaaaaaaaa",
]


@pytest.fixture(scope="module")
def vocabulary(spark, tokenizer_dir):
    return queries.load_bpe_vocabulary(spark)


@pytest.fixture(scope="module")
def in_one_go(tokenizer_dir):
    lines = Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, database=None, derandomize=True, max_examples=600)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=40).map("".join),
    st.integers(1, 9),
    st.integers(0, 9),
)
def test_merged_chunk_scans_match_full_scan(text, chunk_chars, overlap_chars):
    pattern = regex.compile(SPLIT_PATTERN)
    chunks = (
        (start, text[start : start + chunk_chars + overlap_chars])
        for start in range(0, len(text), chunk_chars)
    )
    scans = [
        (start, np.array([len(piece) for piece in pattern.findall(chunk)]))
        for start, chunk in chunks
    ]
    assert merge_chunk_scans(pattern, text, scans).tolist() == [
        match.end() for match in pattern.finditer(text)
    ]


@pytest.mark.parametrize("sizes", [(), (50, 8)], ids=["usual chunks", "tiny chunks"])
def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, in_one_go, sizes):
    assert_same_rows(
        decode(
            encode(make_documents(spark, EDGE_CASE_ROWS), vocabulary, *sizes),
            vocabulary,
        ),
        [
            (doc_id, in_one_go(text or ""), (text or "").encode())
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(
    spark, vocabulary, in_one_go
):
    token_id_lists = [
        in_one_go("\U0001f9f8")[:1],
        None,
        [],
        [64, -1],
        [64, 50256],
        [None],
        [64, 65],
    ]
    actual = decode(
        create_local_dataframe(spark, zip(token_id_lists), "ids array<int>").coalesce(
            1
        ),
        vocabulary,
    ).collect()
    assert [row.decoded for row in actual] == [
        b"\xf0\x9f",
        b"",
        b"",
        None,
        None,
        None,
        b"ab",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not decode(
        encode(make_documents(spark, []), vocabulary), vocabulary
    ).collect()


def test_sample_data_round_trips(spark, sample_dir, in_one_go):
    def build_expected_row(row: dict) -> tuple:
        ids = in_one_go(row["text"])
        texts = (" ".join(map(str, ids)), row["text"])
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = map(build_expected_row, read_sample_rows(sample_dir, "documents"))
    assert_same_rows(queries.byte_pair_round_trip(spark, sample_dir), expected)
