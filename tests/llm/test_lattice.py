import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cartpath.llm import queries
from cartpath.llm.lattice import (
    WORD_START,
    Lattice,
    UnigramModel,
    _collect_frequent_words,
    fit_piece_scores,
    score_texts,
)
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    ascii_lower,
    prose,
    read_sample_rows,
    split_words,
)

PIECES = {
    WORD_START: -2.0,
    f"{WORD_START}ka": -3.0,
    "k": -4.0,
    "a": -2.5,
    "ka": -3.5,
    "aka": -5.0,
    "ri": -3.0,
}
MODEL = UnigramModel(PIECES, -4.0, tuple(-8 - byte / 100 for byte in range(256)))


def segmentation_log_probs(text: str) -> list[float]:
    """Return the log probability of every segmentation of the text into pieces."""
    if not text:
        return [0.0]
    prefixes = {text[0]: sum(MODEL.single_bytes[byte] for byte in text[0].encode())}
    prefixes |= {
        piece: score for piece, score in PIECES.items() if text.startswith(piece)
    }
    return [
        score + suffix_score
        for prefix, score in prefixes.items()
        for suffix_score in segmentation_log_probs(text[len(prefix) :])
    ]


def reference_base_rows(rows, is_held_out) -> list[tuple]:
    tokenized = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens),
        )
        for doc_id, tokens in tokenized
    ]


@pytest.mark.parametrize(
    "word", ["k", "kakaka", "akarika", "rik\U0001f9f8aka", f"a{WORD_START}ka", "\x00ka"]
)
def test_log_marginal_sums_over_all_segmentations(word):
    assert Lattice(MODEL).log_marginal(word) == pytest.approx(
        np.logaddexp.reduce(segmentation_log_probs(WORD_START + word))
    )


def test_long_word_does_not_underflow():
    assert -3.5 * 10**5 < Lattice(MODEL).log_marginal("ka" * 10**5) < -(10**5)


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_edge_case_scores_match_reference_regardless_of_broadcast_size(
    spark, frequent_words
):
    rows = [*((n, prose(n, 50).title()) for n in range(20)), *EDGE_CASE_ROWS]
    lattice = Lattice(MODEL)
    base_rows = reference_base_rows(
        rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    scores = (
        (sum(map(lattice.log_marginal, split_words(ascii_lower(text)))) + MODEL.end)
        / math.log(10)
        for _, text in rows
    )
    assert_same_rows(
        score_texts(
            make_documents(spark, rows), MODEL, col("doc_id") % 2 == 0, frequent_words
        ),
        [(*row, score) for row, score in zip(base_rows, scores)],
    )


def test_long_frequent_word_is_broadcast_if_within_size_limit(spark):
    frequent_url = "https://example.org/" + "a" * 100
    word_counts = [("the", 900), (frequent_url, 600), ("x" * 10_000, 600), ("rare", 2)]
    words = create_local_dataframe(spark, word_counts, "word string, uses bigint")
    words = words.selectExpr("*", "1 as n_known", "0d as base_score", "0d as score")
    assert set(_collect_frequent_words(words, limit=3)["word"].to_pylist()) == {
        "the",
        frequent_url,
    }
    assert _collect_frequent_words(words, limit=2)["word"].to_pylist() == ["the"]


def test_fitted_piece_probabilities_are_normalised_and_match_smoothed_counts(
    spark, tokenizer_dir
):
    counts = create_local_dataframe(
        spark, [("the", 9000), ("cat", 900), ("dog", 0)], "word string, count bigint"
    ).coalesce(1)
    model = fit_piece_scores(counts, 100, f"{tokenizer_dir}/piece_bpe_32k.model")
    assert (
        0.999
        < np.exp([*model.pieces.values(), *model.single_bytes, model.end]).sum()
        <= 1
    )
    the_score, cat_score, dog_score = (
        model.pieces[WORD_START + word] for word in ("the", "cat", "dog")
    )
    assert (the_score - cat_score, cat_score - dog_score) == pytest.approx(
        (math.log(9000.1 / 900.1), math.log(900.1 / 0.1))
    )


def test_sample_base_scores_match_reference_and_held_out_junk_scores_low(
    spark, sample_dir, tokenizer_dir
):
    scored = queries.lattice_scores(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert_same_rows(
        (row[:6] for row in scored),
        reference_base_rows(texts.items(), lambda n: zlib.crc32(b"%d" % n) % 10 == 0),
    )
    junk_scores, clean_scores = (
        [
            row.score / row.n_tokens
            for row in scored
            if row.held_out and ("$$$" in texts[row.doc_id]) == is_junk
        ]
        for is_junk in (True, False)
    )
    assert max(junk_scores) < np.quantile(clean_scores, 0.1)


@pytest.mark.parametrize("rows", [[], [(1, "nothing to learn from")]])
def test_scoring_handles_empty_training_set(spark, tokenizer_dir, rows):
    scored = score_texts(
        make_documents(spark, rows), f"{tokenizer_dir}/piece_bpe_32k.model", lit(True)
    ).collect()
    assert_same_rows(
        (row[:6] for row in scored), reference_base_rows(rows, lambda doc_id: True)
    )
    assert all(-100 < row.score < 0 for row in scored)
