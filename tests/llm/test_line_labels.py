from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartpath.llm import queries
from cartpath.llm.line_labels import (
    LineCRF,
    fit_linear_chain_crf,
    fit_line_crf,
    label_lines,
)
from cartpath.llm.lines import compute_line_stats
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    prose,
    read_sample_rows,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_base_row(doc_id: int | None, text: str | None) -> tuple:
    counts = reference_counts(text)
    return doc_id, *counts, counts[0] < 50 or 100 * counts[-1] > 50 * counts[0]


def score(crf: LineCRF, features: np.ndarray, labels) -> float:
    transition_score = sum(crf.transitions[int(a), int(b)] for a, b in pairwise(labels))
    return np.dot(labels, features @ crf.weights) + transition_score


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "é#", "\n", "a\n", "\r", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_line_stats_match_reference_counts(texts):
    totals = compute_line_stats(pa.array(["before", *texts]).slice(1)).totals()
    assert list(zip(*(totals[name] for name in COUNT_COLUMNS))) == [
        reference_counts(text) for text in texts
    ]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 3, 10])
    for _ in range(20):
        crf, features = LineCRF(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(10, 3))
        best_paths = [
            max(
                product([False, True], repeat=end - start),
                key=lambda path: score(crf, features[start:end], path),
            )
            for start, end in pairwise(offsets)
        ]
        assert tuple(crf.decode(features, offsets)) == sum(best_paths, ())


def test_training_maximises_regularised_log_likelihood():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 6, 12])
    features = rng.normal(size=(12, 2))
    labels = rng.integers(2, size=12)

    def objective(params: np.ndarray) -> float:
        crf = LineCRF(params[:2], params[2:].reshape(2, 2))
        total = -(params @ params) / 2
        for start, end in pairwise(offsets):
            path_scores = [
                score(crf, features[start:end], path)
                for path in product([0, 1], repeat=end - start)
            ]
            total += score(
                crf, features[start:end], labels[start:end]
            ) - np.logaddexp.reduce(path_scores)
        return total

    crf = fit_linear_chain_crf(features, labels, offsets, penalty=1)
    fitted = np.concatenate([crf.weights, crf.transitions.ravel()])
    assert all(
        objective(fitted + step) < objective(fitted)
        for step in 0.02 * np.vstack([np.eye(6), -np.eye(6)])
    )


def test_sample_counts_match_reference_and_held_out_predictions_are_accurate(
    spark, sample_dir
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    crf = fit_line_crf(docs, labels.filter("doc_id % 2 = 0"))
    rows = {row.doc_id: row for row in label_lines(docs, crf).collect()}
    expected = [
        reference_base_row(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows((row[:7] for row in rows.values()), expected)
    held_out = [
        (rows[label["doc_id"]], label)
        for label in read_sample_rows(sample_dir, "labels")
        if label["doc_id"] % 2
    ]
    assert (
        np.mean(
            [
                row.kept == (label["quality"] and not row.base_failed)
                for row, label in held_out
            ]
        )
        >= 0.99
    )


def test_keeps_documents_by_content_share_and_edge_case_counts_match_reference(spark):
    train_rows = [(n, prose(n, 200) if n % 3 else junk(n, 200)) for n in range(30)]
    labels = create_local_dataframe(
        spark, [(n, int(n % 3 > 0)) for n in range(30)], "doc_id bigint, quality int"
    )
    content, boilerplate = (
        [make_text(n, 40).replace("\n", " ") for n in range(50, 53)]
        for make_text in (prose, junk)
    )
    rows = [
        (1, "\n".join([*content, boilerplate[0]])),
        (2, "\n".join([*boilerplate, content[0]])),
        *EDGE_CASE_ROWS,
    ]

    actual = label_lines(
        make_documents(spark, rows),
        fit_line_crf(make_documents(spark, train_rows), labels),
    ).collect()

    assert_same_rows(
        (row[:7] for row in actual), (reference_base_row(*row) for row in rows)
    )
    assert [(row.kept, row.boilerplate_lines[:3]) for row in actual[:2]] == [
        (True, [3]),
        (False, [0, 1, 2]),
    ]
    assert all(row.kept != row.base_failed for row in actual[2:])


@pytest.mark.parametrize("rows", [[], [(1, junk(1, 60))]])
def test_all_lines_are_content_without_training_labels(spark, rows):
    docs = make_documents(spark, rows)
    crf = fit_line_crf(
        docs, create_local_dataframe(spark, [], "doc_id bigint, quality int")
    )
    assert [row.content_share for row in label_lines(docs, crf).collect()] == [
        1.0
    ] * len(rows)
