from collections import Counter

import numpy as np
import pytest

from cartpath.llm import queries
from cartpath.llm.mixing import fit_domain_classifier, fit_mixture, resample
from cartpath.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    read_sample_rows,
    split_words,
)

DIALECTS = ["north"] * 60 + ["south"] * 20
SINGLE_DIALECT_ROWS = [
    (doc_id, prose(doc_id, 40 + doc_id, dialect))
    for doc_id, dialect in enumerate(DIALECTS)
]
MIXED_DIALECT_ROWS = [
    (100 + n, f"{prose(n, n, 'north')} {prose(n, 80 - n, 'south')}")
    for n in range(20, 60, 2)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        *enumerate(DIALECTS),
        (0, "north"),
        (None, "west"),
        (1, None),
        (777, "west"),
    ]
    return fit_domain_classifier(
        make_documents(spark, SINGLE_DIALECT_ROWS),
        create_local_dataframe(spark, labels, "doc_id bigint, domain string"),
    )


def expected_tokens(rates) -> dict[str, float]:
    return {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rates)
        for domain in rates[0].posteriors
    }


def test_sample_mixture_matches_target_language_weights(spark, sample_dir):
    rates = queries.mixture_rates(spark, sample_dir).collect()
    n_tokens = sum(row.n_tokens for row in rates)
    shares = {
        language: tokens / n_tokens
        for language, tokens in expected_tokens(rates).items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=1e-3)

    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    labelled_ids = {row["doc_id"] for row in read_sample_rows(sample_dir, "labels")}
    assert len(rates) == len(languages)
    assert (
        np.mean(
            [
                row.posteriors[languages[row.doc_id]] > 0.5
                for row in rates
                if row.doc_id not in labelled_ids
            ]
        )
        > 0.95
    )


def test_mixed_domain_and_edge_case_rows_are_weighted_and_resampled(spark, classifier):
    rows = [*SINGLE_DIALECT_ROWS, *MIXED_DIALECT_ROWS, *EDGE_CASE_ROWS]
    docs = make_documents(spark, rows)
    mixture = fit_mixture(docs, classifier, {"north": 9, "south": 1, "unseen": 5})
    rates = mixture.rates.collect()

    assert Counter((row.doc_id, row.n_tokens) for row in rates) == Counter(
        (i, len(split_words(text))) for i, text in rows
    )
    n_tokens = sum(row.n_tokens for row in rates)
    assert mixture.meets_targets
    target_tokens = {"north": 0.9 * n_tokens, "south": 0.1 * n_tokens}
    assert expected_tokens(rates) == pytest.approx(target_tokens, abs=n_tokens / 1e3)
    assert any(
        0.1 < row.posteriors["south"] < 0.9
        for row in rates
        if 100 <= (row.doc_id or 0) < 200
    )
    assert all(row.rate >= 0 and abs(row.n_copies - row.rate) < 1 for row in rates)
    assert {row.rate for row in rates if not row.n_tokens} == {1.0}

    resampled = resample(docs, mixture)
    assert resampled.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in resampled.collect()) == Counter(
        r.doc_id for r in rates for _ in range(r.n_copies)
    )


def test_infeasible_target_returns_least_squares_optimum(spark, classifier):
    mixture = fit_mixture(
        make_documents(spark, SINGLE_DIALECT_ROWS),
        classifier,
        {"north": 1, "south": 9},
        max_rate=2,
    )
    rates = {row.doc_id: row.rate for row in mixture.rates.collect()}
    assert not mixture.meets_targets
    assert {rates[doc_id] for doc_id in range(60, 80)} == {2.0}
    assert mixture.expected_tokens["north"] == pytest.approx(
        mixture.target_tokens["north"], rel=0.02
    )


def test_handles_empty_inputs_and_rejects_negative_weights(spark, classifier):
    empty_docs = make_documents(spark, [])
    assert resample(
        empty_docs, fit_mixture(empty_docs, classifier, {"north": 1})
    ).isEmpty()

    docs = make_documents(spark, SINGLE_DIALECT_ROWS[:3])
    untrained = fit_domain_classifier(
        docs, create_local_dataframe(spark, [], "doc_id bigint, domain string")
    )
    assert [
        row.rate for row in fit_mixture(docs, untrained, {"north": 1}).rates.collect()
    ] == [1.0] * 3
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(docs, classifier, {"north": -1})
