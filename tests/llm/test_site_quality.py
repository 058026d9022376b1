from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from cartpath.llm import queries
from cartpath.llm.fitting import TextClassifier
from cartpath.llm.site_quality import (
    fit_quality_classifier,
    filter_by_quality,
    score_quality,
    url_site,
)
from cartpath.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    prose,
    read_sample_rows,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_classifier_predicts_held_out_sample_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_quality_classifier(
        docs, labels.filter("doc_id % 2 = 0"), max_documents=150
    )
    predictions = dict(
        score_quality(docs, classifier, **queries.document_sites())
        .select("doc_id", "kept")
        .collect()
    )
    held_out = [
        row for row in read_sample_rows(sample_dir, "labels") if row["doc_id"] % 2
    ]
    assert sum(classifier.class_sizes) == 150
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in held_out])
        >= 0.98
    )


def test_large_sites_override_borderline_scores_and_small_sites_shrink_to_prior(spark):
    def parse_log_odds(texts):
        return np.array(texts.to_pylist(), float)[:, None]

    stub_classifier = TextClassifier(
        parse_log_odds, (False, True), (1, 1), np.array([[0, 1]]), np.zeros(2)
    )
    sites = {
        "good.example/news": ["6"] * 80,
        "good.example/blog": ["6"] * 80,
        "good.example/spam": ["-6"] * 20,
        "bad.example/a": ["-6"] * 70,
        "bad.example/b": ["-6"] * 70,
        "tiny.example/a": ["-6"],
    }
    rows = [
        (None, text, f"https://{site}/page")
        for site, texts in sites.items()
        for text in texts
    ]
    cases = [("-1", "good.example/news"), ("1", "good.example/spam")]
    cases += [("1", "BAD.example/new"), ("14", "bad.example/a")]
    rows += [
        (doc_id, text, f"http://{site}/x?y")
        for doc_id, (text, site) in enumerate(cases)
    ]

    scored = score_quality(
        make_documents(spark, rows, ", url string"), stub_classifier, **url_site()
    ).collect()

    assert {row.doc_id: row.kept for row in scored if row.doc_id is not None} == {
        0: True,
        1: False,
        2: False,
        3: True,
    }
    host_quality = {row.host: row.host_quality for row in scored}
    assert (
        host_quality["bad.example"]
        < 0.05
        < 0.2
        < host_quality["tiny.example"]
        < 0.5
        < host_quality["good.example"]
    )


def test_edge_case_rows_are_scored_and_filtered_consistently(spark):
    train_rows = [
        (n, prose(n, 10 + 4 * n) if n % 3 else junk(n, 10 + 4 * n)) for n in range(60)
    ]
    rows = [*train_rows, *EDGE_CASE_ROWS, (2001, junk(1, 80)), (None, junk(2, 80))]
    urls = (None, "not a url", "http://a.example/")
    docs = make_documents(
        spark, [(*row, urls[n % 3]) for n, row in enumerate(rows)], ", url string"
    )
    labels = create_local_dataframe(
        spark,
        [*((n, int(n % 3 > 0)) for n in range(60)), (None, 1), (1, None), (1, 1)],
        LABELS_SCHEMA,
    )
    classifier = fit_quality_classifier(docs, labels)

    scored = score_quality(docs, classifier, **url_site()).collect()
    filtered = filter_by_quality(docs, classifier, **url_site())

    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.quality <= 1 for row in scored)
    assert filtered.dtypes == docs.dtypes
    filtered = filtered.collect()
    assert Counter(row.doc_id for row in filtered) == Counter(
        row.doc_id for row in scored if row.kept
    )
    assert all(
        split_words(row.text) and "$$$" not in row.text and "!!" not in row.text
        for row in filtered
    )
    assert Counter({1006: 1, 2000: 2, 2001: 2, None: 1}) <= Counter(
        row.doc_id for row in filtered
    )


def test_handles_empty_labels_and_empty_input(spark):
    docs = make_documents(spark, [(1, junk(1, 50)), (2, " ")])
    site_columns = {"host": lit(None), "path": lit(None)}
    untrained = fit_quality_classifier(
        docs, create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert dict(
        score_quality(docs, untrained, **site_columns)
        .select("doc_id", "quality")
        .collect()
    ) == {1: 0.5, 2: 0.0}
    assert filter_by_quality(
        make_documents(spark, []), untrained, **site_columns
    ).isEmpty()
