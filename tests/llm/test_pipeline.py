from collections import Counter

import pytest

import corpus_pipeline
from cartpath.llm import byte_pairs, queries
from cartpath.sources.literals import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, junk, prose

LANGUAGES = {"north": "en", "south": "de"}
DIALECTS = ["north"] * 40 + ["south"] * 20


def write_corpus(spark, output_dir, rows, labels) -> str:
    rows = [
        (n, text, lang, None if n is None else "web", len(text) if text else None)
        for n, text, lang in rows
    ]
    make_documents(
        spark, rows, ", lang string, source string, n_chars bigint"
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, quality int").coalesce(
        1
    ).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_filters_deduplicates_resamples_and_encodes(spark, tmp_path):
    rows = [
        (n, prose(n, 300, dialect), LANGUAGES[dialect])
        for n, dialect in enumerate(DIALECTS)
    ]
    rows += [(n, junk(n, 100), "en") for n in range(100, 120)]
    rows += [
        (200, rows[50][1].replace(" ", "  "), "de"),
        (201, f"{rows[51][1]} zuña", "de"),
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, *_ in rows[:80] if doc_id % 5]

    encoded = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, labels))

    decoded_rows = byte_pairs.decode(
        encoded, queries.load_bpe_vocabulary(spark)
    ).collect()
    assert {(row.doc_id, row.decoded.decode()) for row in decoded_rows} <= {
        row[:2] for row in rows
    }
    copy_counts = Counter(row.doc_id for row in decoded_rows)
    assert copy_counts.keys().isdisjoint([*range(100, 120), 1000, 1001, 1002, 50, 201])
    assert all(
        copy_counts[doc_id] >= 2 for doc_id in (*range(40, 50), 200, *range(51, 60))
    )
    assert {copy_counts[doc_id] for doc_id in range(40)} == {0, 1}


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
