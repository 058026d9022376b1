import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from cartpath import definitions
from cartpath.llm import queries
from cartpath.llm.exact_copies import CopyIndex, drop_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, split_words

WHITESPACE_VARIANT_ROWS = [
    (5, "a b"),
    (3, "ab"),
    (8, "a\v\fb"),
    (7, " a\tb"),
    (None, "a\r\nb"),
    (4, "a b"),
    (6, "A b"),
]


def reference_duplicate_groups(rows) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(split_words(row[1]))].append(row)
    return list(groups.values())


def reference_dedup_results(rows) -> list[tuple]:
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256("".join(split_words(text)).encode()).hexdigest(),
        )
        for group in reference_duplicate_groups(rows)
        for rank, (doc_id, text) in enumerate(group)
    ]


@pytest.mark.parametrize(
    "rows",
    [[*WHITESPACE_VARIANT_ROWS, *EDGE_CASE_ROWS], []],
    ids=["odd rows", "no rows"],
)
def test_keeps_one_row_per_duplicate_group(spark, rows):
    docs = make_documents(spark, rows)
    index = CopyIndex.of(docs)
    assert_same_rows(
        index.verdicts().drop("class_id", "n_chars"), reference_dedup_results(rows)
    )
    for deduplicated in (index.kept(), drop_exact_duplicates(docs)):
        assert deduplicated.dtypes == docs.dtypes
        assert_same_rows(
            deduplicated.select("doc_id", "text"),
            (group[0] for group in reference_duplicate_groups(rows)),
        )


def test_state_survives_restarts_and_crashes_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise InterruptedError

    # With a one-byte digest, most of these texts have a hash collision.
    first_batch = [(1000 + n, f"text {n}") for n in range(400)]
    second_batch = [(n, f"text  {n % 500}") for n in range(300, 1000)]
    CopyIndex(spark, tmp_path, digest_bytes=1).add(make_documents(spark, first_batch))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CopyIndex, "_variants", simulate_crash)
        CopyIndex(spark, tmp_path, digest_bytes=1).add(
            make_documents(spark, second_batch)
        )

    index = CopyIndex(spark, tmp_path, digest_bytes=1)
    index.catch_up()

    dedup_results = index.verdicts().collect()
    assert_same_rows(
        (row[:5] for row in dedup_results),
        reference_dedup_results(first_batch + second_batch),
    )
    assert all(
        row.class_id == 1000 + row.doc_id % 500
        for row in dedup_results
        if row.doc_id % 500 < 400
    )
    assert list(tmp_path.glob("state/state/0/*/2.changelog"))


def test_sample_data_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(definitions.statement("exact_copy_groups")).fetchall()
    assert_same_rows(queries.exact_copy_groups(spark, sample_dir), expected)
