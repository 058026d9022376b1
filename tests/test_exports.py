"""Tests for ingesting CSV exports from a directory. The malformed lines are synthetic."""

import gzip
from itertools import product

import pytest

from cartpath.plans.ingest import FILE_AUDIT, RAW_EVENTS, REJECTED_LINES, ingest_exports
from cartpath.sources.exports import file_audit, read_exports, unpack_exports
from cartpath.sources.inputs import EXPORT_LINES
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows
from tests.shops import (
    EDGE_CASE_BRANDS,
    EDGE_CASE_CATEGORY_CODES,
    Event,
    csv_line,
    make_event,
)

HEADER = csv_line(Event._fields)
VIEW_EVENT = make_event("10-06 00:30", "view")


def test_events_round_trip_across_csv_layouts(store, tmp_path, settings):
    category_brand_pairs = product(EDGE_CASE_CATEGORY_CODES, EDGE_CASE_BRANDS)
    events = [
        VIEW_EVENT._replace(category_code=code or None, brand=brand or None)
        for code, brand in category_brand_pairs
    ]
    csv_rows = [Event._fields, *events]
    (tmp_path / "a b+c.csv").write_text(
        "\r\n".join(map(csv_line, csv_rows)), encoding="utf-8-sig"
    )
    (tmp_path / "turned.csv.gz").write_bytes(
        gzip.compress("\n".join(csv_line(row[::-1]) for row in csv_rows).encode())
    )
    (tmp_path / "notes.txt").write_text("not an export")
    settings("spark.sql.files.maxPartitionBytes", 1000)

    ingest_exports(store, str(tmp_path))

    expected = [
        (file_name, *row)
        for file_name in ("a b+c.csv", "turned.csv.gz")
        for row in events
    ]
    assert_same_rows(store.read(RAW_EVENTS), expected)
    assert store.read(REJECTED_LINES).isEmpty()


def test_malformed_lines_are_quarantined_with_reason_without_affecting_valid_lines(
    store, tmp_path
):
    valid_line = csv_line(VIEW_EVENT)
    unclosed_quote = valid_line.replace("lumo", '"lumo')
    missing_price = valid_line.replace("20.0", "")
    (tmp_path / "shop.csv").write_text(
        "\n".join(
            [
                HEADER,
                unclosed_quote,
                valid_line,
                "",
                HEADER,
                missing_price,
                missing_price,
                valid_line,
            ]
        )
    )

    ingest_exports(store, str(tmp_path))

    assert_same_rows(store.read(RAW_EVENTS), [("shop.csv", *VIEW_EVENT)] * 2)
    assert_same_rows(
        store.read(REJECTED_LINES).drop("file_name"),
        [
            (unclosed_quote, "wrong_shape", 1),
            (HEADER, "bad_value", 1),
            (missing_price, "bad_value", 2),
        ],
    )
    assert_same_rows(
        store.read(FILE_AUDIT), [("shop.csv", 6, 2, 1, 3), (None, 6, 2, 1, 3)]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_export_is_split_into_parts_and_audited_as_one_file(spark, tmp_path):
    lines = [
        (line_number, "long.csv", csv_line(VIEW_EVENT) if line_number else HEADER)
        for line_number in range(101)
    ]
    unpack_exports(
        create_local_dataframe(spark, lines, EXPORT_LINES.ddl),
        str(tmp_path / "files"),
        lines_per_part=20,
    )

    assert len(list(tmp_path.glob("files/*/part=*"))) == 6
    audit_df = file_audit(read_exports(spark, str(tmp_path / "files")))
    assert_same_rows(audit_df, [("long.csv", 100, 100, 0, 0), (None, 100, 100, 0, 0)])
