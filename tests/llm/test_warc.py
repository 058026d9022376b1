import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import desc

from cartpath.llm import queries, warc
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, read_sample_rows, with_conflicting_columns

# Synthetic pages, including two values that attempt WARC header injection.
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in EDGE_CASE_ROWS
    ),
    *((page_id, None, "<p>the same</p>") for page_id in (None, 9, 5, 5, 7)),
    (
        10,
        "https://example.org/é\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (11, "", "y" * 2000),
]


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "page_id bigint, url string, html string"
        ).coalesce(3)
    )


def reference_catalogue(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    return records


@pytest.mark.parametrize(
    ("rows", "min_revisit_bytes"), [(PAGES, 0), (PAGES, 16), ([], 0)]
)
def test_duplicate_payloads_become_revisit_records(
    spark, tmp_path, rows, min_revisit_bytes
):
    warc.write_archives(
        warc.pages_to_records(
            make_pages(spark, rows), min_revisit_bytes, chunk_bytes=1000
        ),
        str(tmp_path),
    )
    record_index = warc.build_record_index(
        warc.read_archives(spark, str(tmp_path), chunk_bytes=500)
    )
    assert_same_rows(
        record_index.drop("url"), reference_catalogue(rows, min_revisit_bytes)
    )


def test_large_record_is_chunked_and_written_as_single_gzip_member(spark, tmp_path):
    html = "é" * 5000 + "end"
    chunks = warc.pages_to_records(
        make_pages(spark, [(1, "https://example.org/", html)]), chunk_bytes=999
    )
    warc.write_archives(
        warc.sort_record_chunks(chunks.orderBy(desc("chunk_no"))), str(tmp_path)
    )

    (archive,) = tmp_path.glob("*.warc.gz")
    header, block = zlib.decompress(archive.read_bytes(), wbits=31).split(
        b"\r\n\r\n", 1
    )
    assert re.match(
        rb"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\nWARC-Type: response\r\n",
        header,
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n%s\r\n\r\n" % html.encode()
    )

    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(archive.read_bytes())
    loaded_chunks = warc.read_archives(spark, str(tmp_path), chunk_bytes=4096)
    payload = html.encode()
    digests = [hashlib.sha1(payload[: 4096 * n]).hexdigest() for n in (1, 2, 3)]
    assert_same_rows(
        loaded_chunks.select("chunk_no", "chunk", "running_sha1", "is_last"),
        [(n, payload[4096 * n :][:4096], digests[n], n == 2) for n in range(3)],
    )
    with pytest.raises(PythonException, match="chunk 1 .* is missing"):
        warc.write_archives(loaded_chunks.filter("chunk_no != 1"), f"{tmp_path}/copy")


def test_reads_external_archives_and_rejects_corrupt_ones(spark, tmp_path):
    # Synthetic archives: one valid, one with a modified payload and one truncated.
    digest = b"WARC-Payload-Digest: sha1:" + hashlib.sha1(b"hello").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\n%s\r\ncontent-length: 5\r\n\r\n"
        % digest
    )
    (tmp_path / "plain.warc").write_bytes((header + b"hello\r\n\r\n") * 2)
    (tmp_path / "altered.warc.gz").write_bytes(gzip.compress(header + b"jello\r\n\r\n"))
    (tmp_path / "cut.warc").write_bytes(header + b"he")

    actual = warc.read_archives(spark, [f"{tmp_path}/plain.warc"]).select(
        "record_type", "chunk"
    )
    assert_same_rows(actual, [("resource", b"hello")] * 2)
    for name in ("altered.warc.gz", "cut.warc"):
        with pytest.raises(PythonException, match="declared size or digest"):
            warc.read_archives(spark, [f"{tmp_path}/{name}"]).collect()


def test_sample_round_trips(spark, sample_dir):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_sample_rows(sample_dir, "pages")
    ]
    urls = {page_id: url for page_id, url, _ in rows}
    expected = [(*record, urls[record[0]]) for record in reference_catalogue(rows)]
    assert_same_rows(queries.archive_round_trip(spark, sample_dir), expected)
