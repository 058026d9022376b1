"""Read and write WARC 1.1 archives (ISO 28500) as a table of chunks, so no record has to fit in memory.

A record has one row per zero-based `chunk_no`, each with up to `CHUNK_BYTES` of its payload and a copy of
its headers. A record without a payload is one row with an empty chunk. The writer and reader stream chunks
through a running SHA-1, whose final value must match the digest declared in the headers.

Each record is written as a separate gzip member, so standard tools can index the archive and seek within it.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    lpad,
    md5,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartpath.llm import shards
from cartpath.llm.batches import slice_batches
from cartpath.operators.joins import salted_join, union_by_name
from cartpath.sources import files
from cartpath.sources.literals import create_local_dataframe
from cartpath.sources.scratch import materialize

CHUNK_BYTES = 65_536

# Maps column names to WARC headers. Page-ID is an extension specific to this library.
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "page_id": "Page-ID",
}

# `payload_bytes` is the size stored in the record itself (0 for a revisit). `payload_sha1` is the declared hex
# digest; `running_sha1` is the digest of the payload up to the end of this chunk.
CHUNK_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64() if name == "page_id" else pa.string())
            for name in _HEADERS
        ),
        ("http_head", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_sha1", pa.string()),
        ("chunk_no", pa.int64()),
        ("chunk", pa.binary()),
        ("running_sha1", pa.string()),
        ("is_last", pa.bool_()),
    ]
)

_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Longer headers are assumed to indicate a corrupt archive.
_MAX_HEAD_BYTES = 2**24
_BYTES_PER_BATCH = 2**21


def pages_to_records(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each row of `pages` (`page_id`, `url`, `html`) to a chunked WARC record for `write_archives`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest `page_id` (nulls last, ties
    broken by URL) becomes the response, and the rest, including exact duplicate rows, become revisits of it.
    Null HTML is treated as empty, a null URL becomes `about:blank`, and line breaks in URLs are percent-encoded.
    Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    normalized = pages.select(
        col("page_id").cast("bigint"),
        coalesce(url, lit("about:blank")).alias("url"),
        payload.alias("payload"),
    )
    should_dedup = F.length("payload") >= min_revisit_bytes
    # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    hashed = normalized.where(should_dedup).withColumn("content", sha2("payload", 256))
    sort_keys = (col("page_id").isNull(), "page_id", "url")
    response_id = _record_id(md5(concat("content", lit(uuid.uuid4().hex))))
    random_id = format_string("<urn:uuid:%s>", expr("uuid()"))
    metadata = {"n_bytes": F.length("payload"), "payload_sha1": F.sha1("payload")}

    originals = hashed.groupBy("content").agg(
        F.min(struct(*sort_keys, "payload")).alias("first")
    )
    originals = originals.select(
        "first.page_id", "first.url", "first.payload", response_id.alias("record_id")
    )
    small_pages = (
        [normalized.where(~should_dedup).withColumn("record_id", random_id)]
        if min_revisit_bytes
        else []
    )
    responses = union_by_name((originals, *small_pages)).withColumns(
        {**metadata, "record_type": lit("response")}
    )

    page_index = materialize(
        hashed.withColumns({**metadata, "record_id": random_id}).drop("payload")
    )
    content_groups = page_index.groupBy("content").agg(
        F.min(struct(*sort_keys, "record_id"))["record_id"].alias("first_id"),
        count("*").alias("n_pages"),
    )
    revisits = salted_join(
        page_index, content_groups.where(col("n_pages") > 1), ["content"], "record_id"
    )
    revisits = revisits.where(col("record_id") != col("first_id")).withColumns(
        {"record_type": lit("revisit"), "refers_to": response_id, "payload": lit(b"")}
    )

    last_chunk_no = floor(greatest(F.length("payload") - 1, lit(0)) / chunk_bytes).cast(
        "int"
    )
    chunks = transform(
        sequence(lit(0), last_chunk_no),
        lambda i: substring("payload", i * chunk_bytes + 1, chunk_bytes),
    )
    return union_by_name((responses, revisits)).select(
        "record_id",
        "record_type",
        lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "url",
        "refers_to",
        lit(_HTTP_RESPONSE).alias("content_type"),
        "page_id",
        format_string(_HTTP_HEAD, "n_bytes").cast("binary").alias("http_head"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        "payload_sha1",
        posexplode(chunks).alias("chunk_no", "chunk"),
    )


def sort_record_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition and sort stored or shuffled chunks into the order `write_archives` requires."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Write each non-empty partition as one archive in a new `folder`, and return the manifest.

    Each record's chunks must be contiguous and in order, as returned by `pages_to_records` and `read_archives`.
    The job fails if a record's chunks do not match its declared size and digest.
    """
    folder = files.qualify_path(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "chunk")
        )
        if first := next(rows, None):
            name, n_records = shards.shard_name(".warc.gz"), 0
            with shards.created(folder, name) as file:
                for n_records, (_, record) in enumerate(
                    groupby(chain([first], rows), itemgetter("record_id")), 1
                ):
                    compressor = zlib.compressobj(compression_level, wbits=31)
                    for part in _serialize_record(record):
                        file.write(compressor.compress(part))
                    file.write(compressor.flush())
            yield pa.record_batch({"name": [name], "n_records": [n_records]})

    return shards.write_manifest(
        chunks.mapInArrow(write_partition, "name string, n_records bigint"), folder
    )


def read_archives(
    spark: SparkSession, source: str | Iterable[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a `write_archives` folder, or a list of gzipped or plain WARC files, into `CHUNK_SCHEMA` rows.

    Each task streams one archive. The job fails on a truncated record or a payload SHA-1 mismatch.
    """
    if isinstance(source, str):
        path = concat(lit(f"{files.qualify_path(spark, source)}/"), "name")
        archives = shards.read_manifest(spark, source).select(path.alias("name"))
    else:
        archives = create_local_dataframe(
            spark, ([files.qualify_path(spark, path)] for path in source), "name string"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with shards.open_input_file(path) as file:
                raw = (
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if path.endswith(".gz")
                    else file
                )
                yield from _to_record_batches(
                    _iter_chunk_rows(io.BufferedReader(raw, 2**16), chunk_bytes)
                )

    return shards.repartition_by_shard(archives).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from `read_archives`, resolving each revisit to the response it refers to.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload as read. A revisit takes both from
    its response, and `refers_to` is that response's `page_id`; all three are null if the response is not in `chunks`.
    """
    last_chunks = chunks.where("is_last")
    records = materialize(
        last_chunks.select(*_HEADERS, "payload_bytes", "running_sha1").drop(
            "date", "content_type"
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).drop("refers_to")
    targets = originals.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        "payload_bytes",
        "running_sha1",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "running_sha1")
    return union_by_name(
        (originals, salted_join(revisits, targets, ["refers_to"], "record_id", "left"))
    ).select(
        "page_id",
        "payload_bytes",
        _base32(col("running_sha1")).alias("payload_digest"),
        "record_type",
        col("original").alias("refers_to"),
        "url",
    )


def _record_id(hex_digest: Column) -> Column:
    """Format a hex digest as a name-based UUID URN, in the angle brackets WARC requires."""
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, mapping every 10 hex digits to 8 characters."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _serialize_record(rows: Iterator[dict]) -> Iterator[bytes]:
    """Yield the serialized headers, payload chunks and terminator of one record."""
    first = next(rows)
    http_head = first["http_head"] or b""
    expected_sha1 = first["payload_sha1"]
    headers = {header: first[column] for column, header in _HEADERS.items()}
    headers["WARC-Profile"] = (
        _REVISIT_PROFILE if first["record_type"] == "revisit" else None
    )
    headers["WARC-Payload-Digest"] = (
        expected_sha1
        and f"sha1:{base64.b32encode(bytes.fromhex(expected_sha1)).decode()}"
    )
    headers["Content-Length"] = len(http_head) + first["payload_bytes"]
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    yield f"WARC/1.1\r\n{lines}\r\n".encode() + http_head

    digest, n_bytes = hashlib.sha1(), 0
    for chunk_no, row in enumerate(chain([first], rows)):
        if row["chunk_no"] != chunk_no:
            raise ValueError(
                f"chunk {chunk_no} of record {first['record_id']} is missing or out of order"
            )
        digest.update(row["chunk"])
        n_bytes += len(row["chunk"])
        yield row["chunk"]
    _verify_payload(first, n_bytes, digest.hexdigest())
    yield b"\r\n\r\n"


def _verify_payload(record: dict, n_bytes: int, sha1: str) -> None:
    is_digest_valid = record["record_type"] == "revisit" or record["payload_sha1"] in (
        None,
        sha1,
    )
    if n_bytes != record["payload_bytes"] or not is_digest_valid:
        raise ValueError(
            f"the payload of record {record['record_id']} lacks its declared size or digest"
        )


def _iter_chunk_rows(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    while version := stream.readline(16):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a WARC record, found {version!r}")
        record = _read_record_headers(stream)
        digest, n_bytes = hashlib.sha1(), 0
        offsets = range(0, max(record["payload_bytes"], 1), chunk_bytes)
        for i, offset in enumerate(offsets):
            chunk = stream.read(min(chunk_bytes, record["payload_bytes"] - offset))
            digest.update(chunk)
            n_bytes += len(chunk)
            is_last = offset == offsets[-1] or len(chunk) < chunk_bytes
            if is_last:
                _verify_payload(record, n_bytes, digest.hexdigest())
            yield {
                **record,
                "chunk_no": i,
                "chunk": chunk,
                "running_sha1": digest.hexdigest(),
                "is_last": is_last,
            }


def _read_record_headers(stream: io.BufferedReader) -> dict:
    """Read a record's WARC and HTTP headers, leaving the stream at the start of the payload."""
    unfolded = (
        _read_until_blank_line(stream, _MAX_HEAD_BYTES)
        .replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
    )
    fields = (
        line.partition(":") for line in unfolded.decode(errors="replace").split("\n")
    )
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"record {headers.get('warc-record-id')} lacks its length")
    record = {
        column: headers.get(header.lower()) for column, header in _HEADERS.items()
    }
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    length = int(headers["content-length"])
    is_http = (record["content_type"] or "").startswith("application/http")
    http_head = (
        _read_until_blank_line(stream, min(length, _MAX_HEAD_BYTES)) if is_http else b""
    )
    algorithm, _, value = headers.get("warc-payload-digest", "").lower().partition(":")
    sha1 = (
        None
        if algorithm != "sha1"
        else value if len(value) == 40 else base64.b32decode(value, True).hex()
    )
    return {
        **record,
        "http_head": http_head,
        "payload_bytes": length - len(http_head),
        "payload_sha1": sha1,
    }


def _read_until_blank_line(stream: io.BufferedReader, limit: int) -> bytes:
    buffer = bytearray()
    while line := stream.readline(limit - len(buffer)):
        buffer += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(buffer)


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row["chunk"]) + len(row["http_head"]) + 512
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
