"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member. The Parquet table ``index``, stored alongside the archives,
holds each record's file, offset, length, URL and digest. Callers filter the index like any other
table, and only the selected byte ranges are fetched, with nearby records coalesced into one read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from firmlake.llm import files
from firmlake.llm.arrays import rebatch_by_bytes
from firmlake.llm.frames import typed_column, require_positive
from firmlake.operators.skew import measure_key_skew, salted_join
from firmlake.sources.folders import qualify_path

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("record_id", pa.string()),
    ("refers_to", pa.string()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, ("date", pa.string()), ("payload", pa.binary())]
)

# The WARC standard's profile URI for revisits deduplicated by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_INDEX_ROWS_PER_BATCH = 4096


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new ``folder`` and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    (ID, URL) becomes the response record and the others become revisit records. Duplicate rows of
    that page are also written as responses. A null payload is written as empty, a null ID sorts
    last, and a null URL is stored as ``about:blank``. Spaces and control characters in URLs are
    percent-encoded. ``date`` defaults to the current time.
    """
    require_positive(file_bytes=file_bytes)
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    warc_date = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce(typed_column(payload_col, "binary"), lit(b""))
    page = struct(
        typed_column(id_col, "long").isNull().alias("unnumbered"),
        typed_column(id_col, "long").alias("id"),
        coalesce(typed_column(url_col, "string"), lit(_PLACEHOLDER_URL)).alias("url"),
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    hashed_pages = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in rebatch_by_bytes(batches, "payload")
        )
        entries = _write_records(
            folder, (_build_record(warc_date, **row) for row in rows), file_bytes
        )
        while chunk := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _INDEX_SCHEMA)

    (
        salted_join(
            hashed_pages.withColumn("spread", xxhash64("page")),
            originals,
            ["content"],
            "left",
        )
        .select("page", "original", "payload")
        .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{folder}/index")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one row per record with its metadata, file, offset and length."""
    return spark.read.parquet(f"{folder}/index")


def read_records(
    index_rows: DataFrame,
    folder: str,
    max_gap: int = 256 << 10,
    max_read: int = 4 << 20,
) -> DataFrame:
    """Read and parse the WARC records referenced by ``index_rows``.

    Returns page_id, url, record_type, record_id, refers_to (a record ID), payload_digest, date and
    payload (null for revisits). Records at most ``max_gap`` bytes apart are coalesced into one
    read of up to ``max_read`` bytes. A payload digest mismatch fails the job.
    """
    require_positive(max_read=max_read)
    folder = qualify_path(index_rows.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with files.open_file(folder, file_name) as archive:
                ranges = map(itemgetter("offset", "length"), file_entries)
                for start, end, members in coalesce_ranges(ranges, max_gap, max_read):
                    data = archive.read_at(end - start, start)
                    records = [
                        _parse_record(data[offset - start : offset - start + size])
                        for offset, size in members
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    # Index rows are much smaller than their records, so Spark would create too few partitions.
    num_reads = (index_rows.agg(F.sum("length")).first()[0] or 0) // max_read + 1
    num_partitions = max(
        min(num_reads, index_rows.sparkSession.sparkContext.defaultParallelism),
        num_reads // 32,
    )
    return (
        index_rows.select("file", "offset", "length")
        .repartition(num_partitions, "file", floor(col("offset") / max_read))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read records like ``read_records``, resolving each revisit to its response's payload.

    The response need not be in ``index_rows``. ``original_id`` holds its page ID, and is null for
    response records. Each response is fetched once for all its revisits, and the join is salted to
    handle skew from very common payloads.
    """
    revisits = index_rows.where("refers_to IS NOT NULL")
    referenced_ids = revisits.selectExpr("refers_to AS record_id").distinct()
    referenced_entries = read_index(index_rows.sparkSession, folder).join(
        referenced_ids, "record_id", "left_semi"
    )
    originals = read_records(
        referenced_entries.dropDuplicates(["record_id"]), folder
    ).selectExpr("record_id AS refers_to", "payload", "page_id AS original_id")
    unresolved = read_records(revisits, folder).drop("payload")
    join_keys = ["refers_to"]
    resolved = salted_join(
        unresolved, originals, join_keys, "left", measure_key_skew(revisits, join_keys)
    )
    responses = read_records(index_rows.where("refers_to IS NULL"), folder)
    return responses.unionByName(resolved, allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Merge sorted (offset, length) ranges into reads, yielding (start, end, member ranges)."""
    start, end, members = 0, 0, []
    for offset, length in ranges:
        if members and (offset - end > max_gap or offset + length - start > max_read):
            yield start, end, members
            members = []
        if not members:
            start = end = offset
        end = max(end, offset + length)
        members.append((offset, length))
    if members:
        yield start, end, members


def _write_records(
    folder: str, records: Iterator[tuple[dict, bytes]], file_bytes: int
) -> Iterator[dict]:
    """Write records and yield their index rows, rolling over to a new file at ``file_bytes``."""
    for first_record in records:
        file_name = files.unique_file_name(".warc.gz")
        offset = 0
        with files.create(folder, file_name) as archive:
            for headers, block in chain([first_record], records):
                lines = [
                    "WARC/1.1",
                    *(f"{field}: {value}" for field, value in headers.items()),
                ]
                record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
                compressor = zlib.compressobj(level=3, wbits=_GZIP_WBITS)
                length = archive.write(compressor.compress(record) + compressor.flush())
                yield _extract_metadata(headers) | {
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _build_record(
    date: str, page: dict, original: dict | None, payload: bytes
) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""
    digest = _digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if page["id"] is not None:
        headers["Page-ID"] = page["id"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d" % len(payload) + _BLANK_LINE
    if original in (None, page):
        block += payload
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return headers, block


def _parse_record(member: bytes) -> dict:
    header_bytes, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    record = _extract_metadata(headers) | {"date": headers["WARC-Date"]}
    if record["record_type"] == "response":
        record["payload"] = body[: int(headers["Content-Length"])].partition(
            _BLANK_LINE
        )[2]
        if _digest(record["payload"]) != record["payload_digest"]:
            raise ValueError(
                f"the payload of {record['record_id']} contradicts its digest"
            )
    return record


def _extract_metadata(headers: dict) -> dict:
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": headers.get("WARC-Refers-To"),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(date: str, page: dict, digest: str) -> str:
    """Build a deterministic record ID that other tasks can recompute when writing revisits."""
    name = f"{date} {page['id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
