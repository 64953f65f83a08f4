import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from firmlake.llm import queries
from firmlake.llm.warc import coalesce_ranges, read_pages, read_records, write_warc
from tests.llm.corpus import (
    ODD_TEXTS,
    SCHEMAS,
    make_df,
    random_text,
    with_colliding_columns,
    write_corpus,
)

PAGE_SCHEMA = SCHEMAS["pages"]


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 5), (10, 5), (18, 2), (40, 30), (70, 30), (100, 200)]
    reads = [
        (start, end, len(group))
        for start, end, group in coalesce_ranges(ranges, 4, max_read=50)
    ]
    assert reads == [(0, 20, 4), (40, 70, 1), (70, 100, 1), (100, 300, 1)]


def test_duplicate_payloads_become_revisit_records_of_first_page(spark, tmp_path):
    # The last payload is crafted to look like a record boundary.
    payloads = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        random_text(1, 400_000),
        "\r\n\r\nWARC/1.1\r\n",
        *["hot"] * 30,
    ]
    pages = [
        (100 - n, f"http://a/{n}" if n % 7 else None, html)
        for n, html in enumerate(payloads)
    ]
    expected, original_ids = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", original_ids[payload])
            if payload in original_ids
            else ("response", None)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
        original_ids.setdefault(payload, page_id)
    data_dir = write_corpus(tmp_path, pages=pages)
    assert sorted(queries.warc_archive(spark, data_dir).collect()) == expected


def test_index_points_to_well_formed_records(spark, tmp_path):
    pages = [
        (1, "http://a/x y\r\nWARC-Type: z", "é" * 9),
        (None, None, "é" * 9),
        (3, "u", "hi"),
    ]
    pages = with_colliding_columns(
        make_df(spark, [*pages, (4, "u", "hi"), pages[0]], PAGE_SCHEMA)
    )
    date = datetime(2026, 1, 2, tzinfo=timezone.utc)
    index = write_warc(pages, str(tmp_path), min_revisit_bytes=3, date=date).collect()
    assert sorted((row.page_id or 0, row.record_type, row.url) for row in index) == [
        (0, "revisit", "about:blank"),
        *[(1, "response", "http://a/x%20y%0D%0AWARC-Type:%20z")] * 2,
        (3, "response", "u"),
        (4, "response", "u"),
    ]
    for row in index:
        gzip_member = (tmp_path / row.file).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2026-01-02T00:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages = [(n, f"http://example.org/{n}", random_text(n, 50)) for n in range(200)]
    index_df = write_warc(
        make_df(spark, pages, PAGE_SCHEMA), str(tmp_path), file_bytes=10_000
    )
    records_df = read_records(
        index_df.filter("url LIKE '%7'"), str(tmp_path), max_gap=0, max_read=2000
    )
    assert index_df.select("file").distinct().count() > 8
    assert sorted(
        (row.page_id, row.url, row.payload.decode()) for row in records_df.collect()
    ) == [page for page in pages if page[0] % 10 == 7]

    # Corrupt one record's payload so that it fails the digest check.
    entry = index_df.filter("offset = 0").first()
    record = gzip.decompress((tmp_path / entry.file).read_bytes()[: entry.length])
    size = (tmp_path / "altered").write_bytes(
        gzip.compress(record[:-5] + b"#" + record[-4:])
    )
    corrupted_df = make_df(
        spark, [("altered", 0, size)], "file string, offset long, length long"
    )
    with pytest.raises(PythonException, match="contradicts its digest"):
        read_records(corrupted_df, str(tmp_path)).collect()


def test_read_pages_resolves_revisits_to_original_payload(
    spark, tmp_path, no_broadcasts
):
    pages = [
        (n, f"http://example.com/{n}", [None, "same", f"own {n}"][n % 3])
        for n in range(9)
    ]
    archive_dir = str(tmp_path / "archive")
    index_df = write_warc(make_df(spark, pages + pages[:2], PAGE_SCHEMA), archive_dir)
    result_df = read_pages(
        with_colliding_columns(index_df.filter("page_id >= 6")), archive_dir
    )
    assert sorted(
        result_df.select("page_id", "record_type", "original_id", "payload").collect()
    ) == [
        (6, "revisit", 0, b""),
        (7, "revisit", 1, b"same"),
        (8, "response", None, b"own 8"),
    ]
