"""Tests for on-disk upload folders: all files are discovered and logged files move exactly once."""

import json
import os
from datetime import datetime, timezone
from pathlib import Path

import pytest

from firmlake import plans, streaming
from firmlake.feeds import COMPANY_FEED
from firmlake.session import settings
from firmlake.sources.lake import MAX_FILE_BYTES_SETTING, Lake
from firmlake.sources.uploads import UploadFolder
from tests.builders import row_multiset, make_company, run
from tests.failures import stopping_before_logging


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path), str(tmp_path / "lake"))


def write_uploads(folder: Path, files: dict, modified: float = 1e9) -> dict[str, bytes]:
    """Write the files, serializing non-bytes content as JSON, and return their bytes by name."""
    written = {}
    for name, content in files.items():
        written[name] = (
            content if isinstance(content, bytes) else json.dumps(content).encode()
        )
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(written[name])
        os.utime(folder / name, (0, modified))
    return written


def read_folder_files(folder) -> dict[str, bytes]:
    paths = [path for path in Path(folder).rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def test_reader_preserves_file_names_modification_times_and_content(spark, tmp_path):
    # Synthetic files: one has a byte order mark and one is not valid UTF-8.
    files = {
        "a b+%20é:_data_blocks_20260101 (1).json": b'{\r\n "duns": "1"\r\n}\n',
        "retry/_second try/x.json.gz": b"\xef\xbb\xbf[]",
        "day=1/x.json": b'"caf\xe9"',
    }
    root = tmp_path / "up loads"
    modified_at = datetime(2026, 3, 8, 2, 30)
    write_uploads(root, files, modified_at.replace(tzinfo=timezone.utc).timestamp())

    uploads_df = UploadFolder(spark, str(root)).read()

    assert set(
        row_multiset(uploads_df, "folder", "file_name", "modified_at", "content")
    ) == {
        (
            "",
            "a b+%20é:_data_blocks_20260101 (1).json",
            modified_at,
            '{\r\n "duns": "1"\r\n}\n',
        ),
        ("retry/_second try", "x.json.gz", modified_at, "[]"),
        ("day=1", "x.json", modified_at, '"caf\N{REPLACEMENT CHARACTER}"'),
    }
    assert len(row_multiset(uploads_df, "upload_id")) == 3


@pytest.mark.parametrize("job", [plans.upload_archive, streaming.stream_staging_ingest])
def test_hidden_and_empty_files_are_staged_logged_and_moved(lake, tmp_path, job):
    eligible_files = {
        "_data_blocks_20260101.json": make_company("1"),
        ".x_data_blocks_20260101.json": make_company("2"),
        "empty_data_blocks_20260101.json": b"",
    }
    eligible_files = write_uploads(tmp_path / "uploads", eligible_files)
    ignored_files = write_uploads(
        tmp_path / "uploads", {"notes.txt": b"hi", "old/a_data_blocks_1.json": {}}
    )

    run(job, lake)

    assert row_multiset(lake.staged(COMPANY_FEED), "doc_key") == {"1": 1, "2": 1}
    assert row_multiset(lake.control_log(), "file_name") == dict.fromkeys(
        eligible_files, 1
    )
    assert (
        read_folder_files(lake.processed_folder()),
        read_folder_files(tmp_path / "uploads"),
    ) == (eligible_files, ignored_files)


def test_file_is_archived_only_after_logging_and_without_overwriting(lake, tmp_path):
    name = "a_data_blocks_20260101.json"
    pending_files = write_uploads(tmp_path / "uploads", {name: make_company("1")})
    write_uploads(Path(lake.processed_folder()), {name: b"older"})

    with stopping_before_logging():
        run(plans.upload_archive, lake)
    plans.upload_archive(lake.spark, lake.data_dir)
    run(plans.staging_ingest, lake)
    assert read_folder_files(tmp_path / "uploads") == pending_files

    run(plans.upload_archive, lake)
    assert (
        not read_folder_files(tmp_path / "uploads")
        and lake.staged(COMPANY_FEED).count() == 1
    )
    assert sorted(read_folder_files(lake.processed_folder()).values()) == [
        b"older",
        pending_files[name],
    ]


def test_unreadable_file_stays_in_uploads_and_does_not_block_other_files(
    spark, lake, tmp_path
):
    folders = {
        "upload_dir": str(tmp_path / "in"),
        "processed_dir": str(tmp_path / "done"),
    }
    oversized_files = {
        f"{sender}_data_blocks_1.json": [make_company(sender)] * 9 for sender in "ab"
    }
    write_uploads(tmp_path / "in", {**oversized_files, "c_data_blocks_1.json": {}})
    write_uploads(tmp_path / "in", {"b_data_blocks_1_v2.json": {}}, modified=2e9)

    def run_drain():
        report = run(plans.upload_folder_drain, lake, **folders).collect()
        return {
            row.file_name: (*row[2:5], row.read_error is not None) for row in report
        }

    with settings(spark, {MAX_FILE_BYTES_SETTING: "500"}):
        assert run_drain() == {
            "a_data_blocks_1.json": ("uploads", False, 0, True),
            "b_data_blocks_1.json": ("uploads", False, 0, True),
            "b_data_blocks_1_v2.json": ("processed", True, 1, False),
            "c_data_blocks_1.json": ("processed", True, 1, False),
        }
    assert run_drain()["a_data_blocks_1.json"] == ("processed", True, 9, False)
    assert list(read_folder_files(tmp_path / "in")) == ["b_data_blocks_1.json"]
