"""List, read and move individual files, which Spark's built-in sources cannot do.

Those sources skip empty files and names starting with ``_`` or ``.``, fail the whole read on one
unreadable file, and cannot move files. A file is identified by its ``folder``, relative to a root,
and its ``file_name``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]
Reader = Callable[[fs.FileSystem, str], bytes]

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


def resolve_path(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a fully qualified folder."""
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", folder)
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", folder), safe=":/@")
    )


def list_folders(batches: Batches, root: str) -> Batches:
    """List the entries of each ``folder`` as (folder, file_name, microseconds, size, is_folder)."""
    system, root_path = resolve_path(root)
    entries = (
        (
            row["folder"],
            info.base_name,
            (info.mtime_ns or 0) // 1000,
            info.size or 0,
            is_folder,
        )
        for row in _iter_rows(batches)
        for info in system.get_file_info(
            fs.FileSelector(_join_path(root_path, row["folder"]), True)
        )
        for is_folder in [info.type == fs.FileType.Directory]
    )
    while batch_entries := list(islice(entries, _ENTRIES_PER_BATCH)):
        column_names = ["folder", "file_name", "microseconds", "size", "is_folder"]
        yield pa.record_batch(list(map(list, zip(*batch_entries))), column_names)


def read_whole(system: fs.FileSystem, path: str) -> bytes:
    """Read all bytes from a regular file."""
    if system.get_file_info(path).type != fs.FileType.File:
        raise OSError(f"no regular file at {path}")
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def read_files(batches: Batches, root: str, read: Reader, max_bytes: int) -> Batches:
    """Read each row's file and append its ``content``, or a ``read_error`` on failure.

    Content is decoded as UTF-8 with any byte order mark stripped. Invalid byte sequences become
    replacement characters.
    """
    system, root_path = resolve_path(root)

    def try_read(row: dict) -> tuple[str | None, str | None]:
        if row["size"] > max_bytes:
            return None, f"larger than {max_bytes} bytes"
        try:
            data = read(system, _join_path(root_path, row["folder"], row["file_name"]))
        except OSError as error:
            return None, str(error)
        return data.decode("utf-8-sig", "replace"), None

    for batch in batches:
        for files in _batch_by_size(batch):
            contents, errors = zip(*map(try_read, files.to_pylist()))
            files = files.append_column("content", pa.array(contents, pa.string()))
            yield files.append_column("read_error", pa.array(errors, pa.string()))


def move_files(batches: Batches, root: str, target: str) -> Batches:
    """Move top-level files into the ``target`` folder and yield the number moved.

    Existing files are never overwritten: on a name collision, the file goes to a subfolder named
    after its ``upload_id``. Files already moved by an earlier task attempt are skipped.
    """
    (system, root_path), (_, target_path) = resolve_path(root), resolve_path(target)
    moved_count = 0
    for row in _iter_rows(batches):
        file_name = row["file_name"]
        dest_dir = target_path
        if _exists(system, _join_path(root_path, file_name)):
            while _exists(system, _join_path(dest_dir, file_name)):
                dest_dir = _join_path(dest_dir, f"upload{row['upload_id']}")
            system.create_dir(dest_dir)
            system.move(
                _join_path(root_path, file_name), _join_path(dest_dir, file_name)
            )
            moved_count += 1
    yield pa.record_batch({"moved": [moved_count]})


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _join_path(*parts: str) -> str:
    return "/".join(filter(None, parts))


def _exists(system: fs.FileSystem, path: str) -> bool:
    return system.get_file_info(path).type != fs.FileType.NotFound


def _batch_by_size(files: pa.RecordBatch) -> Batches:
    start = batch_bytes = 0
    for end, size in enumerate(files["size"].to_pylist(), start=1):
        batch_bytes += size
        if batch_bytes >= _BYTES_PER_BATCH or end == len(files):
            yield files[start:end]
            start, batch_bytes = end, 0
