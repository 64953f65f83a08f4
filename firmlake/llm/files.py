"""Executor-side file I/O for formats that Spark has no writer for.

Each task attempt writes uniquely named files and records them in a manifest that Spark commits as
a Parquet table. Readers use only the manifest, so files from failed or duplicate attempts are
ignored.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark import TaskContext

from firmlake.tasks.files import resolve_path


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique across all tasks and attempts."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create(directory: str, name: str) -> pa.NativeFile:
    """Open a new file for writing in a fully qualified directory."""
    filesystem, path = resolve_path(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(directory: str, name: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if the filesystem is locally mounted."""
    filesystem, path = resolve_path(directory)
    opener = (
        pa.memory_map if filesystem.type_name == "local" else filesystem.open_input_file
    )
    return opener(f"{path}/{name}")
