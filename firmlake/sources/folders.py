"""Folder layout conventions and helpers for any file system that Spark can write to.

Every write goes to a new folder and is complete only once its ``_SUCCESS`` marker exists.
Each date is a partition folder, so a list of dates is no larger than Spark's own file listing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_replace
from pyspark.sql.types import StructType

from firmlake.functions.hashing import hash_bucket
from firmlake.operators.skew import get_shuffle_partitions

_VERSION_PREFIX = "version-"
_DATE_PARTITION_PREFIX = "ref_date="


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def pattern(folder: str, glob: str) -> str:
    """Build a glob pattern under ``folder``, escaping any glob characters in the folder path."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    return f"{escaped_folder}/{glob}"


def find_paths(spark: SparkSession, folder: str, glob: str = "") -> list[str]:
    """List the full paths matching a glob under ``folder``; by default the folder, if it exists."""
    file_system, path = _resolve_hadoop_path(spark, pattern(folder, glob))
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_file_stats(
    spark: SparkSession, folder: str, glob: str = ""
) -> list[tuple[str, int, int]]:
    """Recursively list the path, size and modification time of files in ``find_paths`` matches."""
    file_system, path = _resolve_hadoop_path(spark, pattern(folder, glob))
    file_stats = []
    for status in file_system.globStatus(path) or []:
        location = status.getPath().toString()
        if status.isDirectory():
            file_stats += list_file_stats(spark, location, "*")
        else:
            file_stats.append((location, status.getLen(), status.getModificationTime()))
    return sorted(file_stats)


def list_completed(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """List the full paths of the matching subfolders that have a ``_SUCCESS`` marker."""
    return [
        path.removesuffix("/_SUCCESS")
        for path in find_paths(spark, folder, f"{glob}/_SUCCESS")
    ]


def name_of(path: str) -> str:
    """Return the basename of a path."""
    return path.rpartition("/")[2]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that must not exist; a no-op if another job already moved it there."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if not file_system.exists(target_path):
        file_system.mkdirs(target_path.getParent())
        file_system.rename(source_path, target_path)
    if file_system.exists(source_path) or not file_system.exists(target_path):
        raise OSError(f"could not move {source} to {target}")


def merge(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move a folder's data into ``target``, with one rename per missing entry."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if not file_system.isDirectory(target_path):
        move(spark, source, target)
        return
    for child in find_paths(spark, source, "[!_.]*"):
        merge(spark, child, f"{target}/{name_of(child)}")


def create(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a small value to a new JSON file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a value written by ``write_json``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def delete_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder created by this application."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def delete_scratch_at_exit(spark: SparkSession, folder: str) -> None:
    """Register a scratch folder created by this application for deletion on exit."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the completed versions of a table, oldest first."""
    return list_completed(spark, folder, f"{_VERSION_PREFIX}*")


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of a table's next version, numbered after all others, complete or not."""
    version_names = map(name_of, find_paths(spark, folder, f"{_VERSION_PREFIX}*"))
    latest_version = max((int(name.split("-")[1]) for name in version_names), default=0)
    return f"{folder}/{_VERSION_PREFIX}{latest_version + 1:08d}"


def build_writer(
    df: DataFrame, shards: int | None = None, folders_by: str | None = None
) -> DataFrameWriter:
    """Build a writer that emits a ``_SUCCESS`` marker and at most ``shards`` files per folder.

    The output is partitioned by the ``folders_by`` column, if given. Without ``shards``, the
    DataFrame is written with its existing partitioning and no shuffle.
    """
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    if folders_by == "ref_date":
        # Escape with a trailing underscore: Spark reads an empty partition value back as null and
        # reserves some names, all of which end in an underscore.
        df = df.withColumn("ref_date", regexp_replace("ref_date", r"(\A|_)\z", "$1_"))
    if shards is not None:
        if shards < 1:
            raise ValueError("shards must be at least 1")
        # Assign each folder's shards to consecutive partition IDs, so no two share a task.
        num_partitions = (
            max(shards, get_shuffle_partitions(df)) if folders_by else shards
        )
        base_partition_id = (
            pmod(F.hash(folders_by), lit(num_partitions)) if folders_by else lit(0)
        )
        df = df.repartitionById(
            num_partitions, base_partition_id + hash_bucket(df, shards)
        )
        options["maxRecordsPerFile"] = "0"
    writer = df.write.options(**options)
    return writer.partitionBy(folders_by) if folders_by else writer


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by ``ref_date`` to avoid small files, splitting large dates across tasks."""
    return df.hint("rebalance", "ref_date")


def read(
    spark: SparkSession, folders: list[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*folders)


def partition_date() -> Column:
    """Return the unescaped ``ref_date`` partition value. Filters on it still prune partitions."""
    return regexp_replace("ref_date", r"_\z", "")


def list_date_partitions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the paths of a table's date partitions, keyed by date."""
    return {
        unquote(name_of(path))
        .removeprefix(_DATE_PARTITION_PREFIX)
        .removesuffix("_"): path
        for path in find_paths(spark, folder, f"{_DATE_PARTITION_PREFIX}*")
    }


def collect_distinct_dates(df: DataFrame) -> list[str]:
    """Collect the distinct ``ref_date`` values into a sorted list."""
    return sorted(row.ref_date for row in df.select("ref_date").distinct().collect())


def date_filter(dates: Collection[str]) -> Column:
    """Build a predicate for the given dates that is pushed down to scans, avoiding a shuffle."""
    return col("ref_date").isin(sorted(dates))
