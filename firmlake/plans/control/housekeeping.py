"""Find obsolete lake folders. Jobs never delete them, because readers may still be using them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from firmlake.sources import folders
from firmlake.sources.keyed_table import list_active_versions
from firmlake.sources.lake import Lake


def _find_obsolete_paths(lake: Lake) -> Iterator[tuple[str, str]]:
    spark = lake.spark
    committed_loads = set(lake.loads())
    for attempt in folders.find_paths(spark, lake.attempts_folder, "*"):
        if folders.name_of(attempt).partition(".")[0] in committed_loads:
            yield attempt, "stopped_load"

    versions = folders.find_paths(
        spark, lake.root, "{published,merged}/{*,*/*}/version-*"
    )
    for table, table_versions in groupby(
        versions, lambda version: version.rpartition("/")[0]
    ):
        oldest_active = min(list_active_versions(spark, table), default="")
        yield from (
            (path, "replaced_version")
            for path in table_versions
            if path < oldest_active
        )

    for replaced_path in folders.find_paths(spark, lake.loads_folder, "*/replaced"):
        yield replaced_path, "replaced_dates"


def obsolete_folders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List lake folders superseded by newer writes, for a retention policy to expire.

    ``reason`` is stopped_load, replaced_version or replaced_dates (files superseded by a
    compaction, repair or rebuild). Folders that are still being written are excluded.
    """
    obsolete_paths = list(_find_obsolete_paths(Lake(spark, data_dir, lake_dir)))
    return spark.createDataFrame(obsolete_paths, "folder string, reason string")
