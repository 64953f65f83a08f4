"""A versioned, merge-on-read Parquet table that is updated incrementally."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.sources import folders

logger = logging.getLogger(__name__)

_DELTA_SUFFIX = "-delta"


@dataclass(frozen=True)
class KeyedTable:
    """A table holding the result of applying ``combine`` to all increments merged so far.

    ``combine`` must give the same result however its input is batched, ordered or duplicated, which
    makes merges idempotent.

    Each merge writes a new version folder that becomes visible only once complete, so readers and
    retries never see a partial merge. An increment is stored as a *delta* applied at read time, so
    its write cost does not grow with the table. Once there are ``max_deltas`` deltas, the next
    merge compacts the table into a full snapshot; with 0, every version is a full snapshot.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame]
    max_deltas: int

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        active_versions = list_active_versions(self.spark, self.folder)
        stored_df = folders.read(self.spark, active_versions, self.schema)
        return self.combine(stored_df) if len(active_versions) > 1 else stored_df

    def merge(self, increment_df: DataFrame) -> None:
        """Merge an increment, upserting and deleting rows according to ``combine``."""
        active_versions = list_active_versions(self.spark, self.folder)
        df = increment_df
        version_path = folders.next_version_path(self.spark, self.folder)
        if 0 < len(active_versions) <= self.max_deltas:
            version_path += _DELTA_SUFFIX
        elif active_versions:
            stored_df = folders.read(self.spark, active_versions, self.schema)
            df = stored_df.unionByName(increment_df, allowMissingColumns=True)
        folders.build_writer(self.combine(df)).parquet(version_path)
        logger.info("merged an increment into %s", version_path)


def list_active_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of a table's latest full snapshot and the deltas written since."""
    active_versions = []
    for version in folders.list_versions(spark, folder):
        active_versions = (
            [*active_versions, version]
            if version.endswith(_DELTA_SUFFIX)
            else [version]
        )
    return active_versions
