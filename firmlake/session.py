"""SparkSession helpers. Jobs run in any session they are given, regardless of its configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONFIG_LOCK = threading.RLock()


def builder(app_name: str) -> SparkSession.Builder:
    """Return a builder for unattended runs. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Recording the call site of every column takes longer than planning the query.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Listing a year of date partitions on the driver is faster than launching a listing job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "400")
        # Each date partition has a fixed write overhead, so spread small tables across all cores.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")
        # Parquet has its own checksums, so skip the .crc file Hadoop adds for each local file.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. A lock serializes these blocks across threads."""
    with _CONFIG_LOCK:
        original_values = {key: spark.conf.get(key, None) for key in values}
        for key, value in values.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
