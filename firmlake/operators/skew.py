"""Skew detection and key salting for equi-joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, pmod, sequence, xxhash64

from firmlake.functions.hashing import hash_bucket

# Keys are hashed into stripes with one sketch each, so that sketches merge in parallel. There are
# enough stripes to track every key that could cause an oversized partition.
_MIN_STRIPES = 64
_PARTITIONS_PER_STRIPE = 8
_TRACKED_KEYS_PER_STRIPE = 375
_MIN_ROWS_PER_SLICE = 10_000


@dataclass(frozen=True)
class KeySkewStats:
    """Total row count and the number of salt buckets (``slices``) for each hot key hash."""

    rows: int
    slices: dict[int, int]

    def slice_count(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if it is not a hot key."""
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.slices.items()
        )
        counts = expr(f"map({map_entries})").cast("map<bigint,int>")
        return coalesce(counts[xxhash64(*keys)], lit(1))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def measure_key_skew(
    df: DataFrame, keys: Sequence[str], min_slice_rows: int = _MIN_ROWS_PER_SLICE
) -> KeySkewStats:
    """Find hot keys that would cause oversized shuffle partitions.

    Scans the key columns once, shuffles only sketches and collects one row per stripe.
    """
    num_partitions = get_shuffle_partitions(df)
    top_k = _TRACKED_KEYS_PER_STRIPE
    counts = expr(f"approx_top_k(key_hash, {top_k}, {top_k})")
    frequent_keys = F.filter(counts, lambda entry: entry["count"] > min_slice_rows)
    stripes = (
        df.select(xxhash64(*keys).alias("key_hash"))
        .groupBy(
            pmod(
                "key_hash",
                lit(max(_MIN_STRIPES, num_partitions // _PARTITIONS_PER_STRIPE)),
            )
        )
        .agg(F.count("*").alias("rows"), frequent_keys.alias("frequent"))
        .collect()
    )
    total_rows = sum(stripe.rows for stripe in stripes)
    rows_per_bucket = max(total_rows / num_partitions / 2, min_slice_rows)
    bucket_counts = {
        key_hash: math.ceil(count / rows_per_bucket)
        for stripe in stripes
        for key_hash, count in stripe.frequent
        if count > rows_per_bucket
    }
    return KeySkewStats(total_rows, bucket_counts)


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    load: KeySkewStats | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``left`` and return both DataFrames with their join keys.

    Rows of a hot key are hashed into salt buckets, and only the matching rows of ``right`` are
    replicated, once per bucket. Identical rows get the same salt, so deduplicate or aggregate them
    first. Skew in ``left`` is measured eagerly unless statistics are passed in ``load``.
    """
    load = load or measure_key_skew(left, keys)
    if not load.slices:
        return left, right, list(keys)
    num_buckets = load.slice_count(keys)
    return (
        left.withColumn("slice", hash_bucket(left, num_buckets)),
        right.withColumn("slice", explode(sequence(lit(0), num_buckets - 1))),
        [*keys, "slice"],
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    load: KeySkewStats | None = None,
) -> DataFrame:
    """Return ``left.join(right, keys, how)``, salting the hot keys of ``left`` to avoid skew.

    Adaptive query execution cannot handle the skew when ``right`` comes directly from an
    aggregation on the join keys, as most lookups here do. ``how`` must be inner, left, left_semi
    or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the other side"
        )
    left, right, keys = salt_hot_keys(left, right, keys, load)
    return left.join(right, keys, how).drop("slice")
