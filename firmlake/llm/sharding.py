"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count. There is no hash ring or lookup table to
maintain, and adding a shard moves only the rows assigned to the new shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, row_number, xxhash64

from firmlake.functions.paths import is_scalar, quoted
from firmlake.llm.frames import require_positive, pack_row
from firmlake.operators.skew import get_shuffle_partitions

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = 2862933555777941757
_STRIPES_PER_PARTITION = 8


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each 64-bit key, in about ``ln(num_shards)`` jumps per key."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * np.uint64(_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def compute_shard(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null is hashed like any other key."""
    require_positive(shards=num_shards)

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return arrow_udf(jump_hash_batch, "int")(xxhash64(key))


def assign_shards(df: DataFrame, key_col: str, num_shards: int) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots follow a deterministic pseudo-random order. Each shard is split into stripes whose row
    counts give the slot offsets, so no task sorts an entire shard or all rows for one key. Rows
    with the same key, including null, share a shard, and duplicate rows each get their own slot.
    Existing ``shard`` and ``slot`` columns are replaced.
    """
    shard = compute_shard(col(quoted(key_col)), num_shards)
    num_stripes = math.ceil(
        _STRIPES_PER_PARTITION * get_shuffle_partitions(df) / num_shards
    )
    scalar_cols = [
        quoted(field.name) for field in df.schema if is_scalar(field.dataType)
    ]
    row_hash = xxhash64(lit("slot"), quoted(key_col), *scalar_cols)
    sharded = df.select(
        pack_row(df, "shard", "slot"),
        shard.alias("shard"),
        row_hash.alias("draw"),
        pmod(row_hash, lit(num_stripes)).alias("stripe"),
    )
    cumulative_window = Window.partitionBy("shard").orderBy("stripe")
    stripe_offsets = (
        sharded.groupBy("shard", "stripe")
        .count()
        .withColumn("first_slot", F.sum("count").over(cumulative_window) - col("count"))
    )
    stripe_window = Window.partitionBy("shard", "stripe").orderBy("draw")
    slot = col("first_slot") + row_number().over(stripe_window) - 1
    with_offsets = sharded.join(stripe_offsets, ["shard", "stripe"])
    return with_offsets.select("row.*", "shard", slot.alias("slot"))
