"""Deterministic bucketing and row ids, so that retried tasks produce the same results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, pmod, shiftrightunsigned, xxhash64

from firmlake.functions.paths import is_scalar, quoted


def hash_bucket(df: DataFrame, num_buckets: Column | int) -> Column:
    """Assign each row a bucket in ``[0, num_buckets)`` by hashing its scalar columns."""
    scalar_cols = [
        quoted(field.name) for field in df.schema if is_scalar(field.dataType)
    ]
    return pmod(xxhash64(*scalar_cols), lit(num_buckets)).cast("int")


def generate_row_id(file_name: Column, position: Column) -> Column:
    """Generate a positive id that increases within a file, offset by a 62-bit hash of its name."""
    return shiftrightunsigned(xxhash64(file_name), 2) + position


def set_digest(*columns: Column | str) -> Column:
    """Aggregate distinct rows into an order-independent checksum; null if there are no rows."""
    return F.hex(bit_xor(xxhash64(*columns)))
