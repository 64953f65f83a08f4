"""Test that salted and as-of joins return the same rows as their naive equivalents."""

import operator
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, expr, floor, spark_partition_id, when

from firmlake.operators.as_of import as_of_join
from firmlake.operators.skew import measure_key_skew, salted_join
from firmlake.session import settings
from tests.builders import row_multiset

ROWS = 240_000


def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(ROWS).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = skewed(spark)
    right_df = spark.range(2000).select(
        (col("id") % 1000).alias("key"), col("id").alias("value")
    )
    assert len(measure_key_skew(left_df, ["key"]).slices) == 2

    salted_df = salted_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)

    assert salted_df.columns == expected_df.columns
    assert (
        salted_df.exceptAll(expected_df).isEmpty()
        and salted_df.count() == expected_df.count()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_join(
            skewed(spark), spark.range(10).toDF("key"), ["key"], "left"
        )
        partition_sizes = row_multiset(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < ROWS / 6


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("in_periods", [False, True])
@pytest.mark.parametrize(
    ("forward", "strict", "allowed"),
    [
        (False, False, operator.le),
        (False, True, operator.lt),
        (True, False, operator.ge),
        (True, True, operator.gt),
    ],
)
def test_as_of_join_matches_brute_force(spark, forward, strict, allowed, in_periods):
    rng = Random(5)
    history = {(rng.choice(["a", "b", None]), rng.randrange(100)) for _ in range(25)}
    rows = [(key, time) for key in ("a", "a", "b", "c", None) for time in range(100)]
    expected = Counter()
    for key, time in rows:
        candidate_times = [
            t for k, t in history if key and k == key and allowed(t, time)
        ]
        expected[
            key, time, (min if forward else max)(candidate_times, default=None)
        ] += 1

    joined_df = as_of_join(
        spark.createDataFrame(rows, "key string, time int"),
        spark.createDataFrame(
            [(k, t, t) for k, t in history], "key string, time int, found int"
        ),
        "key",
        "time",
        period=floor(col("time") / 7) if in_periods else None,
        forward=forward,
        strict=strict,
    )

    assert row_multiset(joined_df) == expected


@pytest.mark.parametrize("in_periods", [False, True])
def test_as_of_join_handles_salted_keys(spark, in_periods):
    left_df = skewed(spark).withColumn("time", col("id") % 100)
    history_df = spark.range(10, 40, 10).selectExpr(
        "0L AS key", "id AS time", "id AS found"
    )
    period = when(col("key") == 0, floor(col("time") / 50)) if in_periods else None

    joined_df = as_of_join(left_df, history_df, "key", "time", period)

    is_correct = expr(
        "found <=> if(key = 0 AND time >= 10, least(time - time % 10, 30), NULL)"
    )
    assert row_multiset(joined_df.groupBy(is_correct).count()) == {(True, ROWS): 1}


def test_measure_key_skew_does_not_limit_number_of_hot_keys(spark):
    df = spark.range(3000 * 50).select((col("id") % 3000).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        assert len(measure_key_skew(df, ["key"], min_slice_rows=10).slices) == 3000
