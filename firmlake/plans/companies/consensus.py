"""Compare each company's documents to fill in missing values and score senders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    struct,
    trim,
    when,
)

from firmlake.feeds import COMPANY_FEED
from firmlake.operators.latest import last_per_key
from firmlake.operators.skew import measure_key_skew, salted_join
from firmlake.plans.companies.documents import (
    ATTRIBUTE_COLUMNS,
    RECENCY_COLUMNS,
    company_rows,
)
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake

_SNAPSHOT_KEYS = ["duns", "ref_date"]


def company_best_record(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Write one golden record per company, using the latest non-blank value of each column.

    Senders often leave optional fields null or blank, so using only the latest document would lose
    previously known values. ``documents`` counts the company's valid documents.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)

    def get_latest_non_blank(name: str) -> Column:
        is_populated = trim(col(name).cast("string")) != ""
        return max_by(name, when(is_populated, col("recency"))).alias(name)

    records = (
        company_rows(lake.staged(COMPANY_FEED), *ATTRIBUTE_COLUMNS)
        .withColumn("recency", struct(*RECENCY_COLUMNS))
        .groupBy("duns")
        .agg(
            count("*").alias("documents"), *map(get_latest_non_blank, ATTRIBUTE_COLUMNS)
        )
    )
    return lake.publish("company_best_record", records)


def _compute_majority_values(votes: DataFrame) -> DataFrame:
    """Map column positions to their strict-majority value across senders, per company and date."""
    return (
        votes.groupBy(*_SNAPSHOT_KEYS, "values")
        .count()
        .select(
            *_SNAPSHOT_KEYS, "count", posexplode("values").alias("position", "value")
        )
        .groupBy(*_SNAPSHOT_KEYS, "position", "value")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*_SNAPSHOT_KEYS, "position")
        .agg(
            max_by("value", "votes").alias("value"),
            (2 * F.max("votes") > F.sum("votes")).alias("is_decided"),
        )
        .filter("is_decided")
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            map_from_entries(collect_list(struct("position", "value"))).alias(
                "majority"
            )
        )
    )


def sender_disagreements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure how often each sender disagrees with the majority, per column.

    When several senders deliver the same company and date, each sender's latest document is one
    vote. ``compared`` counts the sender's values for which a strict majority exists, and
    ``outvoted`` counts those that differ from the majority. Null is treated as a regular value.
    """
    documents = company_rows(
        Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED),
        *ATTRIBUTE_COLUMNS,
        sender=col("company_name"),
    )
    values = array(*[col(name).cast("string") for name in ATTRIBUTE_COLUMNS]).alias(
        "values"
    )
    votes = last_per_key(documents, [*_SNAPSHOT_KEYS, "sender"], RECENCY_COLUMNS)
    votes = materialize(votes.select(*_SNAPSHOT_KEYS, "sender", values))
    skew_stats = measure_key_skew(votes, _SNAPSHOT_KEYS)
    multi_sender_keys = votes.groupBy(*_SNAPSHOT_KEYS).count().filter("count > 1")
    votes = materialize(
        salted_join(votes, multi_sender_keys, _SNAPSHOT_KEYS, "left_semi", skew_stats)
    )
    position = col("position")
    return (
        salted_join(
            votes, _compute_majority_values(votes), _SNAPSHOT_KEYS, load=skew_stats
        )
        .select("sender", "values", explode("majority").alias("position", "value"))
        .groupBy(
            col("sender").alias("company_name"),
            lit(ATTRIBUTE_COLUMNS)[position].alias("column_name"),
        )
        .agg(
            count("*").alias("compared"),
            count_if(~col("values")[position].eqNullSafe(col("value"))).alias(
                "outvoted"
            ),
        )
        .withColumn("outvoted_share", col("outvoted") / col("compared"))
    )
