"""Anomaly detection for deliveries that deviate from their sender's baseline.

Each delivery is scored as of its arrival day, against all earlier deliveries from the same sender.
Senders with little history fall back to the feed's baseline over all earlier days. Scores are in
standard deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    percentile,
    signum,
    sqrt,
    when,
    zeroifnull,
)

from firmlake.operators.skew import salted_join
from firmlake.plans.quality.deliveries import SENDER_KEYS, get_delivery_volumes
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake

MIN_HISTORY = 3

# Prior weight, in documents, for smoothing a sender's invalid rate toward the feed's rate.
_PRIOR_DOCUMENTS = 50
# Standard deviation floors for log volume and lag (in days), so even very stable senders may vary.
_MIN_VOLUME_SPREAD = 0.15
_MIN_LAG_SPREAD = 1.0
# A day is an incident if its invalid rate exceeds this multiple of the baseline and its score
# exceeds this threshold.
_INCIDENT_RATE_MULTIPLIER = 2
_INCIDENT_SCORE_THRESHOLD = 4
# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def _robust_stddev(quartiles_col: str) -> Column:
    """Estimate the standard deviation from the interquartile range, which is robust to outliers."""
    return (col(quartiles_col)[2] - col(quartiles_col)[0]) / _STANDARD_NORMAL_IQR


def _deviance_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _binomial_deviance_residual(
    observed: Column, trials: Column, probability: Column
) -> Column:
    """Return the signed square root of the binomial deviance.

    Unlike a z-score, this remains reliable for small samples.
    """
    expected = trials * probability
    deviance = 2 * (
        _deviance_term(observed, expected)
        + _deviance_term(trials - observed, trials - expected)
    )
    return signum(observed - expected) * sqrt(F.abs(deviance))


def _negative_binomial_deviance_residual(
    observed: Column, expected: Column, relative_stddev: Column
) -> Column:
    """Return the signed square root of the negative binomial deviance.

    ``relative_stddev`` controls the overdispersion beyond Poisson noise.
    """
    shape = 1 / relative_stddev**2
    deviance = 2 * (
        _deviance_term(observed, expected)
        - _deviance_term(observed + shape, expected + shape)
    )
    return signum(observed - expected) * sqrt(F.abs(deviance))


def _with_feed_baselines(deliveries_df: DataFrame) -> DataFrame:
    """Add feed-level baselines from the days before ``arrival``, and an ``is_incident`` flag.

    An incident is a day when the feed-wide rate of documents with missing fields is far above the
    baseline. Deliveries are weighted equally, so one large sender cannot trigger it by size alone.
    """
    invalid_rate = col("invalid") / col("documents")
    day_keys = ["feed", "arrival"]
    lag_stats_df = deliveries_df.groupBy(*day_keys, "lag_days").agg(
        F.sum(invalid_rate).alias("shares"), count("*").alias("n")
    )
    # These windows run on pre-aggregated data: one row per day and lag.
    feed_window = Window.partitionBy("feed").orderBy("arrival")
    history_window = feed_window.rangeBetween(Window.unboundedPreceding, -1)
    day_window = feed_window.rangeBetween(0, 0)
    past_rate_sum, past_count = (
        zeroifnull(F.sum(name).over(history_window)) for name in ("shares", "n")
    )
    baseline_rate = (past_rate_sum + 1) / (past_count + 2)
    day_rate_sum = F.sum("shares").over(day_window)
    day_count = F.sum("n").over(day_window)
    is_significant = (
        _binomial_deviance_residual(day_rate_sum, day_count, baseline_rate)
        > _INCIDENT_SCORE_THRESHOLD
    )
    baselines_df = lag_stats_df.select(
        *day_keys,
        baseline_rate.alias("feed_invalid_share"),
        percentile("lag_days", 0.5, col("n"))
        .over(history_window)
        .alias("feed_lag_days"),
        (
            is_significant
            & (day_rate_sum / day_count > _INCIDENT_RATE_MULTIPLIER * baseline_rate)
        ).alias("is_incident"),
    )
    return salted_join(deliveries_df, baselines_df.dropDuplicates(day_keys), day_keys)


def _with_sender_baselines(deliveries_df: DataFrame) -> DataFrame:
    """Add sender-level baselines computed from the sender's earlier deliveries."""
    sender_window = Window.partitionBy(*SENDER_KEYS).orderBy("loaded_at", "ref_date")
    history_window = sender_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_quartiles(values: Column) -> Column:
        has_min_history = count(values).over(history_window) >= MIN_HISTORY
        return when(
            has_min_history, percentile(values, [0.25, 0.5, 0.75]).over(history_window)
        )

    prior_invalid = col("feed_invalid_share") * _PRIOR_DOCUMENTS
    history_cols = {
        "history": count("*").over(history_window),
        "past_volumes": compute_quartiles(log("documents")),
        "past_lags": compute_quartiles(col("lag_days")),
        "past_documents": zeroifnull(F.sum("documents").over(history_window))
        + _PRIOR_DOCUMENTS,
        "past_invalid": zeroifnull(F.sum("invalid").over(history_window))
        + prior_invalid,
    }
    baseline_cols = {
        "usual_documents": exp(col("past_volumes")[1]),
        "usual_invalid_share": col("past_invalid") / col("past_documents"),
        "usual_lag_days": coalesce(col("past_lags")[1], "feed_lag_days"),
    }
    return deliveries_df.withColumns(history_cols).withColumns(baseline_cols)


def delivery_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    threshold: float = 3.5,
) -> DataFrame:
    """Score each delivery's volume, completeness and timing, and flag scores beyond ``threshold``.

    Volume is scored only once a sender has ``MIN_HISTORY`` earlier deliveries, since senders vary
    too much in size for a feed-level fallback. Returns one row per feed, sender and date with the
    observed and baseline values, the three scores, ``is_anomaly`` and its ``reasons``.

    A delivery too small to be significant on its own is still flagged as ``feed_incident`` if its
    invalid rate is elevated during a feed-wide incident. A delivery with an invalid date is always
    flagged as ``bad_date``, because such a string may sort last and override all newer data.
    """
    documents, baseline_volume, baseline_lag = map(
        col, ("documents", "usual_documents", "usual_lag_days")
    )
    volume_stddev = greatest(_robust_stddev("past_volumes"), lit(_MIN_VOLUME_SPREAD))
    scores = {
        "volume_score": _negative_binomial_deviance_residual(
            documents, baseline_volume, col("volume_spread")
        ),
        "invalid_score": _binomial_deviance_residual(
            col("invalid"), documents, col("usual_invalid_share")
        ),
        "lag_score": (col("lag_days") - baseline_lag)
        / greatest(_robust_stddev("past_lags"), lit(_MIN_LAG_SPREAD)),
    }
    anomaly_rules = {
        "bad_date": col("day").isNull(),
        "volume_spike": col("volume_score") > threshold,
        "volume_drop": col("volume_score") < -threshold,
        "incomplete": col("invalid_score") > threshold,
        "feed_incident": col("is_incident") & (col("invalid_score") > 0),
        "late": col("lag_score") > threshold,
        "early": col("lag_score") < -threshold,
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in anomaly_rules.items()]
    )
    deliveries_df = get_delivery_volumes(Lake(spark, data_dir, lake_dir))
    deliveries_df = materialize(
        deliveries_df.withColumn("arrival", expr("unix_date(date(loaded_at))"))
    )
    return (
        _with_sender_baselines(_with_feed_baselines(deliveries_df))
        .withColumn("volume_spread", volume_stddev)
        .withColumns({name: F.round(score, 3) for name, score in scores.items()})
        .select(
            *SENDER_KEYS,
            "ref_date",
            "history",
            "documents",
            F.round(baseline_volume, 1).alias("usual_documents"),
            (col("invalid") / documents).alias("invalid_share"),
            "usual_invalid_share",
            "lag_days",
            "usual_lag_days",
            *scores,
            reasons.alias("reasons"),
            (reasons != "").alias("is_anomaly"),
        )
    )
