"""Prediction of a company's industry group, the first two characters of its primary SIC code.

The model is naive Bayes. Its counts are stored in a DataFrame and companies are scored with a join,
so the vocabulary size does not need to be capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    log,
    log1p,
    struct,
    substring,
    when,
)

from firmlake.feeds import COMPANY_FEED
from firmlake.functions.paths import field_sql
from firmlake.functions.text import tokenize
from firmlake.operators.skew import salted_join
from firmlake.plans.companies.documents import get_current_companies
from firmlake.plans.models.splits import TRAIN, assign_split
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake

_TEXT_PATHS = ("primaryName", "registeredName", "tradeStyleNames.name", "summary")
# Prior weight, in companies, for smoothing each feature's group distribution toward the class
# priors. This downweights rare features, which are mostly a company's own brand name.
_PRIOR_COMPANIES = 10
# Every company has this feature, so its row in the model lists all groups with their priors.
_BIAS_FEATURE = "any:"


def _extract_features(text: Column, legal_form: Column) -> Column:
    """Return a non-empty array of a company's text tokens, legal form and the bias feature."""
    legal_form_feature = concat_ws(":", lit("form"), legal_form)
    return array_union(tokenize(text), array(legal_form_feature, lit(_BIAS_FEATURE)))


def _fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Compute each feature's ``weights``: its log-odds contribution to each group it occurs in."""
    counts_df = materialize(
        train_df.select(
            explode("traits").alias("trait"), col("known_group").alias("group")
        )
        .groupBy("trait", "group")
        .count()
    )
    is_bias = col("trait") == _BIAS_FEATURE
    count = col("count")
    # This window runs on pre-aggregated data: one row per group.
    class_prior = count / F.sum(count).over(Window.partitionBy("trait"))
    priors_df = materialize(
        counts_df.filter(is_bias).select("group", class_prior.alias("share"))
    )
    log_lift = log1p(count / col("share") / _PRIOR_COMPANIES)
    weight = when(is_bias, log("share")).otherwise(log_lift)
    weights = collect_list(struct("group", weight.alias("gain"))).alias("weights")
    return counts_df.join(priors_df, "group").groupBy("trait").agg(weights)


def _predict(companies_df: DataFrame) -> DataFrame:
    weights_df = _fit_feature_weights(companies_df.filter(col("split") == TRAIN))
    # Round so that floating-point summation order cannot affect tie-breaking.
    neg_log_score = -F.round(F.sum("gain"), 9)
    predictions_df = (
        salted_join(
            companies_df.select("duns", explode("traits").alias("trait")),
            weights_df,
            ["trait"],
        )
        .select("duns", "weights")
        .repartition("duns")
        .select("duns", inline("weights"))
        .groupBy("duns", "group")
        .agg(neg_log_score.alias("surprise"))
        .groupBy("duns")
        .agg(F.min(struct("surprise", "group"))["group"].alias("predicted_group"))
    )
    return companies_df.join(predictions_df, "duns", "left")


def industry_group_prediction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict each current company's industry group with naive Bayes to impute missing codes.

    The model is fit on the train split only and does not use industry codes as features.
    """
    staged_df = Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED)
    industry_group = substring("sic_id", 1, 2)
    text = concat_ws(" ", *map(field_sql, _TEXT_PATHS))
    companies_df = materialize(
        get_current_companies(
            staged_df, "sic_id", "business_entity_type", text=text
        ).select(
            "duns",
            assign_split(col("duns"), label=industry_group).alias("split"),
            industry_group.alias("known_group"),
            _extract_features(col("text"), col("business_entity_type")).alias("traits"),
        )
    )
    return _predict(companies_df).select(
        "duns", "split", "known_group", "predicted_group"
    )
