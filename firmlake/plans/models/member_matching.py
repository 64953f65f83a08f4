"""Record linkage of family members to companies by name, address, founding date and industry.

Candidate pairs are generated by *blocking* on a name, the street, or a combination of three
low-cardinality fields. Oversized blocks are iteratively split on each remaining field. A company in
a member's block is therefore dropped only when too many companies match the member on the same
fields. This avoids an all-pairs comparison for common names and addresses.

A logistic regression trained on members with a known DUNS then weights each match signal.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from firmlake.feeds import COMPANY_FEED, FAMILY_TREE_FEED
from firmlake.functions.text import normalize_company_name, normalize_text
from firmlake.operators.skew import salted_join
from firmlake.operators.union import union_all
from firmlake.operators.validation import filter_valid_documents
from firmlake.parallel import run_in_parallel
from firmlake.plans.companies.documents import get_current_companies
from firmlake.plans.families.trees import filter_current_trees
from firmlake.plans.models.splits import TRAIN, assign_split
from firmlake.scratch import materialize, materialize_with_metrics
from firmlake.sources.lake import Lake

_MEMBER_KEYS = ["tree_staged_id", "member_no"]
_HIGH_CARDINALITY_FIELDS = ("full_name", "core_name", "street")
_LOW_CARDINALITY_FIELDS = ("postal_code", "founded", "industry")
_COMPARED_FIELDS = (*_HIGH_CARDINALITY_FIELDS, *_LOW_CARDINALITY_FIELDS, "country")
_INITIAL_BLOCKING_KEYS = (
    *[(field,) for field in _HIGH_CARDINALITY_FIELDS],
    _LOW_CARDINALITY_FIELDS,
)
# The name prefix and suffix help split an oversized block when the true match is misspelled.
_NAME_AFFIX_TEMPLATES = ("left({}.core_name, 4)", "right({}.core_name, 4)")
_BLOCK_SIZE_THRESHOLD = 12
_MAX_EDIT_DISTANCE = 2
_WEIGHT_PENALTY = 0.1


def _build_match_profile(record_col: str, founded_path: str) -> Column:
    """Build a struct of the raw fields used to compare members and companies, excluding DUNS."""
    paths = {
        "name": "primaryName",
        "street": "primaryAddress.streetAddress.line1",
        "postal_code": "primaryAddress.postalCode",
        "founded": founded_path,
        "industry": "primaryIndustryCode.usSicV4",
        "country": "primaryAddress.addressCountry.name",
    }
    return struct(
        *[expr(f"{record_col}.{path} AS {field}") for field, path in paths.items()]
    )


def _normalize_profile(df: DataFrame, profile_col: str) -> DataFrame:
    name = col(f"{profile_col}.name")
    normalized = {
        "full_name": normalize_text(name),
        "core_name": normalize_company_name(name),
    }
    for field in _COMPARED_FIELDS[len(normalized) :]:
        normalized[field] = normalize_text(col(f"{profile_col}.{field}"))
    return df.withColumn(
        profile_col, struct(*[normalized[field].alias(field) for field in normalized])
    )


def _get_company_profiles(staged_df: DataFrame) -> DataFrame:
    companies_df = get_current_companies(
        staged_df, company=_build_match_profile("raw_data", "incorporatedDate")
    )
    return _normalize_profile(companies_df, "company")


def _get_member_profiles(staged_df: DataFrame) -> DataFrame:
    pages_df = filter_valid_documents(staged_df, FAMILY_TREE_FEED).select(
        col("raw_data.globalUltimateDuns").alias("global_duns"),
        "ref_date",
        "staged_id",
        "raw_data.familyTreeMembers",
    )
    duns = col("element.duns")
    members_df = (
        filter_current_trees(pages_df)
        .select(
            "staged_id", posexplode("familyTreeMembers").alias("position", "element")
        )
        .filter("element IS NOT NULL")
        .select(
            col("staged_id").alias("tree_staged_id"),
            (col("position") + 1).alias("member_no"),
            assign_split(duns, label=duns).alias("split"),
            duns.alias("known_duns"),
            _build_match_profile("element", "startDate").alias("member"),
        )
    )
    return _normalize_profile(members_df, "member")


def _build_initial_blocks(
    df: DataFrame, id_cols: list[str], profile_col: str
) -> DataFrame:
    """Return one row per record and initial blocking ``key``.

    ``further`` holds the hashes of the remaining fields available for refining the block.
    """
    field_exprs = [
        *(f"{profile_col}.{field}" for field in _COMPARED_FIELDS),
        *_NAME_AFFIX_TEMPLATES,
    ]
    hash_exprs = [
        f"nvl2({field_expr}, xxhash64({index}, {field_expr}), NULL)".replace(
            "{}", profile_col
        )
        for index, field_expr in enumerate(field_exprs)
    ]
    blocks = [
        struct(
            expr(" ^ ".join(f"hashes[{index}]" for index in indices)).alias("key"),
            array_compact(F.slice("hashes", max(indices) + 2, len(hash_exprs))).alias(
                "further"
            ),
        )
        for indices in (
            [*map(_COMPARED_FIELDS.index, fields)] for fields in _INITIAL_BLOCKING_KEYS
        )
    ]
    hashed_df = df.select(*id_cols, array(*map(expr, hash_exprs)).alias("hashes"))
    return hashed_df.select(*id_cols, inline(array(*blocks))).dropna(subset="key")


def _refine_blocks(entries_df: DataFrame) -> DataFrame:
    """Split blocks by extending the blocking key with each remaining field, one row per field.

    Only later fields stay available for further refinement, which prevents duplicate blocks.
    """
    remaining_hashes = F.slice("further", col("position") + 2, array_size("further"))
    return (
        entries_df.select("*", posexplode("further").alias("position", "hash"))
        .withColumns({"key": expr("key ^ hash"), "further": remaining_hashes})
        .drop("position", "hash", "holders")
    )


def _generate_candidate_pairs(
    members_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    entries_df = _build_initial_blocks(companies_df, ["duns"], "company").unionByName(
        _build_initial_blocks(members_df, _MEMBER_KEYS, "member"),
        allowMissingColumns=True,
    )
    is_oversized = col("holders") > _BLOCK_SIZE_THRESHOLD
    finalized_dfs = []
    while True:
        block_sizes_df = entries_df.groupBy("key").agg(
            count("duns").alias("holders"), count("member_no")
        )
        shared_blocks_df = block_sizes_df.toDF("key", "holders", "seekers").filter(
            "holders > 0 AND seekers > 0"
        )
        entries_df, metrics = materialize_with_metrics(
            salted_join(entries_df, shared_blocks_df.drop("seekers"), ["key"]),
            crowded=count_if(is_oversized),
        )
        finalized_dfs.append(entries_df.filter(~is_oversized))
        if not metrics["crowded"]:
            break
        entries_df = _refine_blocks(entries_df.filter(is_oversized))
    entries_df = union_all(finalized_dfs)
    member_blocks_df, company_blocks_df = (
        entries_df.select("key", *id_cols).dropna()
        for id_cols in (_MEMBER_KEYS, ["duns"])
    )
    pairs_df = materialize(
        member_blocks_df.join(company_blocks_df, "key").drop("key").distinct()
    )
    return salted_join(pairs_df, companies_df, ["duns"]).join(members_df, _MEMBER_KEYS)


def _build_match_signals() -> tuple[list[str], list[str]]:
    """Return SQL predicates for positive and negative match signals. Nulls satisfy neither."""
    exact_matches = [f"member.{field} = company.{field}" for field in _COMPARED_FIELDS]
    member_name = "member.core_name"
    company_name = "company.core_name"
    fuzzy_matches = [
        f"levenshtein({member_name}, {company_name}, {_MAX_EDIT_DISTANCE}) >= 0",
        f"startswith({member_name}, {company_name}) OR startswith({company_name}, {member_name})",
    ]
    return [*exact_matches, *fuzzy_matches], [
        f"NOT {predicate}" for predicate in exact_matches
    ]


def _fit_log_odds(
    train_df: DataFrame, num_positive_signals: int, num_negative_signals: int
) -> Column:
    """Fit a logistic regression and return a column expression for the log odds of a match.

    Training examples are aggregated into distinct signal patterns, weighted by frequency. There
    are fewer than 20,000 patterns regardless of the input, so they fit in a single partition.
    """
    patterns_df = train_df.groupBy("evidence", expr("duns = known_duns")).count()
    # Add two pseudo-examples as a prior: full agreement is a match and full disagreement is a
    # non-match. With no training data, they alone determine the model.
    is_match = col("id") == 1
    prior_signals = concat(
        array_repeat(is_match, num_positive_signals),
        array_repeat(~is_match, num_negative_signals),
    )
    weighted_df, metrics = materialize_with_metrics(
        patterns_df.union(
            train_df.sparkSession.range(2).select(prior_signals, is_match, lit(1))
        )
        .toDF("evidence", "label", "weight")
        .repartition(1)
        .sortWithinPartitions("evidence", "label", "weight"),
        examples=F.sum("weight"),
    )
    features = array_to_vector(col("evidence").cast("array<double>")).alias("features")
    model = LogisticRegression(
        weightCol="weight",
        regParam=_WEIGHT_PENALTY / metrics["examples"],
        standardization=False,
        tol=1e-4,
    ).fit(weighted_df.select(features, col("label").cast("double"), "weight"))
    intercept = model.intercept
    coefficients = model.coefficients.toArray().tolist()
    terms = [
        f"if(evidence[{index}], {coef:e}, 0)" for index, coef in enumerate(coefficients)
    ]
    return expr(" + ".join([f"{intercept:e}", *terms]))


def member_company_matching(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Match members without a DUNS, and held-out members, to current companies.

    A member is matched if its top-scoring candidate has a probability above 0.5 and is not tied.
    """
    lake = Lake(spark, data_dir, lake_dir)
    members_df, companies_df = run_in_parallel(
        spark,
        lambda: materialize(_get_member_profiles(lake.staged(FAMILY_TREE_FEED))),
        lambda: materialize(_get_company_profiles(lake.staged(COMPANY_FEED))),
    )
    positive_signals, negative_signals = _build_match_signals()
    signals = array(
        *[expr(f"({signal}) IS TRUE") for signal in positive_signals + negative_signals]
    )
    pairs_df = materialize(
        _generate_candidate_pairs(members_df, companies_df)
        .withColumn("evidence", signals)
        .drop("member", "company")
    )
    is_train = col("split") == TRAIN
    log_odds = _fit_log_odds(
        pairs_df.filter(is_train), len(positive_signals), len(negative_signals)
    )
    matches_df = (
        pairs_df.filter(~is_train)
        .groupBy(*_MEMBER_KEYS, log_odds.alias("log_odds"))
        .agg(when(count("*") == 1, F.min("duns")).alias("sole_duns"))
        .filter(col("log_odds") > 0)
        .groupBy(*_MEMBER_KEYS)
        .agg(max_by("sole_duns", "log_odds").alias("matched_duns"))
    )
    return (
        members_df.filter(~is_train)
        .drop("member")
        .join(matches_df, _MEMBER_KEYS, "left")
    )
