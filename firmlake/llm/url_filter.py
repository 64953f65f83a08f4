"""Classify URLs with explicit rules, falling back to a model trained on labeled URLs.

The model is a logistic regression on hashed character n-grams of the host and path. Classification
runs in a single pass in the JVM, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from firmlake.llm.frames import typed_column, require_positive, pack_row
from firmlake.scratch import materialize, temporary_steps

ALLOW, BLOCK = "allow", "block"

_NGRAM_SIZES = (3, 4, 5)
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, scoped to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or a constant probability if training lacked two classes."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``host`` and ``path`` columns."""
        if self.regression is None:
            return df.withColumn("block_probability", lit(self.constant))
        scored = self.regression.transform(
            _with_features(df, self.regression.numFeatures)
        )
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*df.columns, probability.alias("block_probability"))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or ''."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or '' if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest match as a (rule, verdict) struct, or null. Ties go to the first rule."""
    matches = [
        when(rule.fits(host, path), struct(lit(str(rule)), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return coalesce(*matches, lit(None)).cast("struct<rule: string, verdict: string>")


def fit_url_model(
    labeled_urls: DataFrame,
    url_col: str = "url",
    blocked_col: str = "blocked",
    max_examples: int = 20_000,
    features: int = 1 << 16,
    regularization: float = 1e-4,
) -> UrlModel:
    """Train a classifier on URLs with a boolean label, ignoring rows with a null label.

    Samples at most ``max_examples`` distinct examples by hash, so duplicates count once and the
    sample does not depend on partitioning. With no examples, the model allows every URL.
    """
    require_positive(max_examples=max_examples, features=features)
    url = typed_column(url_col, "string")
    examples = (
        labeled_urls.select(
            extract_host(url), extract_path(url), typed_column(blocked_col, "double")
        )
        .toDF("host", "path", "label")
        .dropna()
        .distinct()
        .orderBy(xxhash64("host", "path"), "host", "path", "label")
        .limit(max_examples)
    )
    with temporary_steps(labeled_urls.sparkSession):
        examples = materialize(examples)
        classes = [row.label for row in examples.select("label").distinct().collect()]
        if len(classes) < 2:
            return UrlModel(None, max(classes, default=0.0))
        estimator = LogisticRegression(
            regParam=regularization, maxIter=30, standardization=False
        )
        return UrlModel(estimator.fit(_with_features(examples, features)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add or overwrite the host, path, rule, verdict and block_probability columns.

    If no rule matches, a page is blocked when its probability exceeds ``threshold``. A null or
    malformed URL has an empty host and path, so its score comes from the model's intercept.
    """
    url = typed_column(url_col, "string")
    parsed = pages.select(
        pack_row(pages, *_ADDED_COLUMNS),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    rule_match = match_longest_rule(col("host"), col("path"), rules)
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        model.score(parsed)
        .withColumns(
            {
                "rule": rule_match.rule,
                "verdict": coalesce(rule_match.verdict, prediction),
            }
        )
        .select("row.*", *_ADDED_COLUMNS)
    )


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``, an L2-normalized binary vector of hashed host and path n-grams."""

    def extract_ngrams(col_name: str) -> Column:
        text = concat(lit("^"), col_name, lit("$"))
        ngrams = [
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}})).")) for n in _NGRAM_SIZES
        ]
        return transform(
            concat(*ngrams), lambda ngram: concat(lit(f"{col_name} "), ngram)
        )

    df = df.withColumn("grams", concat(extract_ngrams("host"), extract_ngrams("path")))
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="hashed", numFeatures=num_features, binary=True
    )
    return Normalizer(inputCol="hashed", outputCol="features").transform(
        hashing_tf.transform(df)
    )
