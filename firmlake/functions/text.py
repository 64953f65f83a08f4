"""Normalization of names and addresses, for comparing spellings across senders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# Words denoting a company's legal form, which senders abbreviate or omit inconsistently.
LEGAL_FORM_WORDS = (
    "and",
    "co",
    "company",
    "coop",
    "cooperative",
    "corp",
    "corporation",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "plc",
    "trust",
)


def tokenize(text: Column) -> Column:
    """Split text in any script into lowercase words, removing periods and hyphens first."""
    cleaned = translate(lower(text), ".-", "")
    return regexp_extract_all(cleaned, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def normalize_text(text: Column) -> Column:
    """Lowercase the text and concatenate its words; return null if it has none."""
    return nullif(regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}]+", ""), lit(""))


def normalize_company_name(name: Column) -> Column:
    """Normalize a company name, removing legal-form words."""
    name_tokens = array_except(tokenize(name), lit(list(LEGAL_FORM_WORDS)))
    return nullif(array_join(name_tokens, ""), lit(""))
