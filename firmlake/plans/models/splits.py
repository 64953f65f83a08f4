"""Deterministic train/test split assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"


def assign_split(duns: Column, label: Column) -> Column:
    """Assign each row to the train or test split, or mark it unlabeled if ``label`` is null.

    DUNS numbers ending in 0 or 1 are held out for testing, so no company appears in both splits.
    """
    is_holdout = duns.endswith("0") | duns.endswith("1")
    return when(label.isNull(), UNLABELED).when(is_holdout, TEST).otherwise(TRAIN)
