"""Tests that check the edit-distance join against a brute-force pairwise comparison."""

from collections import Counter
from functools import cache
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import spark_partition_id

from firmlake.operators.similarity import generate_candidate_pairs, find_similar_pairs
from tests.builders import row_multiset


@cache
def distance(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(other, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def generate_similar_texts(count):
    """Generate strings by random single edits, using a small alphabet of 1- to 4-byte characters."""
    rng = Random(3)
    texts = ["", "a", "ab𝔞éab𝔞éabba"]
    while len(texts) < count:
        text = rng.choice(texts)
        edit_pos = rng.randint(0, len(text))
        texts.append(
            text[:edit_pos]
            + rng.choice(["", *"abé𝔞"])
            + text[edit_pos + rng.randint(0, 1) :]
        )
    return texts


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_similar_pairs_match_brute_force(spark, max_edits):
    rows = [
        (n, ("x", "y", None)[n % 7 % 3], text)
        for n, text in enumerate(generate_similar_texts(300))
    ]
    expected = Counter(
        (left_id, right_id, left_place, distance(left_text, right_text))
        for (left_id, left_place, left_text), (
            right_id,
            right_place,
            right_text,
        ) in combinations(rows, 2)
        if left_place
        and left_place == right_place
        and distance(left_text, right_text) <= max_edits
    )
    df = spark.createDataFrame(rows, "n int, place string, name string")
    assert (
        row_multiset(find_similar_pairs(df, ["place"], "n", "name", max_edits))
        == expected
    )


def test_maximal_block_splitting_preserves_all_similar_pairs(spark):
    texts = sorted(set(generate_similar_texts(300)))
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    candidate_pairs = {
        frozenset(pair)
        for pair in row_multiset(
            generate_candidate_pairs(df, [], 2, comparisons_per_text=0)
        )
    }
    assert candidate_pairs >= {
        frozenset(pair) for pair in combinations(texts, 2) if distance(*pair) <= 2
    }


def test_blocking_prunes_candidates_with_common_prefix_and_suffix(spark):
    rng = Random(4)
    brands = {"".join(rng.choices(ascii_lowercase, k=8)) for _ in range(3000)}
    df = spark.createDataFrame(
        [(f"acmeholding{brand}ltd",) for brand in brands], "text string"
    )
    assert generate_candidate_pairs(df, [], 2).count() < len(brands) ** 2 / 20


def test_pairs_for_skewed_name_are_spread_across_partitions(spark):
    same_name_df = spark.range(4000).selectExpr("id", "'x' AS place", "'acme' AS name")
    pairs_df = find_similar_pairs(same_name_df, ["place"], "id", "name", 2)
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4000 * 3999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_large_block_of_short_texts_yields_all_pairs(spark):
    df = spark.createDataFrame([(chr(0x4E00 + n),) for n in range(1200)], "text string")
    assert generate_candidate_pairs(df, [], 1).distinct().count() == 1200 * 1199 // 2
