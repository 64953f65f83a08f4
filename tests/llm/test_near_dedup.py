import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from firmlake.llm import queries
from firmlake.llm.minhash import MinHash
from firmlake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    ODD_TEXTS,
    replace_random_words,
    make_df,
    random_text,
    run_reference_sql,
    with_colliding_columns,
    split_words,
)


def shingles(text: str | None, size: int = 5) -> set:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_near_dedup(rows) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = group_ids[a], group_ids[b]
            group_ids = {
                n: min(merged) if label in merged else label
                for n, label in group_ids.items()
            }
    return sorted(
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n) for n in shingle_sets
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits):
    minhash = MinHash(bits=bits, bands=400)
    base = random_text(1, 1000)
    texts = [base, *(replace_random_words(base, n, n) for n in (0, 10, 40, 150, 1000))]
    _, signatures = minhash.sketch(minhash.shingle_sets(pa.array(texts)))
    exact = [
        len(shingles(base) & shingles(t)) / len(shingles(base) | shingles(t))
        for t in texts
    ]
    assert minhash.estimate(signatures, signatures[0]) == pytest.approx(exact, abs=0.06)


@pytest.mark.parametrize("block_documents", [8, 1024])
def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, block_documents
):
    chain = [random_text(1, 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    boilerplate = random_text(2, 100)
    threshold_text = random_text(3, 104)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *chain,
        *(replace_random_words(random_text(4, 120), n, 1 + n % 4) for n in range(120)),
        *(f"{boilerplate} {random_text(100 + n, 4 + n)}" for n in range(50)),
        *[random_text(5, 30)] * 40,
        *(" ".join(threshold_text.split()[:length]) for length in (104, 84, 67)),
        *["Two Words", "two  words\n", "two words more", "ÉTÉ", "été"],
    ]
    rows = [(n * 7919 % 1009 - 300, text) for n, text in enumerate(texts)]
    groups_df = find_near_duplicate_groups(
        make_df(spark, rows), block_documents=block_documents
    )
    assert sorted(groups_df.collect()) == brute_force_near_dedup(rows)


def test_drop_near_duplicates_handles_null_and_duplicate_ids(spark):
    text = random_text(1, 200)
    expected = [
        (1, text),
        (3, random_text(2, 9)),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    rows = [*expected, (1, text), (2, replace_random_words(text, 1, 1)), (3, "shorter")]
    docs_df = with_colliding_columns(make_df(spark, rows))
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = sorted(queries.near_duplicates(spark, sample_dir).collect())
    assert actual == run_reference_sql("near_duplicates", sample_dir)
