from collections import Counter

import numpy as np
import pytest

from firmlake.llm import queries
from firmlake.llm.substring_dedup import CountMinSketch, remove_repeated_passages
from tests.llm.corpus import (
    ODD_TEXTS,
    replace_random_words,
    get_executed_plan,
    make_df,
    random_text,
    run_reference_sql,
    with_colliding_columns,
    split_words,
)


def brute_force_substring_dedup(rows, window: int):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), remaining_words, sorted(removed)


@pytest.mark.parametrize(("width", "most_mistaken"), [(64, 1.0), (1 << 16, 0.01)])
def test_merged_sketches_have_no_false_negatives(width, most_mistaken):
    partitions = (
        np.random.default_rng(1).integers(0, 40_000, (5, 2000)).astype(np.uint32)
    )
    merged = np.concatenate([CountMinSketch.sparse(keys) for keys in partitions])
    is_duplicate = np.bincount(partitions.ravel())[merged] > 1
    is_flagged = CountMinSketch(width, depth=3).estimates(merged) > 1
    assert (
        is_flagged[is_duplicate].all()
        and is_flagged[~is_duplicate].mean() <= most_mistaken
    )


@pytest.mark.parametrize(
    ("window", "block_bytes", "width"),
    [(20, 4 << 20, 1 << 20), (5, 20_000, 16), (1, 50_000, 4096)],
)
def test_dedup_matches_brute_force_for_any_sketch_width(
    spark, window, block_bytes, width
):
    passage = random_text(1, 60)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *(
            f"{random_text(10 + n, n)} {replace_random_words(passage, n, n % 3)}\n{random_text(90 + n, 9)}"
            for n in range(60)
        ),
        *(random_text(200 + n, 200, vocabulary=2) for n in range(20)),
        *(" ".join(passage.split()[:length]) for length in (19, 20, 21)),
        passage.upper(),
        f"{random_text(2, 40_000)} {random_text(2, 100)}",
    ]
    rows = [(n * 37 % 211 - 50, text) for n, text in enumerate(texts)]
    rows += [rows[30], (rows[31][0], passage)]
    cleaned_df = remove_repeated_passages(
        make_df(spark, rows), window, block_bytes=block_bytes, sketch_width=width
    )
    assert sorted(
        (
            doc_id,
            n_words,
            n_removed,
            split_words(text),
            [n for span in spans for n in range(*span)],
        )
        for doc_id, text, n_words, n_removed, spans in cleaned_df.collect()
    ) == sorted(brute_force_substring_dedup(rows, window))


def test_preserves_whitespace_nulls_and_other_columns(spark):
    rows = [
        (2, " x\n\na b  c\ty \n"),
        (1, "a b c"),
        (3, None),
        (None, "z a b c "),
        (4, ""),
    ]
    cleaned = remove_repeated_passages(
        with_colliding_columns(make_df(spark, rows)), window=3
    ).collect()
    assert Counter((row.doc_id, row.text) for row in cleaned) == Counter(
        [(1, "a b c"), (2, " x\n\ny \n"), (3, None), (4, ""), (None, "z ")]
    )
    assert {(row.id, row.block, row.others, row["a.b"]) for row in cleaned} == {
        ("mine",) * 4
    }


def test_sample_matches_reference_sql_without_extra_scans_or_shuffles(
    spark, sample_dir
):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert sorted(result_df.collect()) == run_reference_sql(
        "repeated_passages", sample_dir
    )
    plan = get_executed_plan(result_df)
    assert plan.count("FileScan") == 1 and plan.count("- Exchange ") == 5
