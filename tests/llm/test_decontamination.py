import re
from collections import Counter

import pytest

from firmlake.llm import decontamination, queries
from firmlake.llm.decontamination import (
    decontaminate,
    find_contamination,
    with_template,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    SCHEMAS,
    get_executed_plan,
    make_df,
    random_text,
    with_colliding_columns,
)

# These benchmark questions are synthetic test data.
WORD_PROBLEM_TEMPLATE = "{0} walks {2} {4} to work, and {1} walks {3} {4}. How much farther than {1} does {0} walk?"
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM_TEMPLATE.format("Tom", "Ann", 3, 2, "miles")),
    (2, "Which planet lies closest to the sun?"),
    (3, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (4, "is it true"),
    (5, None),
    (6, "Which planet lies closest to the sun?"),
]


def test_numbers_names_and_units_become_placeholders(spark):
    row = with_template(
        make_df(spark, [(1, "If Émile pays $1,250.50 for two KG, why?")])
    ).first()
    assert (
        " ".join(row.template)
        == "if <name> pays <unit> <number> for <number> <unit> why"
    )


def test_placeholders_match_values_with_different_word_counts(spark):
    multiword_variant = WORD_PROBLEM_TEMPLATE.format(
        "Mary Jane", "Jean-Luc Picot", "twenty-five", "one hundred", "km"
    )
    cases = {
        multiword_variant: "template",
        multiword_variant.replace("does Mary Jane", "does Mary"): "template",
        "Yesterday "
        + WORD_PROBLEM_TEMPLATE.format("Maria", "Olu", 7, 4, "km"): "template",
        multiword_variant.replace("does Mary Jane", "does Mary Lou"): None,
        multiword_variant.replace("does Mary Jane", "does Mar"): None,
        multiword_variant.replace("Jean-Luc Picot", "Mary Jane"): None,
    }
    docs_df = make_df(spark, enumerate(cases))
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    result_rows = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert [row.match for row in result_rows] == list(cases.values())
    docs_df = make_df(spark, BENCHMARK_ITEMS[:1])
    benchmark_df = make_df(spark, [(9, multiword_variant)], SCHEMAS["benchmark"])
    assert find_contamination(docs_df, benchmark_df).first()[1:4] == (
        True,
        9,
        "template",
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_detects_verbatim_copies_and_consistent_template_variants(
    spark, monkeypatch, no_broadcasts, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    variant = WORD_PROBLEM_TEMPLATE.format("Maria", "Olu", "7.5", "four", "km")
    cases = [
        (
            f"{random_text(1, 250)} {BENCHMARK_ITEMS[0][1]} {random_text(2, 30_000)}",
            1,
            "verbatim",
        ),
        (BENCHMARK_ITEMS[0][1].upper().replace(" ", " -\n"), 1, "verbatim"),
        (f"{random_text(3, 20_000)}. {variant}", 1, "template"),
        ("so which planet lies closest to the sun", 2, "verbatim"),
        (BENCHMARK_ITEMS[2][1], 3, "verbatim"),
        (variant.replace("does Maria", "does Ravi"), None, None),
        (variant.replace("four km", "four kg"), None, None),
        (variant.replace("Olu", "Maria"), None, None),
        (variant.replace("walk", "ride"), None, None),
        ("which planet lies closest to the moon", None, None),
        ("21 22 23 24 25 26 27 28 29 30 31 32, is it true", None, None),
        *((text, None, None) for text in ODD_TEXTS),
    ]
    docs_df = with_colliding_columns(
        make_df(spark, enumerate(text for text, *_ in cases))
    )
    result_df = find_contamination(
        docs_df,
        with_colliding_columns(
            make_df(spark, BENCHMARK_ITEMS * 2, SCHEMAS["benchmark"])
        ),
    )
    assert [row[1:4] for row in sorted(result_df.collect())] == [
        (match_type is not None, item_id, match_type)
        for _, item_id, match_type in cases
    ]


def test_filters_rows_independently_when_ids_are_duplicate_or_null(spark):
    clean_rows = [(1, "harmless"), (None, "harmless"), (2, None), (2, None)]
    docs_df = with_colliding_columns(
        make_df(
            spark,
            [
                *clean_rows,
                (1, BENCHMARK_ITEMS[0][1]),
                *[(None, BENCHMARK_ITEMS[1][1])] * 2,
            ],
        )
    )
    result_df = decontaminate(
        docs_df, make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    )
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(clean_rows)
    assert decontaminate(docs_df, make_df(spark, [], SCHEMAS["benchmark"])).count() == 7


def test_sample_matches_naive_ngram_search_and_uses_no_python_udfs(
    spark, sample_dir, sample_documents
):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(10))))

    items = queries.table(spark, sample_dir, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert {row.doc_id: row.contaminated for row in result_df.collect()} == {
        doc["doc_id"]: not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"]))
        for doc in sample_documents
    }
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
