"""Tests that compare sketch estimates with exact results on data exceeding sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from firmlake import plans
from firmlake.feeds import COMPANY_FEED
from firmlake.plans.quality.sketches import (
    COMPANY_SKETCHES,
    PERCENTILES,
    estimate_distinct_companies,
)
from tests.builders import (
    add_rows,
    row_multiset,
    run,
    staged,
    make_tree,
    make_upload,
    write_tables,
)

DATES = ["", "20260101", "20260102", "blocks"]


def duns_for_row(index):
    """Return None for every third row, otherwise an occasional hot key or a high-cardinality DUNS."""
    if index % 3 == 0:
        return None
    return {1: "", 2: "hot"}.get(
        index % 50, "warm" if index % 150 == 4 else str(index // 2)
    )


@pytest.fixture(scope="module")
def tables():
    documents = [
        staged(
            {"duns": duns_for_row(i)},
            DATES[i % 7 % 4],
            sender=f"s{int(i**0.8) * (i % 9 > 0)}",
        )
        for i in range(90_000)
    ]
    files = [make_upload("any", "é" * (i * i % 97)) for i in range(300)]
    return {
        "ods_datablocks_raw": [*documents, staged({}, "nameless")],
        "ods_familytree_raw": [staged(make_tree("1", *[None] * n)) for n in range(40)]
        + [staged({})],
        "upload_files": files + files[:100],
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("many"), **tables)


def test_distinct_company_estimates_are_within_tolerance_and_ignore_duplicates(
    lake_of, tables
):
    documents = tables[COMPANY_FEED.staging_table]
    lake = lake_of(ods_datablocks_raw=documents)

    def expected_distinct_count(start_date, end_date):
        duns_values = {
            doc["raw_data"].get("duns")
            for doc in documents
            if start_date <= doc["ref_date"] <= end_date
        }
        return pytest.approx(len(duns_values - {None}), rel=0.05)

    rows = run(plans.approx_distinct_companies, lake).collect()

    counts_by_date = Counter(document["ref_date"] for document in documents)
    assert {row.ref_date: row.documents for row in rows} == counts_by_date
    for row in rows:
        assert row.companies == expected_distinct_count(row.ref_date, row.ref_date)
        assert row.companies_to_date == expected_distinct_count("", row.ref_date)
    assert estimate_distinct_companies(
        lake, *DATES[1:3]
    ).first().companies == expected_distinct_count(*DATES[1:3])
    sketches_df = lake.published(COMPANY_SKETCHES)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 130 * 1024

    add_rows(lake.data_dir, ods_datablocks_raw=documents[::-2])
    rerun_df = run(plans.approx_distinct_companies, lake).drop("documents")
    assert row_multiset(rerun_df) == Counter((row[0], *row[2:]) for row in rows)


def test_frequent_keys_include_heavy_hitters_and_exclude_rare_keys(
    spark, tables, data_dir
):
    documents = tables[COMPANY_FEED.staging_table]
    total = len(documents)
    exact_counts = Counter(("duns", row["raw_data"].get("duns")) for row in documents)
    exact_counts += Counter(("company_name", row["company_name"]) for row in documents)
    del exact_counts["duns", None]

    rows = plans.approx_frequent_keys(spark, data_dir).collect()

    frequent_keys = {key for key, count in exact_counts.items() if count >= total / 100}
    assert len(frequent_keys) == 3 and frequent_keys <= {row[:2] for row in rows}
    for row in rows:
        assert exact_counts[row[:2]] >= total / 200
        assert abs(row.documents - exact_counts[row[:2]]) <= total / 200
        assert row.total_documents == total


def test_size_quantiles_are_observed_values_within_rank_tolerance(
    spark, tables, data_dir
):
    contents = {file["upload_id"]: file["content"] for file in tables["upload_files"]}
    trees = [row["raw_data"] for row in tables["ods_familytree_raw"]]
    sizes_by_metric = {
        "upload_bytes": [len(content.encode()) for content in contents.values()],
        "file_documents": Counter(
            row["file_name"] for row in tables["ods_datablocks_raw"]
        ).values(),
        "tree_members": [
            len(document.get("familyTreeMembers", [])) for document in trees
        ],
    }

    rows = plans.approx_size_quantiles(spark, data_dir).collect()

    assert Counter(row[:2] for row in rows) == Counter(
        (m, p) for m in sizes_by_metric for p in PERCENTILES
    )
    for row in rows:
        values = sorted(sizes_by_metric[row.metric])
        assert (row.observations, row.max_value) == (len(values), values[-1])
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        tolerance = len(values) * 0.002 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(values) * row.percentile / 100
            <= max_rank + tolerance
        )
