"""Tests that compare report output on a small lake with hand-computed expected rows."""

from collections import Counter
from datetime import date, datetime

import pytest

from firmlake import plans
from tests.builders import (
    NOON,
    address,
    row_multiset,
    make_company,
    logged,
    run,
    staged,
    make_tree,
    make_upload,
    write_tables,
)

A = "000000001"
B = "000000002"
C = "000000003"
NOBODY = "000000000"
HYPHENATED = "00-000-0001"
FIRST, FIFTH = "20260101", "20260105"
BLOCKS, TREES = "data_blocks", "family_tree"


def listing(ticker, exchange):
    return {
        "tickerName": ticker,
        "exchangeCountry": {"isoAlpha2Code": "UT"},
        "exchangeName": {"description": exchange},
    }


def code(value, scheme, priority):
    return {"code": value, "typeDnBCode": scheme, "priority": priority}


def make_member(duns, level, parent=None, country=None, industry=None):
    return {
        "duns": duns,
        "corporateLinkage": {"hierarchyLevel": level, "parent": {"duns": parent}},
        "primaryAddress": address(country=country),
        "primaryIndustryCode": {"usSicV4": industry},
    }


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    industry_fields = {"primaryIndustryCode": {"usSicV4": "10"}}
    old_version = make_company(
        A, primaryName="Alpha", defaultCurrency="EUR", **industry_fields
    )
    old_version |= {
        "incorporatedDate": "1999-07",
        "stockExchanges": [listing("OLD", "Main")],
    }
    new_version = make_company(A, primaryName="Alpha Two", **industry_fields)
    new_version["stockExchanges"] = [
        listing("NEW", "Side"),
        listing("NEW", "Side"),
        None,
    ]
    new_version["industryCodes"] = [
        code("a", 1, 2),
        code("b", 1, 1),
        code("x", 2, None),
        None,
    ]
    companies = [
        staged(old_version),
        staged(new_version, FIFTH, datetime(2026, 1, 9)),
        staged(
            make_company(B, primaryName="Beta", incorporatedDate=" ", industryCodes=[])
        ),
        staged(make_company(HYPHENATED, primaryName=None, registeredName=None)),
        staged(make_company(None), "blocks", sender="other"),
    ]
    members = [
        make_member(A, 1, None, "Utopia", "10"),
        make_member(B, 2, A, "Utopia"),
        make_member(C, 3, B, "Erewhon", "20"),
    ]
    trees = [
        staged(make_tree(A, make_member(A, 1), make_member(B, 3), make_member("7", 2))),
        staged(make_tree(A, *members), FIFTH, datetime(2026, 1, 6)),
        staged(make_tree(NOBODY)),
    ]
    mistyped_document = {"duns": 5, "primaryName": 1.5, "stockExchanges": {}}
    mistyped_document["industryCodes"] = [{"priority": "03"}]
    uploads = [
        make_upload("a_data_blocks_20260101_v2.json", [None, mistyped_document]),
        make_upload("my_co_family_tree_20260101.json", ""),
        make_upload("a_family_tree_20260230.json", ""),
        make_upload("notes.txt", ""),
    ]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        ods_datablocks_raw=[
            row | {"staged_id": n} for n, row in enumerate(companies, start=1)
        ],
        ods_familytree_raw=trees,
        upload_files=[row | {"upload_id": n} for n, row in enumerate(uploads, start=1)],
        control_log=[
            logged(
                "ODSIngest_acme_data_blocks", FIRST, "acme_data_blocks_20260101.json"
            ),
            logged(
                "ODSIngest_gone_data_blocks", FIRST, "gone_data_blocks_20260101.json"
            ),
            logged("DWIngest_DataBlocks_20260101", FIRST),
        ],
    )


EXPECTED = {
    plans.company_best_record: [
        (
            A,
            2,
            "Alpha Two",
            f"Firm {A} Ltd",
            "10",
            None,
            "EUR",
            "Utopia",
            None,
            "1 Quay",
            "1000",
        )
        + (None, None, "1999-07", None, None),
        (
            B,
            1,
            "Beta",
            f"Firm {B} Ltd",
            None,
            None,
            None,
            "Utopia",
            None,
            "1 Quay",
            "1000",
        )
        + (None,) * 5,
    ],
    plans.company_change_feed: [
        (A, FIFTH, "primary_name", FIRST, "Alpha", "Alpha Two"),
        (A, FIFTH, "default_currency", FIRST, "EUR", None),
        (A, FIFTH, "incorporated_date", FIRST, "1999-07", None),
    ],
    plans.company_date_typing: [
        (1, A, date(2026, 1, 1), date(1999, 7, 1), "month"),
        (2, A, date(2026, 1, 5), None, "missing"),
        (3, B, date(2026, 1, 1), None, "invalid"),
    ],
    plans.company_family_enrichment: [
        (A, "Alpha Two", A, "Alpha Two", 1, None, None),
        (B, "Beta", A, "Alpha Two", 2, A, "Alpha Two"),
    ],
    plans.company_history: [
        (A, FIRST, FIFTH, "Alpha", f"Firm {A} Ltd", "10", "Utopia", "1 Quay", "1000"),
        (
            A,
            FIFTH,
            None,
            "Alpha Two",
            f"Firm {A} Ltd",
            "10",
            "Utopia",
            "1 Quay",
            "1000",
        ),
        (B, FIRST, None, "Beta", f"Firm {B} Ltd", None, "Utopia", "1 Quay", "1000"),
    ],
    plans.company_number_audit: [
        (HYPHENATED, 1, 0, "separators", A, 2),
        ("7", 0, 1, "lost_zeros", "000000007", 0),
        (NOBODY, 0, 1, "placeholder", None, 0),
    ],
    plans.control_reconciliation: [
        ("acme_data_blocks_20260101.json", 3, 1, 1, "ok"),
        ("gone_data_blocks_20260101.json", 0, 0, 1, "no_documents"),
        ("acme_data_blocks_20260105.json", 1, 1, 0, "unlogged"),
        ("other_data_blocks_blocks.json", 1, 1, 0, "unlogged"),
        ("acme_family_tree_20260101.json", 2, 1, 0, "unlogged"),
        ("acme_family_tree_20260105.json", 1, 1, 0, "unlogged"),
    ],
    plans.delivery_timeliness: [
        (BLOCKS, "acme", 2, 1, 4, FIFTH, 4),
        (TREES, "acme", 2, 0, 1, FIFTH, 4),
    ],
    plans.exchange_rollup: [
        ("exchange", "UT", "Side", 2, 1),
        ("exchange", None, None, 1, 1),
        ("country", "UT", None, 2, 1),
        ("country", None, None, 1, 1),
        ("total", None, None, 3, 1),
    ],
    plans.family_member_changes: [
        (A, FIFTH, B, FIRST, "moved", 3, 2),
        (A, FIFTH, C, FIRST, "joined", None, 3),
        (A, FIFTH, "7", FIRST, "left", 2, None),
    ],
    plans.family_summary: [
        (A, FIFTH, 3, 3, 2, 2, "Utopia"),
        (NOBODY, FIRST, 0, None, 0, 0, None),
    ],
    plans.industry_code_arrays: [
        (1, A, None, None, None),
        (2, A, "a|b|x|", "2|1||", 4),
        (3, B, "", "", 0),
    ],
    plans.industry_crosswalk: [
        (1, "a", 2, "x", 1, 1, 1.0),
        (1, "b", 2, "x", 1, 1, 1.0),
        (2, "x", 1, "a", 1, 1, 1.0),
    ],
    plans.industry_geography_cube: [
        *((grouping_id, "Utopia", "10", None, 1, 1, 1.0) for grouping_id in (0, 1)),
        *((grouping_id, "Utopia", None, None, 1, 0, 0.0) for grouping_id in (0, 1)),
        *((grouping_id, "Utopia", None, None, 2, 1, 0.5) for grouping_id in (2, 3)),
        *((grouping_id, None, "10", None, 1, 1, 1.0) for grouping_id in (4, 5)),
        *((grouping_id, None, None, None, 1, 0, 0.0) for grouping_id in (4, 5)),
        *((grouping_id, None, None, None, 2, 1, 0.5) for grouping_id in (6, 7)),
    ],
    plans.leading_industry_codes: [(A, 1, "b", None, 1, 2), (A, 2, "x", None, None, 1)],
    plans.listing_changes: [
        (A, FIFTH, FIRST, "delisted", "OLD", "UT", "Main"),
        (A, FIFTH, FIRST, "listed", "NEW", "UT", "Side"),
    ],
    plans.listings_outer_flatten: [
        (1, 1, A, "OLD", "UT", "Main"),
        (2, 1, A, "NEW", "UT", "Side"),
        (2, 2, A, "NEW", "UT", "Side"),
        (2, 3, A, None, None, None),
        (3, 0, B, None, None, None),
    ],
    plans.listings_per_company: [(A, "Alpha Two", 3, 1, 1, "NEW")],
    plans.quarantine_report: [
        (BLOCKS, "acme", "primaryName", 1, 0, 4, 0.25),
        (BLOCKS, "acme", "registeredName", 1, 0, 4, 0.25),
        (BLOCKS, "other", "duns", 1, 1, 1, 1.0),
    ],
    plans.staged_date_listing: [
        (BLOCKS, FIRST, 1, 1, 3, NOON, False),
        (BLOCKS, FIFTH, 2, 1, 1, None, True),
        (BLOCKS, "blocks", 3, 1, 1, None, True),
        (TREES, FIRST, 1, 1, 2, None, True),
        (TREES, FIFTH, 2, 1, 1, None, True),
    ],
    plans.stocks_by_family: [(A, 3, 1, 3, 1)],
    plans.upload_name_audit: [
        (
            1,
            "a_data_blocks_20260101_v2.json",
            "a",
            BLOCKS,
            FIRST,
            BLOCKS,
            "extra_pieces",
        ),
        (
            2,
            "my_co_family_tree_20260101.json",
            "my",
            "co_family",
            "tree",
            TREES,
            "unknown_feed",
        ),
        (3, "a_family_tree_20260230.json", "a", TREES, "20260230", TREES, "bad_date"),
        (4, "notes.txt", None, None, None, None, "not_json"),
    ],
    plans.upload_typed_read: [(1, 2, "5", None, None, None, None, 3, 1, None)],
    plans.warehouse_integrity: [
        ("member_without_company", C, 1),
        ("member_without_company", "7", 1),
        ("root_without_company", NOBODY, 1),
        ("root_not_member", NOBODY, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_returns_expected_rows(spark, small_dir, job):
    assert row_multiset(job(spark, small_dir)) == Counter(EXPECTED[job])


def test_column_profile_counts_nulls_blanks_and_most_frequent_value(spark, small_dir):
    profile = row_multiset(plans.company_column_profile(spark, small_dir))
    assert len(profile) == 2 * 15 and set(profile) > {
        (FIRST, "postal_code", 2, 0, 0, 1, "1000", 2),
        (FIRST, "incorporated_date", 2, 0, 1, 2, " ", 1),
        (FIRST, "default_currency", 2, 1, 0, 1, "EUR", 1),
        (FIFTH, "default_currency", 1, 1, 0, 0, None, 0),
    }


def test_sender_disagreement_requires_a_majority_value(lake_of):
    values_by_sender = {
        "a": ("EUR", "01-31"),
        "b": ("EUR", "06-30"),
        "c": (None, "12-31"),
    }
    rows = [
        staged(
            make_company(A, defaultCurrency=currency, fiscalYearEnd=year_end),
            sender=sender,
        )
        for sender, (currency, year_end) in values_by_sender.items()
    ]
    rates_df = run(
        plans.sender_disagreements,
        lake_of(ods_datablocks_raw=[*rows, staged(make_company(B))]),
    )
    assert set(
        row_multiset(
            rates_df.filter("column_name IN ('default_currency', 'fiscal_year_end')")
        )
    ) == {
        ("a", "default_currency", 1, 0, 0.0),
        ("b", "default_currency", 1, 0, 0.0),
        ("c", "default_currency", 1, 1, 1.0),
    }
