"""Tests that merged tables are independent of batch order, batch boundaries and replays."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlake import plans
from firmlake.feeds import COMPANY_FEED, COMPANY_DATA, FAMILY_TREE_FEED
from firmlake.plans.companies.current import merge_current_companies
from firmlake.plans.control.state import merge_control_state
from firmlake.plans.families.membership import merge_family_members
from firmlake.session import settings
from firmlake.sources.lake import MAX_DELTAS_SETTING
from tests.builders import (
    NOON,
    row_multiset,
    make_company,
    make_df,
    logged,
    run,
    staged,
    make_tree,
)

LATER = NOON + timedelta(days=30)


def test_late_file_does_not_overwrite_newer_company_data(spark, lake_of):
    lake = lake_of()

    def merge(*rows):
        return merge_current_companies(
            lake, make_df(spark, COMPANY_FEED.staging_table, rows)
        )

    merge(
        staged(make_company("1", defaultCurrency="EUR")),
        staged(make_company("2", defaultCurrency="EUR")),
    )
    newer_row = staged(make_company("1"), "20260105")
    merge(newer_row, staged(make_company("2", primaryName=None), "20260105"))
    current_df = merge(
        newer_row, staged(make_company("1", defaultCurrency="USD"), "20260102", LATER)
    )

    assert row_multiset(current_df, "duns", "ref_date", "default_currency") == {
        ("1", "20260105", None): 1,
        ("2", "20260101", "EUR"): 1,
    }
    assert set(COMPANY_DATA.columns) <= set(current_df.columns)


@pytest.mark.parametrize("max_deltas", ["0", "20"], ids=["by rewrites", "by deltas"])
def test_newer_trees_replace_members_and_same_date_pages_are_unioned(
    spark, lake_of, max_deltas
):
    lake = lake_of()

    def merge(*rows):
        with settings(spark, {MAX_DELTAS_SETTING: max_deltas}):
            members_df = merge_family_members(
                lake, make_df(spark, FAMILY_TREE_FEED.staging_table, rows)
            )
        return sorted(
            row_multiset(
                members_df.filter("global_duns != 'Z'"), "global_duns", "duns"
            ).elements()
        )

    merge(staged(make_tree("Z", *map(str, range(50)))))
    first_batch = [staged(make_tree("A", "1", "2")), staged(make_tree("B", "3"))]
    assert merge(*first_batch) == [("A", "1"), ("A", "2"), ("B", "3")]
    assert merge(
        staged(make_tree("A", "2"), "20260105"), staged(make_tree("B"), "20260105")
    ) == [("A", "2")]
    assert merge(*first_batch, staged(make_tree("A", "4", "2"), "20260105", LATER)) == [
        ("A", "2"),
        ("A", "4"),
    ]


def test_small_merges_write_only_deltas_until_compaction(spark, lake_of):
    lake = lake_of()

    def merge(*entries):
        with settings(spark, {MAX_DELTAS_SETTING: "2"}):
            return row_multiset(
                merge_control_state(lake, make_df(spark, "control_log", entries)),
                "file_name",
            )

    def list_versions():
        return sorted(Path(lake.root, "merged", "control_state").iterdir())

    merge(*[logged("load", f"202601{day:02d}") for day in range(1, 31)])
    merge(logged("load", "20260107", "never finished", at=LATER))
    (list_versions()[-1] / "_SUCCESS").unlink()
    for count in (1, 2, 3):
        entry = logged("load", f"2026012{count}", "again", at=LATER)
        state = merge(entry, logged("x", "y", status="FAILED"))
        assert state == {"any": 30 - count, "again": count}

    assert [pq.read_table(version).num_rows for version in list_versions()] == [
        30,
        1,
        1,
        1,
        30,
    ]


def test_incremental_upsert_merges_only_rows_loaded_since_watermark(lake_of):
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company("1")),
            staged(make_company("2"), loaded=LATER),
        ]
    )
    assert row_multiset(
        run(plans.company_current_upsert, lake, since=str(LATER)), "duns"
    ) == {"2": 1}
    assert row_multiset(run(plans.company_current_upsert, lake), "duns") == {
        "1": 1,
        "2": 1,
    }
    assert run(plans.company_current_upsert, lake, since="2126-01-01").count() == 2
