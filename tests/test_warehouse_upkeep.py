"""Tests for warehouse audit and repair, correction loads, and staging retention."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from firmlake import plans
from firmlake.feeds import COMPANY_FEED, FEEDS, INDUSTRY_CODES
from firmlake.plans.warehouse.load import WarehouseLoad
from firmlake.plans.warehouse.targets import read_quarantine, read_warehouse_table
from firmlake.sources.lake import Lake
from tests.builders import (
    NOON,
    row_multiset,
    make_company,
    loaded_companies,
    logged,
    run,
    staged,
    make_tree,
    make_upload,
)
from tests.failures import failing_to_write, stopping_before_logging

LATER = NOON + timedelta(days=1)


def data_files(lake: Lake, pattern: str) -> set[Path]:
    return set(Path(lake.root, "tables").glob(f"{pattern}/*.parquet"))


def get_audit_discrepancies(lake: Lake) -> set[tuple]:
    discrepancies_df = run(plans.warehouse_audit, lake).filter("status != 'sound'")
    return set(
        row_multiset(
            discrepancies_df,
            "target",
            "ref_date",
            "status",
            "lost",
            "doubled",
            "unexpected",
        )
    )


def test_audit_detects_row_discrepancies_and_repair_rewrites_only_affected_partitions(
    lake_of,
):
    dates = ["20260101", "20260102", "20260103", "20260104"]
    documents = [
        make_company("1", industryCodes=[{"code": "A"}]),
        make_company("2"),
        {},
    ]
    lake = lake_of(
        ods_datablocks_raw=[
            staged(document, date) for document in documents for date in dates
        ],
        ods_familytree_raw=[staged(make_tree(None))],
    )
    run(plans.warehouse_load, lake, shards=1)
    assert not get_audit_discrepancies(lake)

    (codes_file,) = data_files(lake, "dw_industry_code/*01")
    codes_file.with_name("copy.parquet").write_bytes(codes_file.read_bytes())
    (companies_file,) = data_files(lake, "dw_company_data/*02")
    duplicate_rows = pq.ParquetFile(companies_file).read().take([0, 0])
    pq.write_table(duplicate_rows, companies_file.with_name("edited.parquet"))
    for file in [companies_file, *data_files(lake, "quarantine/*/*03")]:
        file.unlink()
    assert get_audit_discrepancies(lake) == {
        ("dw_industry_code", "20260101", "damaged", 0, 1, 0),
        ("dw_company_data", "20260102", "damaged", 1, 1, 0),
        ("quarantine", "20260103", "damaged", 1, 0, 0),
    }

    intact_files = data_files(lake, "**/*04") | data_files(lake, "quarantine/*tree/*")
    with failing_to_write(INDUSTRY_CODES.name):
        run(plans.warehouse_repair, lake)
    report_df = run(plans.warehouse_repair, lake).filter("target = 'dw_industry_code'")
    assert set(
        row_multiset(report_df, "ref_date", "action", "rows_before", "rows_after")
    ) == {
        ("20260101", "rebuilt", 2, 1),
        ("20260102", "rebuilt", 1, 1),
        ("20260103", "rebuilt", 1, 1),
        ("20260104", "kept", 1, 1),
    }
    assert (
        not get_audit_discrepancies(lake)
        and len(intact_files) == 4
        and intact_files <= data_files(lake, "**")
    )


def test_audit_distinguishes_legacy_loads_from_data_loss(lake_of):
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company("1")),
            staged(make_company("2"), "20260102"),
        ],
        control_log=[logged("DWIngest_DataBlocks_20260101", "20260101")],
    )
    assert get_audit_discrepancies(lake) == {
        ("dw_company_data", "20260101", "loaded_elsewhere", 1, 0, 0),
        ("dw_company_data", "20260102", "pending", 0, 0, 0),
    }


def test_audit_and_repair_handle_duplicate_null_and_undated_documents(lake_of):
    valid_row = staged(make_company("1", industryCodes=[None, None]))
    null_payload_row = staged({}) | {"raw_data": None}
    late_row = staged(make_company("2"), loaded=LATER)
    null_timestamp_row = staged({}, loaded=None)
    lake = lake_of(
        ods_datablocks_raw=[
            valid_row,
            valid_row,
            null_payload_row,
            null_payload_row,
            late_row,
            null_timestamp_row,
            staged(make_company("3"), None),
        ],
        ods_familytree_raw=[staged(make_tree(None), "")],
        control_log=[
            logged("DWIngest_DataBlocks_20260101", "20260101"),
            logged(None, None),
        ]
        * 2,
    )

    audit_df = run(plans.warehouse_audit, lake)
    assert set(
        row_multiset(
            audit_df, "target", "ref_date", "expected_rows", "waiting_rows", "status"
        )
    ) == {
        ("dw_company_data", "20260101", 2, 1, "loaded_elsewhere"),
        ("dw_company_data", None, 0, 1, "sound"),
        ("dw_industry_code", "20260101", 4, 0, "loaded_elsewhere"),
        ("quarantine", "20260101", 2, 1, "loaded_elsewhere"),
        ("quarantine", "", 0, 1, "pending"),
    }
    assert set(row_multiset(run(plans.warehouse_repair, lake).drop("feed"))) == {
        ("dw_company_data", "20260101", "rebuilt", 0, 3),
        ("dw_industry_code", "20260101", "rebuilt", 0, 4),
        ("quarantine", "20260101", "rebuilt", 0, 3),
        ("quarantine", "", "loaded", 0, 1),
    }


def test_audit_allows_pending_rows_only_in_fully_rebuilt_tables(lake_of):
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company("1"), loaded=LATER),
            staged({}, loaded=LATER),
        ],
        control_log=[logged("DWIngest_DataBlocks_20260101", "20260101")],
    )
    lake.load(
        lake.load_id("any"),
        WarehouseLoad(lake, COMPANY_FEED, lake.staged(COMPANY_FEED)).parts(),
    )

    run(plans.dw_company_data, lake)

    assert get_audit_discrepancies(lake) == {
        ("quarantine", "20260101", "damaged", 0, 0, 1)
    }


def test_repair_of_empty_lake_returns_empty_report(spark, tmp_path):
    assert plans.warehouse_repair(spark, str(tmp_path)).isEmpty()


def test_repair_of_sample_legacy_warehouse_is_idempotent(spark, sample_dir, tmp_path):
    lake = Lake(spark, sample_dir, str(tmp_path))
    report_rows = run(plans.warehouse_repair, lake).collect()

    counts_before = Counter()
    for row in report_rows:
        counts_before[f"prior_{row.target.removeprefix('dw_')}"] += row.rows_before
    assert len(counts_before) == 6 and counts_before == {
        name: lake.given(name).count() for name in counts_before
    }
    assert {row.action for row in report_rows} == {"loaded", "rebuilt", "kept"}
    assert all(
        row.rows_before == row.rows_after for row in report_rows if row.action == "kept"
    )
    files = data_files(lake, "**/ref_date=*")
    assert max(Counter(file.parent for file in files).values()) <= 2

    assert set(row_multiset(run(plans.warehouse_repair, lake), "action")) == {"kept"}
    assert data_files(lake, "**/ref_date=*") == files


def test_latest_valid_correction_replaces_load_unit_in_staging_and_warehouse(lake_of):
    file_stem = "acme_data_blocks_20260101"
    corrections = [
        make_upload(
            f"{file_stem}_v2.json",
            [make_company("new"), make_company("new"), {"duns": "bad"}],
            LATER,
        ),
        make_upload("acme_data_blocks_20260102.json", make_company("newer")),
    ]
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company("old")),
            staged(make_company("old"), loaded=LATER)
            | {"file_name": f"{file_stem}_again.json"},
            staged(make_company("same"), sender="other"),
            staged(make_company("older"), "20260102"),
        ],
        upload_files=[
            *corrections,
            make_upload(f"{file_stem}.json", make_company("superseded")),
            make_upload(
                f"{file_stem}.json",
                [make_company("with a corrupt sibling"), 7],
                LATER + timedelta(1),
            ),
            make_upload("other_data_blocks_20260101.json", make_company("same")),
            make_upload(
                "unlogged_data_blocks_20260101.json", make_company("not staged")
            ),
        ],
        control_log=[
            logged("ODSIngest_acme_data_blocks", "20260101"),
            logged("ODSIngest_acme_data_blocks", "20260102"),
            logged("ODSIngest_other_data_blocks", "20260101"),
            logged("DWIngest_DataBlocks_20260101", "20260101"),
        ],
    )
    with stopping_before_logging():
        run(plans.correction_load, lake)

    assert set(
        row_multiset(run(plans.correction_load, lake).drop("file_name", "feed"))
    ) == {
        (corrections[0]["upload_id"], "20260101", 2, 3, 1, True),
        (corrections[1]["upload_id"], "20260102", 1, 1, 0, False),
    }
    assert row_multiset(lake.staged(COMPANY_FEED), "doc_key") == {
        "new": 2,
        "bad": 1,
        "same": 1,
        "newer": 1,
    }
    assert (loaded_companies(lake), read_quarantine(lake).count()) == (
        {"new": 2, "same": 1},
        1,
    )
    assert get_audit_discrepancies(lake) == {
        ("dw_company_data", "20260102", "pending", 0, 0, 0)
    }
    assert run(plans.correction_load, lake).isEmpty()


def test_retention_archives_without_data_loss_and_keeps_current_records(
    spark, sample_dir, tmp_path
):
    lake = Lake(spark, sample_dir, str(tmp_path))
    report_jobs = plans.listings_per_company, plans.family_summary
    reports_before = [row_multiset(run(job, lake)) for job in report_jobs]

    archived_count = sum(
        row.archived for row in run(plans.staging_retention, lake).collect()
    )

    input_dfs = [lake.given(feed.staging_table) for feed in FEEDS]
    assert (
        0
        < archived_count
        == sum(input_df.count() for input_df in input_dfs) - lake.provenance().count()
    )
    for feed, input_df in zip(FEEDS, input_dfs):
        stored_df = lake.delivered(feed).select(input_df.columns)
        assert (
            stored_df.count() == input_df.count()
            and input_df.exceptAll(stored_df).isEmpty()
        )
    assert [row_multiset(run(job, lake)) for job in report_jobs] == reports_before
    assert set(row_multiset(run(plans.staging_retention, lake), "archived")) == {0}
    run(plans.dw_family_tree, lake)
    expected_df = plans.dw_family_tree(spark, sample_dir)
    assert row_multiset(read_warehouse_table(lake, "dw_family_tree")) == row_multiset(
        expected_df
    )


def test_retention_preserves_row_counts_with_duplicate_or_null_keys(lake_of):
    superseded_row = staged(make_company("1"))
    current_row = staged(make_company("2"))
    null_id_row = staged(make_company("3")) | {"staged_id": None}
    recent_row = staged(make_company("1"), "20260301")
    null_date_row = staged(make_company("4"), None)
    lake = lake_of(
        ods_datablocks_raw=[
            superseded_row,
            superseded_row,
            current_row,
            current_row,
            null_id_row,
            recent_row,
            recent_row,
            null_date_row,
        ],
        control_log=[logged("DWIngest_DataBlocks_20260101", "20260101")],
    )
    columns = "staged_id", "ref_date", "raw_data.duns"
    delivered_rows = row_multiset(lake.delivered(COMPANY_FEED), *columns)

    run(plans.staging_retention, lake)

    assert row_multiset(lake.delivered(COMPANY_FEED), *columns) == delivered_rows
    archived_rows = delivered_rows - row_multiset(lake.staged(COMPANY_FEED), *columns)
    assert archived_rows == {(superseded_row["staged_id"], "20260101", "1"): 2}


def test_rewrite_preserves_unselected_input_partitions_without_exposing_them_to_job(
    lake_of,
):
    dates = ["20260101", "20260102", "", None]
    lake = lake_of(
        ods_datablocks_raw=[staged(make_company("1"), date) for date in dates]
    )

    rewrite = lake.rewrite(COMPANY_FEED, ["20260101"])

    assert row_multiset(rewrite.rows, "ref_date") == {"20260101": 1, None: 1}
    assert row_multiset(rewrite.keeping(rewrite.rows).rows, "ref_date") == Counter(
        dates
    )
