"""Tests that incremental warehouse loads write each row exactly once despite failures or late data."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlake import plans
from firmlake.feeds import COMPANY_FEED, FEEDS, INDUSTRY_CODES
from firmlake.plans.warehouse.tables import rebuild_table
from firmlake.plans.warehouse.targets import read_quarantine, read_warehouse_table
from firmlake.sources.lake import Lake
from tests.builders import (
    NOON,
    add_rows,
    address,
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


def test_load_retried_after_two_failures_matches_full_rebuild(lake_of, awkward):
    lake = lake_of(
        **{feed.staging_table: awkward[feed.staging_table] for feed in FEEDS}
    )

    with stopping_before_logging():
        run(plans.warehouse_load, lake)
    with failing_to_write(INDUSTRY_CODES.name):
        run(plans.warehouse_load, lake)
    assert set(row_multiset(lake.control_log(), "file_name")) == {"FamilyTree"}
    assert not loaded_companies(lake)
    run(plans.warehouse_load, lake)

    for feed in FEEDS:
        for table in feed.tables:
            loaded_rows = row_multiset(read_warehouse_table(lake, table.name))
            files = list(Path(lake.table_folder(table.name)).rglob("*.parquet"))
            assert (
                sum(pq.read_metadata(file).num_rows for file in files)
                == loaded_rows.total()
            )
            assert pq.read_schema(files[0]).names == ["load_timestamp", *table.columns]
            assert row_multiset(rebuild_table(lake, feed, table)) == loaded_rows
    quarantined_rows = row_multiset(read_quarantine(lake).drop("quarantined_at"))
    run(plans.quarantine_load, lake)
    assert (
        row_multiset(read_quarantine(lake).drop("quarantined_at")) == quarantined_rows
    )


def test_full_run_is_idempotent_and_defers_late_files_to_catchup(lake_of):
    lake = lake_of(
        upload_files=[make_upload("a_data_blocks_20260101.json", make_company("1"))]
    )
    run(plans.full_load_run, lake)
    assert run(plans.full_load_run, lake).isEmpty()

    add_rows(
        lake.data_dir,
        upload_files=[make_upload("b_data_blocks_20260101.json", make_company("2"))],
    )
    report_df = run(plans.full_load_run, lake)
    assert set(row_multiset(report_df, "target")) == {
        "ods_datablocks_raw",
        "control_log",
    }
    assert loaded_companies(lake) == {"1": 1}

    catchup_df = run(plans.late_file_catchup, lake)
    assert row_multiset(catchup_df, "file_name") == {"b_data_blocks_20260101.json": 1}
    assert loaded_companies(lake) == {"1": 1, "2": 1}


def test_catchup_is_idempotent_even_with_future_load_timestamps(lake_of):
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company("in time")),
            staged(make_company("late"), loaded=datetime(2126, 1, 1)),
            staged(make_company(None), loaded=NOON + timedelta(microseconds=1)),
            staged(make_company("pending"), "20260102"),
        ],
        control_log=[logged("DWIngest_DataBlocks_20260101", "20260101")],
    )
    assert row_multiset(
        run(plans.late_file_catchup, lake), "quarantined", "parent_rows"
    ) == {(1, 1): 1}
    assert run(plans.late_file_catchup, lake).isEmpty()
    assert loaded_companies(lake) == {"late": 1}
    assert read_quarantine(lake).count() == 1


def test_quarantine_preserves_full_documents_from_both_feeds(lake_of):
    incomplete_doc = {"duns": "1", "unknown": {"kept": [1, 2]}}
    invalid_json = "<html>busy</html>"  # Synthetic: an error page saved instead of a JSON response.
    lake = lake_of(
        ods_familytree_raw=[staged(make_tree(None, "7", None))],
        upload_files=[
            make_upload("a_data_blocks_20260101.json", incomplete_doc),
            make_upload("b_data_blocks_20260101.json", invalid_json),
        ],
    )
    run(plans.control_register, lake)

    quarantined_rows = {
        row.company_name: row for row in read_quarantine(lake).collect()
    }
    assert json.loads(quarantined_rows["a"].raw_json) == incomplete_doc
    assert quarantined_rows["b"].rejected_text == invalid_json
    assert json.loads(quarantined_rows["acme"].raw_json)["familyTreeMembers"] == [
        {"duns": "7"},
        None,
    ]
    assert quarantined_rows["acme"].load_timestamp == NOON
    assert all(row.quarantined_at for row in quarantined_rows.values())


def test_replay_moves_documents_from_quarantine_to_warehouse_atomically(lake_of):
    codes = [{"priority": 5}, None]
    missing_region_doc = make_company(
        "2", primaryAddress=address(region=None), industryCodes=codes
    )
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company("1")),
            staged(missing_region_doc),
            staged(make_company(None)),
        ],
        ods_familytree_raw=[staged(make_tree(None))],
    )
    run(plans.warehouse_load, lake)

    with stopping_before_logging():
        run(plans.quarantine_replay, lake)
    assert (loaded_companies(lake), read_quarantine(lake).count()) == ({"1": 1}, 3)

    outcomes = row_multiset(run(plans.quarantine_replay, lake), "duns", "released")
    assert outcomes == {("2", True): 1, (None, False): 1}
    assert row_multiset(run(plans.quarantine_replay, lake), "released") == {False: 1}
    assert loaded_companies(lake) == {"1": 1, "2": 1}
    assert row_multiset(
        read_warehouse_table(lake, INDUSTRY_CODES.name), "priority"
    ) == {5: 1, None: 1}
    assert row_multiset(read_quarantine(lake), "missing_fields") == {
        "duns": 1,
        "globalUltimateDuns": 1,
    }
    (obsolete_row,) = (
        run(plans.obsolete_folders, lake).filter("reason = 'replaced_dates'").collect()
    )
    obsolete_dir = Path(obsolete_row.folder.removeprefix("file:"))
    assert [table.name for table in obsolete_dir.iterdir()] == ["quarantine"]


def test_only_mandatory_paths_can_be_waived(lake_of):
    with pytest.raises(ValueError, match="not a mandatory path"):
        run(plans.quarantine_replay, lake_of(), waived_path="summary")


def test_unreadable_control_log_fails_run_instead_of_triggering_full_reload(lake_of):
    lake = lake_of(ods_datablocks_raw=[staged(make_company("1"))])
    Path(lake.data_dir, "control_log.parquet", "torn.parquet").write_text(
        "made up: not Parquet"
    )
    with pytest.raises(Exception, match="(?i)parquet"):
        run(plans.warehouse_load, lake)
    assert lake.loads() == []


def test_missing_data_dir_raises_instead_of_reading_as_empty_lake(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path / "nowhere"))


def test_loads_partitioned_staging_input_with_missing_schema_fields(
    spark, lake_of, tmp_path
):
    source_df = lake_of(
        ods_datablocks_raw=[staged(make_company("1"), "00000101")]
    ).staged(COMPANY_FEED)
    pruned_df = source_df.withColumn(
        "raw_data", source_df.raw_data.dropFields("stockExchanges", "summary")
    )
    pruned_df.write.partitionBy("ref_date").parquet(
        f"{tmp_path}/old/ods_datablocks_raw.parquet"
    )

    report_df = plans.warehouse_load_data_blocks(spark, str(tmp_path / "old"))

    assert row_multiset(report_df) == {("00000101", 1, 0, 1, 0, 0): 1}


def test_loads_field_present_in_only_some_input_files(spark, lake_of, tmp_path):
    listed_company = make_company("1", stockExchanges=[{"tickerName": "ONE"}])
    source_df = (
        lake_of(ods_datablocks_raw=[staged(listed_company)])
        .staged(COMPANY_FEED)
        .drop("ref_date")
    )
    pruned_df = source_df.withColumn(
        "raw_data", source_df.raw_data.dropFields("stockExchanges")
    )
    for ref_date, df in enumerate([pruned_df, source_df, pruned_df]):
        df.write.parquet(
            f"{tmp_path}/mixed/ods_datablocks_raw.parquet/ref_date={ref_date}"
        )

    assert row_multiset(
        plans.dw_stock_exchanges(spark, f"{tmp_path}/mixed"), "stock_name"
    ) == {"ONE": 1}


def test_full_run_succeeds_without_uploads(spark, tmp_path):
    add_rows(tmp_path, ods_familytree_raw=[staged(make_tree("1"))])
    report_df = plans.full_load_run(spark, str(tmp_path))
    assert set(row_multiset(report_df, "target", "rows_added")) == {
        ("dw_family_tree", 1),
        ("control_log", 1),
    }
