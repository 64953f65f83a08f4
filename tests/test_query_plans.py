"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from firmlake import plans
from firmlake.feeds import COMPANY_FEED, FAMILY_MEMBERS, FAMILY_TREES, FAMILY_TREE_FEED
from firmlake.operators.flatten import flatten
from firmlake.operators.validation import filter_valid_documents
from firmlake.plans.staging.ingest import select_files_to_stage
from firmlake.plans.warehouse.load import WarehouseLoad
from firmlake.plans.warehouse.targets import Target, validate_staged_rows
from firmlake.scratch import materialize
from firmlake.session import settings
from firmlake.sources import uploads
from firmlake.sources.folders import collect_distinct_dates, date_filter
from firmlake.sources.lake import Lake
from tests.builders import (
    row_multiset,
    make_company,
    logged,
    run,
    staged,
    make_tree,
    make_upload,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of every Parquet write and collect during the test."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def explain_and_write(writer, path):
        captured_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path)

    def explain_and_collect(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(df_class, "collect", explain_and_collect)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield captured_plans


def count_table_scans(table: str, physical_plans: list[str]) -> int:
    return len(re.findall(rf"FileScan .*/{table}\.parquet", "\n".join(physical_plans)))


def test_flatten_prunes_nested_columns_and_does_not_shuffle(spark, sample_dir, plan_of):
    documents_df = filter_valid_documents(
        Lake(spark, sample_dir).staged(FAMILY_TREE_FEED), FAMILY_TREE_FEED
    )

    plan = plan_of(flatten(documents_df, FAMILY_MEMBERS.only("duns", "street1")))

    assert "Exchange" not in plan
    assert "IsNotNull(raw_data.transactionDetail.transactionID)" in plan
    leaf_fields = re.findall(r"(\w+):string", re.search("ReadSchema: .*", plan)[0])
    assert leaf_fields == ["globalUltimateDuns", "transactionID", "duns", "line1"]


def test_documents_are_partially_deduplicated_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(plans.leading_industry_codes(spark, sample_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert plan.index("row_number(), 1, Partial") < plan.index(") Exchange")


def test_staging_scan_prunes_loaded_partitions_and_unused_columns(lake_of, plan_of):
    lake = lake_of(
        upload_files=[make_upload("a_data_blocks_20260101.json", make_company("1"))]
    )
    run(plans.staging_ingest, lake)

    pending_df = lake.staged(COMPANY_FEED).filter(
        ~date_filter(collect_distinct_dates(lake.control_log()))
    )
    plan = plan_of(pending_df.select("raw_data.duns"))

    assert re.search("PartitionFilters: .*20260101", plan)
    assert not re.search("ReadSchema: .*(primaryName|raw_json)", plan)


def test_staging_pushes_down_upload_dates_to_control_log_scan(lake_of, plan_of):
    lake = lake_of(
        upload_files=[make_upload("a_data_blocks_20260101.json", make_company("1"))]
    )
    plan = plan_of(
        select_files_to_stage(
            lake.uploads().listing, lake.control_log(), ["modified_at"]
        )
    )
    assert re.search(r"PushedFilters: .*EqualTo\(ref_date,20260101\)", plan)
    assert not re.search("ReadSchema: .*content", plan)


def test_staging_shuffles_content_once_without_broadcasts(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(uploads, "MAX_BROADCAST_IDS", 0)
    lake = Lake(spark, sample_dir)
    source = lake.uploads()
    selected_df = materialize(
        select_files_to_stage(source.listing, lake.control_log(), source.arrival_order)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        files_df = source.fetch(selected_df, "2000-01-01")
        assert len(re.findall(r"\) \w*Exchange", plan_of(files_df))) == 1
        assert row_multiset(files_df, "upload_id") == row_multiset(
            selected_df, "upload_id"
        )


def test_load_writes_tables_without_rescanning_staging(spark, sample_dir, plan_of):
    lake = Lake(spark, sample_dir)
    load = WarehouseLoad(lake, COMPANY_FEED, lake.staged(COMPANY_FEED))
    assert "summary" not in load.documents.schema["raw_data"].dataType.names
    for part in load.parts():
        assert not re.search(
            f" Exchange|{COMPANY_FEED.staging_table}", plan_of(part.rows)
        )


@pytest.mark.parametrize(("shards", "shuffles"), [(None, 1), (2, 0)])
def test_load_repartitions_by_date_only_if_writers_do_not(
    spark, awkward_dir, plans_run, shards, shuffles
):
    lake = Lake(spark, awkward_dir, shards=shards)
    load = WarehouseLoad(lake, COMPANY_FEED, lake.staged(COMPANY_FEED))

    assert [plan.count(" Exchange ") for plan in plans_run] == [shuffles]
    columns = "staged_id", "ref_date"
    assert row_multiset(load.documents, *columns) == row_multiset(
        lake.staged(COMPANY_FEED), *columns
    )


def test_rebuild_reads_only_required_fields(spark, sample_dir, plan_of):
    lake = Lake(spark, sample_dir)
    plan = plan_of(
        Target(FAMILY_TREE_FEED, FAMILY_TREES).rows(
            validate_staged_rows(lake, lake.staged(FAMILY_TREE_FEED), FAMILY_TREE_FEED)
        )
    )
    assert (
        "IsNotNull(raw_data.globalUltimateDuns)" in plan
        and "familyTreeMembers" not in plan
    )


def test_retention_joins_documents_once_and_only_for_changed_dates(
    lake_of, monkeypatch
):
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company("1"), date) for date in ("20260101", "20260301")
        ],
        control_log=[logged("DWIngest_DataBlocks_20260101", "20260101")],
    )
    write_plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(
        lake.spark, no_broadcast_conf | {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        run(plans.staging_retention, lake)

    join_plans = [plan for plan in write_plans if "raw_json" in plan and "Join" in plan]
    assert [re.findall(r"\w+Join", plan) for plan in join_plans] == [
        ["ShuffledHashJoin"]
    ]
    assert re.search(
        r"PushedFilters: .*EqualTo\(ref_date,20260101\).*raw_data", join_plans[0]
    )


@pytest.mark.parametrize(("broadcast_limit", "scans"), [("10m", 2), ("-1", 3)])
def test_restart_lists_staging_once_and_splits_scan_only_to_avoid_shuffle(
    lake_of, plans_run, broadcast_limit, scans
):
    retained_row = staged(make_company("1"), "20260301")
    stale_row = staged(make_company("2"))
    null_file_name_row = staged(make_company("3")) | {"file_name": None}
    empty_date_row = stale_row | {"ref_date": ""}
    null_date_row = staged(make_company("4"), None)
    retry_upload = make_upload(stale_row["file_name"], make_company("5"))
    lake = lake_of(
        ods_datablocks_raw=[
            retained_row,
            retained_row,
            stale_row,
            stale_row,
            null_file_name_row,
            empty_date_row,
            null_date_row,
        ],
        upload_files=[retry_upload, retry_upload],
    )

    with settings(
        lake.spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        report_df = run(plans.staging_restart, lake)

    assert set(row_multiset(report_df.drop("feed"))) == {
        ("20260101", 1, 2, 1, 2),
        ("20260301", 2, 0, 0, 2),
        ("", 0, 1, 0, 0),
        (None, 1, 0, 0, 1),
    }
    assert row_multiset(lake.staged(COMPANY_FEED), "doc_key") == {
        "1": 2,
        "3": 1,
        "4": 1,
        "5": 1,
    }
    assert count_table_scans(COMPANY_FEED.staging_table, plans_run) == scans


def test_audit_scans_control_log_once_and_skips_staging_scan_for_quarantine(
    lake_of, plans_run
):
    lake = lake_of(
        ods_datablocks_raw=[staged({})], ods_familytree_raw=[staged(make_tree("1"))]
    )

    run(plans.warehouse_audit, lake).collect()

    assert count_table_scans("control_log", plans_run) == 1
    for feed in (COMPANY_FEED, FAMILY_TREE_FEED):
        assert count_table_scans(feed.staging_table, plans_run) == len(feed.tables)


@pytest.mark.parametrize(("broadcast_limit", "scans"), [("10m", 3), ("-1", 4)])
def test_correction_load_reuses_contents_and_counts_from_validation(
    lake_of, plans_run, broadcast_limit, scans
):
    old_row = staged(make_company("old"))
    null_timestamp_row = staged(make_company("old"), loaded=None)
    null_data_row = old_row | {"raw_data": None}
    null_file_name_row = staged(make_company("unnamed")) | {"file_name": None}
    unrelated_rows = [
        staged(make_company("other"), date) for date in ("20260301", None)
    ]
    corrected_upload = make_upload(
        old_row["file_name"], [make_company("new"), make_company("new"), {}]
    )
    unstaged_upload = make_upload(
        "lost_data_blocks_20260101.json", make_company("found")
    )
    activities = [f"ODSIngest_{sender}_data_blocks" for sender in ("acme", "lost")]
    lake = lake_of(
        ods_datablocks_raw=[
            old_row,
            old_row,
            null_timestamp_row,
            null_data_row,
            null_file_name_row,
            *unrelated_rows,
        ],
        upload_files=[corrected_upload, corrected_upload, unstaged_upload],
        control_log=[
            logged(activity, "20260101")
            for activity in (*activities, "DWIngest_DataBlocks_20260101")
        ],
    )

    with settings(
        lake.spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        report_df = run(plans.correction_load, lake)

    assert row_multiset(
        report_df, "upload_id", "removed_rows", "added_rows", "invalid_rows"
    ) == {
        (corrected_upload["upload_id"], 4, 3, 1): 1,
        (unstaged_upload["upload_id"], 0, 1, 0): 1,
    }
    expected_key_counts = {"new": 2, None: 1, "found": 1, "unnamed": 1, "other": 2}
    assert row_multiset(lake.staged(COMPANY_FEED), "doc_key") == expected_key_counts
    assert count_table_scans(COMPANY_FEED.staging_table, plans_run) == scans
    assert (
        count_table_scans(
            "upload_files", [plan for plan in plans_run if "content:string" in plan]
        )
        == 1
    )


def test_type_validation_does_not_use_python_udfs(spark, sample_dir, plan_of):
    assert not re.search(
        "Python|Arrow", plan_of(plans.upload_type_violations(spark, sample_dir))
    )
