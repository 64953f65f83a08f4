"""Test that lake storage is append-only and stays consistent after an interruption at any point."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import raise_error

from firmlake import plans
from firmlake.feeds import COMPANY_FEED, COMPANY_DATA
from firmlake.scratch import materialize, temporary_steps
from firmlake.session import settings
from firmlake.sources import folders
from firmlake.sources.lake import MAX_DELTAS_SETTING
from firmlake.sources.loads import TableWrite
from tests.builders import (
    add_rows,
    row_multiset,
    make_company,
    loaded_companies,
    run,
    staged,
    make_upload,
)
from tests.failures import stopping_before_logging


def snapshot_files(*directories):
    paths = [path for directory in directories for path in Path(directory).rglob("*")]
    return {path: path.read_bytes() for path in paths if path.is_file()}


@pytest.mark.parametrize("moves_done", [1, 2, 4, 7])
def test_load_interrupted_after_commit_recovers_without_duplicates(lake_of, moves_done):
    lake = lake_of(ods_datablocks_raw=[staged(make_company("1"))])
    run(plans.dw_company_data, lake)
    original_move = folders.move
    remaining_moves = iter(range(moves_done))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with patch.object(folders, "move", move_or_fail), pytest.raises(InterruptedError):
        run(plans.warehouse_load_data_blocks, lake)

    assert run(plans.warehouse_load_data_blocks, lake).isEmpty()
    assert loaded_companies(lake) == {"1": 1}
    assert lake.control_log().count() == 1


def test_failed_rebuild_preserves_previous_table_version(spark, lake_of):
    lake = lake_of()
    lake.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="made up"):
        lake.publish("numbers", spark.range(1).filter(raise_error("made up").isNull()))
    assert row_multiset(lake.published("numbers"), "id") == {0: 1, 1: 1, 2: 1}

    lake.publish("numbers", spark.range(7, 8))
    assert row_multiset(lake.published("numbers"), "id") == {7: 1}


def test_reruns_only_add_files_and_obsolete_folders_are_safe_to_delete(spark, lake_of):
    listed_company = make_company("1", stockExchanges=[{"tickerName": "ONE"}])
    lake = lake_of(
        upload_files=[make_upload("a_data_blocks_20260101.json", listed_company)]
    )
    jobs = [
        plans.staging_ingest,
        plans.app_stocks_by_company,
        plans.company_current_upsert,
    ]
    with stopping_before_logging():
        run(plans.staging_ingest, lake)
    for job in jobs:
        run(job, lake)
    files_before = snapshot_files(lake.data_dir, lake.root)

    add_rows(
        lake.data_dir,
        upload_files=[make_upload("a_data_blocks_20260102.json", make_company("2"))],
    )
    with settings(spark, {MAX_DELTAS_SETTING: "1"}):
        _, mart_df, current_df = [run(job, lake) for job in jobs]
    assert files_before.items() <= snapshot_files(lake.data_dir, lake.root).items()

    obsolete = run(plans.obsolete_folders, lake).collect()
    assert sorted((row.folder.split("/")[-2], row.reason) for row in obsolete) == [
        ("app_stocks_by_company", "replaced_version"),
        ("attempts", "stopped_load"),
        ("company_current", "replaced_version"),
        ("company_current", "replaced_version"),
    ]
    for row in obsolete:
        obsolete_dir = Path(row.folder.removeprefix("file:"))
        assert obsolete_dir.is_relative_to(lake.root)
        shutil.rmtree(obsolete_dir)
    assert row_multiset(mart_df, "stock_name") == {"ONE": 1}
    assert (
        row_multiset(current_df, "duns")
        == row_multiset(lake.staged(COMPANY_FEED), "raw_data.duns")
        == {"1": 1, "2": 1}
    )


@pytest.mark.parametrize("arrived_since", [[], ["2"]])
@pytest.mark.parametrize(
    ("job", "source", "target", "column"),
    [
        (
            plans.staging_ingest,
            "upload_files",
            COMPANY_FEED.staging_table,
            "raw_data.duns",
        ),
        (plans.warehouse_load, COMPANY_FEED.staging_table, COMPANY_DATA.name, "duns"),
    ],
)
def test_restart_reuses_completed_writes_unless_input_changed(
    spark, lake_of, job, source, target, column, arrived_since
):
    def make_source_rows(duns_numbers):
        if source == "upload_files":
            return [
                make_upload(f"{duns}_data_blocks_20260101.json", make_company(duns))
                for duns in duns_numbers
            ]
        return [staged(make_company(duns)) for duns in duns_numbers]

    lake = lake_of(**{source: make_source_rows(["1"])})
    with stopping_before_logging():
        run(job, lake)
    uncommitted_files = {
        file.name for file in Path(lake.attempts_folder).rglob("*.parquet")
    }
    add_rows(lake.data_dir, **{source: make_source_rows(arrived_since)})

    run(job, lake)

    table_dir = lake.table_folder(target)
    assert sorted(row_multiset(spark.read.parquet(table_dir), column).elements()) == [
        "1",
        *arrived_since,
    ]
    assert {
        file.name in uncommitted_files for file in Path(table_dir).rglob("*.parquet")
    } == {not arrived_since}


def test_second_load_with_same_id_fails(spark, lake_of):
    lake = lake_of()
    load_id = lake.load_id("any")
    lake.load(load_id, [TableWrite("numbers", spark.range(1), folders_by=None)])
    with pytest.raises(FileExistsError):
        lake.load(load_id, [TableWrite("numbers", spark.range(5), folders_by=None)])
    assert row_multiset(lake.read("numbers", "id long"), "id") == {0: 1}


def test_temporary_steps_deletes_intermediate_files_and_retains_result(spark):
    with temporary_steps(spark) as retain:
        intermediate_df = materialize(spark.range(3))
        result_df = retain(intermediate_df.filter("id > 0"))
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_df.inputFiles()
    )
    assert row_multiset(result_df, "id") == {1: 1, 2: 1}


@pytest.mark.parametrize(
    "job", [plans.dw_company_data, plans.quarantine_load, plans.company_history]
)
def test_output_file_count_matches_shard_count(lake_of, job):
    documents = [
        make_company(str(n), primaryName=f"Firm {n}" if n % 2 else None)
        for n in range(80)
    ]
    lake = lake_of(ods_datablocks_raw=[*map(staged, documents)])
    assert len(run(job, lake, shards=3).inputFiles()) == 3
