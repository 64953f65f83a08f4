"""Tests that streams resume from checkpoints and that micro-batch replay is idempotent."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest

from firmlake import plans, streaming
from firmlake.feeds import COMPANY_FEED, COMPANY_DATA
from firmlake.plans.equivalents import get_equivalent_sql
from firmlake.plans.warehouse.targets import Target
from firmlake.scratch import get_shared_folder
from firmlake.session import settings
from firmlake.sources.lake import Lake
from firmlake.streaming.increments import (
    INCREMENT_BYTES_SETTING,
    read_document_stream,
    read_upload_stream,
)
from firmlake.streaming.loads import start_staging, start_warehouse_load
from tests.builders import (
    NOON,
    add_rows,
    assert_equals_sql,
    row_multiset,
    make_company,
    run,
    staged,
    make_tree,
    make_upload,
)
from tests.failures import stopping_before_logging


def simulate_crash_before_commit(lake):
    """Delete checkpoint commits, as if each stream crashed between writing and committing a batch."""
    commit_files = list(Path(lake.root, "streams").glob("*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize(
    "job", [streaming.stream_stocks_mart, streaming.stream_feed_pairing]
)
def test_micro_batch_stored_as_delta_matches_equivalent_sql(lake_of, job):
    listed_companies = [
        make_company(str(n), stockExchanges=[{"tickerName": "T"}]) for n in range(90)
    ]
    rows = [
        staged(c, loaded=NOON + timedelta(n), sender=c["duns"])
        for n, c in enumerate(listed_companies)
    ]
    lake = lake_of(ods_datablocks_raw=rows)
    run(job, lake)

    add_rows(
        lake.data_dir,
        ods_datablocks_raw=[
            staged(make_company("1"), "20260102"),
            staged(make_company(None)),
        ],
        ods_familytree_raw=[staged(make_tree("1"), sender="1")],
    )

    assert_equals_sql(run(job, lake), get_equivalent_sql(job), lake.data_dir)
    assert list(Path(lake.root).glob("merged/*/*-delta"))


def test_unit_is_staged_once_across_micro_batches(lake_of):
    first_upload = make_upload(
        "a_data_blocks_20260101.json", [make_company("1"), make_company("2")]
    )
    lake = lake_of(upload_files=[first_upload])
    run(streaming.stream_staging_ingest, lake)

    simulate_crash_before_commit(lake)
    next_year = NOON + timedelta(days=365)
    redelivery = make_upload(
        "a_data_blocks_20260101.json", make_company("3"), next_year
    )
    late_upload = make_upload("a_data_blocks_19990101.json", "", next_year)
    add_rows(lake.data_dir, upload_files=[first_upload, redelivery, late_upload])

    staged_files = row_multiset(
        run(streaming.stream_staging_ingest, lake), "upload_id", "documents"
    )
    assert staged_files == {
        (first_upload["upload_id"], 2): 1,
        (late_upload["upload_id"], 0): 1,
    }
    assert row_multiset(lake.staged(COMPANY_FEED), "raw_data.duns") == {"1": 1, "2": 1}


def test_late_data_does_not_restore_withdrawn_listings(lake_of):
    listed_company = make_company("1", stockExchanges=[{"tickerName": "ONE"}])
    lake = lake_of()
    for row, expected_tickers in [
        (staged(listed_company, "20260102"), {"ONE": 1}),
        (staged(make_company("1"), "20260109"), {}),
        (staged(listed_company, "20260105"), {}),
    ]:
        add_rows(lake.data_dir, ods_datablocks_raw=[row])
        assert (
            row_multiset(run(streaming.stream_stocks_mart, lake), "stock_name")
            == expected_tickers
        )


def test_files_added_to_watched_folder_are_loaded_into_warehouse(spark, tmp_path):
    (tmp_path / "uploads").mkdir()
    lake = Lake(spark, str(tmp_path), str(tmp_path / "lake"))
    trigger_interval = "100 milliseconds"
    queries = [
        start_staging(lake, read_upload_stream(lake), trigger_interval),
        start_warehouse_load(
            lake,
            COMPANY_FEED,
            read_document_stream(lake, COMPANY_FEED),
            trigger_interval,
        ),
    ]
    try:
        for duns in "12":
            temp_file = tmp_path / f"s{duns}_data_blocks_00000101.json"
            temp_file.write_text(json.dumps(make_company(duns), indent=2))
            temp_file.rename(tmp_path / "uploads" / temp_file.name)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    run(streaming.stream_warehouse_load, lake)

    companies_df = Target(COMPANY_FEED, COMPANY_DATA).stored(lake)
    assert row_multiset(companies_df, "duns", "ref_date") == {
        ("1", "00000101"): 1,
        ("2", "00000101"): 1,
    }
    assert len(list(Path(lake.processed_folder()).iterdir())) == 2
    assert not list((tmp_path / "uploads").iterdir())


def test_stream_cleans_up_intermediate_tables(spark, lake_of):
    scratch_dir = Path(get_shared_folder(spark), "firmlake")
    tables_before = set(scratch_dir.glob("step*"))
    run(
        streaming.stream_warehouse_load,
        lake_of(ods_datablocks_raw=[staged(make_company("1"))]),
    )
    assert set(scratch_dir.glob("step*")) == tables_before


def test_stream_ignores_uncommitted_staging_output(lake_of):
    lake = lake_of(
        upload_files=[make_upload("a_data_blocks_20260101.json", make_company("1"))]
    )
    with stopping_before_logging():
        run(plans.staging_ingest, lake)
    assert run(streaming.stream_warehouse_load, lake).isEmpty()

    run(plans.staging_ingest, lake)
    counts_df = run(streaming.stream_warehouse_load, lake)
    assert row_multiset(counts_df) == {(COMPANY_DATA.name, "20260101", 1): 1}


def test_backlog_is_split_into_micro_batches_and_old_files_are_not_skipped(
    spark, lake_of
):
    lake = lake_of(ods_datablocks_raw=[staged(make_company("1"))])
    add_rows(lake.data_dir, ods_datablocks_raw=[staged(make_company("2"))])
    with settings(spark, {INCREMENT_BYTES_SETTING: "1"}):
        run(streaming.stream_warehouse_load, lake)
    assert len(lake.loads()) == 2

    add_rows(lake.data_dir, ods_datablocks_raw=[staged(make_company("3"))])
    files = Path(lake.data_dir, "ods_datablocks_raw.parquet").iterdir()
    os.utime(max(files, key=os.path.getmtime), (1e9, 1e9))
    assert row_multiset(run(streaming.stream_warehouse_load, lake), "row_count") == {
        3: 1
    }


def test_stream_raises_instead_of_reloading_batch_loaded_data(lake_of):
    lake = lake_of(ods_datablocks_raw=[staged(make_company("1"))])
    run(plans.warehouse_load, lake)
    with pytest.raises(RuntimeError, match="batch loads"):
        run(streaming.stream_warehouse_load, lake)
