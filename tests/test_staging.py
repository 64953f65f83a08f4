"""Tests for staging ingestion, upload archiving and staging table maintenance."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit

from firmlake import plans
from firmlake.feeds import COMPANY_FEED, FEEDS, FAMILY_TREE_FEED
from firmlake.plans.staging.archive import read_upload_areas
from firmlake.sources import folders
from firmlake.sources.lake import UPLOAD_AREAS, Lake
from firmlake.sources.loads import TableWrite
from tests.builders import (
    NOON,
    add_rows,
    row_multiset,
    make_company,
    logged,
    run,
    staged,
    make_tree,
    make_upload,
)
from tests.failures import failing_to_write, stopping_before_logging

LATER = NOON + timedelta(days=1)


def test_each_pending_unit_is_staged_once_from_its_first_file(lake_of):
    first_upload = make_upload(
        "a_data_blocks_20260101_v2.json",
        [make_company("1"), make_company("1"), make_company(2)],
    )
    lake = lake_of(
        upload_files=[
            make_upload(
                "a_data_blocks_20260101.json", make_company("redelivered"), LATER
            ),
            first_upload,
            first_upload,
            make_upload("a_news_items_20260101.json", make_tree("3")),
            make_upload("done_data_blocks_20260101.json", make_company("done")),
            make_upload("failed_data_blocks_20260101.json", make_company("4")),
            make_upload("blank_data_blocks_.json", " \n"),
            make_upload(
                "b_data_blocks_20260101.json",
                make_company("in a folder"),
                folder="retry",
            ),
            make_upload("b_data_blocks_20260101.JSON", make_company("upper case")),
            make_upload("b_data_20260101.json", make_company("short name")),
        ],
        control_log=[
            logged("ODSIngest_done_data_blocks", "20260101"),
            logged("ODSIngest_failed_data_blocks", "20260101", status="FAILED"),
        ],
    )

    assert row_multiset(
        run(plans.staging_ingest, lake), "feed", "company_name", "doc_key"
    ) == {
        ("data_blocks", "a", "1"): 2,
        ("data_blocks", "a", "2"): 1,
        ("family_tree", "a", "3"): 1,
        ("data_blocks", "failed", "4"): 1,
    }
    assert run(plans.staging_ingest, lake).isEmpty()
    assert row_multiset(
        lake.logged(lake.loads()), "activity", "ref_date", "status"
    ) == {
        ("ODSIngest_a_data_blocks", "20260101", "SUCCESS"): 1,
        ("ODSIngest_a_news_items", "20260101", "SUCCESS"): 1,
        ("ODSIngest_failed_data_blocks", "20260101", "SUCCESS"): 1,
        ("ODSIngest_blank_data_blocks", "", "SUCCESS"): 1,
    }
    assert lake.control_log().count() == 6


def test_raw_document_is_preserved_and_type_mismatch_nulls_only_that_field(lake_of):
    mistyped_doc = make_company(
        1.5,
        Duns="other case",
        review={"score": 2.0, "tags": ["𝔞", None], "huge": 10**45},
        businessEntityType={"description": "Trust", "dnbCode": True},
        industryCodes=[7, {"code": 12, "priority": "3"}],
        stockExchanges="none",
    )
    truncated_json = '[{"duns": "1"}, {"du'  # Synthetic: a file truncated mid-transfer.
    lake = lake_of(
        upload_files=[
            make_upload(
                "one_data_blocks_20260101.json", json.dumps(mistyped_doc, indent=2)
            ),
            make_upload("many_data_blocks_20260101.json", [mistyped_doc, [1]]),
            make_upload("cut_data_blocks_20260101.json", truncated_json),
        ]
    )

    rows = run(plans.staging_ingest, lake).collect()

    assert [json.loads(row.raw_data) for row in rows if row.raw_data] == [
        mistyped_doc,
        mistyped_doc,
    ]
    assert [row.doc_key for row in rows] == [None] * 4
    staged_df = lake.staged(COMPANY_FEED)
    assert row_multiset(staged_df, "rejected_text") == {
        None: 2,
        "[1]": 1,
        truncated_json: 1,
    }
    parsed_doc = staged_df.filter(col("company_name") == "one").first().raw_data
    assert (parsed_doc.duns, parsed_doc.businessEntityType) == ("1.5", ("Trust", None))
    codes = [code and (code.code, code.priority) for code in parsed_doc.industryCodes]
    assert (codes, parsed_doc.stockExchanges) == ([None, ("12", 3)], None)


def test_restart_replaces_orphaned_rows_from_interrupted_runs(lake_of):
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company("left over")),
            staged(make_company("left over"), sender="emptied"),
            staged(make_company("kept"), sender="other"),
        ],
        upload_files=[
            make_upload(
                "acme_data_blocks_20260101.json",
                [make_company("1"), make_company("2"), make_company("2")],
            ),
            make_upload("emptied_data_blocks_20260101.json", []),
        ],
    )
    with stopping_before_logging():
        run(plans.staging_restart, lake)
    assert row_multiset(lake.staged(COMPANY_FEED), "raw_data.duns") == {
        "left over": 2,
        "kept": 1,
    }

    assert row_multiset(run(plans.staging_restart, lake)) == {
        ("data_blocks", "20260101", 1, 2, 3, 4): 1
    }
    assert row_multiset(lake.staged(COMPANY_FEED), "raw_data.duns") == {
        "kept": 1,
        "1": 1,
        "2": 2,
    }
    assert (
        lake.spark.read.parquet(lake.table_folder(COMPANY_FEED.staging_table)).count()
        == 4
    )
    assert lake.control_log().count() == 2


@pytest.fixture
def lake_with_leftovers(lake_of):
    return lake_of(
        ods_datablocks_raw=[
            staged(make_company("left over")),
            staged(make_company("kept"), sender="other"),
        ],
        upload_files=[
            make_upload("acme_data_blocks_20260101.json", make_company("new"))
        ],
    )


def test_restart_reuses_files_written_by_interrupted_run(lake_with_leftovers):
    lake = lake_with_leftovers
    table = COMPANY_FEED.staging_table
    with stopping_before_logging():
        run(plans.staging_restart, lake)
    attempt_files = {
        file.name for file in Path(lake.attempts_folder).glob(f"**/{table}/*/*.parquet")
    }

    run(plans.staging_restart, lake)

    assert row_multiset(lake.staged(COMPANY_FEED), "doc_key") == {"kept": 1, "new": 1}
    assert lake.control_log().count() == 1
    assert {
        file.name for file in Path(lake.table_folder(table)).glob("*/*.parquet")
    } == attempt_files


@pytest.mark.parametrize(
    "change", ["given file added", "given file edited", "own file added"]
)
def test_restart_rewrites_output_if_staging_has_changed(
    lake_with_leftovers, tmp_path, change
):
    lake = lake_with_leftovers
    table = COMPANY_FEED.staging_table
    (input_file,) = Path(lake.data_dir).glob(f"{table}.parquet/*")
    duplicate_row = staged(make_company("kept"), sender="other")
    if change == "own file added":
        run(plans.staging_compaction, lake)
    with stopping_before_logging():
        run(plans.staging_restart, lake)

    if change == "given file added":
        add_rows(lake.data_dir, ods_datablocks_raw=[duplicate_row])
    elif change == "given file edited":
        add_rows(
            tmp_path,
            ods_datablocks_raw=[
                staged(make_company("left over")),
                duplicate_row,
                duplicate_row,
            ],
        )
        input_file.write_bytes(next(tmp_path.glob(f"{table}.parquet/*")).read_bytes())
    else:
        duplicate_df = lake.staged(COMPANY_FEED).filter("doc_key = 'kept'")
        lake.load(lake.load_id("any"), [TableWrite(table, duplicate_df)])
    run(plans.staging_restart, lake)

    assert row_multiset(lake.staged(COMPANY_FEED), "doc_key") == {"kept": 2, "new": 1}


def test_file_is_archived_exactly_once_and_only_after_logging(lake_of):
    valid_upload = make_upload("a_data_blocks_20260101.json", make_company("1"))
    invalid_upload = make_upload("notes.txt", "hello")
    lake = lake_of(
        upload_files=[valid_upload, valid_upload, invalid_upload, invalid_upload]
    )

    with stopping_before_logging():
        run(plans.upload_archive, lake)
    assert read_upload_areas(lake).isEmpty()

    with failing_to_write(UPLOAD_AREAS):
        run(plans.upload_archive, lake)
    for _ in range(2):
        run(plans.upload_archive, lake)
        actual = [
            row.asDict()
            for row in read_upload_areas(lake).orderBy("location").collect()
        ]
        assert actual == [
            valid_upload | {"location": "processed"},
            invalid_upload | {"location": "uploads"},
        ]


def test_compaction_preserves_rows_and_replaces_files(
    spark, awkward, awkward_dir, tmp_path
):
    lake = Lake(spark, awkward_dir, str(tmp_path))
    run(plans.staging_compaction, lake, shards=5)
    report = run(plans.staging_compaction, lake, shards=2).collect()

    for feed in FEEDS:
        input_df, folder = lake.given(feed.staging_table), lake.table_folder(
            feed.staging_table
        )
        compacted_df = lake.staged(feed).select(input_df.columns)
        assert all(folder in file for file in compacted_df.inputFiles())
        assert (
            compacted_df.orderBy("staged_id").collect()
            == input_df.orderBy("staged_id").collect()
        )
        file_counts = Counter(file.parent for file in Path(folder).glob("*/*.parquet"))
        report_rows = [row for row in report if row.feed == feed.name]
        assert sorted(file_counts.values()) == sorted(
            row.data_files for row in report_rows
        )
        assert max(file_counts.values()) <= 2
        for row in report_rows:
            input_rows = [
                r for r in awkward[feed.staging_table] if r["ref_date"] == row.ref_date
            ]
            ids = [r["staged_id"] for r in input_rows]
            file_names = {r["file_name"] for r in input_rows}
            assert row[2:6] == (len(input_rows), len(file_names), min(ids), max(ids))


def test_arbitrary_strings_round_trip_as_date_partition_values(spark, lake_of):
    dates = ["007", "", " ", "_", "..", "a/b=c%20", "a\n"]
    dates += ["__HIVE_DEFAULT_PARTITION__", "x._COPYING_"]
    df = spark.range(1).select("id", explode(lit(dates)).alias("ref_date"))
    lake = lake_of()
    for replaced_dates in ([], [], dates[1:]):
        lake.load(lake.load_id("any"), [TableWrite("table", df, replaced_dates)])
    stored_dates = row_multiset(lake.read_by_date("table", df.schema), "ref_date")
    assert stored_dates == Counter(dates + dates[:1] * 2)
    assert set(folders.list_date_partitions(spark, lake.table_folder("table"))) == set(
        dates
    )


def test_duplicate_repair_keeps_first_load_of_each_file(lake_of):
    reloaded_file_rows = [
        staged(make_company("1")),
        staged(make_company("1")),
        staged(make_company("2"), loaded=LATER),
    ]
    lake = lake_of(
        ods_datablocks_raw=[
            *reloaded_file_rows,
            staged(make_company(None), loaded=LATER, sender="other"),
        ],
        ods_familytree_raw=[staged(make_tree("9"))],
    )

    run(plans.staged_duplicate_repair, lake)

    def read_repaired(feed):
        return lake.stored_documents(feed).select(
            lake.given(feed.staging_table).columns
        )

    assert row_multiset(read_repaired(COMPANY_FEED), "raw_data.duns") == {
        "1": 2,
        None: 1,
    }
    assert (
        read_repaired(FAMILY_TREE_FEED).collect()
        == lake.given(FAMILY_TREE_FEED.staging_table).collect()
    )
    assert run(plans.staged_duplicate_repair, lake).isEmpty()
    report_df = run(plans.warehouse_load_data_blocks, lake)
    assert row_multiset(report_df, "company_rows", "quarantined") == {(2, 1): 1}


def test_unparseable_array_element_does_not_affect_other_elements(lake_of):
    # Synthetic: well-formed elements with excessive nesting, a duplicate key or a huge number.
    deeply_nested = '{"k":' * 1100 + '"]}"' + "}" * 1100
    duplicate_key = '{"duns": "1", "duns": "2"}'
    huge_number = f'{{"duns": {"7" * 5000}, "exact": 0.12345678901234567890123}}'
    files = [
        make_upload(
            f"{n}_data_blocks_20260101.json",
            f'[{{"duns": "a,\\"]"}},{element}, {{"duns": "b"}}]',
        )
        for n, element in enumerate([deeply_nested, duplicate_key, huge_number, '"{}"'])
    ]
    lake = lake_of(upload_files=files)

    ingested_df = run(plans.staging_ingest, lake)

    assert row_multiset(ingested_df, "doc_key") == {
        'a,"]': 4,
        "b": 4,
        "7" * 5000: 1,
        None: 3,
    }
    assert huge_number in row_multiset(ingested_df, "raw_data")
    assert {deeply_nested, '"{}"'} < set(
        row_multiset(lake.staged(COMPANY_FEED), "rejected_text")
    )
