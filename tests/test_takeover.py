"""Tests for migrating another loader's date partitions and control log, then resuming loads."""

import json
from datetime import datetime

from pyspark.sql.functions import from_json, lit, schema_of_json, timestamp_seconds

from firmlake import plans
from firmlake.feeds import COMPANY_FEED, COMPANY_DATA
from firmlake.plans.warehouse.targets import read_warehouse_table
from firmlake.sources.lake import Lake
from tests.builders import (
    add_rows,
    address,
    row_multiset,
    make_company,
    run,
    make_upload,
)


def test_takeover_loads_all_documents_and_restages_only_unlogged_files(spark, tmp_path):
    data_dir = tmp_path / "data"

    def append_legacy_row(sender, ref_date, document, hour):
        json_text = json.dumps(document)
        spark.range(1).select(
            lit(sender).alias("company_name"),
            lit(f"{sender}_data_blocks_{ref_date}.json").alias("file_name"),
            from_json(lit(json_text), schema_of_json(json_text)).alias("raw_data"),
            timestamp_seconds(lit(hour * 3600)).alias("load_timestamp"),
        ).write.mode("append").parquet(f"{data_dir}/ods_datablocks_raw/{ref_date}")

    append_legacy_row(
        "a",
        "20260101",
        make_company("loaded", primaryAddress=address(postal_code=7)),
        hour=1,
    )
    append_legacy_row(
        "b",
        "20260101",
        make_company("late", primaryAddress=address(postal_code=8), tax=1),
        hour=3,
    )
    append_legacy_row("unlogged", "20260102", make_company(42), hour=3)
    append_legacy_row(
        "a",
        "[x]",
        make_company("as text", primaryAddress=json.dumps(address())),
        hour=3,
    )
    log_entries = [
        ("a_data_blocks_20260101.json", "ODSIngest_a_data_blocks", "SUCCESS"),
        ("empty_data_blocks_20260101.json", "ODSIngest_empty_data_blocks", "SUCCESS"),
        ("DataBlocks", "DWIngest_DataBlocks_20260101", "SUCCESS"),
        ("DataBlocks", "DWIngest_DataBlocks_20260102", "FAILED"),
    ]
    log_df = spark.createDataFrame(
        log_entries, "file_name string, activity string, status string"
    )
    log_df = log_df.withColumn("load_timestamp", timestamp_seconds(lit(2 * 3600)))
    log_df.write.parquet(f"{data_dir}/control_log")
    (data_dir / "control_log" / "state.json").write_text("{}")
    file_names = [
        "empty_data_blocks_20260101.json",
        "unlogged_data_blocks_20260102.json",
    ]
    add_rows(
        data_dir,
        upload_files=[make_upload(name, make_company("again")) for name in file_names],
    )
    lake = Lake(spark, str(data_dir), str(tmp_path / "lake"))

    for _ in range(2):
        assert set(
            row_multiset(
                run(plans.staging_takeover, lake), "ref_date", "documents", "pending"
            )
        ) == {
            ("20260101", 2, True),
            ("20260102", 1, True),
            ("[x]", 1, True),
        }
    late_row = lake.staged(COMPANY_FEED).filter("doc_key = 'late'").first()
    assert (json.loads(late_row.raw_json)["tax"], late_row.load_timestamp) == (
        1,
        datetime(1970, 1, 1, 3),
    )

    run(plans.control_register, lake)
    assert row_multiset(
        read_warehouse_table(lake, COMPANY_DATA.name), "duns", "postal_code"
    ) == {
        ("late", "8"): 1,
        ("loaded", "7"): 1,
        ("again", "1000"): 1,
        ("as text", "1000"): 1,
    }
