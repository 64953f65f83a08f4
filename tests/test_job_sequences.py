"""Test that each document is stored exactly once for any order of maintenance, rebuilds and loads."""

from datetime import timedelta

from firmlake import plans, streaming
from firmlake.feeds import COMPANY_FEED
from firmlake.parallel import parallel_map
from firmlake.plans.warehouse.targets import read_quarantine
from firmlake.sources.lake import Lake
from tests.builders import (
    NOON,
    add_rows,
    address,
    row_multiset,
    make_company,
    loaded_companies,
    run,
    staged,
    make_upload,
)

LATER = NOON + timedelta(days=1)

JOBS = {
    "deduplicate": plans.staged_duplicate_repair,
    "restart": plans.staging_restart,
    "compact": plans.staging_compaction,
    "retain": plans.staging_retention,
    "load": plans.warehouse_load_data_blocks,
    "stream": streaming.stream_warehouse_load,
    "quarantine": plans.quarantine_load,
    "replay": plans.quarantine_replay,
    "rebuild": plans.dw_company_data,
    "repair": plans.warehouse_repair,
}


def run_job_sequences(base_lake: Lake, sequences: list[str], collect_state):
    """Run each job sequence in an isolated lake and return ``collect_state(lake)`` by sequence."""

    def run_sequence(sequence: str):
        lake = Lake(base_lake.spark, base_lake.data_dir, f"{base_lake.root}/{sequence}")
        for job_name in sequence.split():
            run(JOBS[job_name], lake)
        return sequence, collect_state(lake)

    return dict(parallel_map(base_lake.spark, run_sequence, sequences))


def test_duplicated_and_unlogged_files_are_loaded_exactly_once(lake_of):
    lake = lake_of(
        ods_datablocks_raw=[
            staged(make_company(duns), loaded=loaded_at, sender=sender)
            for duns, sender in [("left over", "acme"), ("doubled", "other")]
            for loaded_at in (NOON, LATER)
        ],
        upload_files=[
            make_upload(
                "acme_data_blocks_20260101.json", [make_company("1"), make_company("2")]
            )
        ],
    )
    sequences = [
        "deduplicate restart load",
        "deduplicate restart stream",
        "restart compact deduplicate stream compact stream",
        "compact deduplicate restart compact load retain rebuild",
        "load restart deduplicate repair",
    ]

    actual = run_job_sequences(
        lake,
        sequences,
        lambda lake: (
            row_multiset(lake.staged(COMPANY_FEED), "doc_key"),
            loaded_companies(lake),
        ),
    )

    expected_counts = {"1": 1, "2": 1, "doubled": 1}
    assert actual == dict.fromkeys(sequences, (expected_counts, expected_counts))


def test_replayed_document_is_loaded_once_and_not_in_quarantine(lake_of):
    documents = [
        make_company("valid"),
        make_company("released", primaryAddress=address(region=None)),
        {},
    ]
    lake = lake_of(ods_datablocks_raw=[*map(staged, documents)])
    sequences = [
        "quarantine replay load replay",
        "replay load quarantine replay",
        "load quarantine replay rebuild repair",
        "rebuild replay quarantine load",
        "stream replay stream replay",
    ]

    def collect_state(lake):
        statuses = set(row_multiset(run(plans.warehouse_audit, lake), "status"))
        return (
            loaded_companies(lake),
            row_multiset(read_quarantine(lake), "raw_json"),
            statuses,
        )

    expected = {"valid": 1, "released": 1}, {"{}": 1}, {"sound"}
    assert run_job_sequences(lake, sequences, collect_state) == dict.fromkeys(
        sequences, expected
    )


def test_catchup_after_rebuild_does_not_create_duplicates(lake_of):
    lake = lake_of(ods_datablocks_raw=[staged(make_company("1"))])
    run(plans.warehouse_load, lake)
    add_rows(
        lake.data_dir,
        upload_files=[make_upload("late_data_blocks_20260101.json", make_company("2"))],
    )
    for job in (plans.staging_ingest, plans.dw_company_data, plans.late_file_catchup):
        run(job, lake)
    assert loaded_companies(lake) == {"1": 1, "2": 1}


def test_quarantine_rate_counts_each_document_once_across_compactions(lake_of):
    lake = lake_of(ods_datablocks_raw=[staged(make_company("1"))])
    run(streaming.stream_quarantine_rate, lake)
    add_rows(
        lake.data_dir,
        upload_files=[make_upload("b_data_blocks_20260101.json", make_company(None))],
    )
    run(plans.staging_ingest, lake)
    run(plans.staging_compaction, lake)
    metrics_df = run(streaming.stream_quarantine_rate, lake)
    assert row_multiset(metrics_df, "documents", "quarantined") == {
        (1, 0): 1,
        (1, 1): 1,
    }
