"""End-to-end CLI tests, from a directory of JSON files to the data mart."""

import json

import pytest

from firmlake.cli import build_parser, main
from tests.builders import row_multiset, make_company, make_tree


def test_full_load_populates_new_lake_from_directory(spark, tmp_path, capsys):
    uploads_dir = tmp_path / "data" / "uploads"
    uploads_dir.mkdir(parents=True)
    listed_company = make_company("1", stockExchanges=[{"tickerName": "ONE"}])
    (uploads_dir / "acme_data_blocks_20260101.json").write_text(
        json.dumps([listed_company, {}], indent=2)
    )
    (uploads_dir / "acme_family_tree_20260101.json").write_text(
        json.dumps(make_tree("1", "1", "2"))
    )
    dir_args = [
        "--data-dir",
        str(tmp_path / "data"),
        "--lake-dir",
        str(tmp_path / "lake"),
    ]

    folder_overrides = [
        f"--folder={name}={tmp_path / name}"
        for name in ("processed", "dw_company_data")
    ]
    main(
        [
            "full_load_run",
            *dir_args,
            *folder_overrides,
            "--shards=1",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    main(["app_stocks_by_company", *dir_args])

    rows_added = row_multiset(
        spark.read.parquet(str(tmp_path / "report")), "target", "rows_added"
    )
    assert dict(rows_added.keys()) == {
        "ods_datablocks_raw": 2,
        "ods_familytree_raw": 1,
        "dw_company_data": 1,
        "dw_stock_exchanges": 1,
        "dw_family_tree": 1,
        "dw_family_tree_members": 2,
        "quarantine": 1,
        "control_log": 4,
    }
    assert "ONE" in capsys.readouterr().out
    assert len(list((tmp_path / "processed").iterdir())) == 2 and not list(
        uploads_dir.iterdir()
    )
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "dw_company_data")), "duns"
    ) == {"1": 1}


def test_options_use_job_parameter_types_and_defaults():
    dir_args = ["--data-dir", "in", "--lake-dir", "out"]
    parse = build_parser().parse_args
    assert (
        parse(["approx_frequent_keys", *dir_args, "--min-share", "0.5"]).min_share
        == 0.5
    )
    assert parse(["staging_compaction", *dir_args]).shards == 2
    with pytest.raises(SystemExit):
        parse(["exchange_rollup", *dir_args, "--shards", "2"])


def test_reads_options_from_args_file(tmp_path):
    (tmp_path / "lake.args").write_text("--data-dir=in\n--lake-dir=out\n--shards=2\n")
    options = build_parser().parse_args(["full_load_run", f"@{tmp_path}/lake.args"])
    assert (options.data_dir, options.lake_dir, options.shards) == ("in", "out", 2)
