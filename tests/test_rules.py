"""Tests for rule-driven table definitions and validation."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from firmlake import plans
from firmlake.feeds import FEEDS
from firmlake.sources.lake import Lake
from firmlake.sources.rules import resolve_feeds
from tests.builders import (
    add_rows,
    row_multiset,
    make_company,
    make_rule_rows,
    run,
    staged,
    make_upload,
)


def get_at_path(value, path):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def column_values(rule, documents):
    array_root = rule["array_root"]
    path = rule["field_path"]
    for document in documents:
        elements = [None] if array_root is None else document.get(array_root)
        for element in elements if isinstance(elements, list) else []:
            is_element_field = array_root is not None and path.startswith(
                f"{array_root}."
            )
            value = (
                get_at_path(element, path[len(array_root) + 1 :])
                if is_element_field
                else get_at_path(document, path)
            )
            yield str(value) if isinstance(value, (str, int)) else None


def test_flatten_matches_python_reference_implementation(
    spark, awkward, awkward_dir, tmp_path
):
    valid_documents = {
        feed.name: [
            row["raw_data"]
            for row in awkward[feed.staging_table]
            if all(
                get_at_path(row["raw_data"], path) is not None
                for path in feed.mandatory
            )
        ]
        for feed in FEEDS
    }
    expected = Counter()
    for rule in awkward["whitelist_rules"]:
        values = list(column_values(rule, valid_documents.get(rule["feed"], [])))
        non_null_values = [value for value in values if value is not None]
        rule_key = rule["rule_id"], rule["target_table"], rule["column_alias"]
        min_max = min(non_null_values, default=None), max(non_null_values, default=None)
        expected[
            (
                *rule_key,
                len(values),
                len(non_null_values),
                len(set(non_null_values)),
                *min_max,
            )
        ] += 1

    assert (
        row_multiset(plans.rule_driven_flatten(spark, awkward_dir, str(tmp_path)))
        == expected
    )

    output_dir = tmp_path / "published" / "whitelist"
    written_tables = {table_dir.name for table_dir in output_dir.iterdir()}
    assert written_tables == {
        "firms",
        "firms_7",
        "%2E.%2Fescape",
        "no_array",
        "members",
        "items",
    }
    members_df = Lake(spark, awkward_dir, str(tmp_path)).published("whitelist/members")
    assert members_df.columns == ["load_timestamp", "top", "duns", "none"]


def test_standard_rules_match_built_in_feeds(spark, sample_dir):
    for resolved_feed, built_in_feed in zip(
        resolve_feeds(Lake(spark, sample_dir), "standard"), FEEDS
    ):
        assert resolved_feed.mandatory == built_in_feed.mandatory
        assert resolved_feed.tables[: len(built_in_feed.tables)] == built_in_feed.tables


def test_full_load_creates_tables_defined_by_json_rules(spark, tmp_path):
    rules = {
        "mandatory_rules": [("lenient", "data_blocks", "duns")],
        "whitelist_rules": [
            ("data_blocks", "brands", "tradeStyleNames", "duns", "duns"),
            (
                "data_blocks",
                "brands",
                "tradeStyleNames",
                "tradeStyleNames.name",
                "brand",
            ),
        ],
    }
    documents = [
        {"duns": "1", "tradeStyleNames": [{"name": "A"}, {"name": "B"}]},
        make_company(None),
    ]
    add_rows(
        tmp_path, upload_files=[make_upload("a_data_blocks_20260101.json", documents)]
    )
    for name, rows in rules.items():
        Path(tmp_path, f"{name}.json").write_text(
            json.dumps(make_rule_rows(name, rows), indent=2)
        )
    lake = Lake(spark, str(tmp_path), str(tmp_path / "lake"))

    rows_added = row_multiset(
        run(plans.full_load_run, lake, rule_set="lenient"), "target", "rows_added"
    )

    expected = {"ods_datablocks_raw": 2, "brands": 2, "quarantine": 1, "control_log": 2}
    assert dict(rows_added.keys()) == expected
    brands_df = spark.read.parquet(lake.table_folder("brands"))
    assert set(row_multiset(brands_df, "duns", "brand")) == {("1", "A"), ("1", "B")}
    with pytest.raises(ValueError, match="no rule set"):
        run(plans.full_load_run, lake, rule_set="misspelled")


def test_rules_can_reference_uploaded_fields_missing_from_schema(lake_of):
    officers = [{"name": {"last": "Ito"}}, {"name": None}]
    documents = [
        make_company("1", taxId=7, officers=officers),
        make_company("2", officers=officers),
    ]
    paths_by_alias = {
        "tax_id": "taxId",
        "officer": "officers.name.last",
        "other_case": "DUNS",
    }
    whitelist = [
        ("data_blocks", "boards", "officers", path, alias)
        for alias, path in paths_by_alias.items()
    ]
    lake = lake_of(
        upload_files=[make_upload("a_data_blocks_20260101.json", documents)],
        mandatory_rules=make_rule_rows(
            "mandatory_rules", [("taxed", "data_blocks", "taxId")]
        ),
        whitelist_rules=make_rule_rows("whitelist_rules", whitelist),
    )

    run(plans.full_load_run, lake, rule_set="taxed")
    add_rows(
        lake.data_dir,
        upload_files=[make_upload("late_data_blocks_20260101.json", documents)],
    )
    run(plans.staging_ingest, lake)
    catchup_df = run(plans.late_file_catchup, lake, rule_set="taxed")

    assert row_multiset(catchup_df, "quarantined", "child_rows") == {(1, 2): 1}
    boards_df = lake.spark.read.parquet(lake.table_folder("boards"))
    assert row_multiset(boards_df, *paths_by_alias) == {
        ("7", "Ito", None): 2,
        ("7", None, None): 2,
    }
    assert row_multiset(
        run(plans.rule_driven_validation, lake), "valid", "quarantined"
    ) == {(2, 2): 1}


def test_edge_case_rules_apply_equally_to_uploaded_and_prestaged_documents(
    lake_of, awkward
):
    tables = [
        *(feed.staging_table for feed in FEEDS),
        "mandatory_rules",
        "whitelist_rules",
    ]
    documents = {
        feed.name: [row["raw_data"] for row in awkward[feed.staging_table]]
        for feed in FEEDS
    }
    files = [
        make_upload(f"a_{feed}_20260101.json", content)
        for feed, content in documents.items()
    ]
    lake = lake_of(upload_files=files, **{table: awkward[table] for table in tables})
    baseline_df = run(plans.rule_driven_flatten, lake)

    run(plans.staging_ingest, lake)

    expected_df = baseline_df.withColumns(
        {name: baseline_df[name] * 2 for name in ("row_count", "non_null_count")}
    )
    assert row_multiset(run(plans.rule_driven_flatten, lake)) == row_multiset(
        expected_df
    )


def test_undeclared_fields_in_input_table_keep_their_types(spark, lake_of, tmp_path):
    df = lake_of(ods_datablocks_raw=[staged(make_company("1"))]).staged(FEEDS[0])
    df = df.withColumn(
        "raw_data", df.raw_data.withField("tax", expr("struct(7L AS id)"))
    )
    df.write.parquet(f"{tmp_path}/wide/ods_datablocks_raw.parquet")
    table_spec = ("data_blocks", "taxes", None)
    rules = make_rule_rows(
        "whitelist_rules", [(*table_spec, "tax.id", "id"), (*table_spec, "tax", "all")]
    )
    add_rows(tmp_path / "wide", mandatory_rules=[], whitelist_rules=rules)
    lake = Lake(spark, f"{tmp_path}/wide", f"{tmp_path}/lake")

    run(plans.rule_driven_flatten, lake)

    assert row_multiset(lake.published("whitelist/taxes"), "id", "all") == {
        (7, None): 1
    }
    with pytest.raises(ValueError, match="no rule set"):
        run(plans.rule_driven_flatten, lake, rule_set="misspelled")


def test_flatten_preserves_names_and_load_rejects_reserved_names(lake_of):
    whitelist = make_rule_rows(
        "whitelist_rules", [("data_blocks", "dw-x", None, "duns", "ref_date")]
    )
    lake = lake_of(
        ods_datablocks_raw=[staged(make_company("1"))], whitelist_rules=whitelist
    )

    run(plans.rule_driven_flatten, lake)

    assert row_multiset(lake.published("whitelist/dw-x"), "ref_date") == {"1": 1}
    with pytest.raises(ValueError, match="cannot keep.*ref_date"):
        run(plans.warehouse_load, lake, rule_set="standard")
