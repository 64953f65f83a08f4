"""Tests for the jobs that read uploaded JSON, including a check against a pure-Python reference."""

import json
from collections import Counter

import pytest
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from firmlake import plans
from firmlake.feeds import COMPANY_SCHEMA, FAMILY_TREE_SCHEMA
from tests.builders import row_multiset, make_company, logged, run, staged, make_upload

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "long",
    float: "double",
}
EXPECTED_JSON_TYPES = {
    StructType: "object",
    ArrayType: "array",
    StringType: "string",
    LongType: "long",
}


def parse_json_objects(content):
    try:
        value = json.loads(
            content, parse_constant=int
        )  # int raises on NaN, which is not valid JSON.
    except ValueError:
        return []
    return [
        doc
        for doc in (value if isinstance(value, list) else [value])
        if isinstance(doc, dict)
    ]


def find_type_violations(value, data_type, path):
    if value is None:
        return
    actual = JSON_TYPE_NAMES[type(value)]
    expected = EXPECTED_JSON_TYPES[type(data_type)]
    if actual != expected:
        yield path.lstrip("."), actual, expected
    elif actual == "object":
        for field in data_type:
            yield from find_type_violations(
                value.get(field.name), field.dataType, f"{path}.{field.name}"
            )
    elif actual == "array":
        for item in value:
            yield from find_type_violations(item, data_type.elementType, f"{path}[]")


def test_type_violations_match_python_reference(spark, awkward, awkward_dir):
    counts = Counter()
    for file in {file["upload_id"]: file for file in awkward["upload_files"]}.values():
        schema = (
            COMPANY_SCHEMA if "data_blocks" in file["file_name"] else FAMILY_TREE_SCHEMA
        )
        for document in parse_json_objects(file["content"]):
            counts.update(
                (file["upload_id"], *violation)
                for violation in find_type_violations(document, schema, "")
            )
    expected = Counter((*violation, count) for violation, count in counts.items())
    assert len(expected) > 100
    assert row_multiset(plans.upload_type_violations(spark, awkward_dir)) == expected


def test_infers_long_or_double_from_literal_syntax(lake_of):
    json_text = '{"a": 1, "b": 1.0, "c": 1e2, "d": 123456789012345678901234567890, "e": -0, "f": null}'
    lake = lake_of(upload_files=[make_upload("numbers", json_text)])
    inferred_types = dict(
        row_multiset(
            run(plans.upload_schema_inference, lake), "field_path", "kinds"
        ).keys()
    )
    assert inferred_types == {
        "a": "long",
        "b": "double",
        "c": "double",
        "d": "long",
        "e": "long",
        "f": "",
    }


@pytest.mark.parametrize("depth", [300, 12_000])
def test_finds_field_paths_of_deeply_nested_and_very_long_values(lake_of, depth):
    deeply_nested = '{"k":' * depth + '[1, "]"]' + "}" * depth
    lake = lake_of(
        upload_files=[
            make_upload(
                "odd", f'[{deeply_nested}, {{"huge": {"7" * 5000}}}, {{"a": 1}}]'
            )
        ]
    )
    paths = row_multiset(run(plans.whitelist_coverage, lake), "field_path")
    assert paths == {".".join("k" * depth): 1, "huge": 1, "a": 1}


def test_only_integer_literals_are_cast_to_digit_strings(lake_of):
    integers = ["7", "-7", "1234567890123456789", "9" * 38, "9" * 39, "-" + "9" * 400]
    non_integers = [
        "7.0",
        "7e0",
        "1234567890123456789.0",
        "1" * 30 + ".000",
        "1e30",
        "true",
        "[7]",
    ]
    documents = [
        f'{{"note": "{"5" * 40}", "duns": {literal}}}'
        for literal in integers + non_integers
    ]
    files = [
        make_upload("data_blocks", content)
        for content in [*documents, f"[{','.join(documents)}]"]
    ]
    actual = row_multiset(
        run(plans.upload_typed_read, lake_of(upload_files=files)), "duns"
    )
    assert actual == Counter(2 * [*integers, *[None] * len(non_integers)])


def test_redelivery_of_loaded_unit_is_compared_with_staging(lake_of):
    name = "acme_data_blocks_20260101.json"
    documents = [make_company("1"), make_company("2")]
    cases = [
        (documents[::-1], "same_documents"),
        ([make_company("1"), make_company("2", defaultCurrency="EUR")], "changed"),
        ([*documents, documents[0]], "changed"),
    ]
    files = [make_upload(name, content) for content, _ in cases]
    lake = lake_of(
        upload_files=files,
        ods_datablocks_raw=[
            *map(staged, documents),
            staged(make_company("3"), sender="other"),
        ],
        control_log=[logged("ODSIngest_acme_data_blocks", "20260101")] * 2,
    )
    actual = row_multiset(
        run(plans.upload_redelivery_check, lake), "upload_id", "outcome", "verdict"
    )
    assert actual == {
        (file["upload_id"], "already_loaded", verdict): 1
        for file, (_, verdict) in zip(files, cases)
    }


def test_redeliveries_are_compared_with_the_first_file_of_their_unit(lake_of):
    name = "a_data_blocks_20260101.json"
    documents = [{"a": 1, "b": [2]}, {"a": "é"}]
    cases = [
        (json.dumps(documents), 2, "identical"),
        ('[{"a":"é"},\n {"b":[2],"a":1}]', 2, "same_documents"),
        (json.dumps([*documents, documents[0]]), 3, "changed"),
        (json.dumps(documents)[:-5], 1, "changed"),  # Synthetic: a truncated file.
        (" ", 0, "changed"),
    ]
    first_upload = make_upload(name, documents)
    redeliveries = [
        make_upload(name.replace(".", "_v2."), content) for content, *_ in cases
    ]
    other_uploads = [
        make_upload(name, "", folder="retry"),
        *[make_upload("b_data_blocks_20260101.json", "")] * 2,
    ]
    lake = lake_of(
        upload_files=[
            *redeliveries,
            first_upload,
            first_upload,
            *redeliveries,
            *other_uploads,
        ]
    )

    assert row_multiset(
        run(plans.upload_redelivery_check, lake).drop("file_name", "corrupt_documents")
    ) == {
        (
            redelivery["upload_id"],
            count,
            first_upload["upload_id"],
            2,
            verdict,
            "duplicate_unit",
        ): 1
        for redelivery, (_, count, verdict) in zip(redeliveries, cases)
    }
