"""Generate a small lake covering the edge cases and bad data that jobs must tolerate.

All data is synthetic, including the corrupt files. Values are sampled from short lists so that
ties, duplicates, cycles and nulls at every nesting level are common.
"""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

import pyarrow as pa

from firmlake.feeds import FEEDS
from tests.builders import COLUMNS, logged, make_rule_rows, staged, make_upload

DUNS_NUMBERS = [f"{n:09d}" for n in range(24)] + [
    "",
    " 000000001",
    "00-000-0001",
    "𝔞",
    "ｚ",
]
TEXTS = ["", " ", "\t", "a", "A", "é", "é", "𝔞", "ｚ", "x,y|z", "two\nlines", "null"]
NAMES = [
    "Acme Ltd",
    "ACME, LTD.",
    "Acne Ltd",
    "Acm𝔞 Lt",
    "Äcme Ltd",
    "äcme ltd",
    "Zed",
    "Z",
    ". ,",
]
DATE_TEXTS = [
    *(
        "2024-02-29",
        "2023-02-29",
        "1582-10-10",
        "1500-02-29",
        "0001-01-01",
        "9999-12-31",
    ),
    *("2020-13", "2020-07", "2020-7", "1999", "0000", "1999\n", " 1999", "١٩٩٩", ""),
]
REF_DATES = [
    *("20260101", "20260102", "20260307", "20260309", "20260230", "00000000"),
    *("blocks", "", " ", "2026-01-01", "a:b%20/é"),
]
# Timestamps around the DST gap in the test session's time zone, plus one far in the future.
TIMES = [
    datetime(2026, 1, 2, 23, 59, 59, 999_999),
    datetime(2026, 3, 8, 1, 44, 59, 999_999),
    datetime(2026, 3, 8, 1, 45),
    datetime(2026, 3, 8, 2, 30, 0, 500_000),
    datetime(2026, 3, 8, 3, 15),
    datetime(2126, 1, 1),
]
SENDERS = ["acme", "Acme", "", "é co"]
MALFORMED_CONTENTS = [
    *(
        "",
        " \t\r\n",
        "\f",
        "[]",
        "[[]]",
        "{}",
        "null",
        "7",
        '"text"',
        "<html>busy</html>",
    ),
    *(
        "[{'duns': '1'}]",
        '[{"duns": "1"},]',
        '[{"duns": "1"}',
        '\n [{"duns": "1"}]',
        "[null]",
    ),
    *('{"duns": NaN}', '[{"duns": "1"}, NaN]'),
    *('[{"duns": "1"}, {"du', '[null, 1, "{}", [{"duns": "1"}], {"duns": null}]'),
    '{"Duns": "1", "duns": {"duns": 1}, "": {"": [[1.0, 1e2, -0]]}, "a.b": 1, "a": {"b": "x"}}',
    '{"primaryAddress.postalCode": 5, "deep": '
    + '[{"k": ' * 20
    + "true"
    + "}]" * 20
    + "}",
]
MISTYPED_VALUES = [
    True,
    12,
    -3,
    2**70,
    1.5,
    2.0,
    "007",
    "-4",
    "1e3",
    "٣",
    [],
    ["x"],
    {},
    {"name": 1},
]

_VALUES_BY_FIELD = {
    "duns": DUNS_NUMBERS,
    "globalUltimateDuns": DUNS_NUMBERS,
    "primaryName": NAMES,
    "incorporatedDate": DATE_TEXTS,
    "postalCode": ["1000", ""],
    "name": ["Utopia", "𝔞", "ｚ"],
}


def _random_value(
    rng: Random, data_type: pa.DataType, field_name: str = "", misfit_share: float = 0.0
):
    """Generate a random value of ``data_type``. Named fields may be null or of another JSON type."""
    if field_name and rng.random() < 0.04:
        return None
    if field_name and rng.random() < misfit_share:
        return rng.choice(MISTYPED_VALUES)
    if pa.types.is_struct(data_type):
        return {
            f.name: _random_value(rng, f.type, f.name, misfit_share) for f in data_type
        }
    if pa.types.is_list(data_type):
        length = rng.choice([0, 0, 1, 1, 1, 2, 2, 3, 3, 30])
        return [
            _random_value(rng, data_type.value_type, field_name, misfit_share)
            for _ in range(length)
        ]
    if pa.types.is_integer(data_type):
        return rng.choice([1, 2, 3, -1, 2**40])
    return rng.choice(_VALUES_BY_FIELD.get(field_name, TEXTS))


def _random_staged_rows(rng: Random, table: str, count: int) -> list[dict]:
    documents = [_random_value(rng, COLUMNS[table]["raw_data"]) for _ in range(count)]
    documents += [{}, *rng.choices(documents, k=count // 2)]
    return [
        staged(document, rng.choice(REF_DATES), rng.choice(TIMES), rng.choice(SENDERS))
        for document in documents
    ]


def _random_uploads(rng: Random) -> list[dict]:
    uploads = []
    for index in range(90):
        feed = rng.choice(FEEDS)
        document_type = COLUMNS[feed.staging_table]["raw_data"]
        documents = [
            _random_value(rng, document_type, misfit_share=0.06) for _ in range(3)
        ]
        content = json.dumps(
            rng.choice([documents, documents[0]]),
            indent=rng.choice([None, 2]),
            ensure_ascii=index % 2 == 0,
        )
        file_type = rng.choice(
            [feed.name] * 6 + ["metadata_blocks", "news", "x_data_blocks"]
        )
        suffix = rng.choice(
            [".json"] * 6 + ["_v2.json", ".json.json", ".JSON", ".json.gz"]
        )
        file_name = f"{rng.choice(SENDERS)}_{file_type}_{rng.choice(REF_DATES)}{suffix}"
        folder = rng.choice([""] * 8 + ["retry", "../_old/second try"])
        uploads.append(make_upload(file_name, content, rng.choice(TIMES), folder))
    for index, content in enumerate(MALFORMED_CONTENTS):
        uploads.append(make_upload(f"broken{index}_data_blocks_20260309.json", content))
    return uploads + rng.choices(uploads, k=20)


def _random_control_log(rng: Random) -> list[dict]:
    entries = []
    for _ in range(16):
        feed = rng.choice(FEEDS)
        sender = rng.choice(SENDERS)
        ref_date = rng.choice(REF_DATES)
        log_keys = [
            (
                f"ODSIngest_{sender}_{feed.name}",
                ref_date,
                f"{sender}_{feed.name}_{ref_date}.json",
            ),
            (
                f"DWIngest_{feed.label}_{ref_date}",
                rng.choice([ref_date, ref_date, "20260101"]),
                feed.label,
            ),
        ]
        for log_key in log_keys:
            status = rng.choice(["SUCCESS"] * 4 + ["FAILED", "success"])
            entries += [
                logged(*log_key, status, timestamp)
                for timestamp in rng.choices(TIMES[:4], k=2)
            ]
    return entries


def _mandatory_rules() -> list[dict]:
    standard_rules = [
        ("standard", feed.name, path) for feed in FEEDS for path in feed.mandatory
    ]
    edge_case_rules = [
        ("containers", "data_blocks", "primaryAddress"),
        ("containers", "data_blocks", "industryCodes"),
        ("containers", "data_blocks", "industryCodes"),
        ("through array", "family_tree", "familyTreeMembers.duns"),
        ("wrong case", "data_blocks", "DUNS"),
        ("below text", "data_blocks", "duns.length"),
        ("it's `quoted`", "family_tree", "`globalUltimateDuns`"),
        ("other feed", "news", "headline"),
    ]
    return make_rule_rows("mandatory_rules", standard_rules + edge_case_rules)


def _whitelist_rules() -> list[dict]:
    return make_rule_rows(
        "whitelist_rules",
        [
            ("data_blocks", "firms", None, "duns", "duns"),
            (
                "data_blocks",
                "firms",
                None,
                "businessEntityType.dnbCode",
                "legal.form `code`",
            ),
            ("data_blocks", "firms", None, "primaryName", "DUNS"),
            ("data_blocks", "firms", None, "primaryname", "load_timestamp"),
            ("data_blocks", "firms", None, "primaryAddress", "address"),
            ("data_blocks", "firms", None, "industryCodes.code", "codes"),
            ("data_blocks", "firms", "industryCodes", "industryCodes.code", "element"),
            ("data_blocks", "firms", "industryCodes", "industryCodes.priority", "a.b"),
            ("data_blocks", "firms", "industryCodes", "industryCodesNote.code", "note"),
            ("data_blocks", "firms", "industryCodes", "industryCodes", "raw_data"),
            ("data_blocks", "../escape", "stockExchanges", "duns", ""),
            (
                "data_blocks",
                "no_array",
                "primaryAddress",
                "primaryAddress.postalCode",
                "code",
            ),
            (
                "family_tree",
                "members",
                "familyTreeMembers",
                "globalUltimateDuns",
                "top",
            ),
            (
                "family_tree",
                "members",
                "familyTreeMembers",
                "familyTreeMembers.duns",
                "duns",
            ),
            (
                "family_tree",
                "members",
                "familyTreeMembers",
                "familyTreeMembers.nothing",
                "none",
            ),
            ("news", "items", None, "duns", "duns"),
        ],
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "upload_files": _random_uploads(rng),
        "ods_datablocks_raw": _random_staged_rows(rng, "ods_datablocks_raw", 200),
        "ods_familytree_raw": _random_staged_rows(rng, "ods_familytree_raw", 80),
        "ods_datablocks_legacy": _random_staged_rows(rng, "ods_datablocks_legacy", 30),
        "control_log": _random_control_log(rng),
        "mandatory_rules": _mandatory_rules(),
        "whitelist_rules": _whitelist_rules(),
    }
