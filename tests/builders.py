"""Test helpers for building rows, writing input tables and checking results."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from firmlake.feeds import COMPANY_SCHEMA, FAMILY_TREE_SCHEMA
from firmlake.plans.warehouse.targets import read_warehouse_table
from firmlake.sources.lake import Lake

NOON = datetime(2026, 1, 2, 12)

_TEXT = pa.string()
_INTEGER = pa.int64()
_TIME = pa.timestamp("us")
_NAME_STRUCT = pa.struct({"name": _TEXT})
_LEGACY_DOCUMENT = pa.struct(
    {
        "businessEntityType": pa.struct({"description": _TEXT, "dnbCode": _TEXT}),
        "duns": _TEXT,
        "industryCodes": pa.list_(pa.struct({"priority": _INTEGER, "code": _TEXT})),
        "primaryAddress": pa.struct(
            {"addressCountry": _NAME_STRUCT, "postalCode": _INTEGER}
        ),
        "primaryName": _TEXT,
        "taxId": _TEXT,
    }
)


def _staging_columns(document: pa.DataType) -> dict[str, pa.DataType]:
    return {
        "staged_id": _INTEGER,
        "company_name": _TEXT,
        "file_name": _TEXT,
        "raw_data": document,
        "load_timestamp": _TIME,
        "ref_date": _TEXT,
    }


COLUMNS = {
    "upload_files": {
        "upload_id": _INTEGER,
        "folder": _TEXT,
        "file_name": _TEXT,
        "modified_at": _TIME,
        "content": _TEXT,
    },
    "ods_datablocks_raw": _staging_columns(to_arrow_type(COMPANY_SCHEMA)),
    "ods_familytree_raw": _staging_columns(to_arrow_type(FAMILY_TREE_SCHEMA)),
    "ods_datablocks_legacy": _staging_columns(_LEGACY_DOCUMENT),
    "control_log": {
        "file_name": _TEXT,
        "activity": _TEXT,
        "status": _TEXT,
        "load_timestamp": _TIME,
        "ref_date": _TEXT,
    },
    "mandatory_rules": {
        "rule_id": _INTEGER,
        "rule_set": _TEXT,
        "feed": _TEXT,
        "field_path": _TEXT,
    },
    "whitelist_rules": {
        "rule_id": _INTEGER,
        "feed": _TEXT,
        "target_table": _TEXT,
        "array_root": _TEXT,
        "field_path": _TEXT,
        "column_alias": _TEXT,
    },
}

_ids = count(1)


def add_rows(folder: Path | str, **tables: list[dict]) -> None:
    """Append the rows to each named table as a new Parquet file."""
    for name, rows in tables.items():
        table_folder = Path(folder, f"{name}.parquet")
        table_folder.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, pa.schema(COLUMNS[name]))
        pq.write_table(table, table_folder / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``, leaving unspecified tables empty."""
    add_rows(folder, **{name: [] for name in COLUMNS} | tables)
    return str(folder)


def make_company(duns: str | None, **overrides) -> dict:
    """Build a company document with all mandatory fields, then apply ``overrides``."""
    names = {"primaryName": f"Firm {duns}", "registeredName": f"Firm {duns} Ltd"}
    return {"duns": duns, **names, "primaryAddress": address(), **overrides}


def address(
    street="1 Quay", postal_code="1000", country="Utopia", region="North"
) -> dict:
    return {
        "addressCountry": {"name": country},
        "addressRegion": {"name": region},
        "streetAddress": {"line1": street},
        "postalCode": postal_code,
    }


def make_tree(root_duns: str | None, *members: str | dict | None) -> dict:
    """Build a family tree document. A member passed as a string has only that DUNS number."""
    return {
        "globalUltimateDuns": root_duns,
        "transactionDetail": {"transactionID": "t"},
        "familyTreeMembers": [
            {"duns": m} if isinstance(m, str) else m for m in members
        ],
    }


def staged(document: dict, ref_date="20260101", loaded=NOON, sender="acme") -> dict:
    feed = "family_tree" if "globalUltimateDuns" in document else "data_blocks"
    return {
        "staged_id": next(_ids),
        "company_name": sender,
        "file_name": f"{sender}_{feed}_{ref_date}.json",
        "raw_data": document,
        "load_timestamp": loaded,
        "ref_date": ref_date,
    }


def make_upload(file_name: str, content, modified_at=NOON, folder="") -> dict:
    """Build an upload row, serializing non-string content as JSON."""
    return {
        "upload_id": next(_ids),
        "folder": folder,
        "file_name": file_name,
        "modified_at": modified_at,
        "content": content if isinstance(content, str) else json.dumps(content),
    }


def logged(
    activity: str, ref_date: str, file_name="any", status="SUCCESS", at=NOON
) -> dict:
    return {
        "file_name": file_name,
        "activity": activity,
        "status": status,
        "load_timestamp": at,
        "ref_date": ref_date,
    }


def make_rule_rows(table: str, rules: list[tuple]) -> list[dict]:
    """Build rule rows from tuples of column values, prepending a sequential ``rule_id``."""
    return [
        dict(zip(COLUMNS[table], (rule_id, *rule)))
        for rule_id, rule in enumerate(rules, start=1)
    ]


def make_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of an input table."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(COLUMNS[table])))


def run(job, lake: Lake, **options) -> DataFrame:
    """Run a job on a lake."""
    return job(lake.spark, lake.data_dir, lake.root, **options)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of plain values if one column is selected."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def loaded_companies(lake: Lake) -> Counter:
    """Return the multiset of DUNS numbers in the lake's company table."""
    return row_multiset(read_warehouse_table(lake, "dw_company_data"), "duns")


def assert_equals_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a SQL query over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        actual = conn.from_arrow(result_df.toArrow())
        expected = conn.sql(query)
        assert (actual.columns, actual.types) == (
            expected.columns,
            expected.types,
        ), expected.dtypes
        actual_rows = Counter(actual.fetchall())
        expected_rows = Counter(expected.fetchall())
        extra = (actual_rows - expected_rows).most_common(3)
        missing = (expected_rows - actual_rows).most_common(3)
        assert (
            actual_rows == expected_rows
        ), f"in {data_dir}: extra {extra}, missing {missing}"
