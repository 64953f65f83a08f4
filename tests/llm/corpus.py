"""Synthetic texts and tables for the text operator tests."""

from __future__ import annotations

import random
import re
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
}
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  ",
    "no\u00a0break\u2003em \u3000 wide\u0085next \u00a0 \u2028 end",
    "İSTANBUL ΟΔΟΣ Straße e\u0301 \u0301x 👩‍👩‍👧 東京は晴れ",
    "it's 12,345.6 <|endoftext|>x <|startoftext|>. a.b,c!?\x00nul \x1f unit",
    "x" * 5000,
    "la " * 3000,
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    id key row block shard slot stripe count label words template owner first start at match others
    n_words n_removed features probability prediction grams host verdict page payload vector cell
""".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. Texts from different seeds almost never share a phrase."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiounrstk")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    table = make_arrow_table(rows, schema)
    return spark.createDataFrame(table if len(table) else [], schema).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*COLLIDING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in extra_columns))


def write_corpus(folder, **tables) -> str:
    """Write all corpus tables to ``folder``, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run a query's bundled reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return sorted(
            conn.sql(
                (files("firmlake.llm") / f"{query_name}.sql").read_text()
            ).fetchall()
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
