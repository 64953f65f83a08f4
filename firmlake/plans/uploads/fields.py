"""Profile uploaded fields and compare them with the declared schemas and the whitelist.

These jobs read the well-formed JSON objects of every upload, in any folder. Checks against a
declared schema compile to built-in expressions. The two jobs that traverse all nested values use
Python tasks, which need one pass and are several times faster than exploding VARIANT level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_set,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.file_names import infer_feed
from firmlake.functions.json_values import get_json_type, parse_document
from firmlake.operators.documents import extract_json_objects, split_documents
from firmlake.operators.union import union_all
from firmlake.sources.lake import Lake
from firmlake.sources.rules import WHITELIST_RULES, read_rule_table
from firmlake.tasks.json_fields import count_deliveries, count_kinds

_EXPECTED_JSON_TYPES = {
    StructType: "object",
    ArrayType: "array",
    StringType: "string",
    LongType: "long",
}


def _with_feed(uploads: DataFrame) -> DataFrame:
    return uploads.select(
        "upload_id", infer_feed(col("file_name")).alias("feed"), "content"
    )


def upload_schema_inference(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Infer the uploads' merged schema, with type conflicts and when each field was first seen.

    Returns one row per path, such as ``industryCodes[].code``, with the JSON types of its non-null
    values in ``kinds``. A mix of long and double widens to double; other conflicts widen to string.
    """
    files = Lake(spark, data_dir, lake_dir).uploads().read_once()
    type_counts = extract_json_objects(
        files.select("modified_at", "content")
    ).mapInArrow(
        count_kinds,
        "field_path string, kind string, values bigint, first_seen timestamp_ntz",
    )
    is_non_null = col("kind") != ""
    json_types = col("kinds")
    field_stats = type_counts.groupBy("field_path").agg(
        sort_array(collect_set(when(is_non_null, col("kind")))).alias("kinds"),
        F.sum(when(is_non_null, col("values")).otherwise(0)).alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
    )
    data_type = (
        when(array_size(json_types) == 1, json_types[0])
        .when(json_types == lit(["double", "long"]), "double")
        .otherwise("string")
    )
    return field_stats.select(
        "field_path",
        array_join(json_types, ",").alias("kinds"),
        data_type.alias("data_type"),
        "occurrences",
        "first_seen",
    )


def whitelist_coverage(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report the fields the whitelist keeps or drops, and whitelisted fields never delivered.

    Returns one row per feed and path. ``documents`` counts the documents with a scalar at that
    path, and ``status`` is kept, dropped or never_delivered.
    """
    lake = Lake(spark, data_dir, lake_dir)
    field_keys = ["feed", "field_path"]
    delivered = extract_json_objects(_with_feed(lake.uploads().read_once())).mapInArrow(
        count_deliveries, "feed string, field_path string, documents bigint"
    )
    whitelisted = read_rule_table(lake, WHITELIST_RULES).select(*field_keys, "rule_id")
    document_count = zeroifnull(F.sum("documents"))
    status = (
        when(document_count == 0, "never_delivered")
        .when(F.count("rule_id") > 0, "kept")
        .otherwise("dropped")
    )
    return (
        delivered.unionByName(whitelisted, allowMissingColumns=True)
        .groupBy(*field_keys)
        .agg(document_count.alias("documents"), status.alias("status"))
    )


def upload_type_violations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the values whose JSON type does not match the feed schema, per upload and path.

    Fields nested under a mismatched value are skipped, so each violation is reported once. Missing
    and undeclared keys are allowed. Duplicate notifications produce identical violations, so only
    the violations are shuffled for deduplication.
    """
    files = _with_feed(Lake(spark, data_dir, lake_dir).uploads().read())
    violation_keys = ["upload_id", "field_path", "found_kind", "expected_kind"]
    return (
        union_all(
            _find_type_violations(files.filter(col("feed") == feed.name), feed)
            for feed in FEEDS
        )
        .distinct()
        .groupBy(violation_keys)
        .agg(F.count("*").alias("violations"))
    )


def _find_type_violations(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per value with the wrong JSON type, including its position in the file.

    Each document is cast once per schema depth, leaving the values at that depth as VARIANT.
    Fields nested under a mismatched value become null in the deeper casts.
    """
    level_schemas = list(
        takewhile(
            bool, (_truncate_schema_to_depth(feed.schema, depth) for depth in count(1))
        )
    )
    document = parse_document(col("text"), huge_integer="0")
    casts = {
        f"level{n}": col("document").try_cast(schema)
        for n, schema in enumerate(level_schemas)
    }
    checks = [
        check
        for name, schema in zip(casts, level_schemas)
        for check in _build_type_checks(col(name), schema, feed.schema)
    ]
    return (
        split_documents(files)
        .select("upload_id", "doc_no", document.alias("document"))
        .withColumns(casts)
        .select("upload_id", "doc_no", inline(array(*checks)))
        .select("*", posexplode("values").alias("position", "value"))
        .withColumn("found_kind", get_json_type(col("value")))
        .filter("found_kind != expected_kind")
        .drop("values", "value")
    )


def _truncate_schema_to_depth(data_type: DataType, depth: int) -> DataType | None:
    """Prune a type to the paths that reach ``depth``, with VARIANT as the type at that depth."""
    if depth == 0:
        return VariantType()
    if isinstance(data_type, ArrayType):
        return (
            element_type := _truncate_schema_to_depth(data_type.elementType, depth - 1)
        ) and ArrayType(element_type)
    if isinstance(data_type, StructType):
        child_types = {
            field.name: _truncate_schema_to_depth(field.dataType, depth - 1)
            for field in data_type
        }
        return (
            StructType(
                [StructField(*field) for field in child_types.items() if field[1]]
            )
            or None
        )
    return None


def _build_type_checks(
    value: Column, level_type: DataType, declared_type: DataType, path: str = ""
) -> Iterator[Column]:
    """Yield (field_path, expected_kind, values) per VARIANT leaf. Assumes no nested arrays."""
    if isinstance(level_type, StructType):
        for field in level_type:
            child_args = (
                field.dataType,
                declared_type[field.name].dataType,
                f"{path}.{field.name}",
            )
            yield from _build_type_checks(value[field.name], *child_args)
    elif isinstance(level_type, ArrayType):
        yield from _build_type_checks(
            value, level_type.elementType, declared_type.elementType, f"{path}[]"
        )
    else:
        yield struct(
            lit(path.removeprefix(".")).alias("field_path"),
            lit(_EXPECTED_JSON_TYPES[type(declared_type)]).alias("expected_kind"),
            (value if "[]" in path else array(value)).alias("values"),
        )
