"""Row-level reconciliation of warehouse tables against staging and the control log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    greatest,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.json_values import parse_document
from firmlake.operators.flatten import flatten
from firmlake.operators.union import union_all
from firmlake.parallel import parallel_map
from firmlake.plans.control.units import (
    WAREHOUSE_PREFIX,
    filter_successful_entries,
    warehouse_activity,
    with_load_state,
)
from firmlake.plans.warehouse.earlier import (
    historical_table_name,
    read_target_with_history,
)
from firmlake.plans.warehouse.targets import Target, validate_staged_rows, get_targets
from firmlake.scratch import materialize_with_metrics
from firmlake.sources.folders import date_filter
from firmlake.sources.lake import Lake
from firmlake.sources.loads import ALL_DATES

DISCREPANCY_COLUMNS = ("lost", "doubled", "unexpected")

_COUNT_COLUMNS = ("expected_rows", "waiting_rows", "stored_rows")


def _digest(target: Target) -> Column:
    """Return the hash that identifies a row. Quarantine rows hash the document and its source."""
    if target.table:
        columns = [col("load_timestamp").cast("string"), *target.table.columns]
    else:
        document = to_json(parse_document(col("raw_json")))
        columns = [
            "company_name",
            "file_name",
            "quarantine_reason",
            document,
            "rejected_text",
        ]
    return unhex(md5(to_json(struct(*columns)))).alias("digest")


def _group_targets_by_scan(feed: Feed) -> list[list[Target]]:
    """Group a feed's targets so that each group is audited in one scan of its documents.

    Each document produces one row in either the parent table or the quarantine, so those two share
    a scan. Each exploded array table gets its own scan to limit the number of row hashes per task.
    """
    *tables, quarantine = get_targets(feed)
    parent_targets = [target for target in tables if target.table.array_root is None][
        :1
    ]
    return [
        [*parent_targets, quarantine],
        *([target] for target in tables if target not in parent_targets),
    ]


def _value_for_target(
    targets: Sequence[Target], value_fn: Callable[[Target], Column]
) -> Column:
    """Return the ``value_fn`` expression for whichever of a scan's targets each row belongs to."""
    if len(targets) == 1:
        return value_fn(targets[0])
    table, quarantine = targets
    return when(col("is_admitted"), value_fn(table)).otherwise(value_fn(quarantine))


def _reconcile_targets(
    lake: Lake, targets: Sequence[Target], validated: DataFrame
) -> DataFrame:
    """Count expected, pending and stored rows per date, along with their discrepancies.

    When two targets share a scan, ``is_admitted`` distinguishes them.
    """
    if len(targets) == 1:
        keys = ["ref_date"]
        source_rows = targets[0].rows(validated, "is_loaded")
    else:
        keys = ["ref_date", "is_admitted"]
        passthrough_columns = [*keys, "load_timestamp", "is_loaded", "rejection"]
        source_rows = flatten(validated, targets[0].table, passthrough_columns)
        rejection_fields = set(source_rows.schema["rejection"].dataType.names) - set(
            passthrough_columns
        )
        source_rows = source_rows.withColumns(
            {name: source_rows.rejection[name] for name in sorted(rejection_fields)}
        )

    def read_stored_digests(target: Target) -> DataFrame:
        rows = read_target_with_history(lake, target).withColumn(
            "is_admitted", lit(target.table is not None)
        )
        return rows.select(*keys, _digest(target), lit("stored_rows").alias("role"))

    def is_rebuilt(target: Target) -> Column:
        return lit(lake.replaced_dates(target.place) == ALL_DATES)

    # A fully rebuilt table may contain rows that the control log does not yet mark as loaded.
    # For other tables, pending rows are only counted, so they do not need to be hashed.
    allows_pending = _value_for_target(targets, is_rebuilt)
    digest = when(
        col("is_loaded") | allows_pending, _value_for_target(targets, _digest)
    ).alias("digest")
    role = (
        when(col("is_loaded"), "expected_rows").otherwise("waiting_rows").alias("role")
    )
    expected, pending, stored = map(col, _COUNT_COLUMNS)
    allowed = when(allows_pending, expected + pending).otherwise(expected)
    discrepancies = {
        "lost": greatest(expected - stored, lit(0)),
        "doubled": when((stored > allowed) & (allowed > 0), stored - allowed).otherwise(
            0
        ),
        "unexpected": when(allowed == 0, stored).otherwise(0),
    }
    return (
        union_all(
            [
                source_rows.select(*keys, digest, role),
                *map(read_stored_digests, targets),
            ]
        )
        .groupBy(*keys, "digest")
        .agg(*(count_if(col("role") == name).alias(name) for name in _COUNT_COLUMNS))
        .groupBy(keys)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(F.sum(count).alias(name) for name, count in discrepancies.items()),
        )
    )


def _collect_logged_dates(feed: Feed) -> Column:
    """Aggregate successful log entries into the feed's loaded and externally loaded dates."""
    date = when(col("activity") == warehouse_activity(feed), col("ref_date"))
    # Only entries written by this lake have a document count.
    return struct(collect_set(date), collect_set(when(isnull("documents"), date)))


def audit_warehouse(lake: Lake) -> DataFrame:
    """Build the ``warehouse_audit`` report, shuffling row hashes rather than full rows."""
    log_entries, logged_dates = materialize_with_metrics(
        filter_successful_entries(lake.control_log()).filter(
            col("activity").startswith(WAREHOUSE_PREFIX)
        ),
        **{feed.name: _collect_logged_dates(feed) for feed in FEEDS},
    )

    def audit_feed(feed: Feed) -> list[DataFrame]:
        validated = validate_staged_rows(
            lake, with_load_state(lake.delivered(feed), log_entries, feed), feed
        )
        loaded_dates, external_dates = logged_dates[feed.name]

        def is_loaded_elsewhere(target: Target) -> Column:
            replaced_dates = lake.replaced_dates(target.place)
            has_full_history = replaced_dates == ALL_DATES or lake.has_given(
                historical_table_name(target)
            )
            return date_filter(
                () if has_full_history else set(external_dates) - replaced_dates
            )

        def audit_targets(targets: Sequence[Target]) -> DataFrame:
            status = (
                when(~date_filter(loaded_dates) & (col("waiting_rows") > 0), "pending")
                .when(col("doubled") + col("unexpected") > 0, "damaged")
                .when(col("lost") == 0, "sound")
                .when(
                    _value_for_target(targets, is_loaded_elsewhere), "loaded_elsewhere"
                )
                .otherwise("damaged")
            )
            return _reconcile_targets(lake, targets, validated).select(
                _value_for_target(targets, lambda target: lit(target.name)).alias(
                    "target"
                ),
                lit(feed.name).alias("feed"),
                "ref_date",
                *_COUNT_COLUMNS,
                *DISCREPANCY_COLUMNS,
                status.alias("status"),
            )

        return list(map(audit_targets, _group_targets_by_scan(feed)))

    return union_all(
        report
        for reports in parallel_map(lake.spark, audit_feed, FEEDS)
        for report in reports
    )


def warehouse_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check every warehouse table for missing, duplicate and unexpected rows.

    Returns one row per target, feed and date. ``expected_rows`` come from documents that the
    control log marks as loaded, and ``waiting_rows`` from the rest. Rows are compared on their full
    content, so ``lost``, ``doubled`` and ``unexpected`` never cancel out; a modified row counts as
    one lost and one unexpected. ``status`` is pending, sound, damaged, or loaded_elsewhere for a
    date loaded before this lake existed, into tables that are not in the data directory.
    """
    return audit_warehouse(Lake(spark, data_dir, lake_dir))
