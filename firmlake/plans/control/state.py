"""Control state table: the append-only log compacted to one entry per completed unit of work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from firmlake.operators.increments import split_by_time
from firmlake.operators.latest import last_per_key
from firmlake.plans.control.units import filter_successful_entries
from firmlake.sources.lake import Lake


def merge_control_state(lake: Lake, entries: DataFrame) -> DataFrame:
    """Upsert control log entries, in any order, and return the stored state."""
    changes = filter_successful_entries(entries).select(
        concat_ws(":", "ref_date", "activity").alias("state_key"),
        "status",
        col("load_timestamp").alias("registered_at"),
        "file_name",
    )
    state = lake.keyed_table(
        "control_state",
        changes.schema,
        combine=lambda df: last_per_key(
            df, ["state_key"], ["registered_at", "file_name"]
        ),
    )
    state.merge(changes)
    return state.read()


def control_state_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    increments: int = 2,
    since: str | None = None,
) -> DataFrame:
    """Upsert the latest successful entry for each unit of work into the control state table.

    The merge key is ``{ref_date}:{activity}``. The log is merged in ``increments`` batches, whose
    boundaries and order do not affect the result. Later runs only need to merge entries logged
    ``since`` a given UTC time.
    """
    lake = Lake(spark, data_dir, lake_dir)
    for batch in split_by_time(lake.control_log(), "load_timestamp", increments, since):
        state = merge_control_state(lake, batch)
    return state
