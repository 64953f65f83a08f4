"""Materialize intermediate results in scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from firmlake.sources.folders import delete_scratch, delete_scratch_at_exit

_INTERMEDIATES_FOLDER: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return _local_session_folder()


@cache
def _local_session_folder() -> str:
    return tempfile.mkdtemp(prefix="firmlake-")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/firmlake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to Parquet and reading it back.

    The result survives executor loss, supports column pruning, and gives the planner an accurate
    size for broadcast decisions. The write is tuned for speed rather than file size. The files are
    deleted when the enclosing ``temporary_steps`` block exits, or otherwise at application exit.
    """
    return _write_intermediate(_INTERMEDIATES_FOLDER.get(), rows)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables materialized inside the block when it exits.

    Yields a function that materializes a result in the outer scope, so it stays readable afterward.
    """
    materialize_in_outer_scope = partial(
        _write_intermediate, _INTERMEDIATES_FOLDER.get()
    )
    folder = new_folder_path(spark, "steps")
    token = _INTERMEDIATES_FOLDER.set(folder)
    try:
        yield materialize_in_outer_scope
    finally:
        _INTERMEDIATES_FOLDER.reset(token)
        delete_scratch(spark, folder)


def _write_intermediate(parent: str | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = (
        f"{parent}/{uuid.uuid4().hex}" if parent else new_folder_path(spark, "step")
    )
    rows.write.option("parquet.enable.dictionary", False).parquet(folder)
    if not parent:
        delete_scratch_at_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)
