"""Parquet tables updated by transactional loads, each applied to all of its tables or to none.

A load is first written to an *attempt* folder: each table's data, then its control log entries. A
single rename of that folder commits it. Further renames move the overwritten date partitions out of
their tables and the new files in, control log last. Tables therefore only contain committed rows
and work with any Parquet reader. An attempt that fails before the commit is never visible; one that
fails after it is finalized by the next job. Replaced files stay in the load's folder under ``loads``.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from firmlake.functions.dates import utc_now
from firmlake.functions.paths import quoted
from firmlake.parallel import parallel_map
from firmlake.sources import folders

logger = logging.getLogger(__name__)

CONTROL_LOG = "control_log"
SUCCESS = "SUCCESS"
ALL_DATES = "all dates"
FOLDER_SETTING = "spark.firmlake.folder."

# Entries also record which upload was staged, or how many documents were loaded for a date and
# the high-water mark of their staging timestamps.
_CONTROL_SCHEMA = (
    "file_name string, activity string, status string, load_timestamp timestamp_ntz, "
    "ref_date string, upload_id bigint, loaded_through timestamp_ntz, documents bigint"
)
_FILE_NAME_OPTION = "mapreduce.output.basename"
_REPLACED = "replaced"
_RENAME_LOCK = threading.Lock()

Dates = Collection[str] | str


@dataclass(frozen=True)
class TableWrite:
    """Rows to write to one table, partitioned by the ``folders_by`` column.

    Date partitions in ``replaces``, which may be ``ALL_DATES``, are overwritten; all others are
    appended to. ``label`` distinguishes multiple writes to the same table.
    """

    table: str
    rows: DataFrame
    replaces: Dates = ()
    folders_by: str | None = "ref_date"
    label: str = "new"


class LoadedTables:
    """The tables under ``root``. Each data file's name is prefixed with its load id.

    ``shards`` caps the number of files a load writes per date partition. Loads that write to the
    same table must not run concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, shards: int | None) -> None:
        self.spark = spark
        self.root = root
        self.attempts_folder = f"{root}/attempts"
        self.loads_folder = f"{root}/loads"
        self.shards = shards

    def folder_setting(self, name: str) -> str | None:
        """Return the folder configured in the Spark session for a table or area, if any."""
        return self.spark.conf.get(FOLDER_SETTING + name, None)

    def table_folder(self, table: str) -> str:
        """Return the path of a table, or of one partition if given as ``table/partition``."""
        name, separator, subpath = table.partition("/")
        return (
            (self.folder_setting(name) or f"{self.root}/tables/{name}")
            + separator
            + subpath
        )

    def loads(self, step: str = "*") -> list[str]:
        """Return a step's committed load ids, oldest first. ``step`` may be a glob pattern."""
        self._complete_committed()
        return list(
            map(
                folders.name_of,
                folders.find_paths(self.spark, self.loads_folder, f"{step}-*"),
            )
        )

    def load_id(self, step: str, number: int | None = None) -> str:
        """Return the load id for a step and sequence number, defaulting to the next number."""
        return f"{step}-{len(self.loads(step)) if number is None else number:08d}"

    def load(
        self,
        load_id: str,
        writes: Sequence[TableWrite],
        units_df: DataFrame | None = None,
        digest: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit ``writes``, log entries for ``units_df`` and the ``notes`` metadata as one load.

        If any write fails, nothing is committed. ``digest`` fingerprints the input, so writes that
        an interrupted attempt completed from the same input are reused instead of repeated.
        """
        token = uuid.uuid4().hex
        attempt_dir = (
            f"{self.attempts_folder}/{load_id}.{digest or token}-{self.shards}.{token}"
        )
        folders.create(self.spark, attempt_dir)
        parallel_map(self.spark, lambda write: self.append(attempt_dir, write), writes)
        self.log(attempt_dir, units_df)
        replaced = {
            write.table: (
                ALL_DATES if write.replaces == ALL_DATES else sorted(write.replaces)
            )
            for write in writes
            if write.replaces
        }
        for topic, metadata in {
            **(notes or {}),
            **({_REPLACED: replaced} if replaced else {}),
        }.items():
            folders.write_json(self.spark, f"{attempt_dir}/{topic}.json", metadata)
        if load_id in self.loads():
            raise FileExistsError(
                f"another job has made load {load_id} in the meantime"
            )
        folders.move(self.spark, attempt_dir, f"{self.root}/committed/{load_id}")
        self._complete_committed()

    def append(self, attempt_dir: str, write: TableWrite) -> None:
        """Add a table write to an attempt, reusing completed output from the same input."""
        subpath = f"parts/{write.label}/{write.table}"
        attempt_prefix = folders.name_of(attempt_dir).rpartition(".")[0]
        completed = folders.list_completed(
            self.spark, self.attempts_folder, f"{attempt_prefix}.*/{subpath}"
        )
        if completed:
            folders.move(self.spark, completed[0], f"{attempt_dir}/{subpath}")
        else:
            writer = folders.build_writer(write.rows, self.shards, write.folders_by)
            writer.option(_FILE_NAME_OPTION, _file_stem(attempt_dir, write.label))
            writer.parquet(f"{attempt_dir}/{subpath}")

    def log(self, attempt_dir: str, units_df: DataFrame | None) -> None:
        """Log an attempt's completed work units (file_name, activity, ref_date) as successful."""
        if units_df is not None:
            entries_df = units_df.withColumns(
                {"status": lit(SUCCESS), "load_timestamp": utc_now()}
            )
            empty_log_df = self.logged([])
            entries_df = empty_log_df.unionByName(entries_df, allowMissingColumns=True)
            writer = folders.build_writer(
                entries_df.select(empty_log_df.columns), self.shards
            )
            writer.option(_FILE_NAME_OPTION, _file_stem(attempt_dir)).parquet(
                f"{attempt_dir}/log"
            )

    def logged(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the control log entries of the given loads, or of all loads by default."""
        return self.read(CONTROL_LOG, _CONTROL_SCHEMA, load_ids)

    def read(
        self,
        table: str,
        schema: StructType | str,
        load_ids: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table, or only the rows added by ``load_ids``, which may be glob patterns."""
        if load_ids == [] or not self.has_loaded(table):
            return folders.read(self.spark, [], schema)
        options = (
            {"pathGlobFilter": f"{{{','.join(load_ids)}}}.{TableWrite.label}-*"}
            if load_ids
            else {}
        )
        return folders.read(self.spark, [self.table_folder(table)], schema, **options)

    def read_by_date(
        self, table: str, schema: StructType, load_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a date-partitioned table with the columns of ``schema``, including ``ref_date``."""
        df = self.read(table, schema, load_ids)
        return df.withColumn("ref_date", folders.partition_date()).select(
            *map(quoted, schema.names)
        )

    def has_loaded(self, table: str) -> bool:
        """Return whether any load has written to the table, even with zero rows."""
        self._complete_committed()
        return bool(folders.find_paths(self.spark, self.table_folder(table)))

    def notes(self, topic: str) -> list[Any]:
        """Return the metadata that loads have recorded under ``topic``."""
        self._complete_committed()
        paths = folders.find_paths(self.spark, f"{self.root}/notes/{topic}", "*.json")
        return [folders.read_json(self.spark, path) for path in paths]

    def replaced_dates(self, table: str) -> Dates:
        """Return the date partitions of a table that loads have overwritten."""
        dates_per_load = [metadata.get(table, ()) for metadata in self.notes(_REPLACED)]
        return (
            ALL_DATES
            if ALL_DATES in dates_per_load
            else {date for dates in dates_per_load for date in dates}
        )

    def _complete_committed(self) -> None:
        with _RENAME_LOCK:
            for commit_dir in folders.find_paths(self.spark, self.root, "committed/*"):
                self._complete(commit_dir, folders.name_of(commit_dir))

    def _complete(self, commit_dir: str, load_id: str) -> None:
        """Finalize a committed load.

        Each step moves its files out of ``commit_dir``, so a retry only does the remaining work.
        """
        spark = self.spark
        manifests = folders.find_paths(spark, commit_dir, f"{_REPLACED}.json")
        replaced = folders.read_json(spark, manifests[0]) if manifests else {}

        def move_into_tables(exclude: Collection[str]) -> None:
            for write_dir in folders.find_paths(spark, commit_dir, "parts/*/*"):
                if folders.name_of(write_dir) not in exclude:
                    folders.merge(
                        spark, write_dir, self.table_folder(folders.name_of(write_dir))
                    )

        # Rows moving between tables are added to the target before being removed from the source.
        move_into_tables(exclude={table.partition("/")[0] for table in replaced})
        for table, dates in replaced.items():
            for date, path in folders.list_date_partitions(
                spark, self.table_folder(table)
            ).items():
                if dates == ALL_DATES or date in dates:
                    backup_path = (
                        f"{commit_dir}/{_REPLACED}/{table}/{folders.name_of(path)}"
                    )
                    folders.move(spark, path, backup_path)
        for metadata_path in folders.find_paths(spark, commit_dir, "*.json"):
            topic = folders.name_of(metadata_path).removesuffix(".json")
            folders.move(
                spark, metadata_path, f"{self.root}/notes/{topic}/{load_id}.json"
            )
        move_into_tables(exclude=())
        for log_dir in folders.find_paths(spark, commit_dir, "log"):
            folders.merge(spark, log_dir, self.table_folder(CONTROL_LOG))
        folders.move(spark, commit_dir, f"{self.loads_folder}/{load_id}")
        logger.info("load %s has arrived in %s", load_id, self.root)


def _file_stem(attempt_dir: str, label: str = TableWrite.label) -> str:
    return f"{folders.name_of(attempt_dir).partition('.')[0]}.{label}"
