"""Parquet tables with atomic partition replacement.

Each partition has one active folder, listed in a small, sequentially numbered pointer file:

    version=v3fa1.../event_month=2025_01/part-....parquet
    _meta/pointers/00000007.json

Appends add files to the active folders, so pointer size grows with the number of partitions, not the number of loads.
Overwrites go to new folders and take effect with the next pointer, so a job that fails midway leaves the table
unchanged. This module never deletes data; `unused_folders` lists the paths that the table's owner may clean up.
"""

import json
import threading
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    as_utc,
    floor_slot_number,
    utc_date,
    utc_hour,
    utc_month,
)
from tickwright.session import setting
from tickwright.sources.files import Folder, NewFolder
from tickwright.sources.inputs import create_empty_df
from tickwright.sources.scratch import HIGH_COMPRESSION_CODEC, write_parquet

POINTERS_DIR = "_meta/pointers"
# Records the set of active folders whenever it changes, for SQL readers. Appends to existing partitions add no entry.
SWAPS_DIR = "_meta/swaps"
FILE_TIME_SPAN = timedelta(hours=2)
FOLD_EVERY = 360
# Internal columns, hidden from readers: the number of the append that added the row, and the sort key within files.
LOAD_NUMBER, SORT_KEY = "load_number", "sort_key"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit conflicts with another job's changes. The other job's changes are preserved."""


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column `name`, derived from the UTC hour, day or month of the timestamp column `time`."""

    name: str
    time: str
    unit: Literal["hour", "day", "month"] = "day"

    @property
    def field(self) -> str:
        """The partition column's name and type as a DDL string."""
        return f"{self.name} {'date' if self.unit == 'day' else 'string'}"

    def column(self) -> Column:
        """Return the expression that computes each row's partition value."""
        return {"hour": utc_hour, "day": utc_date, "month": utc_month}[self.unit](
            self.time
        )

    def label(self, timestamp: datetime) -> str:
        """Return the partition value for a timestamp."""
        hour = as_utc(timestamp).isoformat("_")[:13]
        return {"hour": hour, "day": hour[:10], "month": hour[:7].replace("-", "_")}[
            self.unit
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. The result size is bounded by the data's time range."""
        return sorted(
            str(value) for value in df.agg(F.collect_set(self.column())).first()[0]
        )


def partition_of(folder: str) -> str:
    """Return a folder's partition value, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].rpartition("=")[2]


def _numbered_json_path(folder: str, number: int) -> str:
    return f"{folder}/{number:08d}.json"


def _new_version() -> str:
    return f"version=v{uuid4().hex[:16]}"


class Table:
    """A Parquet table with a declared schema, supporting a single writer and any number of readers.

    Each commit can include `progress` metadata, such as the last batch applied. It is committed atomically with the
    data, so a rerun can tell what was already processed. With a `sort_key`, each day's rows in a file are sorted by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split: PartitionSpec | None = None,
        sort_key: Column | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = f"{schema}, {split.field}" if split else schema
        self.split = split
        self._sort_key = sort_key
        self._known = {"number": 0, "loads": 0, "folders": {}, "progress": {}}
        self._committing = threading.RLock()

    def _pointer(self) -> dict:
        """Return the latest pointer. Numbers are contiguous, so an exponential search avoids listing the folder."""
        with self._committing:
            number, stride = self._known["number"], 1
            while stride:
                exists = self.root.exists(
                    _numbered_json_path(POINTERS_DIR, number + stride)
                )
                number, stride = (
                    (number + stride, stride * 2) if exists else (number, stride // 2)
                )
            if number > self._known["number"]:
                pointer = json.loads(
                    self.root.read_text(_numbered_json_path(POINTERS_DIR, number))
                )
                self._complete(pointer)
                self._known = pointer
            return self._known

    def _complete(self, pointer: dict) -> None:
        """Move a commit's staged files into the active folders. If the writer stopped early, the next access does."""
        number = pointer["number"]
        folders = pointer["folders"]
        if pointer["is_swap"] and not self.root.exists(
            swap_path := _numbered_json_path(SWAPS_DIR, number)
        ):
            with suppress(FileExistsError):
                self.root.create_text(
                    swap_path,
                    json.dumps({"number": number, "folders": sorted(folders)}),
                )
        if pointer["arriving"]:
            for folder in (
                name
                for name, last_load in folders.items()
                if last_load == pointer["loads"]
            ):
                self.root.move_files(
                    f"{pointer['arriving']}/{folder.partition('/')[2]}/part-*", folder
                )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._pointer()["number"] > 0

    def loads(self) -> int:
        """Return the number of committed appends."""
        return self._pointer()["loads"]

    def progress(self, key: str, default: Any = None) -> Any:
        """Return the latest progress value committed for `key`."""
        return self._pointer()["progress"].get(key, default)

    def folders(
        self, partitions: Collection[str] | None = None, loaded_after: int = -1
    ) -> list[str]:
        """List the active folders, optionally only those in `partitions` or appended to after load `loaded_after`."""
        return sorted(
            name
            for name, last_load in self._pointer()["folders"].items()
            if last_load > loaded_after
            and (partitions is None or partition_of(name) in partitions)
        )

    def partitions(self) -> list[str]:
        """Return the sorted values of the partitions that contain data."""
        return sorted(map(partition_of, self.folders()))

    def unused_folders(self) -> list[str]:
        """List unreferenced paths: overwritten or expired data, and in-progress or failed writes."""
        active = set(self.folders())
        written = [
            name
            for version in self.root.names("version=v*")
            for name in self._folders_in(version)
        ]
        written += [f"_arriving/{name}" for name in self.root.names("_arriving/*")]
        return [f"{self.root.path}/{name}" for name in sorted(set(written) - active)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits do not affect the result."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, whether or not they are active."""
        return self.stored(folders).drop(LOAD_NUMBER, SORT_KEY)

    def stored(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, including the internal `LOAD_NUMBER` and `SORT_KEY` columns."""
        schema = f"{self.schema}, {LOAD_NUMBER} bigint, {SORT_KEY} string"
        if not folders:
            return create_empty_df(self.spark, schema)
        # Spark reuses scans of the same folders unless their options differ, so pass the load count as an option.
        reader = self.spark.read.schema(schema).options(
            basePath=self.root.path, loads=self.loads()
        )
        # When listing many folders, Spark launches one task per folder by default.
        with setting(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            str(self.spark.sparkContext.defaultParallelism),
        ):
            return reader.parquet(
                *[f"{self.root.path}/{name}" for name in folders]
            ).drop("version")

    def loaded(
        self, after: int, through: int, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the loads in (`after`, `through`], even after compaction. Rows without a load number count as load 0."""
        load_number = F.col(LOAD_NUMBER)
        in_range = load_number.between(after + 1, through) | (
            load_number.isNull() & F.lit(after < 0)
        )
        return (
            self.stored(self.folders(partitions, after))
            .filter(in_range)
            .drop(LOAD_NUMBER, SORT_KEY)
        )

    def file_order(self) -> list[Column | str]:
        """Return the sort order within a partitioned table's files, which enables data skipping."""
        return [self.split.name, utc_date(self.split.time), SORT_KEY, self.split.time]

    def write(self, df: DataFrame, rebalance: bool = True) -> list[str]:
        """Write `df` to new folders and return them. They are not visible to readers until committed.

        Rebalancing coalesces small time buckets and splits large ones. This produces evenly sized files clustered by
        time, and lets multiple tasks write a single partition in parallel.
        """
        return self._write_into(_new_version(), df, rebalance)

    def _write_into(self, folder: str, df: DataFrame, rebalance: bool) -> list[str]:
        if rebalance:
            df = self._rebalanced(df)
        if self.split and self.split.name not in df.columns:
            df = df.withColumn(self.split.name, self.split.column())
        if self._sort_key is not None:
            df = df.withColumn(SORT_KEY, self._sort_key).sortWithinPartitions(
                *self.file_order()
            )
        write_parquet(
            df,
            f"{self.root.path}/{folder}",
            self.split and self.split.name,
            HIGH_COMPRESSION_CODEC,
        )
        return self._folders_in(folder)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        if not self.split:
            return df.hint("rebalance")
        bucketed_df = df.withColumn(
            "_stretch", floor_slot_number(self.split.time, FILE_TIME_SPAN)
        )
        return bucketed_df.hint("rebalance", "_stretch").drop("_stretch")

    def _folders_in(self, parent: str) -> list[str]:
        partitions = [f"{parent}/{name}" for name in self.root.names(f"{parent}/*=*")]
        return partitions if partitions or self.split else [parent]

    def commit(
        self,
        add: Sequence[str] = (),
        remove: Sequence[str] = (),
        progress: dict | None = None,
        loads_seen: int | None = None,
        arriving: str | None = None,
    ) -> None:
        """Atomically add and remove folders.

        Fails if a folder to remove is no longer active or was appended to after `loads_seen`. If the staging path
        `arriving` is given, the commit becomes the next load and its staged files are moved into the `add` folders.
        """
        with self._committing:
            current = self._pointer()
            old_folders = current["folders"]
            base_load = current["loads"] if loads_seen is None else loads_seen
            if any(
                old_folders.get(name, base_load + 1) > base_load for name in remove
            ) or (arriving and base_load != current["loads"]):
                raise ConcurrentModificationError(
                    f"{self.root.path} changed while this job was running"
                )
            inherited_loads = {partition_of(name): old_folders[name] for name in remove}
            folders = {
                name: old_folders[name] for name in old_folders.keys() - set(remove)
            }
            folders |= {
                name: (
                    base_load + 1
                    if arriving
                    else inherited_loads.get(partition_of(name), 0)
                )
                for name in add
            }
            if len(set(map(partition_of, folders))) < len(folders):
                raise ConcurrentModificationError(
                    f"{self.root.path} would get two folders for one partition"
                )
            pointer = {
                "number": current["number"] + 1,
                "loads": current["loads"] + bool(arriving),
                "folders": folders,
                "is_swap": not current["number"]
                or folders.keys() != old_folders.keys(),
                "arriving": arriving,
                "progress": current["progress"] | (progress or {}),
            }
            self.root.create_text(
                _numbered_json_path(POINTERS_DIR, pointer["number"]),
                json.dumps(pointer, sort_keys=True),
            )
            self._complete(pointer)
            self._known = pointer

    def append(
        self, df: DataFrame, progress: dict | None = None, rebalance: bool = True
    ) -> None:
        """Append `df` as the next load, creating partitions as needed."""
        load_count = self.loads()
        staging = NewFolder(self.spark, f"{self.root.path}/_arriving", "load")
        staging_path = f"_arriving/{staging.name}/rows"
        version = _new_version()
        staged_folders = self._write_into(
            staging_path,
            df.withColumn(LOAD_NUMBER, F.lit(load_count + 1).cast("bigint")),
            rebalance,
        )
        with self._committing:
            active_by_partition = {partition_of(name): name for name in self.folders()}
            targets = []
            for name in staged_folders:
                new_folder = version + name.removeprefix(staging_path)
                targets.append(
                    active_by_partition.get(partition_of(new_folder), new_folder)
                )
                if targets[-1] == new_folder:
                    self.root.make(new_folder.rpartition("/")[0])
                    self.root.move(name, new_folder)
            self.commit(
                targets, progress=progress, loads_seen=load_count, arriving=staging_path
            )
        staging.discard()

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: dict | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        load_count = self.loads()
        old_folders = self.folders(partitions)
        self.commit(self.write(df, rebalance), old_folders, progress, load_count)


class SummaryTable(Table):
    """A table of partial aggregates that `merge` can combine in any grouping, so each batch writes only its own.

    Partials are merged on read. Every `FOLD_EVERY` appends, the partitions affected by those appends are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        split: PartitionSpec | None,
    ):
        super().__init__(spark, path, schema, split)
        self._merge = merge

    def parts(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the partial aggregates without merging them."""
        return super().read(partitions)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read and merge the partial aggregates."""
        return self._merge(self.parts(partitions))

    def add(self, partials: DataFrame, progress: dict | None = None) -> None:
        """Merge and append a batch of partial aggregates, compacting periodically."""
        self.append(self._merge(partials), progress)
        if self.loads() % FOLD_EVERY == 0:
            affected_partitions = set(
                map(partition_of, self.folders(loaded_after=self.loads() - FOLD_EVERY))
            )
            self.replace(self.read(affected_partitions), affected_partitions)
