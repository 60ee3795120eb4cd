"""Table maintenance: upserting fetched bars, compacting small files and archiving old months."""

import logging
import math
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas
from tickwright.operators.bars import current_bars, is_empty
from tickwright.operators.feed import (
    PARTIAL_CANDLE_SCHEMA,
    build_partial_candles,
    merge_candles,
)
from tickwright.operators.ticks import stage_ticks
from tickwright.session import run_concurrently
from tickwright.sources.table import ConcurrentModificationError, PartitionSpec, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 64 * 2**20
SUMMARIZED_LOADS_KEY = "summarized_loads"


class CompactionResult(NamedTuple):
    """A partition's file counts before and after compaction."""

    partition: str
    files_before: int
    files_after: int


def bars_table(spark: SparkSession, path: str) -> Table:
    """Return the table of current minute bars, partitioned by UTC day."""
    return Table(
        spark,
        path,
        f"{schemas.MINUTE_BARS}, is_empty boolean",
        PartitionSpec("bar_date", "bar_timestamp"),
    )


def upsert_bars(table: Table, fetched_bars: DataFrame) -> None:
    """Upsert bars into the affected day partitions, keeping the latest fetch of each bar regardless of load order."""
    days = table.split.partitions_of(fetched_bars)
    versions = fetched_bars.unionByName(table.read(days).select(*fetched_bars.columns))
    table.replace(current_bars(versions).withColumn("is_empty", is_empty()), days)


def _count_files(table: Table, folders: list[str]) -> int:
    return sum(table.root.count(f"{folder}/*.parquet") for folder in folders)


def _compact_partition(
    table: Table, partition: str, target_bytes: int
) -> CompactionResult:
    loads_seen = table.loads()
    folders = table.folders([partition])
    files_before = file_count = _count_files(table, folders)
    # Compacted files take less space than their inputs, so another pass may reduce the file count further.
    while (
        target_files := math.ceil(sum(map(table.root.size, folders)) / target_bytes)
    ) < file_count:
        df = table.stored(folders)
        new_folders = table.write(
            df.repartitionByRange(target_files, *table.file_order(), df.columns[0]),
            rebalance=False,
        )
        if table.read_folders(new_folders).count() != df.count():
            raise RuntimeError(
                f"compacting {partition} changed its row count; its old files stay in use"
            )
        try:
            table.commit(new_folders, folders, loads_seen=loads_seen)
        except ConcurrentModificationError:
            log.warning(
                "%s changed while it was being compacted, and stays as it is", partition
            )
            break
        folders = new_folders
        file_count = _count_files(table, new_folders)
        if file_count > target_files:
            break
    log.info("%s: %d files before, %d after", partition, files_before, file_count)
    return CompactionResult(partition, files_before, file_count)


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact each partition that has more files than its size requires, sorting rows across the new files.

    A partition's new files are committed atomically after their row count is verified, unless a concurrent load
    modified the partition.
    """
    jobs = [
        partial(_compact_partition, table, partition, target_bytes)
        for partition in table.partitions()
    ]
    return run_concurrently(table.spark, *jobs)


def archive_table(spark: SparkSession, path: str) -> Table:
    """Return the archive of partial minute candles, partitioned by UTC month. Read it with `feed.finalize_candles`."""
    return Table(
        spark,
        path,
        PARTIAL_CANDLE_SCHEMA,
        PartitionSpec("event_month", "minute_start", "month"),
    )


def archive_old_months(raw: Table, archive: Table, as_of: datetime) -> list[str]:
    """Archive months before the `as_of` month as minute candles, drop them from the raw table and return the months.

    The archive records the last load processed for each month, so an interruption between the two steps does not
    double-count ticks. Late-arriving ticks for an archived month are merged into its candles on the next run.
    """
    loads_seen = raw.loads()
    checkpoints = archive.progress(SUMMARIZED_LOADS_KEY, {})
    expired_months = [
        month for month in raw.partitions() if month < raw.split.label(as_of)
    ]
    if expired_months:
        ticks = reduce(
            DataFrame.union,
            [
                raw.loaded(checkpoints.get(month, -1), loads_seen, [month])
                for month in expired_months
            ],
        )
        partial_candles = build_partial_candles(stage_ticks(ticks)).unionByName(
            archive.read(expired_months).drop(archive.split.name)
        )
        archive.replace(
            merge_candles(partial_candles),
            expired_months,
            {
                SUMMARIZED_LOADS_KEY: checkpoints
                | dict.fromkeys(expired_months, loads_seen)
            },
        )
        raw.commit(remove=raw.folders(expired_months), loads_seen=loads_seen)
    log.info("retired months: %s", ", ".join(expired_months) or "none")
    return expired_months
