"""The raw table of all ingested ticks, partitioned by UTC month and sorted within a day by staged symbol and time."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.clock import hour_start
from tickwright.functions.symbols import normalize_staged_symbol
from tickwright.operators.ticks import (
    compute_covering_ranges,
    filter_by_range,
    filter_by_ranges,
)
from tickwright.sources.inputs import read_parquet
from tickwright.sources.table import SORT_KEY, PartitionSpec, Table

EVENT_MONTH_PARTITION = PartitionSpec("event_month", "event_timestamp", "month")


def raw_table(spark: SparkSession, path: str) -> Table:
    """Return the raw table at `path`."""
    return Table(
        spark,
        path,
        schemas.RAW_TICKS,
        EVENT_MONTH_PARTITION,
        sort_key=normalize_staged_symbol("symbol"),
    )


def managed_raw_table(spark: SparkSession, path: str) -> Table | None:
    """Return the ingest-managed table at `path`, which may not exist yet, or None if the path holds plain Parquet."""
    table = raw_table(spark, path)
    is_plain_parquet = table.root.is_file() or table.root.count(
        "[^_.]*"
    ) > table.root.count("version=*")
    return None if is_plain_parquet else table


def open_raw(spark: SparkSession, path: str) -> Table | DataFrame:
    """Return the managed raw table at `path` if it exists; otherwise read plain Parquet with the same schema."""
    table = managed_raw_table(spark, path)
    return (
        table
        if table and table.exists()
        else read_parquet(spark, path, schemas.RAW_TICKS)
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ticks from a managed raw table or plain Parquet."""
    raw = open_raw(spark, path)
    return raw.read() if isinstance(raw, Table) else raw


def open_raw_stream_source(spark: SparkSession, path: str) -> DataFrame | Table:
    """Open a managed raw table or plain Parquet as a streaming source. A table can be opened before its first load."""
    return managed_raw_table(spark, path) or spark.readStream.schema(
        schemas.RAW_TICKS
    ).parquet(path)


def read_hours(table: Table, hours: Collection[int]) -> DataFrame:
    """Read a partitioned table's rows for the given hour numbers. Rows between those hours may also be included."""
    partitions = {table.split.label(hour_start(hour)) for hour in hours}
    return filter_by_ranges(
        table.read_folders(table.folders(partitions)),
        compute_covering_ranges(hours),
        table.split.time,
    )


def read_symbol_ticks(
    raw: Table, symbol: str, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Read the ticks that match `symbol` after normalization, optionally from `start` to `end` inclusive.

    Filtering on the sort key lets Parquet statistics skip most data for other symbols.
    """
    ticks = raw.stored(raw.folders()).filter(
        F.col(SORT_KEY) == normalize_staged_symbol(F.lit(symbol))
    )
    if start or end:
        ticks = filter_by_range(ticks, start or datetime.min, end or datetime.max)
    return ticks.select(*schemas.RAW_COLUMNS)
