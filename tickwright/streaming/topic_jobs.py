"""Streaming jobs that read the topic: ingest, latest prices and traffic metrics."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.clock import HOUR, floor_slot_number
from tickwright.operators import traffic
from tickwright.operators.joins import anti_join
from tickwright.operators.messages import decode
from tickwright.plans import ingest
from tickwright.schemas import MESSAGE_POSITION
from tickwright.sources.raw import read_hours
from tickwright.sources.scratch import cached
from tickwright.sources.table import PartitionSpec, SummaryTable, Table
from tickwright.streaming.runner import (
    TRIGGER_INTERVAL,
    MicroBatch,
    start,
    start_upsert_stream,
)


def start_ingest(
    messages: DataFrame,
    raw: Table,
    quarantine: Table,
    checkpoint: str,
    every: timedelta | None = TRIGGER_INTERVAL,
    commits: SummaryTable | None = None,
    group: str = ingest.WRITER_GROUP,
    on_load: Callable[[list[ingest.PartitionLoadResult]], object] | None = None,
) -> StreamingQuery:
    """Start the consumer: store deduplicated ticks, quarantine invalid messages and call `on_load` after each batch.

    Ticks are deduplicated against the raw table. A watermark would drop late ticks and evict old keys.

    With `commits`, the consumer starts from its group's committed offsets and commits new ones after storing each
    batch. Lag reports then reflect its progress, and a replacement consumer can resume without the old checkpoint.
    """
    start_offsets = commits and ingest.get_start_offsets(commits, group)

    def process_batch(batch: MicroBatch) -> None:
        load_results = ingest.load_messages(
            ingest.filter_unread(batch.rows, start_offsets) if commits else batch.rows,
            raw,
            quarantine,
        )
        if commits:
            ingest.commit_offsets(commits, group, load_results)
        if on_load:
            on_load(load_results)

    return start(messages, process_batch, checkpoint, every)


def latest_prices_table(spark: SparkSession, path: str) -> Table:
    """Return the latest prices table, with one row per symbol."""
    schema = (
        "symbol string, latest_timestamp timestamp, price decimal(10,2), volume bigint, "
        "msg_partition bigint, msg_offset bigint"
    )
    return Table(spark, path, schema)


def start_latest_prices(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    every: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert each symbol's latest price, breaking timestamp ties by earliest arrival. State is one row per symbol."""
    event_time_desc = (-F.unix_micros("event_timestamp")).alias("age")
    latest_tick = F.min(
        F.struct(event_time_desc, "appended_at", *MESSAGE_POSITION, "price", "volume")
    )
    latest_by_symbol = (
        decode(messages)
        .groupBy(F.trim("symbol").alias("symbol"))
        .agg(latest_tick.alias("tick"))
    )
    latest_prices = latest_by_symbol.select("symbol", "tick.*").select(
        "symbol",
        F.timestamp_micros(-F.col("age")).alias("latest_timestamp"),
        "price",
        "volume",
        *MESSAGE_POSITION
    )
    return start_upsert_stream(latest_prices, table, ["symbol"], checkpoint, every)


def topic_metrics_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the time-bucketed traffic table, partitioned by UTC day. Roll up with `traffic.aggregate_sliding_windows`."""
    return SummaryTable(
        spark,
        path,
        traffic.PARTIAL_COUNTS_SCHEMA,
        traffic.merge_parts,
        PartitionSpec("step_date", "step_start"),
    )


def start_topic_metrics(
    messages: DataFrame,
    table: SummaryTable,
    checkpoint: str,
    every: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Count each partition's messages, rejects, late ticks and bytes by broker time.

    Messages are deduplicated by partition and offset against those already counted in the same hour. There is no
    watermark, so any partition lag is tolerated.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(traffic.build_partial_counts(batch.rows)) as partials:
            row_count, hours = partials.agg(
                F.count("*"), F.collect_set(floor_slot_number("step_start", HOUR))
            ).first()
            table.add(
                anti_join(
                    partials,
                    row_count,
                    traffic.get_counted_offsets(read_hours(table, hours)),
                )
            )

    return start(messages, process_batch, checkpoint, every)
