"""Streaming jobs that read stored ticks: marts, candles, feed sessions and spike alerts.

Ticks can arrive weeks late and must still be counted, so no watermark could safely evict anything from Spark's state
store. These jobs keep their state in tables instead, and each batch writes only its changes.
"""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwright import schemas
from tickwright.operators import arrival_spikes, feed
from tickwright.operators.movers import BUILD_INTERVAL
from tickwright.operators.ticks import stage_ticks
from tickwright.plans.marts import Marts
from tickwright.plans.refresh import apply_ticks
from tickwright.plans.runs import run_checks
from tickwright.sources.raw import EVENT_MONTH_PARTITION, raw_table
from tickwright.sources.table import PartitionSpec, SummaryTable, Table
from tickwright.streaming.runner import (
    TRIGGER_INTERVAL,
    MicroBatch,
    Source,
    start,
    start_summary_stream,
)


def start_marts(
    ticks: Source,
    marts: Marts,
    checkpoint: str,
    every: timedelta | None = BUILD_INTERVAL,
    namespace: str | None = None,
    watchlists: DataFrame | None = None,
) -> StreamingQuery:
    """Incrementally refresh the marts to match a full rebuild. With `watchlists`, warn of failed checks on each batch.

    Recomputing a window frame needs earlier ticks, so they are stored with the marts unless `ticks` is the raw table.
    """
    history = (
        ticks
        if isinstance(ticks, Table)
        else raw_table(marts.spark, f"{marts.path}/ticks")
    )

    def process_batch(batch: MicroBatch) -> None:
        if history is not ticks and batch.is_new_to(history):
            history.append(batch.rows, batch.progress, rebalance=False)
        apply_ticks(history.read, batch.rows, marts, namespace=namespace)
        if watchlists is not None:
            run_checks({"raw_ticks": history.read()}, watchlists)

    return start(ticks, process_batch, checkpoint, every)


def candles_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the one-minute candles table, partitioned by UTC day. Apply `feed.finalize_candles` after reading."""
    return SummaryTable(
        spark,
        path,
        feed.PARTIAL_CANDLE_SCHEMA,
        feed.merge_candles,
        PartitionSpec("event_date", "minute_start"),
    )


def start_candles(
    ticks: Source,
    table: SummaryTable,
    checkpoint: str,
    every: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Aggregate each batch into one-minute candles, regardless of how late the ticks arrive."""
    return start_summary_stream(
        ticks,
        lambda df: feed.build_partial_candles(stage_ticks(df)),
        table,
        checkpoint,
        every,
    )


def sessions_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the feed sessions table, with partial sessions partitioned by UTC end date."""
    return SummaryTable(
        spark,
        path,
        feed.SESSIONS_SCHEMA,
        feed.merge_sessions,
        PartitionSpec("end_date", "session_end"),
    )


def start_sessions(
    ticks: Source,
    table: SummaryTable,
    checkpoint: str,
    every: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Sessionize each symbol's ticks. A late tick may extend a session or merge two sessions."""
    return start_summary_stream(
        ticks,
        lambda df: feed.build_partial_sessions(stage_ticks(df)),
        table,
        checkpoint,
        every,
    )


def alerts_table(spark: SparkSession, path: str) -> Table:
    """Return the spike alerts table, partitioned by UTC month."""
    return Table(spark, path, arrival_spikes.ALERTS_SCHEMA, EVENT_MONTH_PARTITION)


def start_spike_alerts(
    ticks: Source,
    alerts: Table,
    checkpoint: str,
    every: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Check each tick for a spike once, on arrival, and append alerts. Recent ticks are stored under the checkpoint."""
    state_path = f"{checkpoint}/recent_ticks"
    recent_ticks = SummaryTable(
        alerts.spark,
        state_path,
        schemas.RAW_TICKS,
        arrival_spikes.worth_remembering,
        split=None,
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(alerts):
            with ExitStack() as stack:
                spikes = arrival_spikes.detect_spikes_on_arrival(
                    stage_ticks(batch.rows), recent_ticks.parts(), stack
                )
                alerts.append(spikes, batch.progress)
        # Update the state last, so a retried batch is evaluated against the same earlier ticks.
        if batch.is_new_to(recent_ticks):
            recent_ticks.add(stage_ticks(batch.rows), batch.progress)

    return start(ticks, process_batch, checkpoint, every)
