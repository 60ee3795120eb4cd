"""Streaming poller that consumes fetched bars and publishes snapshot messages."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright import schemas
from tickwright.functions.clock import HOUR, floor_time, hour_start, floor_slot_number
from tickwright.operators.bars import current_bars
from tickwright.operators.messages import encode
from tickwright.operators.snapshots import (
    SUMMARY_VALUES,
    roll_up_hours_to_days,
    summarize,
    get_valid_snapshots,
)
from tickwright.operators.watchlists import filter_watched, get_watched_symbols
from tickwright.sources.raw import read_hours
from tickwright.sources.scratch import cached
from tickwright.sources.table import PartitionSpec, SummaryTable
from tickwright.sources.topic import Topic
from tickwright.streaming.runner import TRIGGER_INTERVAL, MicroBatch, start

_HOURLY_SUMMARY_SCHEMA = (
    "symbol string, hour_start timestamp, last_bar_timestamp timestamp, close_price double, traded_volume double, "
    "revision bigint"
)


def _latest_revisions(summaries: DataFrame) -> DataFrame:
    latest_values = [F.max_by(name, "revision").alias(name) for name in SUMMARY_VALUES]
    return summaries.groupBy("symbol", "hour_start").agg(
        *latest_values, F.max("revision").alias("revision")
    )


class PollerStore:
    """Poller state: all fetched bars, and the hourly per-symbol summaries that snapshots are derived from.

    The bars are retained because a later fetch can null out a bar, making an earlier bar the latest valid one.
    """

    def __init__(self, spark: SparkSession, path: str):
        day_partition = PartitionSpec("bar_date", "bar_timestamp")
        self.bars = SummaryTable(
            spark, f"{path}/bars", schemas.MINUTE_BARS, current_bars, day_partition
        )
        self.hours = SummaryTable(
            spark,
            f"{path}/hours",
            _HOURLY_SUMMARY_SCHEMA,
            _latest_revisions,
            PartitionSpec("bar_date", "hour_start"),
        )

    def take_in(
        self, fetches: DataFrame, hours: Collection[int], progress: dict
    ) -> None:
        """Store bars fetched for the given hour numbers, and recompute only the affected (symbol, hour) summaries."""
        self.bars.add(fetches)
        hour = floor_time("bar_timestamp", HOUR).alias("hour_start")
        candidate_bars = read_hours(self.bars, hours).select("*", hour)
        affected_bars = current_bars(
            candidate_bars.join(
                fetches.select("symbol", hour), ["symbol", "hour_start"], "left_semi"
            )
        )
        revision = F.lit(self.bars.loads()).cast("bigint")
        self.hours.add(
            summarize(affected_bars, hour).withColumn("revision", revision), progress
        )

    def snapshots(self, days: Collection[str] | None = None) -> DataFrame:
        """Return each watched symbol's current snapshot for the given UTC days (all days by default)."""
        return get_valid_snapshots(roll_up_hours_to_days(self.hours.read(days)))


def start_poller(
    fetches: DataFrame,
    watchlists: DataFrame,
    topic: Topic,
    store: str,
    checkpoint: str,
    every: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """On each batch, publish every watched symbol's snapshot for the latest day, stamped with the latest fetch time.

    A retried batch republishes the same ticks, which are deduplicated on ingest.
    """
    state = PollerStore(fetches.sparkSession, store)
    watched_symbols = get_watched_symbols(watchlists)

    def process_batch(batch: MicroBatch) -> None:
        batch_stats = batch.rows.agg(
            F.collect_set(floor_slot_number("bar_timestamp", HOUR)),
            F.max(F.unix_micros("fetched_at")),
        )
        hours, fetched_at = batch_stats.first()
        if not hours:
            return
        batch_latest = {
            "sampled_at": fetched_at,
            "day": state.hours.split.label(hour_start(max(hours))),
        }
        progress = {
            key: max(value, state.hours.progress(key, value))
            for key, value in batch_latest.items()
        }
        with cached(filter_watched(batch.rows, watched_symbols)) as watched_bars:
            state.take_in(watched_bars, hours, progress)
        sampled_at = F.timestamp_micros(F.lit(progress["sampled_at"]))
        topic.publish(
            encode(
                state.snapshots([progress["day"]]).withColumn("sampled_at", sampled_at),
                "sampled_at",
            )
        )

    return start(fetches, process_batch, checkpoint, every)
