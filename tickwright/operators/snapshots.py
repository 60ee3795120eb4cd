"""Snapshots: the price and volume that a poll derives from a symbol's intraday bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import MINUTE, shift_time, utc_date
from tickwright.functions.numbers import round_to_cents, truncate_to_bigint
from tickwright.operators.bars import is_empty

SUMMARY_VALUES = ["last_bar_timestamp", "close_price", "traded_volume"]


def summarize(bars: DataFrame, period: Column) -> DataFrame:
    """Aggregate current bars by symbol and period: the last non-empty bar, its close and the latest positive volume.

    The close is never taken from an earlier bar, while the volume may be.
    """
    minute = F.col("bar_timestamp")
    non_empty_minute = F.when(~is_empty(), minute)
    return bars.groupBy("symbol", period).agg(
        F.max(non_empty_minute).alias("last_bar_timestamp"),
        F.max_by("close_price", non_empty_minute).alias("close_price"),
        F.max_by("volume", F.when(F.col("volume") > 0, minute)).alias("traded_volume"),
    )


def summarize_days(bars: DataFrame) -> DataFrame:
    """Summarize bars by symbol and UTC day (`bar_date`)."""
    return summarize(bars, utc_date("bar_timestamp").alias("bar_date"))


def roll_up_hours_to_days(hourly_summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries, keyed by `hour_start`, into one summary per symbol and UTC day."""
    traded_hour = F.when(F.col("traded_volume").isNotNull(), F.col("hour_start"))
    return hourly_summaries.groupBy(
        "symbol", utc_date("hour_start").alias("bar_date")
    ).agg(
        F.max("last_bar_timestamp").alias("last_bar_timestamp"),
        F.max_by("close_price", "last_bar_timestamp").alias("close_price"),
        F.max_by("traded_volume", traded_hour).alias("traded_volume"),
    )


def has_snapshot() -> Column:
    """Check whether a summary has a close price and a traded volume that fits in a bigint."""
    return (
        F.col("close_price").isNotNull()
        & truncate_to_bigint(F.col("traded_volume")).isNotNull()
    )


def get_valid_snapshots(summaries: DataFrame) -> DataFrame:
    """Filter to valid snapshots, converting `close_price` and `traded_volume` to a tick's `price` and `volume`."""
    tick_columns = {
        "price": round_to_cents(F.col("close_price")),
        "volume": truncate_to_bigint(F.col("traded_volume")),
    }
    return (
        summaries.filter(has_snapshot())
        .withColumns(tick_columns)
        .drop("close_price", "traded_volume")
    )


def missing_reason() -> Column:
    """Return the reason code for the first missing field in a symbol's summary, or null if it is complete."""
    return (
        F.when(F.col("bar_date").isNull(), "absent")
        .when(F.col("last_bar_timestamp").isNull(), "empty")
        .when(F.col("close_price").isNull(), "no_price")
        .when(F.col("traded_volume").isNull(), "no_volume")
    )


def build_snapshot_history(bars: DataFrame) -> DataFrame:
    """Reconstruct the snapshot that a poll would have returned at the end of each current bar."""
    intraday_window = Window.partitionBy("symbol", utc_date("bar_timestamp")).orderBy(
        "bar_timestamp"
    )
    traded_volume = F.last(
        F.when(F.col("volume") > 0, F.col("volume")), ignorenulls=True
    ).over(intraday_window)
    sampled_at = shift_time("bar_timestamp", MINUTE).alias("sampled_at")
    return get_valid_snapshots(
        bars.select(
            "symbol", sampled_at, "close_price", traded_volume.alias("traded_volume")
        )
    )
