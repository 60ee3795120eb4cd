"""Dashboard panel queries: time series, tables and dropdown options, sorted for display."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import EPOCH, HOUR, at, micros, micros_between
from tickwright.functions.numbers import trunc_div, widen_to_decimal
from tickwright.operators.rolling import (
    LONG_FRAME,
    VOLUME_FRAME,
    moving_averages,
    volume_spikes,
)
from tickwright.operators.ticks import filter_by_range, quote_struct, stage_ticks
from tickwright.operators.timeline import get_time_bounds

DEFAULT_RANGE = HOUR
CHART_WIDTH = 1000

# Maps mart columns to legend labels in the moving-average panel.
OVERLAY_LEGEND = {
    "actual_price": "Actual Price",
    "moving_average_5m": "Moving Average 5m",
    "moving_average_15m": "Moving Average 15m",
}


def price_series(raw_ticks: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return every symbol's prices in the time range as (`time`, `metric`, `value`)."""
    points = stage_ticks(filter_by_range(raw_ticks, start, end)).select(
        "event_timestamp", "symbol", F.col("price").cast("double")
    )
    return points.toDF("time", "metric", "value").orderBy("time", "metric")


def moving_average_series(
    averages: DataFrame, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a symbol's price and both averages in the time range from the moving-average mart, in long format."""
    metric_cols = [
        F.col(column).cast("double").alias(label)
        for column, label in OVERLAY_LEGEND.items()
    ]
    filtered = filter_by_range(averages, start, end).filter(F.col("symbol") == symbol)
    wide = filtered.select(F.col("event_timestamp").alias("time"), *metric_cols)
    return wide.unpivot("time", None, "metric", "value").orderBy("time", "metric")


def compute_live_moving_average_series(
    raw_ticks: DataFrame, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Compute the moving-average series directly from raw ticks, reading one extra window before `start`."""
    ticks = stage_ticks(filter_by_range(raw_ticks, start - LONG_FRAME, end)).filter(
        F.col("symbol") == symbol
    )
    return moving_average_series(moving_averages(ticks), symbol, start, end)


def spike_counts(spikes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count spikes in the volume-spike mart for each symbol with ticks in the time range, highest count first."""
    spike_count = F.count_if("is_volume_spike").cast("double").alias("spike_count")
    return (
        filter_by_range(spikes, start, end)
        .groupBy("symbol")
        .agg(spike_count)
        .orderBy(F.desc("spike_count"), "symbol")
    )


def count_live_spikes(
    raw_ticks: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count volume spikes per symbol directly from raw ticks, reading one extra window before `start`."""
    return spike_counts(
        volume_spikes(
            stage_ticks(filter_by_range(raw_ticks, start - VOLUME_FRAME, end))
        ),
        start,
        end,
    )


def movers_table(movers: DataFrame) -> DataFrame:
    """Format the gainers-and-losers mart for display: gainers first, each direction sorted by rank."""
    display_cols = [
        "symbol",
        "latest_price",
        "baseline_price",
        "price_change",
        "percent_change",
        "latest_timestamp",
    ]
    return movers.select("direction", "rank", *display_cols).orderBy(
        "direction", "rank"
    )


def symbol_list(raw_ticks: DataFrame) -> DataFrame:
    """Return all distinct stored symbols as label/value pairs for a dropdown."""
    symbols = stage_ticks(raw_ticks).select("symbol").distinct().orderBy("symbol")
    return symbols.select(
        F.col("symbol").alias("__text"), F.col("symbol").alias("__value")
    )


def downsample(ticks: DataFrame, width: int = CHART_WIDTH) -> DataFrame:
    """Keep each symbol's first, last, lowest and highest tick per pixel column (M4), preserving the rendered line."""
    start, end = get_time_bounds(ticks, "event_timestamp")
    span_micros = micros(end - start) + 1 if end else 1
    elapsed_micros = micros_between(at(start or EPOCH), "event_timestamp")
    if span_micros * width >= 2**63:
        elapsed_micros = widen_to_decimal(elapsed_micros)
    tick = F.struct("event_timestamp", "id", "price")
    m4_points = F.array(
        F.min(tick),
        F.max_by(tick, quote_struct()),
        F.min_by(tick, F.struct("price", "event_timestamp", "id")),
        F.min_by(tick, F.struct(-F.col("price"), "event_timestamp", "id")),
    )
    return (
        ticks.groupBy(
            "symbol",
            trunc_div(elapsed_micros * width, span_micros).cast("int").alias("bucket"),
        )
        .agg(F.array_distinct(m4_points).alias("kept"))
        .select("symbol", "bucket", F.inline("kept"))
        .select("id", "symbol", "bucket", "event_timestamp", "price")
    )
