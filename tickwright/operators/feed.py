"""Tick feed analysis: sessions, gaps, frozen quotes, price outliers, candles and resampling."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    MICROSECOND,
    MINUTE,
    floor_time,
    ceil_slot_number,
    micros,
    micros_between,
    shift_time,
    floor_slot_number,
    slot_start,
    utc_date,
)
from tickwright.functions.numbers import to_cents
from tickwright.operators.ticks import quote_struct
from tickwright.operators.timeline import (
    TimeBlocks,
    sessionize_spans,
    with_running_aggregates_by_time,
)
from tickwright.sources.scratch import materialize

MAX_GAP = timedelta(minutes=5)
MIN_FROZEN_DURATION = timedelta(minutes=5)
OUTLIER_BUCKET_WIDTH = timedelta(minutes=15)
OUTLIER_DEVIATIONS = 10

PARTIAL_CANDLE_SCHEMA = (
    "symbol string, minute_start timestamp, first struct<event_timestamp timestamp, id bigint, price decimal(10,2)>, "
    "last struct<event_timestamp timestamp, id bigint, price decimal(10,2), volume bigint>, "
    "high_price decimal(10,2), low_price decimal(10,2), tick_count bigint"
)
SESSIONS_SCHEMA = (
    "symbol string, session_start timestamp, session_end timestamp, tick_count bigint"
)


def build_partial_sessions(
    ticks: DataFrame, max_pause: timedelta = MAX_GAP
) -> DataFrame:
    """Build one partial session per symbol and time bucket. Buckets are `max_pause` wide, so no inner gap exceeds it."""
    partial_sessions = ticks.groupBy(
        "symbol", floor_slot_number("event_timestamp", max_pause).alias("slot")
    ).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count("*").alias("tick_count"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(parts: DataFrame, max_pause: timedelta = MAX_GAP) -> DataFrame:
    """Merge each symbol's sessions that overlap or are at most `max_pause` apart."""
    sessionized = sessionize_spans(
        parts, "symbol", F.col("session_start"), F.col("session_end"), max_pause
    )
    sessions = sessionized.groupBy("symbol", "chain").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("tick_count").alias("tick_count"),
    )
    return sessions.drop("chain")


def find_gaps(ticks: DataFrame, max_pause: timedelta = MAX_GAP) -> DataFrame:
    """Find each symbol's gaps longer than `max_pause` and count the ticks from other symbols during each gap.

    The count is the difference between the whole feed's running tick counts at the gap's end and start.
    """
    previous_end = F.lag("session_end").over(
        Window.partitionBy("symbol").orderBy("session_start")
    )
    gaps = (
        build_partial_sessions(ticks, max_pause)
        .select(
            "symbol",
            previous_end.alias("gap_start"),
            F.col("session_start").alias("gap_end"),
        )
        .withColumn("gap_micros", micros_between("gap_start", "gap_end"))
        .filter(F.col("gap_micros") > micros(max_pause))
    )
    endpoints = F.create_map(
        F.lit(-1), F.col("gap_start"), F.lit(1), shift_time("gap_end", -MICROSECOND)
    )
    tick_counts = ticks.groupBy(F.col("event_timestamp").alias("instant")).agg(
        F.count("*").alias("ticks")
    )
    running_counts = with_running_aggregates_by_time(
        gaps.select("*", F.explode(endpoints).alias("sign", "instant")).unionByName(
            tick_counts, allowMissingColumns=True
        ),
        TimeBlocks.measure(ticks, key=None),
        ["instant"],
        {"ticks": (F.sum, F.col("ticks"))},
    )
    other_ticks = F.sum(F.col("sign") * F.col("ticks")).alias("other_ticks")
    return (
        running_counts.filter(F.col("sign").isNotNull())
        .groupBy(*gaps.columns)
        .agg(other_ticks)
    )


def _run_start_flag(
    window: Window, start_col: str, end_col: str, max_pause: timedelta
) -> Column:
    """Return 1 if a row's quote differs from the previous row's or follows a gap longer than `max_pause`, else 0."""
    same_quote = (F.lag("price").over(window) == F.col("price")) & (
        F.lag("volume").over(window) == F.col("volume")
    )
    within_max_gap = micros_between(F.lag(end_col).over(window), start_col) <= micros(
        max_pause
    )
    return F.when(same_quote & within_max_gap, 0).otherwise(1)


def _find_runs_within_blocks(ticks: DataFrame, max_pause: timedelta) -> DataFrame:
    """Find runs of identical quotes within each block. Ticks sharing a timestamp are deduplicated to the lowest id.

    A live feed has nearly as many runs as ticks, so a groupBy would hold them all in memory. Instead, each run is
    derived from its first and last tick while scanning the sorted block.
    """
    time_col = "event_timestamp"
    blocks = TimeBlocks.measure(ticks)
    block_window = Window.partitionBy("symbol", "block").orderBy(time_col, "id")

    def get_run_start_value(column: str) -> Column:
        return F.when(F.col("opens"), F.col(column)).otherwise(
            F.lag(column).over(block_window)
        )

    is_run_start = _run_start_flag(block_window, time_col, time_col, max_pause) == 1
    row_number = F.row_number().over(block_window).cast("bigint")
    is_run_end = F.coalesce("next_opens", F.lit(True))
    return (
        blocks.share_out(
            ticks.withColumn("block", blocks.number(time_col)), "symbol", "block"
        )
        .withColumn(
            "is_repeat", F.lag(time_col).over(block_window).eqNullSafe(F.col(time_col))
        )
        .filter(~F.col("is_repeat"))
        .withColumns({"opens": is_run_start, "place": row_number})
        .withColumn("next_opens", F.lead("opens").over(block_window))
        .filter(F.col("opens") | is_run_end)
        .withColumns(
            {
                "run_start": get_run_start_value(time_col),
                "first_place": get_run_start_value("place"),
            }
        )
        .filter(is_run_end)
        .select(
            "symbol",
            "price",
            "volume",
            "run_start",
            F.col(time_col).alias("run_end"),
            (F.col("place") - F.col("first_place") + 1).alias("tick_count"),
            (F.col("first_place") == 1).alias("starts_block"),
            F.col("next_opens").isNull().alias("ends_block"),
        )
    )


def find_frozen_runs(
    ticks: DataFrame,
    min_duration: timedelta = MIN_FROZEN_DURATION,
    max_pause: timedelta = MAX_GAP,
) -> DataFrame:
    """Find runs of at least `min_duration` in which a symbol kept ticking with unchanged price and volume.

    Runs are detected per block. Only long runs and those at block boundaries are kept for merging across blocks.
    """
    meets_min_duration = micros_between("run_start", "run_end") >= micros(min_duration)
    partial_runs = _find_runs_within_blocks(ticks, max_pause).filter(
        F.col("starts_block") | F.col("ends_block") | meets_min_duration
    )
    symbol_window = Window.partitionBy("symbol").orderBy("run_start")
    start_flag = F.when(
        F.col("starts_block"),
        _run_start_flag(symbol_window, "run_start", "run_end", max_pause),
    ).otherwise(1)
    return (
        partial_runs.withColumn("opens", start_flag)
        .withColumn("run", F.sum("opens").over(symbol_window))
        .groupBy("symbol", "run", "price", "volume")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("tick_count").alias("tick_count"),
        )
        .filter(meets_min_duration)
        .select("symbol", "run_start", "run_end", "price", "volume", "tick_count")
    )


def _with_twice_median(
    price_counts: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add twice the median (the sum of the two middle values) per symbol and time bucket, weighting rows by `ticks`."""
    running_window = Window.partitionBy("symbol", "slot").orderBy(value_col, "price")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    excess = F.sum("ticks").over(running_window) * 2 - F.sum("ticks").over(full_window)
    lower = F.min(F.when(F.col("_excess") >= 0, F.col(value_col))).over(full_window)
    upper = F.min(F.when(F.col("_excess") > 0, F.col(value_col))).over(full_window)
    return (
        price_counts.withColumn("_excess", excess)
        .withColumn(output_col, lower + upper)
        .drop("_excess")
    )


def find_outliers(
    ticks: DataFrame, mad_threshold: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find ticks over `mad_threshold` median absolute deviations (MAD) and over 1% from their 15-minute median price.

    Medians are exact and computed from counts per distinct price, so a hot symbol adds weight rather than rows.
    """
    bucketed = ticks.withColumn(
        "slot", floor_slot_number("event_timestamp", OUTLIER_BUCKET_WIDTH)
    )
    price_counts = bucketed.groupBy("symbol", "slot", "price").agg(
        F.count("*").alias("ticks")
    )
    # The median and the distances from it are in half cents; the MAD is in quarter cents.
    with_median = _with_twice_median(
        price_counts.withColumn("cents", to_cents(F.col("price"))), "cents", "median"
    )
    with_distance = with_median.withColumn(
        "distance", F.abs(F.col("cents") * 2 - F.col("median"))
    )
    distance = F.col("distance")
    outlier_prices = (
        _with_twice_median(with_distance, "distance", "deviation")
        .filter(
            (distance * 2 > F.col("deviation") * mad_threshold)
            & (distance * 100 > F.abs("median"))
        )
        .select(
            "symbol",
            "slot",
            "price",
            (F.col("median") * F.lit(Decimal("0.005")))
            .cast("decimal(11,3)")
            .alias("median_price"),
            (F.col("deviation") * F.lit(Decimal("0.0025")))
            .cast("decimal(13,4)")
            .alias("median_deviation"),
        )
    )
    outliers = bucketed.join(materialize(outlier_prices), ["symbol", "slot", "price"])
    return outliers.select(
        "id", "symbol", "event_timestamp", "price", "median_price", "median_deviation"
    )


def resample_to_minutes(ticks: DataFrame) -> DataFrame:
    """Forward-fill each symbol's price at every whole minute between its first and last tick of each UTC day."""
    time_col = "event_timestamp"
    per_minute = ticks.groupBy(
        "symbol",
        utc_date(time_col).alias("day"),
        ceil_slot_number(time_col, MINUTE).alias("mark"),
    ).agg(F.max(quote_struct()).alias("source"))
    source_time = F.col("source")[time_col]
    next_minute = F.lead("mark").over(
        Window.partitionBy("symbol", "day").orderBy("mark")
    )
    fill_ranges = per_minute.withColumn(
        "last_mark", F.coalesce(next_minute - 1, floor_slot_number(source_time, MINUTE))
    )
    grid_time = slot_start(F.col("mark"), MINUTE)
    return (
        fill_ranges.filter(F.col("mark") <= F.col("last_mark"))
        .withColumn("mark", F.explode(F.sequence("mark", "last_mark")))
        .select(
            "symbol",
            grid_time.alias("grid_time"),
            "source.price",
            source_time.alias("source_timestamp"),
            (micros_between(source_time, grid_time) >= micros(MINUTE)).alias(
                "is_filled"
            ),
        )
    )


def build_partial_candles(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a partial one-minute candle (`PARTIAL_CANDLE_SCHEMA`) that can be merged in any order."""
    return ticks.select(
        "symbol",
        floor_time("event_timestamp", MINUTE).alias("minute_start"),
        F.struct("event_timestamp", "id", "price").alias("first"),
        F.struct("event_timestamp", "id", "price", "volume").alias("last"),
        F.col("price").alias("high_price"),
        F.col("price").alias("low_price"),
        F.lit(1).alias("tick_count"),
    )


def merge_candles(parts: DataFrame) -> DataFrame:
    """Merge partial candles into one row per symbol and minute."""
    aggregations = {
        "first": F.min,
        "last": F.max,
        "high_price": F.max,
        "low_price": F.min,
        "tick_count": F.sum,
    }
    return parts.groupBy("symbol", "minute_start").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )


def finalize_candles(merged: DataFrame) -> DataFrame:
    """Project merged candles to the output schema. Tick volumes are samples, so the last is reported, not the sum."""
    return merged.select(
        "symbol",
        "minute_start",
        F.col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last.price").alias("close_price"),
        F.col("last.volume").alias("last_volume"),
        "tick_count",
    )
