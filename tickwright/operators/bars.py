"""Deduplicate minute bars and derive returns, candles and trading session statistics."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    DAY,
    EPOCH,
    MINUTE,
    at,
    floor_time,
    micros,
    shift_time,
    utc_date,
)
from tickwright.functions.numbers import finite_or_null
from tickwright.operators.timeline import get_time_bounds
from tickwright.schemas import BAR_KEY, BAR_VALUES

CANDLE_MINUTES = (5, 15, 60, 1440)
VOLUME_BUCKET_WIDTH = timedelta(minutes=15)
HISTORY_DAYS = 5

# The exchange's time zone and regular trading hours.
EXCHANGE_TIMEZONE = "America/New_York"
REGULAR_OPEN = timedelta(hours=9, minutes=30)
REGULAR_CLOSE = timedelta(hours=16)

# A symbol has one bar per minute, so a block of this width holds at most 10,080 bars.
BAR_BLOCK_WIDTH = timedelta(days=7)


def current_bars(fetches: DataFrame) -> DataFrame:
    """Return all values from the latest fetch of each symbol and minute, replacing NaN and infinities with null."""
    latest_values = [
        finite_or_null(F.max_by(name, "fetched_at")).alias(name) for name in BAR_VALUES
    ]
    return fetches.groupBy(*BAR_KEY).agg(
        *latest_values, F.max("fetched_at").alias("fetched_at")
    )


def is_empty() -> Column:
    """Return whether all five OHLCV values of a current bar are null."""
    return F.coalesce(*BAR_VALUES).isNull()


def last_bar_day(fetches: DataFrame) -> date:
    """Return the UTC date of the latest bar."""
    return (get_time_bounds(fetches, "bar_timestamp")[1] or EPOCH).date()


def filter_by_day(fetches: DataFrame, day: date) -> DataFrame:
    """Filter bars to one UTC day, using a predicate that can be pushed down to the scan."""
    start = datetime.combine(day, time.min)
    return fetches.filter(
        (F.col("bar_timestamp") >= at(start))
        & (F.col("bar_timestamp") < at(start + DAY))
    )


def get_valid_closes(fetches: DataFrame) -> DataFrame:
    """Return the current bars with a positive close price."""
    return current_bars(fetches).filter(F.col("close_price") > 0)


def get_traded_bars(fetches: DataFrame) -> DataFrame:
    """Return the current bars with positive volume."""
    return current_bars(fetches).filter(F.col("volume") > 0)


def with_returns(fetches: DataFrame) -> DataFrame:
    """Return each current bar's close and volume, the close exactly a minute earlier and the `log_return` between them.

    The return is null unless both closes are positive. Each fetch is exploded into its own minute and the next, so a
    single aggregation deduplicates bars and pairs consecutive minutes without sorting by symbol.
    """
    minutes = F.posexplode(
        F.array("bar_timestamp", shift_time("bar_timestamp", MINUTE))
    ).alias("age", "bar_timestamp")
    current_fetched_at, previous_fetched_at = (
        F.when(F.col("age") == age, F.col("fetched_at")) for age in (0, 1)
    )
    paired = (
        fetches.select("symbol", minutes, "close_price", "volume", "fetched_at")
        .groupBy(*BAR_KEY)
        .agg(
            finite_or_null(F.max_by("close_price", current_fetched_at)).alias(
                "close_price"
            ),
            finite_or_null(F.max_by("close_price", previous_fetched_at)).alias(
                "previous_close"
            ),
            finite_or_null(F.max_by("volume", current_fetched_at)).alias("volume"),
            F.min("age").alias("age"),
        )
    )
    close = F.col("close_price")
    previous_close = F.col("previous_close")
    # The log of the ratio is more precise, but the ratio can overflow for extreme prices.
    log_ratio = F.coalesce(
        finite_or_null(F.log(close / previous_close)),
        F.log(close) - F.log(previous_close),
    )
    log_return = F.when((close > 0) & (previous_close > 0), log_ratio)
    return (
        paired.filter(F.col("age") == 0)
        .drop("age")
        .withColumn("log_return", log_return)
    )


def compute_log_returns(fetches: DataFrame) -> DataFrame:
    """Compute one-minute log returns, timestamped by the later bar. They can span midnight but not a missing minute."""
    return with_returns(fetches).filter(F.col("log_return").isNotNull()).drop("volume")


def build_candles(
    fetches: DataFrame, widths: tuple[int, ...] = CANDLE_MINUTES
) -> DataFrame:
    """Build candles of each width in minutes, aligned to UTC midnight. Bars are shuffled once for all widths."""
    bar_micros = F.unix_micros("bar_timestamp")
    start = F.timestamp_micros(
        bar_micros
        - F.pmod(bar_micros, F.lit(micros(DAY))) % (F.col("width") * micros(MINUTE))
    )

    def non_null_by_time(column: str) -> tuple[str, Column]:
        return column, F.when(F.col(column).isNotNull(), F.col("bar_timestamp"))

    return (
        current_bars(fetches)
        .filter(~is_empty())
        .withColumn("day", utc_date("bar_timestamp"))
        .repartition("symbol", "day")
        .withColumn("width", F.explode(F.lit(list(widths)).cast("array<bigint>")))
        .groupBy(
            F.col("width").cast("int").alias("width_minutes"),
            "symbol",
            "day",
            start.alias("candle_start"),
        )
        .agg(
            F.min_by(*non_null_by_time("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by(*non_null_by_time("close_price")).alias("close_price"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
            F.count("*").alias("bar_count"),
        )
        .drop("day")
    )


def session_vwap(fetches: DataFrame, timezone: str = EXCHANGE_TIMEZONE) -> DataFrame:
    """Compute volume, VWAP and close per symbol, local date and trading session, with the previous regular close."""
    local_time = F.from_utc_timestamp("bar_timestamp", timezone)
    time_of_day = F.pmod(F.unix_micros(local_time), F.lit(micros(DAY)))
    session = F.when(time_of_day < micros(REGULAR_OPEN), "pre").when(
        time_of_day < micros(REGULAR_CLOSE), "regular"
    )
    weight = F.when(F.col("volume") > 0, F.col("volume"))
    sessions = (
        get_valid_closes(fetches)
        .groupBy(
            "symbol",
            utc_date(local_time).alias("trade_date"),
            session.otherwise("post").alias("session_name"),
        )
        .agg(
            F.count("*").alias("bar_count"),
            F.max_by("close_price", "bar_timestamp").alias("close_price"),
            F.coalesce(F.sum(weight), F.lit(0.0)).alias("volume"),
            (F.sum(weight * F.col("close_price")) / F.sum(weight)).alias("vwap"),
        )
    )
    date_window = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))
    regular_close = F.when(F.col("session_name") == "regular", F.col("close_price"))
    previous_close = F.last(regular_close, ignorenulls=True).over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return sessions.withColumn("previous_close", previous_close)


def relative_volume(fetches: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Divide each 15-minute bucket's volume by the symbol's trailing mean for the same time of day on prior days."""
    buckets = get_traded_bars(fetches).groupBy(
        "symbol", floor_time("bar_timestamp", VOLUME_BUCKET_WIDTH).alias("slot_start")
    )
    time_of_day = F.pmod(F.unix_micros("slot_start"), F.lit(micros(DAY)))
    lookback = (
        Window.partitionBy("symbol", time_of_day)
        .orderBy("slot_start")
        .rowsBetween(-history_days, -1)
    )
    return (
        buckets.agg(F.sum("volume").alias("volume"))
        .withColumns(
            {
                "history_days": F.count("*").over(lookback),
                "usual_volume": F.avg("volume").over(lookback),
            }
        )
        .withColumn("relative_volume", F.col("volume") / F.col("usual_volume"))
    )
