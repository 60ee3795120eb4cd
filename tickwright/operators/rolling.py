"""Rolling window statistics for every tick: moving averages, volume spikes and price bands."""

from collections.abc import Callable
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.numbers import (
    HALF_BASE,
    SAFE_INTEGER_LIMIT,
    to_cents,
    split_bigint,
    mean_price,
    rounded_quotient,
    small_quotient,
    widen_to_decimal,
)
from tickwright.operators.timeline import (
    TimeBlocks,
    with_rolling_sums,
    find_value_changes,
)

# Window frame durations and thresholds used by the marts.
SHORT_FRAME = timedelta(minutes=5)
LONG_FRAME = timedelta(minutes=15)
VOLUME_FRAME = timedelta(hours=1)
SPIKE_FACTOR = 2
BAND_DEVIATIONS = 2

AVERAGE_COLUMNS = ["moving_average_5m", "moving_average_15m"]
SPIKE_COLUMNS = ["average_volume_last_hour", "spike_ratio", "is_volume_spike"]


def with_mean_prices(
    ticks: DataFrame, durations: dict[str, timedelta], blocks: TimeBlocks | None = None
) -> DataFrame:
    """Add a column for each entry in `durations` with the symbol's trailing mean price, rounded to whole cents."""
    frames = {}
    for name, duration in durations.items():
        frames |= {
            f"{name}_cents": (to_cents(F.col("price")), duration),
            f"{name}_ticks": (F.lit(1), duration),
        }
    rolling_sums = with_rolling_sums(ticks, frames, blocks or TimeBlocks.measure(ticks))
    means = {
        name: mean_price(F.col(f"{name}_cents"), F.col(f"{name}_ticks"))
        for name in durations
    }
    return rolling_sums.withColumns(means).drop(*frames)


def moving_averages(ticks: DataFrame, blocks: TimeBlocks | None = None) -> DataFrame:
    """Return each staged tick with its symbol's 5-minute and 15-minute moving average prices."""
    averaged = with_mean_prices(
        ticks, dict(zip(AVERAGE_COLUMNS, [SHORT_FRAME, LONG_FRAME])), blocks
    )
    return averaged.select(
        "id",
        "symbol",
        "event_timestamp",
        F.col("price").alias("actual_price"),
        *AVERAGE_COLUMNS,
        "volume",
    )


def volume_spikes(
    ticks: DataFrame, blocks: TimeBlocks | None = None, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return each staged tick with its symbol's trailing one-hour mean volume, its ratio to that mean and a spike flag.

    The window includes the current tick. The ratio and flag use the unrounded mean, and a spike is a volume strictly
    greater than `factor` times that mean.
    """
    upper, lower = split_bigint(F.col("volume"))
    frames = {
        "upper": (upper, VOLUME_FRAME),
        "lower": (lower, VOLUME_FRAME),
        "frame_ticks": (F.lit(1), VOLUME_FRAME),
    }
    rolling_sums = with_rolling_sums(ticks, frames, blocks or TimeBlocks.measure(ticks))
    return rolling_sums.select(
        "id",
        "symbol",
        "event_timestamp",
        "price",
        "volume",
        *_build_spike_columns(Fraction(str(factor))),
    )


def _build_spike_columns(factor: Fraction) -> list[Column]:
    """Build `SPIKE_COLUMNS` from rolling sums in 64-bit arithmetic, falling back to decimals for very large volumes."""
    volume, upper, lower, count = map(
        F.col, ["volume", "upper", "lower", "frame_ticks"]
    )

    def build_metrics(
        volume: Column, upper: Column, divide: Callable[[Column, Column, int], Column]
    ) -> list[Column]:
        total = upper * HALF_BASE + lower
        scaled = volume * count
        is_spike = scaled * factor.denominator > total * factor.numerator
        return [divide(total, count, 21), divide(scaled, total, 38), is_spike]

    magnitude = (
        F.abs(upper * float(HALF_BASE)) + lower + F.abs(volume.cast("double")) * count
    )
    is_in_safe_range = magnitude < SAFE_INTEGER_LIMIT / max(
        1, abs(factor.numerator), factor.denominator
    )
    bigint_exprs = build_metrics(volume, upper, small_quotient)
    decimal_exprs = build_metrics(
        widen_to_decimal(volume), widen_to_decimal(upper), rounded_quotient
    )
    return [
        F.when(is_in_safe_range, bigint_expr).otherwise(decimal_expr).alias(name)
        for name, bigint_expr, decimal_expr in zip(
            SPIKE_COLUMNS, bigint_exprs, decimal_exprs
        )
    ]


def price_bands(
    ticks: DataFrame,
    duration: timedelta = LONG_FRAME,
    num_stddevs: int = BAND_DEVIATIONS,
) -> DataFrame:
    """Return each staged tick with its rolling mean, standard deviation and position relative to the Bollinger band.

    Sums of cents and squared cents are exact, so constant prices have zero deviation and a boundary price is inside.
    """
    price = to_cents(F.col("price")).cast("decimal(10,0)")
    frames = {
        "frame_ticks": (F.lit(1), duration),
        "total": (price, duration),
        "squares": (price * price, duration),
    }
    count = F.col("frame_ticks")
    total = F.col("total")
    # The `distance` column is n times the deviation from the mean, and `spread` is n squared times the variance.
    rolling_sums = with_rolling_sums(
        ticks, frames, TimeBlocks.measure(ticks)
    ).withColumns(
        {
            "distance": price * count - total,
            "spread": F.col("squares") * count - total * total,
        }
    )
    scaled_deviation = F.col("distance")
    scaled_variance = F.col("spread")
    band = F.when(
        scaled_deviation * scaled_deviation <= scaled_variance * num_stddevs**2,
        "inside",
    ).when(scaled_deviation > 0, "above")
    return rolling_sums.select(
        "id",
        "symbol",
        "event_timestamp",
        "price",
        "frame_ticks",
        (total.cast("double") / (count * 100)).alias("mean_price"),
        (F.sqrt(scaled_variance.cast("double")) / (count * 100)).alias("std_price"),
        band.otherwise("below").alias("band"),
    )


def find_crossovers(ticks: DataFrame, blocks: TimeBlocks | None = None) -> DataFrame:
    """Find the timestamps at which a symbol's 5-minute moving average crosses its 15-minute moving average."""
    blocks = blocks or TimeBlocks.measure(ticks)
    short_avg, long_avg = map(F.col, AVERAGE_COLUMNS)
    direction = F.when(short_avg > long_avg, "up").otherwise("down").alias("direction")
    unequal_averages = moving_averages(ticks, blocks).filter(short_avg != long_avg)
    crossovers = find_value_changes(
        unequal_averages.select(
            "symbol", "event_timestamp", direction, short_avg, long_avg
        ),
        "direction",
        blocks,
    )
    return crossovers.select(
        "symbol",
        "event_timestamp",
        "direction",
        "previous_timestamp",
        short_avg,
        long_avg,
    )
