"""Staging and selecting ticks."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from decimal import Decimal
from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.clock import (
    EPOCH,
    HOUR,
    at,
    from_epoch_micros,
    micros,
    utc_hour,
    utc_month,
)
from tickwright.functions.symbols import normalize_staged_symbol
from tickwright.operators.timeline import get_time_bounds

MAX_SCAN_RANGES = 8


def stage_ticks(raw: DataFrame) -> DataFrame:
    """Normalize the symbols of raw ticks, one to one. Rows that differ only in symbol spelling are not deduplicated."""
    return raw.select(*schemas.RAW_COLUMNS).withColumn(
        "symbol", normalize_staged_symbol("symbol")
    )


def get_last_load_time(ticks: DataFrame) -> datetime:
    """Return the latest `ingested_at`, or the epoch if there are no ticks. Jobs use this as their default "now"."""
    return get_time_bounds(ticks, "ingested_at")[1] or EPOCH


def filter_by_ranges(
    df: DataFrame,
    ranges: Sequence[tuple[datetime, datetime]],
    time_column: str = "event_timestamp",
) -> DataFrame:
    """Filter to rows whose `time_column` is in any of the inclusive ranges, pruning partitions outside them."""

    def in_any_range(column: str, to_bound: Callable[[datetime], Column]) -> Column:
        return reduce(
            or_,
            [
                F.col(column).between(to_bound(start), to_bound(end))
                for start, end in ranges
            ],
            F.lit(False),
        )

    if "event_month" in df.columns:
        df = df.filter(
            in_any_range("event_month", lambda instant: utc_month(at(instant)))
        )
    if "event_hour" in df.columns:
        df = df.filter(
            in_any_range("event_hour", lambda instant: utc_hour(at(instant)))
        )
    return df.filter(in_any_range(time_column, at))


def filter_by_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to rows whose `event_timestamp` is between `start` and `end`, inclusive."""
    return filter_by_ranges(df, [(start, end)])


def compute_covering_ranges(hours: Collection[int]) -> list[tuple[datetime, datetime]]:
    """Return at most `MAX_SCAN_RANGES` time ranges that cover the given epoch hours, splitting at the largest gaps."""
    sorted_hours = sorted(set(hours))
    gaps = sorted(
        (pair for pair in pairwise(sorted_hours) if pair[1] > pair[0] + 1),
        key=lambda pair: pair[0] - pair[1],
    )
    endpoints = [
        *sorted_hours[:1],
        *chain.from_iterable(sorted(gaps[: MAX_SCAN_RANGES - 1])),
        *sorted_hours[-1:],
    ]
    return [
        (
            from_epoch_micros(first * micros(HOUR)),
            from_epoch_micros((last + 1) * micros(HOUR) - 1),
        )
        for first, last in zip(endpoints[::2], endpoints[1::2])
    ]


def quote_struct() -> Column:
    """Build a struct of a tick's time and price whose maximum is the latest tick, breaking ties by lowest id."""
    return F.struct("event_timestamp", F.bitwise_not("id").alias("precedence"), "price")


def _sort_key(tie_breaker: Column) -> Column:
    """Pack a tick's time and a 64-bit tie-breaker into a decimal. Unlike a struct, this allows hash aggregation."""
    return (
        F.unix_micros("event_timestamp").cast("decimal(19,0)") * F.lit(Decimal(2**64))
        + tie_breaker
    )


def latest_tick(*columns: str, among: Column | None = None) -> Column:
    """Build an aggregate that returns the timestamp and `columns` of the latest tick, breaking ties by lowest id.

    The result is null if no tick matches the `among` predicate.
    """
    among = F.lit(True) if among is None else among
    latest_time = F.max(F.when(among, F.col("event_timestamp")))
    sort_key = F.when(among, _sort_key(F.bitwise_not("id")))
    values = [F.max_by(name, sort_key).alias(name) for name in columns]
    return F.when(
        latest_time.isNotNull(), F.struct(latest_time.alias("event_timestamp"), *values)
    )


def earliest_tick(*columns: str) -> Column:
    """Build an aggregate that returns the timestamp and `columns` of the earliest tick, breaking ties by lowest id."""
    values = [F.min_by(name, _sort_key(F.col("id"))).alias(name) for name in columns]
    return F.struct(F.min("event_timestamp").alias("event_timestamp"), *values)


def earliest_quote() -> Column:
    """Build an aggregate that returns the `quote_struct` of the earliest tick, breaking ties by lowest id."""
    tick = earliest_tick("id", "price")
    time, price = (tick[name].alias(name) for name in ("event_timestamp", "price"))
    return F.struct(time, F.bitwise_not(tick["id"]).alias("precedence"), price)


def to_quotes(ticks: DataFrame) -> DataFrame:
    """Convert ticks to (`symbol`, `match`) rows for the right side of an as-of join."""
    return ticks.select("symbol", quote_struct().alias("match"))
