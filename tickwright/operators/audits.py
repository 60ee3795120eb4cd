"""Audit the raw table: check freshness and reconcile it with the topic and the vendor's bars."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    DAY,
    at,
    micros,
    micros_between,
    slot_start,
    utc_date,
)
from tickwright.operators.bars import current_bars
from tickwright.operators.messages import deduplicate_ticks
from tickwright.operators.timeline import TimeBlocks, as_of_join
from tickwright.schemas import MESSAGE_POSITION, TICK_KEY

ALLOWED_LAG = timedelta(minutes=2)
PRICE_TOLERANCE = Decimal("0.01")
_PRICE_CLAMP_LIMIT = 1e9


def summarize_months(raw: DataFrame) -> DataFrame:
    """Return the raw table's row count, symbol count and event time range per month, with half-open month bounds."""
    monthly_stats = raw.groupBy("event_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    first_day = F.trunc(utc_date("first_event"), "month")
    return monthly_stats.select(
        "event_month",
        slot_start(F.unix_date(first_day), DAY).alias("month_start"),
        slot_start(F.unix_date(F.add_months(first_day, 1)), DAY).alias("month_end"),
        *monthly_stats.columns[1:],
    )


def check_freshness(
    ticks: DataFrame,
    watched_symbols: DataFrame,
    as_of: datetime,
    allowed_lag: timedelta = ALLOWED_LAG,
) -> DataFrame:
    """Report lag and staleness for each stored or watched symbol. Late-arriving rows never reduce freshness."""
    latest = ticks.groupBy("symbol").agg(
        F.max("event_timestamp").alias("last_event"),
        F.max("ingested_at").alias("last_ingested"),
    )
    lag = micros_between("last_event", at(as_of))
    return latest.join(
        watched_symbols.select("symbol", F.lit(True).alias("listed")), "symbol", "full"
    ).select(
        "symbol",
        F.col("listed").isNotNull().alias("is_watched"),
        "last_event",
        "last_ingested",
        lag.alias("lag_micros"),
        F.coalesce(lag > micros(allowed_lag), F.lit(True)).alias("is_stale"),
    )


def count_load_outcomes(decoded: DataFrame, raw: DataFrame) -> DataFrame:
    """Count, per symbol, the valid messages a load would insert, find already stored, or skip as duplicates."""
    message_counts = (
        decoded.distinct().groupBy(*TICK_KEY).agg(F.count("*").alias("copies"))
    )
    is_new = F.col("id").isNull()
    return (
        message_counts.join(raw.select(*TICK_KEY, "id"), TICK_KEY, "left")
        .groupBy("symbol")
        .agg(
            F.sum("copies").alias("messages"),
            F.sum(F.when(is_new, 0).otherwise(F.col("copies"))).alias("already_stored"),
            F.count_if(is_new).alias("to_store"),
            F.sum(F.when(is_new, F.col("copies") - 1).otherwise(0)).alias("repeated"),
        )
    )


def reconcile_with_topic(decoded: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the ticks whose first message is `missing` from the raw table or `differs` from the stored row."""
    topic_ticks = deduplicate_ticks(decoded).withColumnsRenamed(
        {"price": "message_price", "volume": "message_volume"}
    )
    stored_ticks = raw.select(
        *TICK_KEY,
        F.col("price").alias("stored_price"),
        F.col("volume").alias("stored_volume"),
    )
    is_mismatch = (F.col("message_price") != F.col("stored_price")) | (
        F.col("message_volume") != F.col("stored_volume")
    )
    finding = F.when(F.col("stored_price").isNull(), "missing").when(
        is_mismatch, "differs"
    )
    value_columns = ["message_price", "message_volume", "stored_price", "stored_volume"]
    discrepancies = topic_ticks.join(stored_ticks, TICK_KEY, "left").filter(
        finding.isNotNull()
    )
    return discrepancies.select(
        *TICK_KEY, finding.alias("finding"), *MESSAGE_POSITION, *value_columns
    )


def _price_bound(column: str) -> Column:
    """Round a bar price to four decimal places, clamping values beyond any valid tick price to fit the decimal type."""
    return F.greatest(
        F.lit(-_PRICE_CLAMP_LIMIT), F.least(column, F.lit(_PRICE_CLAMP_LIMIT))
    ).cast("decimal(14,4)")


def reconcile_with_bars(
    ticks: DataFrame, fetches: DataFrame, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Count ticks per symbol and UTC day within the low-high range of that day's latest valid bar as of each tick."""
    low = F.col("low_price")
    high = F.col("high_price")
    valid_bars = current_bars(fetches).filter(
        (low <= high) | (F.round(low, 4) == F.round(high, 4))
    )
    bounds = F.struct(
        "bar_timestamp",
        (_price_bound("low_price") - F.lit(tolerance)).alias("low"),
        (_price_bound("high_price") + F.lit(tolerance)).alias("high"),
    )
    matched = as_of_join(
        ticks.select("symbol", "event_timestamp", "price"),
        F.col("event_timestamp"),
        valid_bars.select("symbol", bounds.alias("match")),
        TimeBlocks.measure(ticks),
    )
    has_bar = utc_date("match.bar_timestamp").eqNullSafe(F.col("event_date"))
    is_in_range = F.col("price").between(F.col("match.low"), F.col("match.high"))
    return (
        matched.withColumn("event_date", utc_date("event_timestamp"))
        .groupBy("symbol", "event_date")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(~has_bar).alias("no_bar"),
            F.count_if(has_bar & is_in_range).alias("in_range"),
            F.count_if(has_bar & ~is_in_range).alias("out_of_range"),
        )
    )
