"""Approximate aggregations using mergeable sketches, whose size does not grow with the input row count."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    HOUR,
    micros_between,
    month_label,
    floor_slot_number,
    slot_start,
    utc_date,
)
from tickwright.sources.scratch import materialize

RATIO_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
DELAY_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
HOT_KEY_MIN_SHARE = 0.0175

# Error is at most about 0.05% for ranks, about 0.4% for distinct counts and under 0.1% for key counts.
PERCENTILE_ACCURACY = 2000
KLL_SIZE = 8192
HLL_BITS = 16
MAX_TRACKED_KEYS = 4096

# Decimals with scale 2 below this magnitude round-trip through a double without precision loss.
_EXACT_IN_DOUBLE = 10**13


def estimate_spike_thresholds(flagged: DataFrame) -> DataFrame:
    """Estimate spike ratio quantiles per symbol from `volume_spikes` output. Every estimate is an observed ratio."""
    ratios = flagged.select("symbol", "spike_ratio")
    estimates = F.percentile_approx(
        "spike_ratio", list(RATIO_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(RATIO_QUANTILES)
    ]
    summary = materialize(
        ratios.groupBy("symbol")
        .agg(
            F.count("spike_ratio").alias("ratio_count"),
            *quantiles,
            F.max("spike_ratio").alias("max_ratio"),
        )
        .filter(F.col("ratio_count") > 0)
    )
    is_imprecise = (
        F.greatest(*[F.abs(name) for name in RATIO_QUANTILES]) >= _EXACT_IN_DOUBLE
    )
    if summary.filter(is_imprecise).isEmpty():
        return summary
    # The sketch stores doubles, so very large estimates lose precision. Replace them with the nearest observed ratio.
    ratio = F.col("spike_ratio")
    nearest = [
        F.min_by(ratio, F.abs(ratio - F.col(name))).alias(name)
        for name in RATIO_QUANTILES
    ]
    corrected = (
        ratios.join(summary.filter(is_imprecise), "symbol")
        .groupBy("symbol", "ratio_count", "max_ratio")
        .agg(*nearest)
    )
    return summary.filter(~is_imprecise).unionByName(corrected)


def _group_by_period(df: DataFrame, *labels: Column) -> GroupedData:
    """Group rows by each period label, plus an `all` group for the grand total."""
    return df.withColumn("period", F.explode(F.array(*labels, F.lit("all")))).groupBy(
        "period"
    )


def estimate_ingest_delay(raw: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from event time to ingestion per UTC ingestion hour, per day and overall.

    Each tick is added to one hourly sketch; these are merged for the daily and overall results.
    """
    delay = micros_between("event_timestamp", "ingested_at")
    hourly_sketches = raw.groupBy(
        floor_slot_number("ingested_at", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("tick_count"),
        F.kll_sketch_agg_bigint(delay, KLL_SIZE).alias("sketch"),
        F.max(delay).alias("max_micros"),
    )
    day = utc_date(slot_start(F.col("hour"), HOUR)).cast("string")
    period_sketches = _group_by_period(
        hourly_sketches, F.format_string("%sT%02d", day, F.pmod("hour", F.lit(24))), day
    ).agg(
        F.sum("tick_count").alias("tick_count"),
        F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        F.max("max_micros").alias("max_micros"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in DELAY_QUANTILES.items()
    ]
    return period_sketches.select("period", "tick_count", *quantiles, "max_micros")


def estimate_distinct_ticks(decoded: DataFrame) -> DataFrame:
    """Estimate distinct tick and symbol counts in valid messages per UTC append date, per month and overall."""
    key_hashes = {
        "distinct_ticks": F.xxhash64("symbol", "event_timestamp"),
        "distinct_symbols": F.xxhash64("symbol"),
    }
    daily_sketches = decoded.groupBy(utc_date("appended_at").alias("day")).agg(
        *[
            F.hll_sketch_agg(key_hash, HLL_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ],
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    return _group_by_period(
        daily_sketches, F.col("day").cast("string"), month_label(F.col("day"), "-")
    ).agg(
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in key_hashes
        ],
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def find_hot_keys(
    messages: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find keys estimated to have at least `min_share` of a UTC day's deliveries (at most 1 / `min_share` per day)."""
    top_keys = F.call_function(
        "approx_top_k",
        F.hex("msg_key"),
        F.lit(int(2 / min_share)),
        F.lit(MAX_TRACKED_KEYS),
    )
    return (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy(utc_date("appended_at").alias("append_date"))
        .agg(top_keys.alias("keys"), F.count("*").alias("day_deliveries"))
        .select(
            "append_date",
            F.inline("keys").alias("key_hex", "deliveries"),
            "day_deliveries",
        )
        .filter(F.col("deliveries") >= F.col("day_deliveries") * min_share)
    )
