"""Anomaly scoring of ticks against per-symbol profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import micros_between
from tickwright.operators.feed import MAX_GAP
from tickwright.operators.timeline import TimeBlocks, with_running_aggregates_by_time
from tickwright.sources.scratch import materialize

# The features and the minimum spread of each. Without this floor, any change would have an infinite z-score for a
# symbol with zero variance.
MIN_SPREAD = {"price_move": 0.0005, "volume": 0.25, "spacing": 0.25, "load_delay": 0.25}
ANOMALY_THRESHOLD = 6.0

# The quantiles to estimate, and the number of standard deviations between the outer two in a normal distribution.
_QUANTILES = [0.02, 0.5, 0.98]
_QUANTILE_RANGE_STDDEVS = 4.107
_ACCURACY = 1000


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def compute_tick_features(ticks: DataFrame) -> DataFrame:
    """Compute each staged tick's relative price change and its log-scaled volume, spacing and load delay.

    Spacing (the time since the previous tick) and load delay are measured in seconds.
    """
    blocks = TimeBlocks.measure(ticks)
    time_col = "event_timestamp"
    aggregates = {"previous": (F.max, F.struct(time_col, "id", "price"))}
    with_previous = with_running_aggregates_by_time(
        ticks, blocks, [time_col, "id"], aggregates, include_self=False
    )
    price = F.col("price").cast("double")
    prev_price = F.col("previous.price").cast("double")
    price_change = F.when(price == prev_price, 0.0).otherwise(
        2 * (price - prev_price) / (F.abs(price) + F.abs(prev_price))
    )
    gap_seconds = micros_between(f"previous.{time_col}", time_col) / 1e6
    # Volatility scales with the square root of time, so scale down price changes that span a feed gap.
    gap_scale = F.sqrt(F.greatest(gap_seconds / MAX_GAP.total_seconds(), F.lit(1.0)))
    return with_previous.select(
        "id",
        "symbol",
        time_col,
        (price_change / gap_scale).alias("price_move"),
        _signed_log(F.col("volume").cast("double")).alias("volume"),
        F.log1p(gap_seconds).alias("spacing"),
        _signed_log(micros_between(time_col, "ingested_at") / 1e6).alias("load_delay"),
    )


def fit_profiles(features: DataFrame) -> DataFrame:
    """Estimate each feature's median and spread per symbol, using quantiles for robustness to outliers."""
    aggregates = []
    for name, min_spread in MIN_SPREAD.items():
        quantiles = F.percentile_approx(name, _QUANTILES, _ACCURACY)
        spread = F.greatest(
            (quantiles[2] - quantiles[0]) / _QUANTILE_RANGE_STDDEVS, F.lit(min_spread)
        )
        aggregates += [
            quantiles[1].alias(f"{name}_median"),
            spread.alias(f"{name}_spread"),
        ]
    return features.groupBy("symbol").agg(*aggregates)


def score_ticks(
    features: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each tick against its symbol's profile: a robust z-score per feature, and their Euclidean norm overall.

    A null feature or a missing profile contributes zero to the score.
    """
    z_scores = {
        f"{name}_z": F.coalesce(
            (F.col(name) - F.col(f"{name}_median")) / F.col(f"{name}_spread"),
            F.lit(0.0),
        )
        for name in MIN_SPREAD
    }
    score = F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores))
    causes = [
        F.struct(F.abs(f"{name}_z").alias("z"), F.lit(name).alias("name"))
        for name in MIN_SPREAD
    ]
    scored = features.join(profiles, "symbol", "left").withColumns(z_scores)
    return scored.select(
        "id",
        "symbol",
        "event_timestamp",
        *z_scores,
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomaly"),
        F.greatest(*causes)["name"].alias("main_cause"),
    )


def anomaly_scores(ticks: DataFrame) -> DataFrame:
    """Fit per-symbol profiles on the staged ticks and score those same ticks."""
    features = materialize(compute_tick_features(ticks))
    return score_ticks(features, materialize(fit_profiles(features)))
