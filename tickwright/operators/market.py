"""Statistics of one-minute returns: volatility, the market index and each symbol's beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import DAY, floor_slot_number, utc_date
from tickwright.operators.bars import HISTORY_DAYS
from tickwright.operators.joins import join_skewed
from tickwright.operators.timeline import with_running_aggregates
from tickwright.sources.scratch import materialize

MIN_RETURNS = 30
INDEX_BASE = 100
# Relative tolerance below which differences are treated as floating-point error.
_EPSILON = 1e-14


def realized_volatility(
    returns: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute realized volatility per symbol and UTC day, and its mean over the prior `history_days` days with data."""
    daily_volatility = returns.groupBy(
        "symbol", utc_date("bar_timestamp").alias("bar_date")
    ).agg(
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(F.col("log_return") ** 2)).alias("volatility"),
    )
    trailing_window = (
        Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(-history_days, -1)
    )
    return daily_volatility.withColumn(
        "trailing_volatility", F.avg("volatility").over(trailing_window)
    )


def index(returns: DataFrame) -> DataFrame:
    """Compute a per-minute equal-weighted index with advancer and decliner counts and the advance-decline line."""
    close = F.col("close_price")
    previous_close = F.col("previous_close")
    minute_stats = returns.groupBy("bar_timestamp").agg(
        F.count_if(close > previous_close).alias("advancers"),
        F.count_if(close < previous_close).alias("decliners"),
        F.count_if(close == previous_close).alias("unchanged"),
        F.avg("log_return").alias("market_return"),
    )
    aggregates = {
        "index_level": (F.sum, F.col("market_return")),
        "advance_decline_line": (F.sum, F.col("advancers") - F.col("decliners")),
    }
    cumulative = with_running_aggregates(
        materialize(minute_stats),
        [],
        floor_slot_number("bar_timestamp", DAY),
        ["bar_timestamp"],
        aggregates,
    )
    return cumulative.withColumn("index_level", F.exp("index_level") * INDEX_BASE)


def compute_beta(returns: DataFrame, min_pairs: int = MIN_RETURNS) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the mean return of all other symbols in the same minute.

    The leave-one-out mean is derived from the minute's total minus the symbol's own return, avoiding a pairwise join.
    """
    symbol_return = F.col("log_return")
    market_return = F.col("others")
    minute_totals = returns.groupBy("bar_timestamp").agg(
        F.sum(symbol_return).alias("total"), F.count("*").alias("symbols")
    )
    return_pairs = join_skewed(
        returns, minute_totals.filter(F.col("symbols") > 1), "bar_timestamp"
    ).withColumn("others", (F.col("total") - symbol_return) / (F.col("symbols") - 1))
    regression_stats = return_pairs.groupBy("symbol").agg(
        F.count("*").alias("pair_count"),
        (
            F.max(market_return) - F.min(market_return)
            > F.max(F.abs(symbol_return) + F.abs(market_return)) * _EPSILON
        ).alias("market_varies"),
        (F.max(symbol_return) > F.min(symbol_return)).alias("own_varies"),
        F.regr_slope(symbol_return, market_return).alias("slope"),
        F.regr_r2(symbol_return, market_return).alias("fit"),
        F.avg(symbol_return).alias("own_mean"),
        F.avg(market_return).alias("market_mean"),
    )
    slope = F.when(
        F.col("market_varies"),
        F.when(F.col("own_varies"), F.col("slope")).otherwise(0.0),
    )
    return regression_stats.filter(F.col("pair_count") >= min_pairs).select(
        "symbol",
        "pair_count",
        slope.alias("beta"),
        (F.col("own_mean") - slope * F.col("market_mean")).alias("alpha"),
        F.when(F.col("market_varies") & F.col("own_varies"), F.col("fit")).alias(
            "r_squared"
        ),
    )
