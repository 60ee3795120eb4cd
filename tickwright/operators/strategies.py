"""Trading performance and risk: a moving average crossover backtest and value at risk."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import MICROSECOND, at, shift_time
from tickwright.operators.joins import join_skewed
from tickwright.operators.rolling import find_crossovers
from tickwright.operators.tails import compute_tail_losses
from tickwright.operators.ticks import earliest_quote, to_quotes
from tickwright.operators.timeline import (
    TimeBlocks,
    as_of_join,
    with_running_aggregates_by_time,
)
from tickwright.sources.scratch import materialize

# Value at risk is the loss reached or exceeded in one out of this many minutes.
TAIL_ONE_IN = 100


def _negate_timestamp(time: Column | str) -> Column:
    return F.timestamp_micros(-F.unix_micros(time))


def _with_fills(signals: DataFrame, ticks: DataFrame, blocks: TimeBlocks) -> DataFrame:
    """Add a `fill` to each signal: its symbol's next positive price, falling back to the last positive price.

    Timestamps are negated to make the as-of join look forward in time.
    """
    reversed_ticks = ticks.filter(F.col("price") > 0).withColumn(
        "event_timestamp", _negate_timestamp("event_timestamp")
    )
    last_quotes = reversed_ticks.groupBy("symbol").agg(earliest_quote().alias("match"))
    matched = as_of_join(
        signals,
        _negate_timestamp(shift_time("event_timestamp", MICROSECOND)),
        to_quotes(reversed_ticks),
        blocks,
        last_quotes,
    )
    fill_time = _negate_timestamp("match.event_timestamp")
    fill = F.struct(
        fill_time.alias("time"),
        "match.price",
        (fill_time > F.col("event_timestamp")).alias("is_after"),
    )
    return matched.select(*signals.columns, fill.alias("fill"))


def _build_trade_signals(ticks: DataFrame, blocks: TimeBlocks) -> DataFrame:
    """Build a signal for each crossover, with a `buys` flag and a `trade` number.

    If a symbol's last crossover is a buy, a sentinel sell is added at `datetime.max` so that every trade has an exit.
    """
    is_buy = (F.col("direction") == "up").alias("buys")
    signals = materialize(
        find_crossovers(ticks, blocks).select("symbol", "event_timestamp", is_buy)
    )
    open_positions = (
        signals.groupBy("symbol")
        .agg(F.max_by("buys", "event_timestamp").alias("holds"))
        .filter("holds")
    )
    signals = signals.union(
        open_positions.select("symbol", at(datetime.max), F.lit(False))
    )
    return with_running_aggregates_by_time(
        signals,
        blocks,
        ["event_timestamp"],
        {"trade": (F.sum, F.col("buys").cast("int"))},
    )


def backtest_crossover_trades(ticks: DataFrame) -> DataFrame:
    """Backtest buying one share at the first price after each upward crossover and selling after the next downward one.

    Returns one row per trade, with its profit and the symbol's cumulative profit. An unsold position is marked open and
    valued at the symbol's last positive price.
    """
    blocks = TimeBlocks.measure(ticks)
    entry_fill, exit_fill = (
        F.max(F.when(F.col("buys") == is_buy, F.col("fill")))
        for is_buy in (True, False)
    )
    trades = materialize(
        _with_fills(_build_trade_signals(ticks, blocks), ticks, blocks)
        .groupBy("symbol", "trade")
        .agg(
            F.min("event_timestamp").alias("signal_timestamp"),
            entry_fill.alias("entry"),
            exit_fill.alias("exit"),
        )
        .filter("entry.is_after")
        .select(
            "symbol",
            "signal_timestamp",
            F.col("entry.time").alias("entry_timestamp"),
            F.col("entry.price").alias("entry_price"),
            F.col("exit.time").alias("exit_timestamp"),
            F.col("exit.price").alias("exit_price"),
            (~F.col("exit.is_after")).alias("is_open"),
            (F.col("exit.price") - F.col("entry.price")).alias("profit"),
        )
    )
    running_totals = with_running_aggregates_by_time(
        trades, blocks, ["signal_timestamp"], {"total_profit": (F.sum, F.col("profit"))}
    )
    return running_totals.select(
        *trades.columns, F.col("total_profit").cast("decimal(21,2)")
    )


def compute_value_at_risk(
    members: DataFrame, returns: DataFrame, one_in: int = TAIL_ONE_IN
) -> DataFrame:
    """Compute each watchlist's value at risk and expected shortfall over the worst 1 / `one_in` of its minutes.

    A watchlist is an equal-weighted portfolio of its symbols that have any return; missing returns count as zero loss.
    Watchlists with fewer than `one_in` minutes are excluded. Identical portfolios are deduplicated and computed once.
    """
    losses = materialize(
        returns.select(
            "symbol", "bar_timestamp", (-F.expm1("log_return")).alias("loss")
        )
    )
    holdings = join_skewed(
        members, losses.select("symbol").distinct(), "symbol", "left_semi"
    )
    watchlists = holdings.groupBy("watchlist_id").agg(
        F.sort_array(F.collect_list("symbol")).alias("symbols")
    )
    watchlists = materialize(
        watchlists.withColumn("portfolio", F.unhex(F.md5(F.to_json("symbols"))))
    )
    tail_losses = compute_tail_losses(
        materialize(watchlists.select("portfolio", "symbols").distinct()),
        losses,
        one_in,
    )
    holding_count = F.size("symbols").cast("bigint")
    return join_skewed(watchlists, tail_losses, "portfolio").select(
        "watchlist_id",
        holding_count.alias("holdings"),
        "minute_count",
        (F.col("least") / holding_count).alias("value_at_risk"),
        (F.col("mean") / holding_count).alias("expected_shortfall"),
    )
