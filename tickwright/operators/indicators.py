"""Technical indicators over each symbol's closing prices: MACD, RSI and maximum drawdown."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import DAY, floor_slot_number
from tickwright.operators.bars import BAR_BLOCK_WIDTH
from tickwright.operators.kernels import BlockScan, Columns, apply_by_group, compute_ema
from tickwright.operators.timeline import with_running_aggregates

# Spans of the fast, slow and signal EMAs.
MACD_SPANS = (12, 26, 9)
RSI_PERIOD = 14


class _MacdScan(BlockScan):
    """Block scan for MACD. The EMAs are linear in their initial values, so a block is a matrix power plus an offset."""

    order = ("bar_timestamp",)
    summary_schema = "first_close double, length bigint, from_zero array<double>"
    state_schema = "averages array<double>"
    result_schema = "bar_timestamp timestamp, close_price double, ema_12 double, ema_26 double, macd double, macd_signal double"
    weights = tuple(2 / (span + 1) for span in MACD_SPANS)

    def _averages(self, closes: np.ndarray, initial_emas: np.ndarray) -> np.ndarray:
        fast = compute_ema(closes, self.weights[0], initial_emas[0])
        slow = compute_ema(closes, self.weights[1], initial_emas[1])
        return np.array(
            [fast, slow, compute_ema(fast - slow, self.weights[2], initial_emas[2])]
        )

    @staticmethod
    def _opening(state: dict | None, first_close: float) -> np.ndarray:
        return np.array(state["averages"] if state else [first_close, first_close, 0.0])

    def summarize(self, block: pa.Table) -> dict:
        closes = block["close_price"].to_numpy()
        zero_state_emas = self._averages(closes, np.zeros(3))[:, -1]
        return {
            "first_close": closes[0],
            "length": len(closes),
            "from_zero": zero_state_emas,
        }

    def advance(self, state: dict | None, summary: dict) -> dict:
        fast, slow, signal = self.weights
        decay = [
            [1 - fast, 0, 0],
            [0, 1 - slow, 0],
            [signal * (1 - fast), -signal * (1 - slow), 1 - signal],
        ]
        decayed_emas = np.linalg.matrix_power(decay, summary["length"]) @ self._opening(
            state, summary["first_close"]
        )
        return {"averages": decayed_emas + summary["from_zero"]}

    def finish(self, block: pa.Table, state: dict | None) -> Columns:
        closes = block["close_price"].to_numpy()
        fast, slow, signal = self._averages(closes, self._opening(state, closes[0]))
        indicators = {
            "ema_12": fast,
            "ema_26": slow,
            "macd": fast - slow,
            "macd_signal": signal,
        }
        return {
            "bar_timestamp": block["bar_timestamp"],
            "close_price": closes,
        } | indicators


def compute_macd(closes: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line over each symbol's full history."""
    block = floor_slot_number("bar_timestamp", BAR_BLOCK_WIDTH).alias("block")
    return _MacdScan().run(
        closes.select("symbol", block, "bar_timestamp", "close_price")
    )


def compute_rsi(closes: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute Wilder's relative strength index per symbol and UTC day. It is null for a day's first `period` bars."""

    def compute_wilder_average(values: np.ndarray) -> np.ndarray:
        seed = values[:period].mean()
        return np.append(seed, compute_ema(values[period:], 1 / period, seed))

    def compute_intraday_rsi(bars: pa.Table) -> Columns:
        bars = bars.sort_by("bar_timestamp")
        deltas = np.diff(bars["close_price"].to_numpy())
        rsi = np.full(bars.num_rows, 50.0)
        if bars.num_rows > period:
            gain = compute_wilder_average(np.maximum(deltas, 0))
            loss = compute_wilder_average(np.maximum(-deltas, 0))
            np.divide(100 * gain, gain + loss, out=rsi[period:], where=gain + loss > 0)
        is_warmup = np.arange(bars.num_rows) < period
        return {
            "bar_timestamp": bars["bar_timestamp"],
            "close_price": bars["close_price"],
            "rsi": pa.array(rsi, mask=is_warmup),
        }

    with_day = closes.select(
        "symbol",
        floor_slot_number("bar_timestamp", DAY).alias("day"),
        "bar_timestamp",
        "close_price",
    )
    schema = "bar_timestamp timestamp, close_price double, rsi double"
    return apply_by_group(
        with_day, ["symbol", "day"], compute_intraday_rsi, schema
    ).drop("day")


def compute_max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery time.

    Bars are grouped by the most recent preceding bar at the all-time high. Each group is one drawdown period, and its
    last bar is the recovery if it reaches that high again.
    """
    close = F.col("close_price")
    timestamp = F.col("bar_timestamp")
    peak_candidate = F.struct(close, (-F.unix_micros(timestamp)).alias("seniority"))
    with_highs = with_running_aggregates(
        closes.select("symbol", timestamp, close),
        ["symbol"],
        floor_slot_number(timestamp, BAR_BLOCK_WIDTH),
        [timestamp],
        {
            "last_high": (F.max, F.struct(close, timestamp)),
            "first_high": (F.max, peak_candidate),
        },
        include_self=False,
    )
    peak = F.greatest("first_high", peak_candidate)
    trough = F.struct(
        (close / peak["close_price"] - 1).alias("change"),
        timestamp,
        close,
        peak.alias("peak"),
    )
    drawdowns = with_highs.groupBy("symbol", "last_high.bar_timestamp").agg(
        F.min(trough).alias("trough"),
        F.min(F.when(close >= F.col("last_high.close_price"), timestamp)).alias(
            "recovered_at"
        ),
    )
    max_drawdowns = drawdowns.groupBy("symbol").agg(
        F.min("trough").alias("trough"), F.min_by("recovered_at", "trough").alias("end")
    )
    return max_drawdowns.select(
        "symbol",
        F.abs("trough.change").alias("drawdown"),
        F.timestamp_micros(-F.col("trough.peak.seniority")).alias("peak_timestamp"),
        F.col("trough.peak.close_price").alias("peak_price"),
        F.col("trough.bar_timestamp").alias("trough_timestamp"),
        F.col("trough.close_price").alias("trough_price"),
        F.when(F.col("trough.change") < 0, F.col("end")).alias("recovered_at"),
    )
