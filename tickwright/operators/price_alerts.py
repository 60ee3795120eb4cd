"""Alerts triggered when a symbol's price moves by a threshold from its anchor, the price at its previous alert."""

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import DAY
from tickwright.functions.numbers import to_cents
from tickwright.operators.kernels import BlockScan, Columns
from tickwright.operators.timeline import TimeBlocks

ALERT_BASIS_POINTS = 100
_BASIS_POINTS_PER_UNIT = 10_000


def _differs_from_previous(column: pa.ChunkedArray) -> np.ndarray:
    values = column.to_numpy()
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _filter_alert_candidates(block: pa.Table) -> pa.Table:
    """Keep the first tick per timestamp if its price is positive and has changed. An unchanged price never alerts."""
    ticks = block.filter(
        _differs_from_previous(block["event_timestamp"])
        & (block["cents"].to_numpy() > 0)
    )
    return ticks.filter(_differs_from_previous(ticks["cents"]))


@dataclass(frozen=True)
class _PriceAlertScan(BlockScan):
    """Block scan for price alerts. Each alert depends on the previous one, but block summaries need no initial anchor.

    For any initial anchor, the block's first alert occurs on a tick that sets a new high or low within the block, and
    the anchor is known from then on. The summary stores those prices with the final anchor and alert count for each.
    """

    basis_points: int

    order = ("event_timestamp", "id")
    summary_schema = (
        "records array<bigint>, final_anchors array<bigint>, alert_counts array<bigint>"
    )
    state_schema = "anchor bigint, alerts bigint"
    result_schema = "alert_number bigint, id bigint, event_timestamp timestamp, cents bigint, anchor bigint"

    def _least_move(self, anchor: np.ndarray | int) -> np.ndarray | int:
        return -(-anchor * self.basis_points // _BASIS_POINTS_PER_UNIT)

    def _first_alert(self, prices: np.ndarray, anchor: int) -> int:
        return int(
            np.append(
                np.abs(prices - anchor) >= self._least_move(anchor), True
            ).argmax()
        )

    def _next_alerts(self, prices: np.ndarray) -> np.ndarray:
        """Return the index of the next alert with each tick as the anchor, or `len(prices)` if there is none.

        Uses vectorized binary lifting over a min/max sparse table to skip ranges that stay within the threshold.
        """
        count = len(prices)
        position = np.arange(len(prices))
        sparse_table = [(prices, prices)]
        for level in range(count.bit_length() - 1):
            (lows, highs), right_start = sparse_table[-1], np.minimum(
                position + 2**level, count - 1
            )
            sparse_table.append(
                (
                    np.minimum(lows, lows[right_start]),
                    np.maximum(highs, highs[right_start]),
                )
            )
        lower_bound = prices - self._least_move(prices)
        upper_bound = prices + self._least_move(prices)
        for level, (lows, highs) in reversed(list(enumerate(sparse_table))):
            start = np.minimum(position, count - 1)
            position = (
                position
                + ((lows[start] > lower_bound) & (highs[start] < upper_bound))
                * 2**level
            )
        return np.minimum(position, count)

    def summarize(self, block: pa.Table) -> dict:
        prices = _filter_alert_candidates(block)["cents"].to_numpy()
        running_low = np.minimum.accumulate(prices)
        running_high = np.maximum.accumulate(prices)
        extrema_idx = np.flatnonzero(np.diff(running_high - running_low, prepend=-1))
        # Once the price range exceeds any anchor's threshold band, every anchor has triggered its first alert.
        exceeds_band = running_high[extrema_idx] * (
            _BASIS_POINTS_PER_UNIT - self.basis_points
        ) >= running_low[extrema_idx] * (_BASIS_POINTS_PER_UNIT + self.basis_points)
        extrema_idx = extrema_idx[: np.count_nonzero(~exceeds_band) + 1]

        # Use pointer jumping to find the end and length of each tick's alert chain.
        next_alert_idx = self._next_alerts(prices)
        chain_lengths = (next_alert_idx < len(prices)).astype(np.int64)
        last_idx = np.where(chain_lengths, next_alert_idx, np.arange(len(prices)))
        while chain_lengths[last_idx].any():
            chain_lengths = chain_lengths + chain_lengths[last_idx]
            last_idx = last_idx[last_idx]
        outcomes = {
            "final_anchors": prices[last_idx[extrema_idx]],
            "alert_counts": chain_lengths[extrema_idx] + 1,
        }
        return {"records": prices[extrema_idx]} | outcomes

    def advance(self, state: dict | None, summary: dict) -> dict | None:
        extrema = summary["records"]
        if not extrema:
            return state
        state = state or {"anchor": extrema[0], "alerts": 0}
        first_idx = self._first_alert(np.array(extrema), state["anchor"])
        if first_idx == len(extrema):
            return state
        return {
            "anchor": summary["final_anchors"][first_idx],
            "alerts": state["alerts"] + summary["alert_counts"][first_idx],
        }

    def finish(self, block: pa.Table, state: dict | None) -> Columns:
        ticks = _filter_alert_candidates(block)
        prices = ticks["cents"].to_numpy()
        state = state or {"anchor": prices[0] if len(prices) else 0, "alerts": 0}
        next_alert_idx = self._next_alerts(prices)
        alert_idx = [self._first_alert(prices, state["anchor"])]
        while alert_idx[-1] < len(prices):
            alert_idx.append(next_alert_idx[alert_idx[-1]])
        alerts = ticks.take(np.array(alert_idx[:-1], np.int64))
        return {
            "alert_number": state["alerts"] + 1 + np.arange(alerts.num_rows),
            "id": alerts["id"],
            "event_timestamp": alerts["event_timestamp"],
            "cents": alerts["cents"],
            "anchor": np.append(state["anchor"], alerts["cents"].to_numpy())[:-1],
        }


def detect_price_move_alerts(
    ticks: DataFrame, basis_points: int = ALERT_BASIS_POINTS
) -> DataFrame:
    """Return an alert for each tick at least `basis_points` from the anchor; its price becomes the new anchor.

    A symbol's first price is its initial anchor. Only the lowest id per timestamp is used, if its price is positive.
    """
    if basis_points < 1:
        raise ValueError("an alert needs a move of at least one basis point")
    block = (
        TimeBlocks.measure(ticks, widest=DAY).number("event_timestamp").alias("block")
    )
    scan_input = ticks.select(
        "symbol",
        block,
        "event_timestamp",
        "id",
        to_cents(F.col("price")).alias("cents"),
    )
    price, anchor = (
        (F.col(name) * F.lit(Decimal("0.01"))).cast("decimal(10,2)")
        for name in ("cents", "anchor")
    )
    output_cols = {
        "price": price,
        "anchor_price": anchor,
        "direction": F.when(price > anchor, "up").otherwise("down"),
    }
    return (
        _PriceAlertScan(basis_points)
        .run(scan_input)
        .withColumns(output_cols)
        .drop("cents", "anchor")
    )
