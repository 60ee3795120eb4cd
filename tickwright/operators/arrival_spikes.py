"""Detect volume spikes as of each tick's arrival, before later arrivals fill in its window frame.

The frame is bounded by both event time and arrival order, which no window function can express.
"""

from contextlib import ExitStack
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import DAY, micros, shift_time
from tickwright.functions.numbers import (
    HALF_BASE,
    floor_div,
    split_bigint,
    rounded_quotient,
    widen_to_decimal,
)
from tickwright.operators.dominance import (
    compute_dominance_sums,
    sum_weights_below_rank,
)
from tickwright.operators.joins import join_skewed
from tickwright.operators.kernels import Columns, apply_by_group
from tickwright.operators.rolling import SPIKE_FACTOR, VOLUME_FRAME
from tickwright.operators.timeline import (
    TimeBlocks,
    get_max_block_rows,
    with_running_aggregates,
)
from tickwright.sources.scratch import cached, materialized

MAX_LATENESS = timedelta(minutes=5)
ARRIVAL_ORDER = ["is_new", "ingested_at", "id"]
ALERTS_SCHEMA = (
    "id bigint, symbol string, event_timestamp timestamp, volume bigint, frame_ticks bigint, "
    "average_volume decimal(21,2)"
)

# Each tick's contribution to a frame: a count of one, and the upper and lower halves of its volume.
_WEIGHT_COLUMNS = ["frame_ticks", "upper", "lower"]
_CANDIDATE_COLUMNS = ["id", "instant", "volume"]


def _sum_frames_in_block(block: pa.Table) -> Columns:
    block = block.sort_by([(name, "ascending") for name in ARRIVAL_ORDER])
    event_micros = block["instant"].to_numpy()
    is_on_time = np.maximum.accumulate(event_micros) - event_micros <= micros(
        MAX_LATENESS
    )
    candidate_indices = np.flatnonzero(is_on_time & block["is_judged"].to_numpy())
    time_order = np.argsort(event_micros, kind="stable")
    sums = sum_weights_below_rank(
        time_order,
        np.array([block[name].to_numpy() for name in _WEIGHT_COLUMNS])[:, time_order],
        np.searchsorted(
            event_micros[time_order],
            event_micros[candidate_indices] - micros(VOLUME_FRAME),
            "left",
        ),
        np.searchsorted(
            event_micros[time_order], event_micros[candidate_indices], "right"
        ),
        candidate_indices + 1,
    )
    return {
        name: block[name].take(candidate_indices) for name in _CANDIDATE_COLUMNS
    } | dict(zip(_WEIGHT_COLUMNS, sums))


def _sum_frames_by_overlap(ticks: DataFrame, blocks: TimeBlocks) -> DataFrame:
    """Compute frame sums by padding each block with neighboring ticks. Blocks must be at least one frame wide.

    Each block also gets the earliest-arriving tick past its padding, since any of its own ticks that arrive after
    that one exceed the allowed lateness.
    """
    event_micros = F.col("instant")
    width = blocks.widths()
    first_block, last_block = (
        floor_div(event_micros + micros(offset), width)
        for offset in (-MAX_LATENESS, VOLUME_FRAME)
    )
    replicated = ticks.select(
        "*", F.posexplode(F.sequence(first_block, last_block)).alias("copy", "block")
    ).withColumns(
        {
            "tick": F.struct(*ARRIVAL_ORDER, "instant", "volume", *_WEIGHT_COLUMNS),
            "is_judged": F.col("is_new")
            & (floor_div(event_micros, width) == F.col("block")),
        }
    )
    later_blocks = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermark_ticks = (
        replicated.groupBy("symbol", "block")
        .agg(F.min(F.when(F.col("copy") == 0, F.col("tick"))).alias("tick"))
        .select(
            "symbol",
            "block",
            F.min("tick").over(later_blocks).alias("tick"),
            F.lit(False).alias("is_judged"),
        )
        .filter(F.col("tick").isNotNull())
    )
    block_ticks = (
        replicated.select(*watermark_ticks.columns)
        .union(watermark_ticks)
        .select("symbol", "block", "tick.*", "is_judged")
    )
    schema = ", ".join(
        f"{name} bigint" for name in [*_CANDIDATE_COLUMNS, *_WEIGHT_COLUMNS]
    )
    return apply_by_group(
        block_ticks, ["symbol", "block"], _sum_frames_in_block, schema
    ).drop("block")


def _sum_frames_by_expiry(
    ticks: DataFrame, blocks: TimeBlocks, exit_stack: ExitStack
) -> DataFrame:
    """Compute frame sums for hot symbols whose frames exceed one task, retracting each tick's weights after an hour."""
    sort_keys = ["symbol", *ARRIVAL_ORDER]
    sorted_ticks = ticks.repartitionByRange(
        ticks.count() // get_max_block_rows(ticks) + 1, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    arrival_columns = {
        "y_cell": F.spark_partition_id(),
        "y": F.monotonically_increasing_id(),
    }
    numbered = exit_stack.enter_context(
        materialized(sorted_ticks.withColumns(arrival_columns))
    )
    event_micros = F.col("instant")
    with_max_time = with_running_aggregates(
        numbered, ["symbol"], F.col("y_cell"), ["y"], {"newest": (F.max, event_micros)}
    )
    candidates = with_max_time.filter(
        F.col("is_new") & (F.col("newest") - event_micros <= micros(MAX_LATENESS))
    )

    time_by_sign = F.create_map(
        F.lit(1), event_micros, F.lit(-1), event_micros + micros(VOLUME_FRAME) + 1
    )
    points = numbered.select(
        "*", F.explode(time_by_sign).alias("sign", "x")
    ).withColumns(
        {
            "x_cell": floor_div(F.col("x"), blocks.widths()),
            "asker": F.when(F.col("sign") == 1, F.col("id")),
        }
        | {name: F.col(name) * F.col("sign") for name in _WEIGHT_COLUMNS}
    )
    sums = compute_dominance_sums(points, "symbol", _WEIGHT_COLUMNS).withColumnRenamed(
        "asker", "id"
    )
    return candidates.select("symbol", *_CANDIDATE_COLUMNS).join(sums, "id")


def _add_weights(ticks: DataFrame, is_new: bool) -> DataFrame:
    weights = {
        name: weight.cast("bigint")
        for name, weight in zip(
            _WEIGHT_COLUMNS, [F.lit(1), *split_bigint(F.col("volume"))]
        )
    }
    weighted = ticks.withColumns(weights | {"is_new": F.lit(is_new)})
    return weighted.select(
        "symbol", *ARRIVAL_ORDER, "event_timestamp", "volume", *_WEIGHT_COLUMNS
    )


def _compact_history(history: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Return the history relevant to `new_ticks`, aggregating ticks common to all of a symbol's new frames into one row.

    For a short batch, only a few seconds at either end of the hour of history are then shuffled.
    """
    event_time = F.col("event_timestamp")
    bounds = new_ticks.groupBy("symbol").agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    compacted_time = F.when(
        event_time.between(shift_time("last", -VOLUME_FRAME), F.col("first")),
        F.col("first"),
    ).otherwise(event_time)
    return (
        join_skewed(history, bounds, "symbol")
        .filter(event_time >= shift_time("first", -VOLUME_FRAME))
        .groupBy("symbol", compacted_time.alias("event_timestamp"))
        .agg(
            *[F.min(name).alias(name) for name in [*ARRIVAL_ORDER, "volume"]],
            *[F.sum(name).alias(name) for name in _WEIGHT_COLUMNS],
        )
    )


def detect_spikes_on_arrival(
    new_ticks: DataFrame, history: DataFrame, exit_stack: ExitStack
) -> DataFrame:
    """Return the staged `new_ticks` whose volume is a spike relative to the ticks received up to their arrival.

    `history` holds the ticks retained from previous batches. A tick more than `MAX_LATENESS` behind its symbol's latest
    event time never alerts, but still counts in later frames. The result is valid until `exit_stack` is closed.
    """
    combined = _add_weights(new_ticks, True).unionByName(
        _compact_history(_add_weights(history, False), new_ticks)
    )
    combined = exit_stack.enter_context(cached(combined))
    blocks = TimeBlocks.measure(combined, widest=DAY)
    ticks = combined.withColumn("instant", F.unix_micros("event_timestamp")).drop(
        "event_timestamp"
    )
    frame_fits_block = blocks.widths() >= micros(VOLUME_FRAME)
    frame_sums = _sum_frames_by_overlap(ticks.filter(frame_fits_block), blocks)
    if blocks.narrowest < micros(VOLUME_FRAME):
        frame_sums = frame_sums.unionByName(
            _sum_frames_by_expiry(ticks.filter(~frame_fits_block), blocks, exit_stack)
        )

    total_volume = widen_to_decimal(F.col("upper")) * HALF_BASE + F.col("lower")
    tick_count = F.col("frame_ticks")
    return frame_sums.filter(
        widen_to_decimal(F.col("volume")) * tick_count > total_volume * SPIKE_FACTOR
    ).select(
        "id",
        "symbol",
        F.timestamp_micros("instant").alias("event_timestamp"),
        "volume",
        "frame_ticks",
        rounded_quotient(total_volume, tick_count, 21).alias("average_volume"),
    )


def worth_remembering(ticks: DataFrame) -> DataFrame:
    """Return the ticks to retain as state: those that can still fall in the frame of a future on-time tick."""
    cutoff = shift_time(F.max("event_timestamp"), -(MAX_LATENESS + VOLUME_FRAME))
    symbol_cutoffs = ticks.groupBy("symbol").agg(cutoff.alias("oldest"))
    recent = join_skewed(ticks, symbol_cutoffs, "symbol").filter(
        F.col("event_timestamp") >= F.col("oldest")
    )
    return recent.select(*ticks.columns)
