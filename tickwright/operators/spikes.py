"""Volume spike analysis: spike episodes and subsequent price impact."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import MINUTE, micros, floor_slot_number
from tickwright.functions.numbers import percent_change
from tickwright.operators.rolling import volume_spikes
from tickwright.operators.ticks import to_quotes
from tickwright.operators.timeline import TimeBlocks, as_of_join, sessionize_spans
from tickwright.sources.scratch import materialize

MAX_EPISODE_GAP = timedelta(minutes=5)
HORIZON_MINUTES = (5, 15, 60)


def find_episodes(
    flagged: DataFrame, max_gap: timedelta = MAX_EPISODE_GAP
) -> DataFrame:
    """Sessionize the spikes in `volume_spikes` output into episodes, with at most `max_gap` between consecutive spikes.

    Spikes are pre-aggregated into time slots of length `max_gap`, since no gap within a slot can exceed it.
    """
    spike = F.struct("event_timestamp", "id", "price")
    agg_funcs = {
        "first": F.min,
        "last": F.max,
        "spike_ticks": F.sum,
        "peak_volume": F.max,
        "peak_ratio": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    values = [spike, spike, F.lit(1), F.col("volume"), F.col("spike_ratio")]
    spike_metrics = flagged.filter("is_volume_spike").withColumns(
        dict(zip(agg_funcs, values))
    )
    slots = spike_metrics.groupBy(
        "symbol", floor_slot_number("event_timestamp", max_gap).alias("slot")
    ).agg(*agg_exprs)
    start = F.col("first.event_timestamp")
    end = F.col("last.event_timestamp")
    episodes = (
        sessionize_spans(slots, "symbol", start, end, max_gap)
        .groupBy("symbol", "chain")
        .agg(*agg_exprs)
    )
    return episodes.select(
        "symbol",
        start.alias("episode_start"),
        end.alias("episode_end"),
        "spike_ticks",
        "peak_volume",
        "peak_ratio",
        F.col("first.price").alias("start_price"),
        F.col("last.price").alias("end_price"),
    )


def compute_price_impact(
    ticks: DataFrame, horizons: tuple[int, ...] = HORIZON_MINUTES
) -> DataFrame:
    """Compute the price change from each spike to its symbol's last subsequent tick within each horizon (minutes)."""
    blocks = TimeBlocks.measure(ticks)
    spike_columns = ["symbol", "event_timestamp", "price"]
    spikes = materialize(
        volume_spikes(ticks, blocks)
        .filter("is_volume_spike")
        .select("id", *spike_columns)
    )
    spike_horizons = spikes.select(
        "id", F.explode(F.lit(list(horizons))).alias("horizon_minutes"), *spike_columns
    )
    horizon_micros = F.col("horizon_minutes").cast("bigint") * micros(MINUTE)
    matched = as_of_join(
        spike_horizons,
        F.timestamp_micros(F.unix_micros("event_timestamp") + horizon_micros),
        to_quotes(ticks),
        blocks,
    )
    later_quote = F.when(
        F.col("match.event_timestamp") > F.col("event_timestamp"), F.col("match")
    )
    return matched.select(
        *spike_horizons.columns,
        later_quote["event_timestamp"].alias("later_timestamp"),
        later_quote["price"].alias("later_price"),
        percent_change(later_quote["price"], F.col("price")).alias("percent_change"),
    )
