"""Price changes against a baseline, and rankings of the top gainers and losers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    EPOCH,
    at,
    ceil_slot_number,
    shift_time,
    slot_start,
)
from tickwright.functions.numbers import percent_change
from tickwright.functions.ranges import cells_covering, cells_containing
from tickwright.operators.joins import join_skewed
from tickwright.operators.ticks import (
    earliest_quote,
    earliest_tick,
    latest_tick,
    quote_struct,
    to_quotes,
)
from tickwright.operators.timeline import TimeBlocks, as_of_join, get_time_bounds
from tickwright.sources.scratch import materialize

# Baseline look-back period, number of movers per direction and interval between ranking snapshots.
LOOK_BACK = timedelta(hours=1)
TOP_N = 5
BUILD_INTERVAL = timedelta(minutes=5)
_LOOK_BACK_INTERVALS = LOOK_BACK // BUILD_INTERVAL

CHANGE_COLUMNS = [
    "latest_timestamp",
    "baseline_timestamp",
    "latest_price",
    "baseline_price",
    "price_change",
    "percent_change",
]


def build_change_columns(latest: Column, baseline: Column) -> list[Column]:
    """Build the `CHANGE_COLUMNS` expressions from the latest and baseline quotes."""
    values = [
        latest["event_timestamp"],
        baseline["event_timestamp"],
        latest["price"],
        baseline["price"],
        latest["price"] - baseline["price"],
        percent_change(latest["price"], baseline["price"]),
    ]
    return [value.alias(name) for name, value in zip(CHANGE_COLUMNS, values)]


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each symbol, breaking timestamp ties by lowest id."""
    latest = ticks.groupBy("symbol").agg(latest_tick("price", "volume").alias("tick"))
    return latest.select("symbol", "tick.*").withColumnRenamed(
        "event_timestamp", "latest_timestamp"
    )


def compute_price_changes(
    ticks: DataFrame, as_of: datetime, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Compute each symbol's change from its baseline to its latest price, even if that price is dated after `as_of`.

    The baseline is the last tick at least `look_back` before `as_of`, however old, falling back to the earliest tick.
    A single aggregation finds both, so only one row per symbol and task is shuffled.
    """
    at_or_before_cutoff = F.col("event_timestamp") <= at(as_of - look_back)
    endpoints = ticks.groupBy("symbol").agg(
        latest_tick("price").alias("latest"),
        F.coalesce(
            latest_tick("price", among=at_or_before_cutoff), earliest_tick("price")
        ).alias("baseline"),
    )
    return endpoints.select(
        "symbol", *build_change_columns(F.col("latest"), F.col("baseline"))
    )


def baseline_candidates(
    ticks: DataFrame, as_of: datetime, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return the ticks that can be a symbol's latest or baseline tick at `as_of` or any later time.

    These are the ticks within the look-back window plus the last one before it. `compute_price_changes` gives the same
    result on them as on the full history, so a refresh can avoid a full scan.
    """
    at_or_before_cutoff = F.col("event_timestamp") <= at(as_of - look_back)
    columns = ["symbol", "id", "event_timestamp", "price"]
    baselines = (
        ticks.filter(at_or_before_cutoff)
        .groupBy("symbol")
        .agg(latest_tick("id", "price").alias("tick"))
    )
    return (
        ticks.filter(~at_or_before_cutoff)
        .select(*columns)
        .unionByName(baselines.select("symbol", "tick.*"))
    )


def rank_top_movers(
    changes: DataFrame, top_n: int = TOP_N, partition_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Add `direction` and `rank`, and keep the `top_n` gainers and losers in each `partition_cols` group.

    Ranking uses the rounded percent change, so a stale symbol or a tiny loss is a 0.00 gainer. Zero baselines are
    excluded. Spark applies the `top_n` limit within each task before the shuffle.
    """
    percent = F.col("percent_change")
    rank_window = Window.partitionBy(*partition_cols, "direction").orderBy(
        F.abs(percent).desc(), "symbol"
    )
    return (
        changes.filter(percent.isNotNull())
        .withColumn("direction", F.when(percent >= 0, "gainer").otherwise("loser"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .withColumn("rank", F.col("rank").cast("bigint"))
    )


def rank_watchlist_movers(
    members: DataFrame, changes: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Rank the top gainers and losers within each watchlist."""
    ranked = rank_top_movers(
        join_skewed(members, changes, "symbol"), top_n, ("watchlist_id",)
    )
    return ranked.select(
        "watchlist_id",
        "direction",
        "rank",
        "symbol",
        "latest_price",
        "baseline_price",
        "percent_change",
    )


def compute_change_per_tick(
    ticks: DataFrame, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Compute each tick's change from its symbol's price as of `look_back` earlier, or the earliest price if none."""
    earliest = ticks.groupBy("symbol").agg(earliest_quote().alias("match"))
    tick_prices = ticks.select("id", "symbol", "event_timestamp", "price")
    matched = as_of_join(
        tick_prices,
        shift_time("event_timestamp", -look_back),
        to_quotes(ticks),
        TimeBlocks.measure(ticks),
        fallback=earliest,
    )
    change_cols = build_change_columns(
        F.struct("event_timestamp", "price"), F.col("match")
    )
    return matched.select(*tick_prices.columns, *change_cols).drop(
        "latest_timestamp", "latest_price"
    )


def _expand_active_quotes(quote_ranges: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Forward-fill each quote to the snapshots in its first hour, adding the symbol's baseline at each one."""
    snapshot = F.col("mark")
    symbol_window = Window.partitionBy("symbol").orderBy("mark")
    expanded = quote_ranges.withColumn(
        "mark",
        F.explode(
            F.sequence(snapshot, F.least("until", snapshot + _LOOK_BACK_INTERVALS) - 1)
        ),
    )
    look_back_quote = F.last("latest").over(
        symbol_window.rangeBetween(Window.unboundedPreceding, -_LOOK_BACK_INTERVALS)
    )
    baseline = F.coalesce(
        look_back_quote, F.first("earliest").over(symbol_window)
    ).alias("baseline")
    return join_skewed(
        expanded.select("mark", "symbol", "latest", baseline),
        snapshots,
        "mark",
        "left_semi",
    )


def _expand_stale_quotes(
    quote_ranges: DataFrame, snapshots: DataFrame, slot_count: int, top_n: int
) -> DataFrame:
    """Forward-fill quotes to the snapshots after their first hour, where each quote is its own baseline.

    Stale quotes all tie at 0.00 and rank by symbol, so only the first `top_n` per cell (range of snapshots) can rank.
    """
    stale_from = F.col("mark") + _LOOK_BACK_INTERVALS
    valid_until = F.col("until")
    stale_ranges = quote_ranges.filter(
        (stale_from < valid_until) & (F.col("latest.price") != 0)
    )
    cells = stale_ranges.select(
        "symbol",
        "latest",
        F.explode(cells_covering(stale_from, valid_until, slot_count)).alias("cell"),
    )
    return (
        cells.withColumn(
            "place", F.row_number().over(Window.partitionBy("cell").orderBy("symbol"))
        )
        .filter(F.col("place") <= top_n)
        .join(
            snapshots.withColumn(
                "cell", F.explode(cells_containing(F.col("mark"), slot_count))
            ),
            "cell",
        )
        .select("mark", "symbol", "latest", F.col("latest").alias("baseline"))
    )


def movers_history(ticks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Backfill the top gainers and losers for each five-minute snapshot (`mark`) that has new ticks.

    Ticks are reduced to one quote per symbol and snapshot, valid `until` the symbol's next quote. A quote can show a
    change for an hour, then becomes a 0.00 gainer. Stale periods stay as ranges to avoid a symbol-snapshot cross join.
    """
    snapshot_quotes = materialize(
        ticks.groupBy(
            "symbol", ceil_slot_number("event_timestamp", BUILD_INTERVAL).alias("mark")
        ).agg(F.max(quote_struct()).alias("latest"), earliest_quote().alias("earliest"))
    )
    start, end = (
        bound or EPOCH
        for bound in get_time_bounds(snapshot_quotes, "latest.event_timestamp")
    )
    next_snapshot = F.lead("mark").over(Window.partitionBy("symbol").orderBy("mark"))
    quote_ranges = snapshot_quotes.withColumn(
        "until",
        F.coalesce(next_snapshot, ceil_slot_number(at(end), BUILD_INTERVAL) + 1),
    )
    snapshots = snapshot_quotes.select("mark").distinct()
    slot_count = (end - start) // BUILD_INTERVAL + 2

    expanded = _expand_active_quotes(quote_ranges, snapshots).unionByName(
        _expand_stale_quotes(quote_ranges, snapshots, slot_count, top_n)
    )
    as_of = slot_start(F.col("mark"), BUILD_INTERVAL).alias("as_of")
    changes = expanded.select(
        as_of, "symbol", *build_change_columns(F.col("latest"), F.col("baseline"))
    )
    return rank_top_movers(changes, top_n, ("as_of",)).select(
        "as_of", "direction", "rank", "symbol", *CHANGE_COLUMNS
    )
