"""Batch evaluation of dashboard requests, at a cost that does not grow with the overlap between their ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import MICROSECOND, shift_time
from tickwright.functions.numbers import to_cents, mean_price, widen_to_decimal
from tickwright.functions.ranges import cells_covering, cells_containing
from tickwright.functions.symbols import normalize_staged_symbol
from tickwright.operators.joins import join_skewed
from tickwright.operators.movers import build_change_columns
from tickwright.operators.panels import DEFAULT_RANGE
from tickwright.operators.rolling import volume_spikes
from tickwright.operators.ticks import earliest_quote, to_quotes
from tickwright.operators.timeline import (
    TimeBlocks,
    as_of_join,
    with_running_aggregates_by_time,
)
from tickwright.sources.scratch import materialize


def _explode_range_endpoints(requests: DataFrame) -> DataFrame:
    """Return two endpoint rows (`is_end`, `instant`) for each request with a non-null symbol and start <= end."""
    end = F.coalesce("range_end", "requested_at")
    start = F.coalesce("range_start", shift_time(end, -DEFAULT_RANGE))
    valid_requests = requests.filter(F.col("symbol").isNotNull() & (start <= end))
    endpoints = F.explode(F.create_map(F.lit(False), start, F.lit(True), end)).alias(
        "is_end", "instant"
    )
    return valid_requests.select(
        "request_id", normalize_staged_symbol("symbol").alias("symbol"), endpoints
    ).distinct()


def _join_endpoint_values(
    endpoints: DataFrame, lookup: DataFrame, column: str
) -> DataFrame:
    """Join endpoints to `lookup` on (`symbol`, `instant`) and pivot `column` to `at_start` and `at_end` per request."""
    is_end, value = F.col("is_end"), F.col(column)
    at_start = F.max(F.when(~is_end, value)).alias("at_start")
    at_end = F.max(F.when(is_end, value)).alias("at_end")
    return (
        endpoints.join(lookup, ["symbol", "instant"])
        .groupBy("request_id", "symbol")
        .agg(at_start, at_end)
    )


def _left_join_to_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    return requests.select("request_id").distinct().join(results, "request_id", "left")


def _measure_shared_blocks(ticks: DataFrame, instants: DataFrame) -> TimeBlocks:
    return TimeBlocks.measure(
        instants.union(ticks.select("symbol", "event_timestamp")), "instant"
    )


def compute_price_changes(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the price change of each request's symbol from the start to the end of its range.

    If a symbol's first tick is inside the range, it provides the start price. Each distinct instant is looked up once.
    """
    endpoints = _explode_range_endpoints(requests)
    instants = endpoints.select("symbol", "instant").distinct()
    earliest = ticks.groupBy("symbol").agg(earliest_quote().alias("match"))
    matched = as_of_join(
        instants,
        F.col("instant"),
        to_quotes(ticks),
        _measure_shared_blocks(ticks, instants),
        fallback=earliest,
    )
    matched = matched.withColumn(
        "match",
        F.col("match").withField(
            "is_known", F.expr("match.event_timestamp <= instant")
        ),
    )
    endpoint_quotes = _join_endpoint_values(endpoints, matched, "match").filter(
        "at_end.is_known"
    )
    changes = endpoint_quotes.select(
        "request_id", *build_change_columns(F.col("at_end"), F.col("at_start"))
    )
    return _left_join_to_requests(requests, changes)


def get_requested_ticks(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the staged ticks in any request's range, with the number of matching requests as `request_count`.

    A running sum of +1 at each range's start and -1 just after its end avoids a range join of ticks and requests.
    """
    is_end = F.col("is_end")
    time = F.col("event_timestamp")
    deltas = _explode_range_endpoints(requests).select(
        "symbol",
        F.when(is_end, shift_time("instant", MICROSECOND))
        .otherwise(F.col("instant"))
        .alias("event_timestamp"),
        F.when(is_end, -1).otherwise(1).alias("change"),
    )
    deltas = materialize(
        deltas.groupBy("symbol", time).agg(F.sum("change").alias("change"))
    )
    request_bounds = deltas.groupBy("symbol").agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    candidates = join_skewed(ticks, request_bounds, "symbol").filter(
        time.between(F.col("first"), F.col("last"))
    )
    combined = candidates.select(*ticks.columns).unionByName(
        deltas, allowMissingColumns=True
    )
    blocks = _measure_shared_blocks(
        ticks, deltas.select("symbol", time.alias("instant"))
    )
    counted = with_running_aggregates_by_time(
        combined,
        blocks,
        ["event_timestamp"],
        {"request_count": (F.sum, F.col("change"))},
    )
    return counted.filter(F.col("change").isNull() & (F.col("request_count") > 0)).drop(
        "change"
    )


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    agg_funcs = {
        "tick_count": F.sum,
        "spike_count": F.sum,
        "low_price": F.min,
        "high_price": F.max,
        "cents": F.sum,
    }
    return df.groupBy(*keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )


def _aggregate_segments(
    ticks: DataFrame, boundaries: DataFrame, blocks: TimeBlocks
) -> DataFrame:
    """Aggregate each symbol's ticks into the segments between consecutive boundaries."""
    flagged = volume_spikes(ticks, blocks).select(
        "symbol", "event_timestamp", "price", "is_volume_spike"
    )
    segment_starts = boundaries.select(
        "symbol", F.struct("instant", "piece").alias("match")
    )
    matched = as_of_join(
        flagged, F.col("event_timestamp"), segment_starts, blocks
    ).filter(F.col("match").isNotNull())
    tick_metrics = matched.select(
        "symbol",
        "match.piece",
        F.lit(1).alias("tick_count"),
        F.col("is_volume_spike").cast("int").alias("spike_count"),
        F.col("price").alias("low_price"),
        F.col("price").alias("high_price"),
        widen_to_decimal(to_cents(F.col("price"))).alias("cents"),
    )
    return _aggregate_totals(tick_metrics, "symbol", "piece")


def compute_range_stats(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the tick count, spike count and low, high and mean price for each request's symbol and range.

    The range endpoints split a symbol's history into numbered segments, and each tick is aggregated into one segment.
    Each request then combines a logarithmic number of cells (pre-aggregated segments) instead of joining to its ticks.
    """
    boundary = F.when(F.col("is_end"), shift_time("instant", MICROSECOND)).otherwise(
        F.col("instant")
    )
    endpoints = _explode_range_endpoints(requests).withColumn("instant", boundary)
    instants = endpoints.select("symbol", "instant").distinct()
    blocks = _measure_shared_blocks(ticks, instants)
    boundaries = materialize(
        with_running_aggregates_by_time(
            instants, blocks, ["instant"], {"piece": (F.sum, F.lit(1))}
        )
    )
    segment_count = boundaries.agg(F.max("piece")).first()[0] or 1

    containing_cells = F.explode(cells_containing(F.col("piece"), segment_count))
    cell_totals = _aggregate_totals(
        _aggregate_segments(ticks, boundaries, blocks).withColumn(
            "cell", containing_cells
        ),
        "symbol",
        "cell",
    )
    covering_cells = F.explode(
        cells_covering(F.col("at_start"), F.col("at_end"), segment_count)
    )
    request_cells = _join_endpoint_values(endpoints, boundaries, "piece").withColumn(
        "cell", covering_cells
    )
    totals = _aggregate_totals(
        join_skewed(request_cells, cell_totals, ["symbol", "cell"]), "request_id"
    )

    results = totals.withColumn(
        "mean_price", mean_price(F.col("cents"), F.col("tick_count"))
    ).drop("cents")
    return _left_join_to_requests(requests, results).fillna(
        0, ["tick_count", "spike_count"]
    )
