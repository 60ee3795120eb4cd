"""Queries for dashboard panels and batched dashboard requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import panels, requests
from tickwright.operators.ticks import get_last_load_time, stage_ticks
from tickwright.plans.ingest import import_ticks
from tickwright.plans.marts import Marts
from tickwright.queries import common_sql as sql
from tickwright.queries.marts import top_gainers_losers
from tickwright.sources.inputs import read_input
from tickwright.sources.raw import raw_table
from tickwright.sources.scratch import create_scratch_folder
from tickwright.sources.table import SORT_KEY

DEFAULT_SYMBOL = "ZQVRA"

_IN_LAST_HOUR = f"instant BETWEEN {sql.AS_OF} - {sql.HOUR} AND {sql.AS_OF}"

_REQUESTS = f"""
requests AS (
    SELECT DISTINCT request_id, upper(trim(symbol, ' ')) AS wanted,
        epoch_us(coalesce(range_end, requested_at)) AS stop,
        coalesce(epoch_us(range_start), stop - {sql.HOUR}) AS start
    FROM panel_requests
)"""


def _get_default_time_range(raw: DataFrame) -> tuple[datetime, datetime]:
    end = get_last_load_time(raw)
    return end - panels.DEFAULT_RANGE, end


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's prices for the hour ending at the last load."""
    raw = read_input(spark, data_dir, "raw_ticks")
    return panels.price_series(raw, *_get_default_time_range(raw))


PRICE_SERIES_SQL = f"""
WITH {sql.TICKS_CTE}
SELECT event_timestamp AS time, symbol AS metric, price::DOUBLE AS value
FROM ticks WHERE {_IN_LAST_HOUR} ORDER BY time, metric"""


def movers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top gainers and losers mart and read it back in display order."""
    mart = Marts(spark, create_scratch_folder(spark, "marts")).top_gainers_losers
    mart.replace(top_gainers_losers(spark, data_dir))
    return panels.movers_table(mart.read())


MOVERS_TABLE_SQL = f"""
WITH {sql.QUOTES_CTE}, {sql.MOVERS_CTE}
SELECT direction, rank, symbol, latest_price, baseline_price, price_change, percent_change, latest_timestamp
FROM movers ORDER BY direction, rank"""


def spike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count volume spikes per symbol for the hour ending at the last load."""
    raw = read_input(spark, data_dir, "raw_ticks")
    return panels.count_live_spikes(raw, *_get_default_time_range(raw))


SPIKE_COUNTS_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.SPIKES_CTE}
SELECT symbol, sum(is_volume_spike::INT)::DOUBLE AS spike_count
FROM spikes WHERE {_IN_LAST_HOUR} GROUP BY symbol ORDER BY spike_count DESC, symbol"""


def moving_average_series(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return one symbol's price and both moving averages for the hour ending at the last load."""
    raw = read_input(spark, data_dir, "raw_ticks")
    return panels.compute_live_moving_average_series(
        raw, symbol, *_get_default_time_range(raw)
    )


MOVING_AVERAGE_SERIES_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.AVERAGES_CTE}
SELECT event_timestamp AS time, unnest(['Actual Price', 'Moving Average 5m', 'Moving Average 15m']) AS metric,
    unnest([price, moving_average_5m, moving_average_15m])::DOUBLE AS value
FROM averages WHERE symbol = '{DEFAULT_SYMBOL}' AND {_IN_LAST_HOUR} ORDER BY time, metric"""


def symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all distinct stored symbols for the dashboard's symbol picker."""
    return panels.symbol_list(read_input(spark, data_dir, "raw_ticks"))


SYMBOL_LIST_SQL = f"WITH {sql.TICKS_CTE} SELECT DISTINCT symbol AS __text, symbol AS __value FROM ticks ORDER BY 1"


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full history for a chart 1,000 points wide."""
    return panels.downsample(stage_ticks(read_input(spark, data_dir, "raw_ticks")))


CHART_DOWNSAMPLE_SQL = f"""
WITH {sql.TICKS_CTE},
placed AS (
    SELECT *,
        (1000 * (instant - min(instant) OVER ())::HUGEINT // (max(instant) OVER () - min(instant) OVER () + 1))::INT
        AS bucket
    FROM ticks
)
SELECT id, symbol, bucket, event_timestamp, price FROM placed
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY instant, id),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY instant DESC, id),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY price, instant, id),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY price DESC, instant, id)
)"""


def request_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested symbol's price at the start and end of each dashboard request's time range."""
    ticks = stage_ticks(read_input(spark, data_dir, "raw_ticks"))
    return requests.compute_price_changes(
        read_input(spark, data_dir, "panel_requests"), ticks
    )


REQUEST_PRICE_CHANGES_SQL = f"""
WITH {sql.QUOTES_CTE}, {_REQUESTS},
ends AS (
    SELECT request_id, {sql.latest_and_baseline("start")}
    FROM requests JOIN quotes ON symbol = wanted AND instant <= stop AND start <= stop GROUP BY request_id
)
SELECT request_id, {sql.CHANGE_COLUMNS_SQL} FROM requests LEFT JOIN ends USING (request_id)"""


def request_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick count, spike count and price statistics for each dashboard request's symbol and time range."""
    ticks = stage_ticks(read_input(spark, data_dir, "raw_ticks"))
    return requests.compute_range_stats(
        read_input(spark, data_dir, "panel_requests"), ticks
    )


REQUEST_RANGE_STATS_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.SPIKES_CTE}, {_REQUESTS}
SELECT request_id, count(id) AS tick_count, count(id) FILTER (is_volume_spike) AS spike_count,
    min(price) AS low_price, max(price) AS high_price,
    {sql.rounded_divide("sum(cents)", "100 * count(id)", 10)} AS mean_price
FROM requests LEFT JOIN spikes ON symbol = wanted AND instant BETWEEN start AND stop GROUP BY request_id"""


def symbol_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks sorted by symbol, then return the requested ticks with a request count for each."""
    raw = raw_table(spark, create_scratch_folder(spark, "raw"))
    import_ticks(raw, read_input(spark, data_dir, "raw_ticks"))
    symbol_cols = F.col(SORT_KEY).alias("symbol"), F.col("symbol").alias(
        "stored_symbol"
    )
    ticks = raw.stored(raw.folders()).select(
        "id", *symbol_cols, "price", "volume", "event_timestamp"
    )
    return requests.get_requested_ticks(
        read_input(spark, data_dir, "panel_requests"), ticks
    )


SYMBOL_LOOKUP_SQL = f"""
WITH {_REQUESTS}
SELECT id, wanted AS symbol, symbol AS stored_symbol, price, volume, event_timestamp, count(*) AS request_count
FROM raw_ticks JOIN requests ON upper(trim(symbol, ' ')) = wanted AND epoch_us(event_timestamp) BETWEEN start AND stop
GROUP BY ALL"""
