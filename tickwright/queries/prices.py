"""Price changes, signals and spikes in the stored ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import (
    feed,
    movers,
    price_alerts,
    rolling,
    sketches,
    spikes,
    strategies,
)
from tickwright.operators.ticks import get_last_load_time, stage_ticks
from tickwright.operators.watchlists import explode_members
from tickwright.queries import common_sql as sql
from tickwright.sources.inputs import read_input


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_ticks(read_input(spark, data_dir, "raw_ticks"))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and volume for each symbol."""
    return movers.get_latest_ticks(_ticks(spark, data_dir))


LATEST_PRICES_SQL = f"""
WITH {sql.TICKS_CTE}
SELECT symbol, event_timestamp AS latest_timestamp, price, volume FROM ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY instant DESC, id) = 1"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's latest price with its baseline price one hour before the last load."""
    ticks_df = _ticks(spark, data_dir)
    return movers.compute_price_changes(ticks_df, get_last_load_time(ticks_df))


PRICE_CHANGES_SQL = f"WITH {sql.QUOTES_CTE}, {sql.CHANGES_CTE} SELECT * FROM changes"


def baseline_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that can still supply a symbol's latest or baseline price at or after the last load."""
    ticks_df = _ticks(spark, data_dir)
    return movers.baseline_candidates(ticks_df, get_last_load_time(ticks_df))


BASELINE_CANDIDATES_SQL = f"""
WITH {sql.TICKS_CTE}
SELECT symbol, id, event_timestamp, price FROM (SELECT *, instant > {sql.AS_OF} - {sql.HOUR} AS is_recent FROM ticks)
QUALIFY is_recent OR row_number() OVER (PARTITION BY symbol, is_recent ORDER BY instant DESC, id) = 1"""


def watchlist_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers in each watchlist."""
    return movers.rank_watchlist_movers(
        explode_members(read_input(spark, data_dir, "watchlists")),
        price_changes(spark, data_dir),
    )


WATCHLIST_MOVERS_SQL = f"""
WITH {sql.QUOTES_CTE}, {sql.CHANGES_CTE}, {sql.MEMBERS_CTE}
SELECT watchlist_id, direction, rank, symbol, latest_price, baseline_price, percent_change
FROM ({sql.rank_movers("members JOIN changes USING (symbol)", "watchlist_id,")})"""


def movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top gainers and losers as of each historical five-minute build time."""
    return movers.movers_history(_ticks(spark, data_dir))


MOVERS_HISTORY_SQL = f"""
WITH {sql.QUOTES_CTE},
marks AS (SELECT DISTINCT (instant + {5 * sql.MINUTE - 1}) // {5 * sql.MINUTE} * {5 * sql.MINUTE} AS mark FROM quotes),
changes AS (
    SELECT make_timestamptz(mark) AS as_of, symbol, {sql.CHANGE_COLUMNS_SQL}
    FROM (
        SELECT mark, symbol, {sql.latest_and_baseline(f"mark - {sql.HOUR}")}
        FROM marks JOIN quotes ON instant <= mark GROUP BY mark, symbol
    )
)
SELECT as_of, direction, rank, * EXCLUDE (as_of, direction, rank) FROM ({sql.rank_movers("changes", "as_of,")})"""


def hourly_change_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with the change from its symbol's price one hour earlier."""
    return movers.compute_change_per_tick(_ticks(spark, data_dir))


HOURLY_CHANGE_PER_TICK_SQL = f"""
WITH {sql.QUOTES_CTE},
earliest AS (FROM quotes QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY instant) = 1)
SELECT *, price - baseline_price AS price_change, {sql.percent_change("price", "baseline_price")} AS percent_change
FROM (
    SELECT tick.id, tick.symbol, tick.event_timestamp, tick.price,
        coalesce(old.event_timestamp, earliest.event_timestamp) AS baseline_timestamp,
        coalesce(old.price, earliest.price) AS baseline_price
    FROM ticks tick JOIN earliest USING (symbol)
        ASOF LEFT JOIN quotes old ON tick.symbol = old.symbol AND tick.instant - {sql.HOUR} >= old.instant
)"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between each symbol's 5-minute and 15-minute moving averages."""
    return rolling.find_crossovers(_ticks(spark, data_dir))


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.AVERAGES_CTE},
sided AS (
    SELECT DISTINCT symbol, event_timestamp, moving_average_5m, moving_average_15m,
        if(moving_average_5m > moving_average_15m, 'up', 'down') AS direction
    FROM averages WHERE moving_average_5m <> moving_average_15m
)
SELECT symbol, event_timestamp, direction, lag(event_timestamp) OVER own AS previous_timestamp,
    moving_average_5m, moving_average_15m
FROM sided WINDOW own AS (PARTITION BY symbol ORDER BY event_timestamp) QUALIFY direction <> lag(direction) OVER own"""


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving-average crossover strategy and return each trade with its profit and cumulative profit."""
    return strategies.backtest_crossover_trades(_ticks(spark, data_dir))


CROSSOVER_BACKTEST_SQL = f"""
WITH {sql.TICKS_CTE},
fills AS (
    SELECT symbol, event_timestamp AS filled_at, price FROM ticks WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, instant ORDER BY id) = 1
),
ends AS (SELECT symbol, max(filled_at) AS last_at, arg_max(price, filled_at) AS last_price FROM fills GROUP BY symbol),
signals AS (
    SELECT symbol, event_timestamp AS signal_timestamp,
        coalesce(lead(event_timestamp) OVER (PARTITION BY symbol ORDER BY event_timestamp), '9999-01-01') AS sold_after
    FROM ({MOVING_AVERAGE_CROSSOVERS_SQL}) QUALIFY direction = 'up'
),
trades AS (
    SELECT signals.symbol, signal_timestamp, buy.filled_at AS entry_timestamp, buy.price AS entry_price,
        coalesce(sell.filled_at, last_at) AS exit_timestamp, coalesce(sell.price, last_price) AS exit_price,
        sell.price IS NULL AS is_open, exit_price - entry_price AS profit
    FROM signals ASOF JOIN fills buy ON signals.symbol = buy.symbol AND signal_timestamp < buy.filled_at
        ASOF LEFT JOIN fills sell ON signals.symbol = sell.symbol AND sold_after < sell.filled_at
        JOIN ends ON signals.symbol = ends.symbol
)
SELECT *, (sum(profit) OVER (PARTITION BY symbol ORDER BY signal_timestamp))::DECIMAL(21, 2) AS total_profit
FROM trades"""


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its 15-minute mean, standard deviation and position relative to 2-sigma Bollinger Bands."""
    return rolling.price_bands(_ticks(spark, data_dir))


PRICE_BANDS_SQL = f"""
WITH {sql.TICKS_CTE},
frames AS (
    SELECT *, count(*) OVER frame AS frame_ticks, sum(cents) OVER frame AS total,
        sum(cents * cents) OVER frame AS squares
    FROM ticks WINDOW frame AS {sql.trailing_window(15 * sql.MINUTE)}
)
SELECT id, symbol, event_timestamp, price, frame_ticks, total / frame_ticks / 100 AS mean_price,
    sqrt(spread) / frame_ticks / 100 AS std_price,
    CASE WHEN distance * distance <= 4 * spread THEN 'inside' WHEN distance > 0 THEN 'above' ELSE 'below' END AS band
FROM (SELECT *, frame_ticks * squares - total * total AS spread, frame_ticks * cents - total AS distance FROM frames)"""


def price_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular ticks to a one-minute grid, forward-filling the last known price."""
    return feed.resample_to_minutes(_ticks(spark, data_dir))


PRICE_GRID_FILL_SQL = f"""
WITH {sql.QUOTES_CTE},
grid AS (
    SELECT symbol,
        unnest(range((min(instant) + {sql.MINUTE - 1}) // {sql.MINUTE} * {sql.MINUTE}, max(instant) + 1, {sql.MINUTE}))
        AS mark
    FROM quotes GROUP BY symbol, instant // {sql.DAY}
)
SELECT grid.symbol, make_timestamptz(mark) AS grid_time, price, event_timestamp AS source_timestamp,
    mark - instant >= {sql.MINUTE} AS is_filled
FROM grid ASOF JOIN quotes ON grid.symbol = quotes.symbol AND mark >= instant"""


def price_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a symbol's price has moved one percent since its previous alert."""
    return price_alerts.detect_price_move_alerts(_ticks(spark, data_dir))


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize volume spikes into episodes so that a trading burst spanning many ticks is counted once."""
    return spikes.find_episodes(rolling.volume_spikes(_ticks(spark, data_dir)))


SPIKE_EPISODES_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.SPIKES_CTE},
marked AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY symbol ORDER BY instant, id) <= {5 * sql.MINUTE} AS continues
    FROM spikes WHERE is_volume_spike
)
SELECT symbol, min(event_timestamp) AS episode_start, max(event_timestamp) AS episode_end, count(*) AS spike_ticks,
    max(volume) AS peak_volume, max(spike_ratio) AS peak_ratio,
    first(price ORDER BY instant, id) AS start_price, last(price ORDER BY instant, id) AS end_price
FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY symbol ORDER BY instant, id) AS episode FROM marked)
GROUP BY symbol, episode"""


def spike_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change over the 5, 15 and 60 minutes after each volume spike."""
    return spikes.compute_price_impact(_ticks(spark, data_dir))


SPIKE_PRICE_IMPACT_SQL = f"""
WITH {sql.QUOTES_CTE}, {sql.SPIKES_CTE},
probes AS (SELECT *, unnest([5, 15, 60]) AS horizon_minutes FROM spikes WHERE is_volume_spike)
SELECT *, {sql.percent_change("later_price", "price")} AS percent_change FROM (
    SELECT spike.id, horizon_minutes, spike.symbol, spike.event_timestamp, spike.price,
        if(later.instant > spike.instant, later.event_timestamp, NULL) AS later_timestamp,
        if(later.instant > spike.instant, later.price, NULL) AS later_price
    FROM probes spike ASOF JOIN quotes later
        ON spike.symbol = later.symbol AND spike.instant + horizon_minutes::BIGINT * {sql.MINUTE} >= later.instant
)"""


def approx_spike_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each symbol's spike ratio, for tuning the spike factor per symbol."""
    return sketches.estimate_spike_thresholds(
        rolling.volume_spikes(_ticks(spark, data_dir))
    )
