"""Candles, indicators and market statistics from minute bars."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import bars, correlations, indicators, market, strategies
from tickwright.operators.watchlists import explode_members
from tickwright.queries import common_sql as sql
from tickwright.sources.inputs import read_input


def _read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "minute_bars")


def bar_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars into 5-minute, 15-minute, hourly and daily OHLCV candles."""
    return bars.build_candles(_read_minute_bars(spark, data_dir))


BAR_CANDLES_SQL = f"""
WITH {sql.BARS_CTE}
SELECT width_minutes, symbol, {sql.floor_time("bar_timestamp", f"width_minutes::BIGINT * {sql.MINUTE}")}
        AS candle_start,
    arg_min(open_price, bar_timestamp) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, bar_timestamp) AS close_price, sum(coalesce(volume, 0)) AS volume, count(*) AS bar_count
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM bars WHERE NOT {sql.IS_EMPTY}) GROUP BY ALL"""


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, VWAP and close price for the pre-market, regular and after-hours sessions."""
    return bars.session_vwap(_read_minute_bars(spark, data_dir))


SESSION_VWAP_SQL = f"""
WITH {sql.BARS_CTE},
sessions AS (
    SELECT symbol, clock::DATE AS trade_date,
        CASE WHEN clock::TIME < '09:30' THEN 'pre' WHEN clock::TIME < '16:00' THEN 'regular' ELSE 'post' END
            AS session_name,
        count(*) AS bar_count, arg_max(close_price, bar_timestamp) AS close_price,
        sum(greatest(volume, 0)) AS volume,
        sum(close_price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
    FROM (SELECT *, timezone('America/New_York', bar_timestamp) AS clock FROM bars WHERE close_price > 0) GROUP BY ALL
)
SELECT own.*, earlier.close_price AS previous_close
FROM sessions own ASOF LEFT JOIN (FROM sessions WHERE session_name = 'regular') earlier
    ON own.symbol = earlier.symbol AND own.trade_date > earlier.trade_date"""


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each 15-minute bucket's volume with the average for the same time of day on previous days."""
    return bars.relative_volume(_read_minute_bars(spark, data_dir))


RELATIVE_VOLUME_SQL = f"""
WITH {sql.BARS_CTE},
slots AS (
    SELECT symbol, {sql.floor_time("bar_timestamp", 15 * sql.MINUTE)} AS slot_start, sum(volume) AS volume
    FROM bars WHERE volume > 0 GROUP BY ALL
)
SELECT *, count(*) OVER history AS history_days, avg(volume) OVER history AS usual_volume,
    volume / usual_volume AS relative_volume
FROM slots WINDOW history AS (
    PARTITION BY symbol, epoch_us(slot_start) % {sql.DAY} ORDER BY slot_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from one-minute returns, with its trailing average."""
    return market.realized_volatility(
        bars.compute_log_returns(_read_minute_bars(spark, data_dir))
    )


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.RETURNS_CTE}
SELECT *, avg(volatility) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    AS trailing_volatility
FROM (
    SELECT symbol, bar_date, count(*) AS return_count, sqrt(sum(log_return * log_return)) AS volatility
    FROM returns GROUP BY ALL
)"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery timestamps."""
    return indicators.compute_max_drawdown(
        bars.get_valid_closes(_read_minute_bars(spark, data_dir))
    )


MAX_DRAWDOWN_SQL = f"""
WITH {sql.BARS_CTE}, closes AS (FROM bars WHERE close_price > 0),
troughs AS (
    SELECT symbol, 1 - close_price / peak_price AS drawdown, peak_price, bar_timestamp AS trough_timestamp,
        close_price AS trough_price
    FROM (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY bar_timestamp) AS peak_price FROM closes)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, bar_timestamp) = 1
)
SELECT symbol, drawdown, min(bar_timestamp) FILTER (close_price = peak_price) AS peak_timestamp, peak_price,
    trough_timestamp, trough_price,
    min(bar_timestamp) FILTER (drawdown > 0 AND bar_timestamp > trough_timestamp AND close_price >= peak_price)
        AS recovered_at
FROM troughs JOIN closes USING (symbol) GROUP BY ALL"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages, MACD and signal line of each symbol's close prices."""
    return indicators.compute_macd(
        bars.get_valid_closes(_read_minute_bars(spark, data_dir))
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) of each symbol within each day."""
    return indicators.compute_rsi(
        bars.get_valid_closes(_read_minute_bars(spark, data_dir))
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-minute, equal-weighted index of all symbols, with advancer and decliner counts."""
    return market.index(bars.compute_log_returns(_read_minute_bars(spark, data_dir)))


MARKET_INDEX_SQL = f"""
WITH {sql.RETURNS_CTE}
SELECT *, 100 * exp(sum(market_return) OVER so_far) AS index_level,
    (sum(advancers - decliners) OVER so_far)::BIGINT AS advance_decline_line
FROM (
    SELECT bar_timestamp, count(*) FILTER (close_price > previous_close) AS advancers,
        count(*) FILTER (close_price < previous_close) AS decliners,
        count(*) FILTER (close_price = previous_close) AS unchanged, avg(log_return) AS market_return
    FROM returns GROUP BY ALL
) WINDOW so_far AS (ORDER BY bar_timestamp)"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the mean return of all other symbols."""
    return market.compute_beta(
        bars.compute_log_returns(_read_minute_bars(spark, data_dir))
    )


MARKET_BETA_SQL = f"""
WITH {sql.RETURNS_CTE},
paired AS (
    SELECT symbol, log_return AS own, avg(log_return) OVER (
        PARTITION BY bar_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS rest
    FROM returns
)
SELECT symbol, count(*) AS pair_count,
    if(min(rest) < max(rest), regr_slope(own, rest), NULL) AS beta,
    if(min(rest) < max(rest), regr_intercept(own, rest), NULL) AS alpha,
    if(min(rest) < max(rest) AND min(own) < max(own), regr_r2(own, rest), NULL) AS r_squared
FROM paired WHERE rest IS NOT NULL GROUP BY symbol HAVING count(*) >= 30"""


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of one-minute returns for each pair of symbols that share a watchlist."""
    members_df = explode_members(read_input(spark, data_dir, "watchlists"))
    return correlations.compute_watchlist_correlations(
        members_df, bars.compute_log_returns(_read_minute_bars(spark, data_dir))
    )


WATCHLIST_CORRELATIONS_SQL = f"""
WITH {sql.RETURNS_CTE}, {sql.MEMBERS_CTE},
pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM members a JOIN members b ON a.watchlist_id = b.watchlist_id AND a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, count(*) AS common_minutes,
    if(min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return),
        corr(a.log_return, b.log_return), NULL) AS correlation
FROM pairs JOIN returns a ON a.symbol = symbol_a
    JOIN returns b ON b.symbol = symbol_b AND a.bar_timestamp = b.bar_timestamp
GROUP BY symbol_a, symbol_b HAVING count(*) >= 30"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watched symbols into connected components, using strong correlations as edges."""
    return correlations.find_comovement_groups(watchlist_correlations(spark, data_dir))


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM ({WATCHLIST_CORRELATIONS_SQL}) WHERE correlation >= 0.5
),
reached AS (
    SELECT symbol, symbol AS other FROM links
    UNION SELECT reached.symbol, links.other FROM reached JOIN links ON links.symbol = reached.other
)
FROM (SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol)
    JOIN (SELECT symbol, count(*) AS link_count FROM links GROUP BY symbol) USING (symbol)"""


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute 99% value at risk and expected shortfall for each watchlist as an equal-weighted portfolio."""
    members_df = explode_members(read_input(spark, data_dir, "watchlists"))
    return strategies.compute_value_at_risk(
        members_df, bars.compute_log_returns(_read_minute_bars(spark, data_dir))
    )


WATCHLIST_VALUE_AT_RISK_SQL = f"""
WITH {sql.RETURNS_CTE}, {sql.MEMBERS_CTE},
held AS (
    SELECT *, count(*) OVER (PARTITION BY watchlist_id) AS holdings FROM members SEMI JOIN returns USING (symbol)
),
losses AS (
    SELECT watchlist_id, holdings, sum(1 - exp(log_return)) / holdings AS loss,
        count(*) OVER (PARTITION BY watchlist_id) AS minute_count
    FROM held JOIN returns USING (symbol) GROUP BY watchlist_id, holdings, bar_timestamp
)
SELECT watchlist_id, holdings, minute_count, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (
    FROM losses WHERE minute_count >= 100
    QUALIFY row_number() OVER (PARTITION BY watchlist_id ORDER BY loss DESC) <= (minute_count + 99) // 100
) GROUP BY ALL"""
