"""Shared SQL fragments for the DuckDB reference queries used in tests."""

from tickwright.functions.symbols import WHITE_SPACE

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def rounded_divide(numerator: str, denominator: str, precision: int) -> str:
    """Build SQL that divides two integers and rounds to two decimal places, half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    hundredths = f"sign({dividend}) * sign({divisor}) * ((200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({hundredths})::DECIMAL(34, 0) * 0.01)::DECIMAL({precision}, 2)"


def percent_change(price: str, baseline: str) -> str:
    """Build SQL for the rounded percent change from `baseline` to `price`."""
    return rounded_divide(f"({price} - {baseline}) * 10000", f"{baseline} * 100", 15)


def utc_date(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def format_utc(timestamp: str, pattern: str) -> str:
    """Build SQL that formats a timestamp in UTC."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '{pattern}')"


def floor_time(timestamp: str, width_micros: int | str) -> str:
    """Build SQL that floors a timestamp to a multiple of `width_micros`."""
    return f"make_timestamptz(epoch_us({timestamp}) // ({width_micros}) * ({width_micros}))"


def trailing_window(duration_micros: int) -> str:
    """Build a window specification over each symbol's ticks in the trailing `duration_micros`."""
    return f"(PARTITION BY symbol ORDER BY instant RANGE BETWEEN {duration_micros} PRECEDING AND CURRENT ROW)"


def rank_movers(source: str, partition_prefix: str = "") -> str:
    """Build SQL that selects the top five gainers and top five losers from the price changes in `source`."""
    return f"""
SELECT *, CASE WHEN percent_change >= 0 THEN 'gainer' ELSE 'loser' END AS direction,
    row_number() OVER (PARTITION BY {partition_prefix} percent_change >= 0 ORDER BY abs(percent_change) DESC, symbol) AS rank
FROM {source} WHERE percent_change IS NOT NULL QUALIFY rank <= 5"""


AS_OF = "(SELECT max(epoch_us(ingested_at)) FROM raw_ticks)"

TICKS_CTE = """
ticks AS (
    SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol), epoch_us(event_timestamp) AS instant,
        (price * 100)::HUGEINT AS cents
    FROM raw_ticks
)"""

QUOTES_CTE = f"""{TICKS_CTE},
quotes AS (SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY symbol, instant ORDER BY id) = 1)"""

AVERAGES_CTE = f"""
averages AS (
    SELECT *, {rounded_divide("sum(cents) OVER short", "100 * count(*) OVER short", 10)} AS moving_average_5m,
        {rounded_divide("sum(cents) OVER long", "100 * count(*) OVER long", 10)} AS moving_average_15m
    FROM ticks WINDOW short AS {trailing_window(5 * MINUTE)}, long AS {trailing_window(15 * MINUTE)}
)"""

SPIKES_CTE = f"""
spikes AS (
    SELECT *, {rounded_divide("total", "size", 21)} AS average_volume_last_hour,
        {rounded_divide("volume::HUGEINT * size", "total", 38)} AS spike_ratio,
        volume::HUGEINT * size > 2 * total AS is_volume_spike
    FROM (
        SELECT *, sum(volume) OVER frame AS total, count(*) OVER frame AS size
        FROM ticks WINDOW frame AS {trailing_window(HOUR)}
    )
)"""

CHANGE_COLUMNS_SQL = f"""
    latest.event_timestamp AS latest_timestamp, baseline.event_timestamp AS baseline_timestamp,
    latest.price AS latest_price, baseline.price AS baseline_price, latest.price - baseline.price AS price_change,
    {percent_change("latest.price", "baseline.price")} AS percent_change"""


def latest_and_baseline(cutoff: str) -> str:
    """Build the aggregates over `quotes` that `CHANGE_COLUMNS_SQL` compares, for a baseline at or before `cutoff`."""
    quote = "struct_pack(event_timestamp, price)"
    return f"""arg_max({quote}, instant) AS latest,
    coalesce(arg_max({quote}, instant) FILTER (instant <= {cutoff}), arg_min({quote}, instant)) AS baseline"""


CHANGES_CTE = f"""
changes AS (
    SELECT symbol, {CHANGE_COLUMNS_SQL}
    FROM (SELECT symbol, {latest_and_baseline(f"{AS_OF} - {HOUR}")} FROM quotes GROUP BY symbol)
)"""

MOVERS_CTE = f"""{CHANGES_CTE},
movers AS ({rank_movers("changes")})"""

MEMBERS_CTE = f"""
members AS (
    SELECT DISTINCT watchlist_id, upper(trim(entry, '{WHITE_SPACE}')) AS symbol
    FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS entry FROM watchlists)
    WHERE symbol <> ''
)"""

BARS_CTE = """
bars AS (
    SELECT symbol, bar_timestamp,
        CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
        CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
        CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
        CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
        CASE WHEN isfinite(volume) THEN volume END AS volume,
        fetched_at, make_timestamp(epoch_us(bar_timestamp))::DATE AS bar_date
    FROM minute_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_timestamp ORDER BY fetched_at DESC) = 1
)"""

IS_EMPTY = "coalesce(open_price, high_price, low_price, close_price, volume) IS NULL"

RETURNS_CTE = f"""{BARS_CTE},
returns AS (
    SELECT bar.*, before.close_price AS previous_close, ln(bar.close_price / before.close_price) AS log_return
    FROM bars bar JOIN bars before
        ON bar.symbol = before.symbol AND epoch_us(bar.bar_timestamp) = epoch_us(before.bar_timestamp) + {MINUTE}
    WHERE bar.close_price > 0 AND before.close_price > 0
)"""

_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"

MESSAGES_CTE = rf"""
payloads AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM (SELECT DISTINCT *, try(decode(msg_value)) AS text FROM tick_messages)
),
texts AS (
    SELECT *, body ->> 'symbol' AS symbol_text, body ->> 'price' AS price_text, body ->> 'volume' AS volume_text,
        body ->> 'timestamp' AS time_text
    FROM payloads
),
typed AS (
    SELECT *, upper(symbol_text) AS symbol,
        CASE WHEN regexp_full_match(price_text, '{_NUMBER_PATTERN}')
            THEN try_cast(printf('%.2f', try_cast(price_text AS DOUBLE)) AS DECIMAL(10, 2)) END AS price,
        CASE WHEN regexp_full_match(volume_text, '{_NUMBER_PATTERN}')
            THEN try_cast(trunc(try_cast(volume_text AS DECIMAL(38, 16))) AS BIGINT) END AS volume,
        CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?{_TIMEZONE_PATTERN}?')
            THEN try_cast(time_text || if(regexp_matches(time_text, '{_TIMEZONE_PATTERN}$'), '', 'Z') AS TIMESTAMPTZ)
        END AS event_timestamp
    FROM texts
),
classified AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN symbol_text || price_text || volume_text || time_text IS NULL THEN 'missing_field'
        WHEN length(symbol) > 10 THEN 'bad_symbol'
        WHEN price IS NULL THEN 'bad_price'
        WHEN volume IS NULL THEN 'bad_volume'
        WHEN event_timestamp IS NULL THEN 'bad_timestamp'
    END AS reject_reason
    FROM typed
),
decoded AS (
    SELECT msg_partition, msg_offset, appended_at, symbol, price, volume, event_timestamp
    FROM classified WHERE reject_reason IS NULL
)"""

IS_FIRST_ARRIVAL = "row_number() OVER (PARTITION BY symbol, event_timestamp ORDER BY appended_at, msg_partition, msg_offset) = 1"

CANDLES = f"""
SELECT symbol, {floor_time("event_timestamp", MINUTE)} AS minute_start,
    first(price ORDER BY instant, id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY instant, id) AS close_price, last(volume ORDER BY instant, id) AS last_volume,
    count(*) AS tick_count
FROM ticks"""
