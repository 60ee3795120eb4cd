"""Monitoring queries for the consumers, the topic and the feed."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import audits, consumers, feed, sketches
from tickwright.operators.messages import decode
from tickwright.operators.ticks import get_last_load_time, stage_ticks
from tickwright.operators.watchlists import get_watched_symbols
from tickwright.plans.runs import check_ingest
from tickwright.queries import common_sql as sql
from tickwright.sources.inputs import read_input, read_messages


def ingest_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's latest health probe response and log a warning for unhealthy consumers."""
    health_df = consumers.get_latest_health(
        read_input(spark, data_dir, "health_probes")
    )
    check_ingest(health_df)
    return health_df


INGEST_HEALTH_CHECK_SQL = """
SELECT consumer_id, probed_at, http_code, http_code IS NOT DISTINCT FROM 200 AS healthy, answer ->> 'status' AS status,
    try_cast(answer ->> 'db_connected' AS BOOLEAN) AS db_connected,
    try_cast(answer ->> 'kafka_connected' AS BOOLEAN) AS kafka_connected,
    try_cast(answer ->> 'last_message_at' AS TIMESTAMPTZ) AS last_message_at
FROM (SELECT *, if(json_valid(body), body, NULL) AS answer FROM health_probes)
QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY probed_at DESC, probe_id DESC) = 1"""


def consumer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's outages with their start time, recovery time and duration."""
    return consumers.find_outages(read_input(spark, data_dir, "health_probes"))


CONSUMER_OUTAGES_SQL = """
WITH marked AS (
    SELECT *, min(if(http_code = 200, struct_pack(probed_at, probe_id), NULL))
        OVER (PARTITION BY consumer_id ORDER BY probed_at DESC, probe_id DESC) AS recovery
    FROM health_probes
)
SELECT consumer_id, first(probe_id ORDER BY probed_at, probe_id) AS first_probe_id, min(probed_at) AS started_at,
    min(recovery.probed_at) AS recovered_at, epoch_us(recovered_at) - epoch_us(started_at) AS duration_micros,
    count(*) AS failed_probes, count(*) - count(http_code) AS unanswered_probes
FROM marked WHERE http_code IS DISTINCT FROM 200 GROUP BY consumer_id, recovery"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group on each partition."""
    return consumers.compute_lag(
        read_input(spark, data_dir, "offset_commits"),
        read_input(spark, data_dir, "tick_messages"),
    )


CONSUMER_LAG_SQL = """
WITH latest AS (
    FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, msg_partition ORDER BY committed_at DESC, next_offset DESC) = 1
),
offered AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name,
        msg_partition, msg_offset, appended_at
    FROM tick_messages
)
SELECT group_name, msg_partition, next_offset AS committed_offset, committed_at, max(msg_offset) AS latest_offset,
    count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS pending_messages,
    min(appended_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_pending_at
FROM offered LEFT JOIN latest USING (group_name, msg_partition) GROUP BY ALL"""


def ingest_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's data freshness as of the last load, flagging stale and missing symbols."""
    raw_df = read_input(spark, data_dir, "raw_ticks")
    watched_df = get_watched_symbols(read_input(spark, data_dir, "watchlists"))
    return audits.check_freshness(
        stage_ticks(raw_df), watched_df, get_last_load_time(raw_df)
    )


INGEST_FRESHNESS_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.MEMBERS_CTE},
latest AS (SELECT symbol, max(event_timestamp) AS last_event, max(ingested_at) AS last_ingested FROM ticks GROUP BY ALL)
SELECT symbol, listed IS NOT NULL AS is_watched, last_event, last_ingested,
    {sql.AS_OF} - epoch_us(last_event) AS lag_micros,
    coalesce({sql.AS_OF} - epoch_us(last_event) > {2 * sql.MINUTE}, true) AS is_stale
FROM latest FULL JOIN (SELECT DISTINCT symbol, true AS listed FROM members) USING (symbol)"""


def tick_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tick prices against the low-high range of their source bars, with counts per symbol and day."""
    ticks_df = stage_ticks(read_input(spark, data_dir, "raw_ticks"))
    return audits.reconcile_with_bars(
        ticks_df, read_input(spark, data_dir, "minute_bars")
    )


TICK_BAR_RECONCILIATION_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.BARS_CTE},
usable AS (
    SELECT symbol, bar_date AS event_date, bar_timestamp AS event_timestamp,
        low_price::VARCHAR::DECIMAL(38, 4) AS low, high_price::VARCHAR::DECIMAL(38, 4) AS high
    FROM bars WHERE low <= high
)
SELECT symbol, event_date, count(*) AS tick_count, count(*) - count(low) AS no_bar,
    count(*) FILTER (price BETWEEN low - 0.01 AND high + 0.01) AS in_range,
    count(*) FILTER (price NOT BETWEEN low - 0.01 AND high + 0.01) AS out_of_range
FROM (SELECT *, {sql.utc_date("event_timestamp")} AS event_date FROM ticks)
    ASOF LEFT JOIN usable USING (symbol, event_date, event_timestamp)
GROUP BY symbol, event_date"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's ticks, counting other symbols' ticks in each gap to identify feed-wide outages."""
    return feed.find_gaps(stage_ticks(read_input(spark, data_dir, "raw_ticks")))


FEED_GAPS_SQL = f"""
WITH {sql.TICKS_CTE},
counted AS (SELECT *, rank() OVER feed - 1 AS before, count(*) OVER feed AS through FROM ticks
    WINDOW feed AS (ORDER BY instant))
SELECT symbol, lag(event_timestamp) OVER own AS gap_start, event_timestamp AS gap_end,
    instant - lag(instant) OVER own AS gap_micros, before - lag(through) OVER own AS other_ticks
FROM counted WINDOW own AS (PARTITION BY symbol ORDER BY instant, id) QUALIFY gap_micros > {5 * sql.MINUTE}"""


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive ticks whose price and volume are unchanged for at least five minutes."""
    return feed.find_frozen_runs(stage_ticks(read_input(spark, data_dir, "raw_ticks")))


STALE_QUOTE_RUNS_SQL = f"""
WITH {sql.QUOTES_CTE},
marked AS (
    SELECT *, price = lag(price) OVER own AND volume = lag(volume) OVER own
        AND instant - lag(instant) OVER own <= {5 * sql.MINUTE} AS continues
    FROM quotes WINDOW own AS (PARTITION BY symbol ORDER BY instant)
)
SELECT symbol, min(event_timestamp) AS run_start, max(event_timestamp) AS run_end, price, volume, count(*) AS tick_count
FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY symbol ORDER BY instant) AS run FROM marked)
GROUP BY symbol, run, price, volume HAVING max(instant) - min(instant) >= {5 * sql.MINUTE}"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose price is an outlier relative to their symbol's median in the same 15-minute bucket."""
    return feed.find_outliers(stage_ticks(read_input(spark, data_dir, "raw_ticks")))


PRICE_OUTLIERS_SQL = f"""
WITH {sql.TICKS_CTE},
centred AS (
    SELECT *, instant // {15 * sql.MINUTE} AS slot, median(cents::DOUBLE) OVER (PARTITION BY symbol, slot) AS middle
    FROM ticks
),
spread AS (SELECT *, median(abs(cents - middle)) OVER (PARTITION BY symbol, slot) AS deviation FROM centred)
SELECT id, symbol, event_timestamp, price, (middle::DECIMAL(18, 2) * 0.01)::DECIMAL(11, 3) AS median_price,
    (deviation::DECIMAL(18, 2) * 0.01)::DECIMAL(13, 4) AS median_deviation
FROM spread WHERE abs(cents - middle) > 10 * deviation AND 100 * abs(cents - middle) > abs(middle)"""


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ingestion latency (sampling to storage) per hour, per day and overall."""
    return sketches.estimate_ingest_delay(read_input(spark, data_dir, "raw_ticks"))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the topic's distinct tick and symbol counts per day, per month and overall, for load sizing."""
    return sketches.estimate_distinct_ticks(decode(read_messages(spark, data_dir)))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that cause partition skew by accounting for about 2 percent or more of a day's messages."""
    return sketches.find_hot_keys(read_input(spark, data_dir, "tick_messages"))
