"""Queries for the staging view, the three marts and the pipelines that build and validate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.clock import at
from tickwright.operators import movers, quality, rolling
from tickwright.operators.rolling import AVERAGE_COLUMNS, SPIKE_COLUMNS
from tickwright.operators.ticks import get_last_load_time, stage_ticks
from tickwright.operators.timeline import get_time_bounds
from tickwright.operators.watchlists import get_watched_symbols
from tickwright.plans import runs
from tickwright.plans.marts import MOVING_AVERAGE, Marts, build_marts, run_build
from tickwright.plans.refresh import refresh_marts
from tickwright.plans.schedule import run_schedule
from tickwright.plans.warehouse import MART_TABLE, RAW_TABLE, build_in_warehouse
from tickwright.queries import common_sql as sql
from tickwright.queries.polling import SNAPSHOT_HISTORY_SQL
from tickwright.sources.catalog import STAGING_VIEW, register_staging_view
from tickwright.sources.inputs import input_path, create_literal_df, read_input
from tickwright.sources.scratch import create_scratch_folder
from tickwright.sources.topic import FolderTopic
from tickwright.sources.warehouse import Warehouse, embedded_warehouse

WAREHOUSE_URL_SETTING = "spark.tickwright.warehouseUrl"
# Offsets of the scheduled cycles, in build intervals from the last load time.
CYCLES = range(-2, 13)
CYCLE_REPORT = "as_of timestamp, kind string, item string, amount bigint, percent_change decimal(15,2), cycle_passed boolean"

_MART_VALUES = ", ".join([*AVERAGE_COLUMNS, *SPIKE_COLUMNS])


def staged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the staging view, which normalises the symbols and column types of the raw ticks."""
    register_staging_view(
        spark,
        input_path(data_dir, "raw_ticks"),
        create_scratch_folder(spark, "catalog"),
    )
    return spark.table(STAGING_VIEW)


STAGED_TICKS_SQL = f"WITH {sql.TICKS_CTE} SELECT * EXCLUDE (instant, cents) FROM ticks"


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its symbol's trailing 5-minute and 15-minute average price."""
    return rolling.moving_averages(
        stage_ticks(read_input(spark, data_dir, "raw_ticks"))
    )


MOVING_AVERAGE_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.AVERAGES_CTE}
SELECT id, symbol, event_timestamp, price AS actual_price, moving_average_5m, moving_average_15m, volume
FROM averages"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its symbol's trailing one-hour average volume, the spike ratio and a spike flag."""
    return rolling.volume_spikes(stage_ticks(read_input(spark, data_dir, "raw_ticks")))


VOLUME_SPIKES_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.SPIKES_CTE}
SELECT id, symbol, event_timestamp, price, volume, average_volume_last_hour, spike_ratio, is_volume_spike
FROM spikes"""


def top_gainers_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers over the hour before the last load."""
    raw_df = read_input(spark, data_dir, "raw_ticks")
    return movers.rank_top_movers(
        movers.compute_price_changes(stage_ticks(raw_df), get_last_load_time(raw_df))
    )


TOP_GAINERS_LOSERS_SQL = f"WITH {sql.QUOTES_CTE}, {sql.MOVERS_CTE} SELECT * FROM movers"


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled build and return each tick with its values from the three materialised marts."""
    return run_build(
        spark, input_path(data_dir, "raw_ticks"), create_scratch_folder(spark, "marts")
    ).overview()


MART_BUILD_SQL = f"""
WITH {sql.QUOTES_CTE}, {sql.AVERAGES_CTE}, {sql.SPIKES_CTE}, {sql.MOVERS_CTE}
SELECT id, symbol, event_timestamp, {_MART_VALUES}, direction, rank
FROM averages JOIN spikes USING (id, symbol, event_timestamp) LEFT JOIN movers USING (symbol)"""


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts as of five minutes before the last load, refresh them and return inserted and updated rows."""
    raw_df = read_input(spark, data_dir, "raw_ticks")
    marts = Marts(spark, create_scratch_folder(spark, "marts"))
    cutoff = get_last_load_time(raw_df) - movers.BUILD_INTERVAL
    build_marts(raw_df.filter(F.col("ingested_at") <= at(cutoff)), marts)
    return refresh_marts(raw_df, marts)


MART_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.TICKS_CTE}, {sql.AVERAGES_CTE}, {sql.SPIKES_CTE},
loaded_earlier AS (FROM ticks WHERE epoch_us(ingested_at) <= {sql.AS_OF} - {5 * sql.MINUTE}),
earlier AS (
    WITH ticks AS (FROM loaded_earlier), {sql.AVERAGES_CTE}, {sql.SPIKES_CTE}
    SELECT id, ({_MART_VALUES}) AS earlier_values FROM averages JOIN spikes USING (id)
)
SELECT id, symbol, event_timestamp, if(earlier_values IS NULL, 'inserted', 'revised') AS change_type, {_MART_VALUES}
FROM averages JOIN spikes USING (id, symbol, event_timestamp) LEFT JOIN earlier USING (id)
WHERE earlier_values IS DISTINCT FROM ({_MART_VALUES})"""


def warehouse_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticks into the warehouse, build the moving-average mart there and read it back.

    Uses the URL in the `WAREHOUSE_URL_SETTING` session config, falling back to an embedded database.
    """
    url = spark.conf.get(WAREHOUSE_URL_SETTING, None)
    warehouse = (
        Warehouse(url)
        if url
        else embedded_warehouse(spark, create_scratch_folder(spark, "warehouse"))
    )
    warehouse.replace_table(read_input(spark, data_dir, "raw_ticks"), RAW_TABLE)
    build_in_warehouse(spark, warehouse, RAW_TABLE, MART_TABLE)
    return warehouse.read_table(spark, MART_TABLE, MOVING_AVERAGE)


WAREHOUSE_ROUND_TRIP_SQL = MOVING_AVERAGE_SQL


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven data quality checks on the raw ticks and the pending backfill."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("raw_ticks", "tick_backfill")
    }
    return runs.check_ticks(tables, read_input(spark, data_dir, "watchlists"))


def _check_failure_counts_sql(table: str) -> str:
    return f"""
UNPIVOT (
    SELECT (SELECT count(*) FROM (SELECT id FROM {table} GROUP BY id HAVING count(id) > 1)) AS unique_id,
        count(*) - count(symbol) AS not_null_symbol,
        count(DISTINCT symbol) FILTER (symbol NOT IN (SELECT symbol FROM members)) AS accepted_values_symbol,
        count(*) - count(price) AS not_null_price,
        count(*) - count(*) FILTER (price > 0) AS positive_value_price,
        count(*) - count(*) FILTER (volume > 0) AS positive_value_volume,
        count(*) - count(event_timestamp) AS not_null_event_timestamp
    FROM (SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol) FROM {table})
) ON * INTO NAME check_name VALUE failures"""


QUALITY_REPORT_SQL = f"""
WITH {sql.MEMBERS_CTE}
SELECT 'raw_ticks' AS source_table, *, failures = 0 AS passed FROM ({_check_failure_counts_sql("raw_ticks")})
UNION ALL SELECT 'tick_backfill', *, failures = 0 FROM ({_check_failure_counts_sql("tick_backfill")})"""


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill rows that fail each data quality check so they can be fixed."""
    checks = quality.build_tick_checks(
        get_watched_symbols(read_input(spark, data_dir, "watchlists"))
    )
    return quality.find_violations(
        stage_ticks(read_input(spark, data_dir, "tick_backfill")), checks
    )


QUALITY_VIOLATIONS_SQL = f"""
WITH {sql.MEMBERS_CTE}, staged AS (SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol) FROM tick_backfill)
SELECT 'unique_id' AS check_name, * FROM staged QUALIFY count(id) OVER (PARTITION BY id) > 1
UNION ALL SELECT 'not_null_symbol', * FROM staged WHERE symbol IS NULL
UNION ALL SELECT 'accepted_values_symbol', * FROM staged ANTI JOIN members USING (symbol) WHERE symbol IS NOT NULL
UNION ALL SELECT 'not_null_price', * FROM staged WHERE price IS NULL
UNION ALL SELECT 'positive_value_price', * FROM staged WHERE price IS NULL OR price <= 0
UNION ALL SELECT 'positive_value_volume', * FROM staged WHERE volume IS NULL OR volume <= 0
UNION ALL SELECT 'not_null_event_timestamp', * FROM staged WHERE event_timestamp IS NULL"""


def quality_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate id and unwatched symbol in the backfill once, to reassign it or add it to a watchlist."""
    checks = quality.build_tick_checks(
        get_watched_symbols(read_input(spark, data_dir, "watchlists"))
    )
    return quality.find_offending_values(
        stage_ticks(read_input(spark, data_dir, "tick_backfill")), checks
    )


QUALITY_OFFENDERS_SQL = f"""
SELECT DISTINCT check_name, if(check_name = 'unique_id', id::VARCHAR, symbol) AS value
FROM ({QUALITY_VIOLATIONS_SQL}) WHERE check_name IN ('unique_id', 'accepted_values_symbol')"""


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ingest health, build the marts, run the data quality checks and report each stage's status."""
    probes_df, watchlists_df = (
        read_input(spark, data_dir, name) for name in ("health_probes", "watchlists")
    )
    output_dir = create_scratch_folder(spark, "marts")
    return runs.full_refresh(
        spark, input_path(data_dir, "raw_ticks"), probes_df, watchlists_df, output_dir
    )


FULL_REFRESH_RUN_SQL = f"""
WITH {sql.MEMBERS_CTE}, {sql.QUOTES_CTE}, {sql.MOVERS_CTE}, checks AS ({_check_failure_counts_sql("raw_ticks")})
SELECT 'ingest_check' AS stage, 'consumers' AS item, count(*) AS amount, if(count(*) > 0, 'warn', 'ok') AS status
FROM (SELECT last(http_code ORDER BY probed_at, probe_id) AS code FROM health_probes GROUP BY consumer_id)
WHERE code IS DISTINCT FROM 200
UNION ALL SELECT 'build', unnest(['staged_ticks', 'moving_average', 'volume_spikes']), count(*), 'ok' FROM ticks
UNION ALL SELECT 'build', 'top_gainers_losers', count(*), 'ok' FROM movers
UNION ALL SELECT 'test', check_name, failures, if(failures > 0, 'fail', 'ok') FROM checks
UNION ALL SELECT 'run', 'overall', count(*), if(count(*) > 0, 'fail', 'ok') FROM checks WHERE failures > 0"""


def scheduled_mart_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the schedule from ten minutes before the last load to an hour after it, and return every cycle's report."""
    _, last_load_time = get_time_bounds(
        read_input(spark, data_dir, "raw_ticks"), "ingested_at"
    )
    run_times = (
        [last_load_time + offset * movers.BUILD_INTERVAL for offset in CYCLES]
        if last_load_time
        else []
    )
    watchlists_df = read_input(spark, data_dir, "watchlists")
    output_dir = create_scratch_folder(spark, "marts")
    cycles = run_schedule(
        spark,
        input_path(data_dir, "raw_ticks"),
        watchlists_df,
        output_dir,
        clock=run_times,
    )
    report_rows = [
        (cycle.as_of, *item, not cycle.failed)
        for cycle in cycles
        for item in cycle.items
    ]
    return create_literal_df(spark, report_rows, CYCLE_REPORT)


def _cycle_sql(number: int) -> str:
    as_of = f"(SELECT last_load + {number * 5 * sql.MINUTE} FROM clock)"
    return f"""(
WITH raw_ticks AS (FROM every_tick WHERE epoch_us(ingested_at) <= {as_of}), {sql.QUOTES_CTE},
changes AS (
    SELECT symbol, {sql.CHANGE_COLUMNS_SQL}
    FROM (SELECT symbol, {sql.latest_and_baseline(f"{as_of} - {sql.HOUR}")} FROM quotes GROUP BY symbol)
),
movers AS ({sql.rank_movers("changes")}), checks AS ({_check_failure_counts_sql("raw_ticks")})
SELECT make_timestamptz({as_of}) AS as_of, *, (SELECT max(failures) = 0 FROM checks) AS cycle_passed FROM (
    SELECT direction AS kind, symbol AS item, rank AS amount, percent_change FROM movers
    UNION ALL SELECT 'mart', unnest(['moving_average', 'volume_spikes']), count(*), NULL FROM ticks
    UNION ALL SELECT 'mart', 'top_gainers_losers', count(*), NULL FROM movers
    UNION ALL SELECT 'check', check_name, failures, NULL FROM checks
))"""


SCHEDULED_MART_CYCLES_SQL = f"""
WITH {sql.MEMBERS_CTE}, every_tick AS (FROM raw_ticks), clock AS (SELECT {sql.AS_OF} AS last_load)
{" UNION ALL ".join(map(_cycle_sql, CYCLES))}"""


def quotes_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from landed bars into empty stores and return each tick with its mart values."""
    watchlists_df, raw_bars_df = (
        read_input(spark, data_dir, name) for name in ("watchlists", "minute_bars")
    )
    output_dir = create_scratch_folder(spark, "chain")
    marts, _ = runs.quotes_to_marts(
        watchlists_df,
        raw_bars_df,
        FolderTopic(spark, f"{output_dir}/topic"),
        output_dir,
    )
    return marts.per_tick().select(
        "symbol", "event_timestamp", "price", "volume", *AVERAGE_COLUMNS, *SPIKE_COLUMNS
    )


QUOTES_TO_MARTS_SQL = f"""
WITH ticks AS (
    SELECT upper(symbol) AS symbol, sampled_at AS event_timestamp, epoch_us(sampled_at) AS instant, volume,
        price::DECIMAL(10, 2) AS price, (price * 100)::HUGEINT AS cents
    FROM ({SNAPSHOT_HISTORY_SQL}) WHERE length(symbol) <= 10 AND abs(price) < 1e8
), {sql.AVERAGES_CTE}, {sql.SPIKES_CTE}
SELECT symbol, event_timestamp, spikes.price, spikes.volume, {_MART_VALUES}
FROM averages JOIN spikes USING (symbol, event_timestamp)"""
