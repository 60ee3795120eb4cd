"""Queries that read vendor bars and publish them as snapshots."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.clock import EPOCH
from tickwright.operators import frames, watchlists
from tickwright.operators.bars import last_bar_day
from tickwright.operators.timeline import get_time_bounds
from tickwright.plans import publish
from tickwright.queries import common_sql as sql
from tickwright.session import run_concurrently
from tickwright.sources.bar_files import FILE_FORMATS, read_bars, write_bars
from tickwright.sources.inputs import read_input, ensure_parallelism
from tickwright.sources.scratch import create_scratch_folder
from tickwright.sources.topic import FolderTopic

DAY_SUMMARIES = f"""{sql.MEMBERS_CTE}, {sql.BARS_CTE},
days AS (
    SELECT symbol, bar_date, max(bar_timestamp) FILTER (NOT {sql.IS_EMPTY}) AS last_bar_timestamp,
        printf('%.2f', last(close_price ORDER BY bar_timestamp) FILTER (NOT {sql.IS_EMPTY}))::DOUBLE AS price,
        last(volume ORDER BY bar_timestamp) FILTER (volume > 0) AS traded
    FROM bars WHERE symbol IN (SELECT symbol FROM members) GROUP BY ALL
),
snapshots AS (
    SELECT * EXCLUDE (traded), try_cast(trunc(traded) AS BIGINT) AS volume
    FROM days WHERE price IS NOT NULL AND volume IS NOT NULL
)"""


def _parse_payloads(topic: FolderTopic, schema: str) -> DataFrame:
    messages_df = topic.read().select(
        F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )
    return messages_df.select("*", F.inline(F.array(F.from_json("msg_value", schema))))


def watched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched symbol with the number of watchlists that contain it."""
    return watchlists.get_watched_symbols(read_input(spark, data_dir, "watchlists"))


WATCHED_SYMBOLS_SQL = f"WITH {sql.MEMBERS_CTE} SELECT symbol, count(*) AS watchlist_count FROM members GROUP BY symbol"


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll once at the time of the latest fetch, and return the published messages."""
    raw_bars_df = read_input(spark, data_dir, "minute_bars")
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    sampled_at = get_time_bounds(raw_bars_df, "fetched_at")[1] or EPOCH
    publish.publish_snapshots(
        read_input(spark, data_dir, "watchlists"), raw_bars_df, sampled_at, topic
    )
    published_df = _parse_payloads(
        topic, "symbol string, price double, volume bigint, timestamp timestamp"
    )
    return published_df.drop("msg_value").withColumnRenamed("timestamp", "sampled_at")


SNAPSHOT_PUBLISH_SQL = f"""
WITH {DAY_SUMMARIES}
SELECT symbol AS msg_key, symbol, price, volume, (SELECT max(fetched_at) FROM minute_bars) AS sampled_at
FROM snapshots WHERE bar_date = (SELECT max(bar_date) FROM bars)"""


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched symbols that have no snapshot for the latest bar date, with the reason."""
    polled_df = publish.poll(
        read_input(spark, data_dir, "watchlists"),
        read_input(spark, data_dir, "minute_bars"),
    )
    return polled_df.filter(F.col("reason").isNotNull()).select(
        "symbol", "reason", "watchlist_count"
    )


MISSING_SYMBOLS_SQL = f"""
WITH {DAY_SUMMARIES}
SELECT symbol, CASE
        WHEN bar_date IS NULL THEN 'absent' WHEN last_bar_timestamp IS NULL THEN 'empty'
        WHEN price IS NULL THEN 'no_price' WHEN traded IS NULL THEN 'no_volume'
    END AS reason, count(*) AS watchlist_count
FROM members LEFT JOIN (FROM days WHERE bar_date = (SELECT max(bar_date) FROM bars)) USING (symbol)
WHERE reason IS NOT NULL GROUP BY ALL"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ticks from landed bars by simulating a poll at the end of each bar."""
    watchlists_df = read_input(spark, data_dir, "watchlists")
    raw_bars_df = read_input(spark, data_dir, "minute_bars")
    return publish.build_watched_history(watchlists_df, raw_bars_df)


SNAPSHOT_HISTORY_SQL = f"""
WITH {sql.MEMBERS_CTE}, {sql.BARS_CTE}
SELECT * FROM (
    SELECT symbol, bar_timestamp + INTERVAL 1 MINUTE AS sampled_at, printf('%.2f', close_price)::DOUBLE AS price,
        try_cast(trunc(last_value(CASE WHEN volume > 0 THEN volume END IGNORE NULLS) OVER day) AS BIGINT) AS volume
    FROM bars WHERE symbol IN (SELECT symbol FROM members)
    WINDOW day AS (PARTITION BY symbol, bar_date ORDER BY bar_timestamp)
) WHERE price IS NOT NULL AND volume IS NOT NULL"""


def tick_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored ticks and return the messages with their parsed payloads."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    publish.republish(
        ensure_parallelism(read_input(spark, data_dir, "raw_ticks")), topic
    )
    published_df = _parse_payloads(
        topic, "symbol string, price decimal(10,2), volume bigint, timestamp string"
    )
    return published_df.withColumnRenamed("timestamp", "timestamp_text")


def bars_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars in each file format and read back the latest day for the watched symbols from each."""
    raw_bars_df = read_input(spark, data_dir, "minute_bars")
    landing_dir = create_scratch_folder(spark, "landing")
    write_tasks = [
        partial(write_bars, raw_bars_df, f"{landing_dir}/{fmt}", fmt)
        for fmt in FILE_FORMATS
    ]
    multiline_df = raw_bars_df.filter(F.col("symbol").rlike(r"[\r\n]"))
    latest_day, is_single_line, *_ = run_concurrently(
        spark, partial(last_bar_day, raw_bars_df), multiline_df.isEmpty, *write_tasks
    )
    watched_df = watched_symbols(spark, data_dir)
    scan_dfs = []
    for fmt in FILE_FORMATS:
        landed_df = read_bars(
            spark, f"{landing_dir}/{fmt}", fmt, line_breaks=not is_single_line
        )
        scan_dfs.append(
            publish.scan_day(landed_df, watched_df, latest_day).select(
                F.lit(fmt).alias("file_format"), "*"
            )
        )
    return reduce(DataFrame.union, scan_dfs)


BARS_FILE_SCAN_SQL = f"""
WITH {sql.MEMBERS_CTE}
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM minute_bars
WHERE symbol IN (SELECT symbol FROM members)
    AND {sql.utc_date("bar_timestamp")} = (SELECT {sql.utc_date("max(bar_timestamp)")} FROM minute_bars)"""


def bars_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the vendor's wide frames into one series of bars per ticker."""
    return frames.unpivot(read_input(spark, data_dir, "vendor_frames"))


_CELLS = ", ".join(
    f"nullif(max(entry.cells[place]) FILTER (field = '{field}'), 'NaN'::DOUBLE) AS {column}"
    for column, field in frames.VENDOR_FIELDS.items()
)

BARS_UNPIVOT_SQL = f"""
WITH headings AS (
    SELECT frame_id, list_distinct(list_filter(string_split(requested, ' '), lambda name: name <> '')) AS tickers,
        unnest(headers) AS heading, generate_subscripts(headers, 1) AS place
    FROM vendor_frames
),
places AS (
    SELECT frame_id, coalesce(heading.ticker, if(len(tickers) = 1, tickers[1], NULL)) AS symbol, heading.field,
        max(place) AS place
    FROM headings WHERE list_contains(tickers, symbol) GROUP BY ALL
),
entries AS (
    FROM (
        SELECT frame_id, fetched_at, unnest(bar_rows) AS entry, generate_subscripts(bar_rows, 1) AS line
        FROM vendor_frames
    )
    WHERE entry.bar_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY frame_id, entry.bar_timestamp ORDER BY line DESC) = 1
)
FROM (
    SELECT frame_id, symbol, entry.bar_timestamp, {_CELLS}, fetched_at
    FROM entries JOIN places USING (frame_id) GROUP BY ALL
) WHERE NOT {sql.IS_EMPTY}"""
