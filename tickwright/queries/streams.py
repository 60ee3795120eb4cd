"""Queries that replay stored inputs through the streaming jobs in arrival order and return each job's final output."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.clock import shift_time
from tickwright.operators import consumers, traffic
from tickwright.operators.feed import finalize_candles
from tickwright.operators.joins import join_skewed
from tickwright.plans.ingest import (
    WRITER_GROUP,
    commits_table,
    build_load_report,
    message_quarantine_table,
)
from tickwright.plans.marts import Marts
from tickwright.queries import common_sql as sql
from tickwright.queries.marts import MART_BUILD_SQL
from tickwright.queries.polling import DAY_SUMMARIES
from tickwright.sources.inputs import read_input
from tickwright.sources.raw import raw_table
from tickwright.sources.scratch import create_scratch_folder
from tickwright.sources.topic import FolderTopic
from tickwright.streaming import poller, tick_jobs, topic_jobs
from tickwright.streaming.delivery import DeliveryMatcher
from tickwright.streaming.replay import replay

HANDOVER_BEFORE_END = timedelta(minutes=20)
ARRIVAL_TIMES = {
    "minute_bars": "fetched_at",
    "tick_messages": "appended_at",
    "raw_ticks": "ingested_at",
}


def _replay(
    spark: SparkSession,
    data_dir: str,
    names: list[str],
    start_job: Callable,
    **arguments: object,
) -> None:
    """Replay the named input tables through a streaming job, using a new checkpoint."""
    tables = [
        (read_input(spark, data_dir, name), ARRIVAL_TIMES[name]) for name in names
    ]
    replay(
        tables,
        partial(
            start_job,
            **arguments,
            checkpoint=create_scratch_folder(spark, "checkpoint"),
            every=None,
        ),
    )


def stream_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the poller over bars in fetch order and return the final snapshot per watchlist symbol and day."""
    store = create_scratch_folder(spark, "poller")
    watchlists = read_input(spark, data_dir, "watchlists")
    topic = FolderTopic(spark, f"{store}/topic")
    _replay(
        spark,
        data_dir,
        ["minute_bars"],
        poller.start_poller,
        watchlists=watchlists,
        topic=topic,
        store=store,
    )
    snapshots = poller.PollerStore(spark, store).snapshots()
    return snapshots.select(
        "symbol", "bar_date", "last_bar_timestamp", "price", "volume"
    )


STREAM_SNAPSHOT_PUBLISH_SQL = f"WITH {DAY_SUMMARIES} SELECT * FROM snapshots"


def stream_tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty raw table and return the table's rows."""
    store = create_scratch_folder(spark, "ingest")
    raw = raw_table(spark, f"{store}/raw")
    quarantine = message_quarantine_table(spark, f"{store}/quarantine")
    _replay(
        spark,
        data_dir,
        ["tick_messages"],
        topic_jobs.start_ingest,
        raw=raw,
        quarantine=quarantine,
    )
    return raw.read()


def _run_consumer(messages: DataFrame, topic: DataFrame, store: str) -> DataFrame:
    """Consume `messages` with a new checkpoint and return the final offset, lag and counts for each partition."""
    spark, loads = topic.sparkSession, []
    raw = raw_table(spark, f"{store}/raw")
    commits = commits_table(spark, f"{store}/commits")
    tables = {
        "raw": raw,
        "quarantine": message_quarantine_table(spark, f"{store}/quarantine"),
        "commits": commits,
    }
    job = partial(
        topic_jobs.start_ingest,
        **tables,
        checkpoint=create_scratch_folder(spark, "checkpoint"),
        every=None,
    )
    replay([(messages, "msg_offset")], partial(job, on_load=loads.extend), deliveries=2)

    valid_count = F.sum(F.col("stored") + F.col("skipped"))
    rejected_count = F.sum("rejected")
    counts = build_load_report(spark, loads).groupBy("msg_partition")
    counts = counts.agg(
        valid_count.alias("valid_messages"), rejected_count.alias("rejected_messages")
    )
    lag = consumers.compute_lag(commits.read(), topic, [WRITER_GROUP])
    report = lag.select("msg_partition", "committed_offset", "pending_messages").join(
        counts, "msg_partition", "left"
    )
    return report.fillna(0, counts.columns).withColumn(
        "stored_ticks", F.lit(raw.read().count()).cast("bigint")
    )


def stream_consumer_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the consumer 20 minutes before the end of the topic and resume a new one from its committed offsets.

    Each run reports, per partition, the messages consumed, the group's committed offset and the remaining lag.
    """
    topic = read_input(spark, data_dir, "tick_messages")
    store = create_scratch_folder(spark, "handover")
    cutoff = topic.agg(shift_time(F.max("appended_at"), -HANDOVER_BEFORE_END)).scalar()
    offsets = (
        topic.filter(F.col("appended_at") <= cutoff)
        .groupBy("msg_partition")
        .agg(F.max("msg_offset").alias("end"))
    )
    pre_handover = (
        join_skewed(topic, offsets, "msg_partition")
        .filter(F.col("msg_offset") <= F.col("end"))
        .drop("end")
    )
    first_report, second_report = (
        _run_consumer(messages, topic, store).select(
            F.lit(run_number).alias("run_number"), "*"
        )
        for run_number, messages in enumerate([pre_handover, topic], start=1)
    )
    return first_report.union(second_report)


STREAM_CONSUMER_HANDOVER_SQL = f"""
WITH {sql.MESSAGES_CTE},
assigned AS (
    SELECT *, if(msg_offset <= max(msg_offset) FILTER (
        appended_at <= (SELECT max(appended_at) FROM tick_messages) - INTERVAL 20 MINUTE
    ) OVER (PARTITION BY msg_partition), 1, 2) AS read_by
    FROM classified
),
runs AS (SELECT *, unnest([1, 2]) AS run_number FROM assigned),
kept AS (
    SELECT run_number,
        count(DISTINCT (symbol, event_timestamp)) FILTER (read_by <= run_number AND reject_reason IS NULL) AS ticks
    FROM runs GROUP BY run_number
)
SELECT run_number, msg_partition, max(msg_offset + 1) FILTER (read_by <= run_number) AS committed_offset,
    count(*) FILTER (read_by > run_number) AS pending_messages,
    count(*) FILTER (read_by = run_number AND reject_reason IS NULL) AS valid_messages,
    count(reject_reason) FILTER (read_by = run_number) AS rejected_messages, ticks AS stored_ticks
FROM runs JOIN kept USING (run_number) GROUP BY ALL"""


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each symbol, computed directly from the topic."""
    table = topic_jobs.latest_prices_table(
        spark, create_scratch_folder(spark, "prices")
    )
    _replay(
        spark, data_dir, ["tick_messages"], topic_jobs.start_latest_prices, table=table
    )
    return table.read()


STREAM_LATEST_PRICES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT trim(symbol, ' ') AS symbol, event_timestamp AS latest_timestamp, price, volume, msg_partition, msg_offset
FROM decoded QUALIFY row_number() OVER (
    PARTITION BY trim(symbol, ' ') ORDER BY event_timestamp DESC, appended_at, msg_partition, msg_offset
) = 1"""


def stream_topic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, rejected-message and late-tick metrics per topic partition over 10-minute sliding windows."""
    table = topic_jobs.topic_metrics_table(
        spark, create_scratch_folder(spark, "metrics")
    )
    _replay(
        spark, data_dir, ["tick_messages"], topic_jobs.start_topic_metrics, table=table
    )
    return traffic.aggregate_sliding_windows(table.parts())


STREAM_TOPIC_METRICS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT msg_partition, {sql.floor_time("appended_at", 2 * sql.MINUTE)} - to_minutes(minutes_back) AS span_start,
    count(*) AS messages, count(reject_reason) AS rejected,
    count(*) FILTER (reject_reason IS NULL AND appended_at > event_timestamp + INTERVAL 5 MINUTE) AS late,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
    max(event_timestamp) FILTER (reject_reason IS NULL) AS newest_event
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS minutes_back FROM classified) GROUP BY ALL"""


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each valid message to the corresponding tick ingested within two minutes, if any."""
    matcher = DeliveryMatcher(spark, create_scratch_folder(spark, "deliveries"))
    _replay(spark, data_dir, ["tick_messages", "raw_ticks"], matcher.start)
    matcher.close()
    return matcher.outcomes.read().drop(matcher.outcomes.split.name)


STREAM_DELIVERY_MATCH_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT msg_partition, msg_offset, sent.symbol, sent.event_timestamp, id AS tick_id,
    epoch_us(ingested_at) - epoch_us(appended_at) AS delay_micros
FROM decoded sent LEFT JOIN raw_ticks kept ON sent.symbol = kept.symbol AND sent.event_timestamp = kept.event_timestamp
    AND ingested_at BETWEEN appended_at AND appended_at + INTERVAL 2 MINUTE"""


def stream_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the marts as ticks are ingested and return each tick with its values from all three marts."""
    marts = Marts(spark, create_scratch_folder(spark, "marts"))
    _replay(spark, data_dir, ["raw_ticks"], tick_jobs.start_marts, marts=marts)
    return marts.overview()


STREAM_MARTS_SQL = MART_BUILD_SQL


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute price candles per symbol, updated incrementally as ticks are ingested."""
    table = tick_jobs.candles_table(spark, create_scratch_folder(spark, "candles"))
    _replay(spark, data_dir, ["raw_ticks"], tick_jobs.start_candles, table=table)
    return finalize_candles(table.read())


STREAM_CANDLES_SQL = f"WITH {sql.TICKS_CTE} {sql.CANDLES} GROUP BY ALL"


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks, starting a new session after a gap of more than five minutes."""
    table = tick_jobs.sessions_table(spark, create_scratch_folder(spark, "sessions"))
    _replay(spark, data_dir, ["raw_ticks"], tick_jobs.start_sessions, table=table)
    return table.read()


STREAM_FEED_SESSIONS_SQL = f"""
WITH {sql.TICKS_CTE},
marked AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY symbol ORDER BY instant) <= {5 * sql.MINUTE} AS continues
    FROM ticks
)
SELECT symbol, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS tick_count
FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY symbol ORDER BY instant) AS stretch FROM marked)
GROUP BY symbol, stretch"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume-spike alerts, evaluating each tick against only the data available when it arrived."""
    alerts = tick_jobs.alerts_table(spark, create_scratch_folder(spark, "alerts"))
    _replay(spark, data_dir, ["raw_ticks"], tick_jobs.start_spike_alerts, alerts=alerts)
    return alerts.read().drop(alerts.split.name)


STREAM_SPIKE_ALERTS_SQL = f"""
WITH {sql.TICKS_CTE},
arrivals AS (
    SELECT *, row_number() OVER arrival AS place, max(instant) OVER arrival AS newest
    FROM ticks WINDOW arrival AS (PARTITION BY symbol ORDER BY ingested_at, id)
)
SELECT tick.id, tick.symbol, tick.event_timestamp, tick.volume, count(*) AS frame_ticks,
    {sql.rounded_divide("sum(known.volume)", "count(*)", 21)} AS average_volume
FROM arrivals tick JOIN arrivals known ON known.symbol = tick.symbol AND known.place <= tick.place
    AND known.instant BETWEEN tick.instant - {sql.HOUR} AND tick.instant
WHERE tick.newest - tick.instant <= {5 * sql.MINUTE}
GROUP BY ALL HAVING tick.volume::HUGEINT * count(*) > 2 * sum(known.volume)"""
