"""Tests that streaming jobs match batch results even when a micro-batch fails midway or is reprocessed."""

from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    bar_rows,
    make_df,
    make_messages_df,
    money,
    payload,
    collect_rows,
    rows_on_disk,
    run_sql,
    stopping_before_commit,
    make_ticks_df,
    make_watchlists_df,
    when,
)
from tickwright import schemas
from tickwright.operators import consumers, feed, traffic
from tickwright.operators.messages import decode
from tickwright.plans import ingest
from tickwright.plans.maintenance import compact
from tickwright.queries import streams
from tickwright.sources.raw import raw_table
from tickwright.sources.table import Table
from tickwright.sources.topic import FolderTopic
from tickwright.streaming import poller, tick_jobs, topic_jobs
from tickwright.streaming.delivery import DeliveryMatcher
from tickwright.streaming.replay import ReplaySource, replay
from tickwright.streaming.runner import MicroBatch


def replay_with_a_stop(tables, start_job):
    """Replay in two deliveries, failing the second right after its first commit so that Spark reprocesses it."""
    original_commit = Table.commit
    start_calls = []
    commit_calls = []

    def commit_once_and_fail(*args, **kwargs):
        commit_calls.append(args)
        if len(commit_calls) == 1:
            original_commit(*args, **kwargs)
        raise SimulatedFailure

    def start_with_injected_failure(*sources):
        start_calls.append(sources)
        if len(start_calls) == 2:
            with patch.object(Table, "commit", commit_once_and_fail), pytest.raises(
                StreamingQueryException
            ):
                start_job(*sources).awaitTermination()
            assert commit_calls
        return start_job(*sources)

    replay(tables, start_with_injected_failure, deliveries=2)


@pytest.mark.parametrize(
    "name",
    [
        "stream_snapshot_publish",
        "stream_latest_prices",
        "stream_topic_metrics",
        "stream_delivery_match",
        "stream_marts",
        "stream_candles",
        "stream_feed_sessions",
        "stream_spike_alerts",
    ],
)
def test_batch_retry_is_idempotent(spark, awkward_dir, name):
    with patch.object(streams, "replay", replay_with_a_stop):
        result_df = getattr(streams, name)(spark, awkward_dir)
    assert_same_rows(
        result_df.toArrow(),
        run_sql(awkward_dir, getattr(streams, f"{name.upper()}_SQL")),
    )


def test_batch_retry_does_not_duplicate_ticks(spark, awkward_dir):
    baseline_df = streams.stream_tick_ingest(spark, awkward_dir)
    with patch.object(streams, "replay", replay_with_a_stop):
        retried_df = streams.stream_tick_ingest(spark, awkward_dir)
    assert_same_rows(
        *[
            df.select(*schemas.TICK_COLUMNS).toArrow()
            for df in (baseline_df, retried_df)
        ]
    )
    assert retried_df.select("id").distinct().count() == retried_df.count()


def test_each_poll_publishes_intraday_snapshots_with_sampling_timestamp(
    spark, tmp_path
):
    initial_bars = bar_rows("A", [(1, 1, 10), (2, 2, 0)], fetched="10:02") + bar_rows(
        "B", [(5, 5, 5)], fetched="10:02"
    )
    null_bars = bar_rows("A", [(None, None, None)], start="10:01", fetched="10:03")
    bar_source = ReplaySource(
        make_df(spark, initial_bars + null_bars * 3, schemas.MINUTE_BARS),
        "fetched_at",
        2,
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    paths = [str(tmp_path / name) for name in ("store", "progress")]
    query = poller.start_poller(
        bar_source.stream,
        make_watchlists_df(spark, "a,b"),
        topic,
        *paths,
        timedelta(seconds=0.1),
    )
    try:
        for delivery in range(2):
            bar_source.deliver(delivery)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_rows(decode(topic.read()), *schemas.TICK_COLUMNS)) == [
        ("A", money(1), 10, when("10:03")),
        ("A", money(2), 10, when("10:02")),
        ("B", money(5), 5, when("10:02")),
        ("B", money(5), 5, when("10:03")),
    ]


def test_table_stream_reads_each_append_once_and_ignores_compaction(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path / "raw"))
    sessions = tick_jobs.sessions_table(spark, str(tmp_path / "sessions"))

    def append_and_get_sessions(*timestamps):
        raw.append(make_ticks_df(spark, [("A", ts, 1, 1) for ts in timestamps]))
        compact(raw)
        tick_jobs.start_sessions(
            raw, sessions, str(tmp_path / "progress"), None
        ).awaitTermination()
        return sorted(collect_rows(sessions.read(), "session_start", "tick_count"))

    before_midnight = when("2025-02-03 23:55")
    after_midnight = when("2025-02-04 00:05")
    assert append_and_get_sessions(before_midnight, after_midnight) == [
        (before_midnight, 1),
        (after_midnight, 1),
    ]
    assert append_and_get_sessions("2025-02-04 00:00") == [(before_midnight, 3)]


@pytest.mark.parametrize("first", ["messages", "ticks"])
def test_delivery_matching_is_independent_of_stream_arrival_order(
    spark, tmp_path, first
):
    payloads = [
        payload("A", timestamp="2025-02-03T10:00:00Z"),
        payload("B", timestamp="2025-02-03T10:00:00Z"),
    ]
    message_source = ReplaySource(make_messages_df(spark, payloads), "appended_at", 1)
    raw = raw_table(spark, str(tmp_path / "raw"))
    on_time_df = make_ticks_df(spark, [("A", "10:00", 1, 1)], loaded="12:02")
    ticks_df = on_time_df.union(
        make_ticks_df(spark, [("B", "10:00", 1, 1)], first_id=2, loaded="15:00")
    )
    loaders = {
        "messages": partial(message_source.deliver, 0),
        "ticks": partial(raw.append, ticks_df),
    }
    matcher = DeliveryMatcher(spark, str(tmp_path / "store"))
    for load in [loaders.pop(first), *loaders.values()]:
        load()
        matcher.start(
            message_source.stream, raw, str(tmp_path / "progress"), None
        ).awaitTermination()
    with stopping_before_commit("waiting"):
        matcher.close()
    matcher.close()
    assert sorted(
        collect_rows(matcher.outcomes.read(), "symbol", "tick_id", "delay_micros")
    ) == [
        ("A", 1, 120_000_000),
        ("B", None, None),
    ]


def append_to_topic(spark, tmp_path, *messages):
    """Append (partition, offset, broker timestamp, symbol) messages to the test topic and return the topic."""
    rows = [
        (partition, offset, when(ts), None, payload(symbol))
        for partition, offset, ts, symbol in messages
    ]
    make_df(spark, rows, schemas.TICK_MESSAGES).write.parquet(
        str(tmp_path / "topic"), "append"
    )
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_late_messages_from_lagging_partition_are_counted_and_matched(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path / "raw"))
    matcher = DeliveryMatcher(spark, str(tmp_path / "match"))
    metrics = topic_jobs.topic_metrics_table(spark, str(tmp_path / "metrics"))
    for tick_id, (symbol, loaded_at) in enumerate(
        [("LATE", "13:00:30"), ("A", "15:01"), ("B", "18:00")]
    ):
        raw.append(
            make_ticks_df(
                spark, [(symbol, "10:00", 1, 1)], first_id=tick_id, loaded=loaded_at
            )
        )
    for messages in (
        [(0, 5, "15:00", "A")],
        [(1, 5, "13:00", "LATE"), (1, 6, "13:01", "LOST"), (0, 5, "15:00", "A")],
    ):
        topic = append_to_topic(spark, tmp_path, *messages)
        metrics_query = topic_jobs.start_topic_metrics(
            topic.stream(), metrics, str(tmp_path / "counted"), None
        )
        matcher.start(
            topic.stream(), raw, str(tmp_path / "matched"), None
        ).awaitTermination()
        metrics_query.awaitTermination()
    window_counts = collect_rows(
        traffic.aggregate_sliding_windows(metrics.read()), "msg_partition", "messages"
    )
    assert sorted(window_counts) == [(0, 1)] * 5 + [(1, 2)] * 5
    assert sorted(collect_rows(matcher.outcomes.read(), "symbol", "tick_id")) == [
        ("A", 1),
        ("LATE", 0),
        ("LOST", None),
    ]


def test_new_consumer_recovers_from_failure_between_write_and_offset_commit(
    spark, tmp_path
):
    topic = append_to_topic(
        spark, tmp_path, (0, 3, "12:00", "A"), (1, 8, "12:00", "TOO LONG A NAME")
    )
    raw = raw_table(spark, str(tmp_path / "raw"))
    commits = ingest.commits_table(spark, str(tmp_path / "commits"))
    quarantine = ingest.message_quarantine_table(spark, str(tmp_path / "quarantine"))
    start_consumer = partial(
        topic_jobs.start_ingest,
        topic.stream(),
        raw,
        quarantine,
        every=None,
        commits=commits,
    )
    with stopping_before_commit("commits"):
        start_consumer(str(tmp_path / "first")).awaitTermination()
    start_consumer(str(tmp_path / "second")).awaitTermination()
    lag_df = consumers.compute_lag(commits.read(), topic.read())
    assert sorted(collect_rows(lag_df, "committed_offset", "pending_messages")) == [
        (4, 0),
        (9, 0),
    ]
    assert (raw.read().count(), quarantine.read().count()) == (1, 1)


def test_ingesting_one_bar_writes_two_rows_regardless_of_state_size(spark, tmp_path):
    store = poller.PollerStore(spark, str(tmp_path))
    hours = range(482_928, 482_952)
    store.take_in(
        make_df(spark, bar_rows("A", [(1, 1, 1)] * 300), schemas.MINUTE_BARS), hours, {}
    )
    initial_row_count = rows_on_disk(tmp_path)
    store.take_in(
        make_df(spark, bar_rows("A", [(2, 2, 0)], start="15:00"), schemas.MINUTE_BARS),
        hours,
        {},
    )
    assert rows_on_disk(tmp_path) - initial_row_count == 2
    assert collect_rows(store.snapshots(), "price", "volume") == [(2, 1)]


def test_periodic_merge_of_partial_aggregates_preserves_result(spark, tmp_path):
    sessions = tick_jobs.sessions_table(spark, str(tmp_path))
    with patch("tickwright.sources.table.FOLD_EVERY", 3):
        for ts in ["2025-02-03 23:56", "2025-02-04 00:04", "2025-02-04 00:00"]:
            sessions.add(
                feed.build_partial_sessions(make_ticks_df(spark, [("A", ts, 1, 1)]))
            )
    assert (
        collect_rows(sessions.parts(), "tick_count")
        == collect_rows(sessions.read(), "tick_count")
        == [(3,)]
    )


def test_reset_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    table = raw_table(spark, str(tmp_path))
    table.commit(progress=MicroBatch(table.read(), "progress", 3).progress)
    with pytest.raises(RuntimeError, match="reset"):
        MicroBatch(table.read(), "progress", 0).is_new_to(table)
