"""Tests for mart, snapshot and data quality rules against hand-calculated examples."""

import logging
import math

import pytest

from tests.support import (
    bar_rows,
    make_df,
    minutes,
    money,
    collect_rows,
    make_ticks_df,
    make_watchlists_df,
    when,
)
from tickwright import schemas
from tickwright.operators import consumers, messages, movers, quality, rolling
from tickwright.operators.bars import compute_log_returns
from tickwright.operators.watchlists import get_watched_symbols
from tickwright.plans.publish import publish_snapshots
from tickwright.plans.runs import check_ingest
from tickwright.sources.topic import FolderTopic


def test_window_bounds_are_inclusive_at_microsecond_precision(spark):
    cases = [
        ("10:00", 10, 10, 10),
        ("10:05", 10.01, 10.01, 10.01),
        ("10:05:00.000001", 20, 15.01, 13.34),
        ("10:15", 30, 30, 17.5),
        ("11:00", 40, 40, 40),
    ]
    result_df = rolling.moving_averages(
        make_ticks_df(spark, [("A", ts, price, 1) for ts, price, *_ in cases])
    )
    assert collect_rows(result_df.orderBy("id"), *rolling.AVERAGE_COLUMNS) == [
        tuple(map(money, row[2:])) for row in cases
    ]


def test_mean_just_below_half_cent_rounds_down(spark):
    ticks_df = make_ticks_df(
        spark, [("A", "10:00", 1.01, 1)] * 5000 + [("A", "10:00", 1, 1)] * 5001
    )
    assert set(
        collect_rows(rolling.moving_averages(ticks_df), "moving_average_5m")
    ) == {(money(1),)}


def test_spike_detection_uses_unrounded_mean(spark):
    cases = {
        (100, 100, 400): (200, 2, False),
        (100, 100, 401): (200.33, 2, True),
        (1, 1000): (500.5, 2, False),
        (0, 0): (0, None, False),
        (0, 0, 1): (0.33, 3, True),
        (9950001, 10049999): (10000000, 1, False),
    }
    ticks = [
        (str(volumes), when("10:00") - minutes(minutes_ago), 1, volume)
        for volumes in cases
        for minutes_ago, volume in enumerate(reversed(volumes))
    ]
    actual = collect_rows(
        rolling.volume_spikes(make_ticks_df(spark, ticks)),
        "event_timestamp",
        "symbol",
        *rolling.SPIKE_COLUMNS
    )
    assert {row[1:] for row in actual if row[0] == when("10:00")} == {
        (str(volumes), money(mean), money(ratio), is_spike)
        for volumes, (mean, ratio, is_spike) in cases.items()
    }


def test_spike_factor_can_be_fractional(spark):
    volumes = [
        ("A", "10:00", 90),
        ("A", "10:01", 110),
        ("B", "10:00", 90),
        ("B", "10:01", 111),
    ]
    ticks_df = make_ticks_df(
        spark, [(symbol, ts, 1, volume) for symbol, ts, volume in volumes]
    )
    assert collect_rows(
        rolling.volume_spikes(ticks_df, factor=1.1).filter("is_volume_spike"), "symbol"
    ) == [("B",)]


def test_price_band_bounds_are_inclusive(spark):
    ticks = [
        (symbol, when("10:00") + minutes(i), 10, 1)
        for i, symbol in enumerate("AAAABBBBB")
    ]
    bands_df = rolling.price_bands(
        make_ticks_df(spark, [*ticks, ("A", "10:10", 10.1, 1), ("B", "10:10", 10.1, 1)])
    )
    assert set(collect_rows(bands_df.filter("std_price > 0"), "symbol", "band")) == {
        ("A", "inside"),
        ("B", "above"),
    }


def test_ranks_gainers_and_losers(spark):
    prices = {
        "A": {"09:00": 100, "11:01": 105, "11:59": 110},
        "B": {"11:10": 50, "11:50": 45},
        "C": {"10:00": 1, "11:00": 200, "11:30": 220},
        "D": {"08:00": 10, "09:00": 20},
        "E": {"11:00": 1000, "11:30": 999.99},
        "F": {"11:00": 0, "11:30": 5},
        "G": {"11:00": 10, "13:00": 15},
        "H": {"11:30": 7},
        "I": {"11:00": 200, "11:30": 199.99},
    }
    ticks_df = make_ticks_df(
        spark,
        [
            (symbol, ts, price, 1)
            for symbol in prices
            for ts, price in prices[symbol].items()
        ],
    )
    ranked_df = movers.rank_top_movers(
        movers.compute_price_changes(ticks_df, when("12:00"))
    ).orderBy("direction", "rank")
    assert collect_rows(ranked_df, "direction", "rank", "symbol", "percent_change") == [
        ("gainer", 1, "G", money(50)),
        ("gainer", 2, "A", money(10)),
        ("gainer", 3, "C", money(10)),
        ("gainer", 4, "D", money(0)),
        ("gainer", 5, "E", money(0)),
        ("loser", 1, "B", money(-10)),
        ("loser", 2, "I", money(-0.01)),
    ]


def test_poll_publishes_valid_snapshots_and_logs_skipped_symbols(
    spark, tmp_path, caplog
):
    bars = {
        "A": [(10, 10, 500), (11, 11.236, 0), (None, None, None)],
        "B": [(10, 10, 500), (11, None, 7)],
        "C": [(10, 10, 0), (11, 11, None)],
        "D": [(2, 2.675, 12.9)],
        "E": [(1, -1, 0.5)],
        "F": [(1, 1, 1e19)],
        "G": [(None, float("nan"), None)],
        "UNWATCHED": [(1, 1, 1)],
    }
    bars_df = make_df(
        spark,
        [row for symbol in bars for row in bar_rows(symbol, bars[symbol])],
        schemas.MINUTE_BARS,
    )
    topic = FolderTopic(spark, str(tmp_path))
    sampled_at = when("16:00:00.000001")
    assert (
        publish_snapshots(
            make_watchlists_df(spark, "a, b,C,,a", "D,E,F,G,H"),
            bars_df,
            sampled_at,
            topic,
        )
        == 5
    )
    assert sorted(
        collect_rows(messages.decode(topic.read()), *schemas.TICK_COLUMNS)
    ) == [
        ("A", money(11.24), 500, sampled_at),
        ("D", money(2.67), 12, sampled_at),
        ("E", money(-1), 0, sampled_at),
    ]
    assert (
        "B no_price, C no_volume, F volume_too_large, G empty, H absent" in caplog.text
    )


def test_log_returns_require_consecutive_minutes_and_stay_finite(spark):
    bars = [(1, close, 1) for close in (1e-300, 1e300, None, 4, 8, 0, 8)]
    result_df = compute_log_returns(
        make_df(spark, bar_rows("A", bars, "23:59"), schemas.MINUTE_BARS)
    ).orderBy("bar_timestamp")
    assert [
        value for (value,) in collect_rows(result_df, "log_return")
    ] == pytest.approx([600 * math.log(10), math.log(2)])


def test_check_report_counts_failing_rows_or_distinct_values(spark):
    rows = [
        (1, "AAPL", money(10), 1, when("10:00")),
        (1, "NFLX", money(0), 0, when("10:01")),
        (1, "NFLX", None, None, when("10:02")),
        (2, None, money(-1), 5, None),
    ]
    checks = quality.build_tick_checks(
        get_watched_symbols(make_watchlists_df(spark, "AAPL"))
    )
    assert dict(
        collect_rows(
            quality.build_check_report(make_df(spark, rows, schemas.RAW_TICKS), checks),
            "check_name",
            "failures",
        )
    ) == {
        "unique_id": 1,
        "not_null_symbol": 1,
        "accepted_values_symbol": 1,
        "not_null_price": 1,
        "positive_value_price": 3,
        "positive_value_volume": 2,
        "not_null_event_timestamp": 1,
    }


def test_checks_apply_to_any_table_and_column(spark):
    df = make_df(
        spark, [("x", 1), ("y", 1), ("z", -2), ("w", None)], "item string, count bigint"
    )
    allowed_df = make_df(spark, [(1,)], "allowed bigint")
    checks = [
        quality.unique("count"),
        quality.accepted_values("count", allowed_df),
        quality.not_null("count"),
    ]
    assert sorted(
        collect_rows(quality.find_violations(df, checks), "check_name", "item")
    ) == [
        ("accepted_values_count", "z"),
        ("not_null_count", "w"),
        ("unique_count", "x"),
        ("unique_count", "y"),
    ]


def test_all_unhealthy_consumers_are_reported_in_log_or_table(spark, tmp_path, caplog):
    # These synthetic response bodies spoof the end of a JSON document.
    probes = [
        (i, i, when("10:00"), 503, '{"status":"ok"},{"_end":"end"}]} junk')
        for i in range(250)
    ]
    health_df = consumers.get_latest_health(
        make_df(spark, probes, schemas.HEALTH_PROBES)
    )
    assert check_ingest(health_df) == caplog.text.count(": 503") == 250
    assert check_ingest(health_df, str(tmp_path)) == 250
    assert (
        collect_rows(
            spark.read.parquet(caplog.records[-1].args[-1]), "http_code", "status"
        )
        == [(503, None)] * 250
    )


def test_health_check_parses_fields_by_type_and_only_warns(spark, caplog):
    # Synthetic response bodies, some deliberately malformed.
    bodies = [
        '{"status": "ok", "db_connected": "yes", "kafka_connected": false, "last_message_at": "2025-02-03T10:00:00"}',
        '{"status": 5, "db_connected": true, "Kafka_connected": true, "last_message_at": "2025"}',
        '{"status": "ok", "db_connected": true',
    ]
    http_codes = [200, 503, None]
    probes = [
        (i, i, when("12:00"), http_codes[i], body) for i, body in enumerate(bodies)
    ]
    health_df = consumers.get_latest_health(
        make_df(spark, probes, schemas.HEALTH_PROBES)
    ).orderBy("consumer_id")
    assert collect_rows(health_df, *health_df.columns[3:]) == [
        (True, "ok", None, False, when("10:00")),
        (False, None, True, None, None),
        (False, None, None, None, None),
    ]
    assert check_ingest(health_df) == 2
    assert caplog.record_tuples[-1][1:] == (
        logging.WARNING,
        "unhealthy consumers: 2 (1: 503, 2: no answer)",
    )
