"""Tests comparing the block-partitioned window helpers with pure-Python references at several block widths."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, minutes, collect_rows, when
from tickwright.functions.clock import micros
from tickwright.operators import timeline
from tickwright.operators.timeline import TimeBlocks

SCHEMA = "id bigint, symbol string, event_timestamp timestamp, value bigint"
LAYOUTS = {
    "wide": TimeBlocks(),
    "as long as the frame": TimeBlocks(width=micros(minutes(15))),
    "narrow and uneven": TimeBlocks(
        width=micros(minutes(20)), crowded={"A": 77_000_001}
    ),
    "very many": TimeBlocks(width=micros(timeline.MIN_BLOCK_WIDTH)),
}


@pytest.fixture(scope="module")
def series():
    rng = random.Random(3)
    offsets = [
        timedelta(minutes=rng.randrange(600), microseconds=rng.choice([0, 0, 1]))
        for _ in range(400)
    ]
    start = when("1969-12-31 20:00")
    return [
        (row_id, rng.choice("AAAB"), start + offset, rng.randint(-3, 9))
        for row_id, offset in enumerate(offsets)
    ]


@pytest.fixture(params=LAYOUTS)
def blocks(request):
    return LAYOUTS[request.param]


def test_rolling_sums(spark, series, blocks):
    frames = {
        "short": (F.col("value"), minutes(5)),
        "long": (F.col("value"), minutes(15)),
    }

    def sum_window(symbol, end, duration):
        return sum(
            value
            for _, row_symbol, ts, value in series
            if row_symbol == symbol and end - duration <= ts <= end
        )

    actual = collect_rows(
        timeline.with_rolling_sums(make_df(spark, series, SCHEMA), frames, blocks),
        "id",
        *frames,
    )
    assert sorted(actual) == [
        (row[0], sum_window(*row[1:3], minutes(5)), sum_window(*row[1:3], minutes(15)))
        for row in series
    ]


@pytest.mark.parametrize("include_self", [True, False])
def test_running_aggregates(spark, series, blocks, include_self):
    aggregates = {"total": (F.sum, F.col("value")), "least": (F.min, F.col("id"))}
    df = make_df(spark, series, SCHEMA)
    order_by = ["event_timestamp", "id"]
    result_df = timeline.with_running_aggregates_by_time(
        df, blocks, order_by, aggregates, include_self
    )
    expected = []
    for row_id, symbol, ts, _ in series:
        window_rows = [
            row
            for row in series
            if row[1] == symbol and (row[2], row[0]) < (ts, row_id + include_self)
        ]
        expected.append(
            (row_id, sum(row[3] for row in window_rows), min(window_rows)[0])
            if window_rows
            else (row_id, None, None)
        )
    assert sorted(collect_rows(result_df, "id", *aggregates)) == expected


def test_as_of_join(spark, series, blocks):
    right_df = make_df(spark, series[:25], SCHEMA).select(
        "symbol", F.struct("event_timestamp", "id").alias("match")
    )
    result_df = timeline.as_of_join(
        make_df(spark, series, SCHEMA), F.col("event_timestamp"), right_df, blocks
    )

    def get_latest_match_id(symbol, ts):
        candidates = [
            (row_ts, row_id)
            for row_id, row_symbol, row_ts, _ in series[:25]
            if row_symbol == symbol and row_ts <= ts
        ]
        return max(candidates)[1] if candidates else None

    expected = [
        (row_id, get_latest_match_id(symbol, ts)) for row_id, symbol, ts, _ in series
    ]
    assert (
        sorted(collect_rows(result_df, "id", F.col("match.id").alias("fact")))
        == expected
    )


def test_value_changes(spark, series, blocks):
    flag_rows = [
        (row_id, symbol, ts, ts.minute // 7 % 2) for row_id, symbol, ts, _ in series
    ]
    distinct_rows = sorted({row[1:] for row in flag_rows})
    expected = [
        (*curr[:2], prev[1])
        for prev, curr in zip(distinct_rows, distinct_rows[1:])
        if prev[0] == curr[0] and prev[2] != curr[2]
    ]
    result_df = timeline.find_value_changes(
        make_df(spark, flag_rows, SCHEMA), "value", blocks
    )
    assert (
        sorted(
            collect_rows(result_df, "symbol", "event_timestamp", "previous_timestamp")
        )
        == expected
    )


def max_block_size(df, blocks):
    return (
        df.groupBy(*blocks.keys, blocks.number("event_timestamp"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_burst_narrows_blocks_only_for_skewed_symbol(spark, tiny_blocks):
    burst_rows = [
        (row_id, "HOT", when("10:00") + timedelta(seconds=row_id / 10), 0)
        for row_id in range(1000)
    ]
    df = make_df(
        spark,
        [*burst_rows, (-1, "HOT", when("08:00"), 0), (-2, "CALM", when("10:00"), 0)],
        SCHEMA,
    )
    blocks = TimeBlocks.measure(df)
    assert (list(blocks.crowded), blocks.width) == (["HOT"], TimeBlocks().width)
    assert max_block_size(df, blocks) <= 40


def test_exceeding_max_skewed_keys_narrows_default_block_width(spark, tiny_blocks):
    num_symbols = timeline.MAX_SKEWED_KEYS + 20
    intervals = {f"S{i}": timedelta(seconds=i + 1) for i in range(num_symbols)}
    ticks = [
        (0, symbol, when("08:00") + i * interval, 0)
        for symbol, interval in intervals.items()
        for i in range(60)
    ]
    df = make_df(spark, ticks, SCHEMA)
    blocks = TimeBlocks.measure(df)
    assert len(blocks.crowded) <= timeline.MAX_SKEWED_KEYS
    assert max_block_size(df, blocks) <= 40
