"""Check block-parallel recurrences against sequential loops over each symbol's full history."""

import random
from collections import defaultdict
from contextlib import ExitStack
from itertools import groupby

import pytest

from tests.support import (
    make_df,
    minutes,
    money,
    collect_rows,
    run_sql,
    tick_rows,
    when,
)
from tickwright import schemas
from tickwright.operators.arrival_spikes import detect_spikes_on_arrival
from tickwright.operators.graph import connected_components
from tickwright.operators.price_alerts import detect_price_move_alerts
from tickwright.queries import common_sql, market, prices

NO_INDEX = -1


def read_closes(data_dir):
    sql = f"WITH {common_sql.BARS_CTE} FROM bars WHERE close_price > 0 ORDER BY symbol, bar_timestamp"
    return run_sql(data_dir, sql).to_pylist()


def test_macd(spark, data_dir):
    actual = {
        row[:2]: row[2:] for row in collect_rows(market.ema_macd(spark, data_dir))
    }
    states = {}
    for bar in read_closes(data_dir):
        close = bar["close_price"]
        fast, slow, signal = states.get(bar["symbol"], (close, close, 0))
        fast = fast + 2 / 13 * (close - fast)
        slow = slow + 2 / 27 * (close - slow)
        signal += 2 / 10 * (fast - slow - signal)
        states[bar["symbol"]] = fast, slow, signal
        expected = pytest.approx(
            (close, fast, slow, fast - slow, signal), rel=0, abs=1e-12 * slow
        )
        assert actual.pop((bar["symbol"], bar["bar_timestamp"])) == expected
    assert not actual


def test_rsi(spark, data_dir):
    expected = {}
    for _, day_bars in groupby(
        read_closes(data_dir), lambda bar: (bar["symbol"], bar["bar_date"])
    ):
        avg_gain, avg_loss, prev_close = 0, 0, None
        for index, bar in enumerate(day_bars):
            change = bar["close_price"] - (prev_close or bar["close_price"])
            prev_close = bar["close_price"]
            decay = 1 if index <= 14 else 13 / 14
            avg_gain = avg_gain * decay + max(change, 0) / 14
            avg_loss = avg_loss * decay + max(-change, 0) / 14
            rsi = 100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else 50
            expected[bar["symbol"], bar["bar_timestamp"]] = (
                rsi if index >= 14 else NO_INDEX
            )
    rows = collect_rows(market.relative_strength(spark, data_dir))
    actual = {
        (symbol, timestamp): NO_INDEX if rsi is None else rsi
        for symbol, timestamp, _, rsi in rows
    }
    assert actual == pytest.approx(expected, rel=1e-11)


def reference_anchor_alerts(ticks):
    seen = set()
    anchors = {}
    counts = defaultdict(int)
    alerts = []
    for tick_id, raw_symbol, price, _, timestamp, _ in sorted(
        ticks, key=lambda tick: (tick[4], tick[0])
    ):
        symbol = raw_symbol.strip(" ").upper()
        if (symbol, timestamp) not in seen and price > 0:
            anchor = anchors.setdefault(symbol, price)
            if abs(price - anchor) * 100 >= anchor:
                anchors[symbol], counts[symbol] = price, counts[symbol] + 1
                alerts.append(
                    (
                        symbol,
                        counts[symbol],
                        tick_id,
                        timestamp,
                        price,
                        anchor,
                        "up" if price > anchor else "down",
                    )
                )
        seen.add((symbol, timestamp))
    return sorted(alerts)


def test_price_alerts(spark, data_dir):
    ticks = [
        tuple(tick.values()) for tick in run_sql(data_dir, "FROM raw_ticks").to_pylist()
    ]
    assert sorted(
        collect_rows(prices.price_move_alerts(spark, data_dir))
    ) == reference_anchor_alerts(ticks)


def test_price_alerts_on_random_walks_with_anchors_spanning_many_blocks(
    spark, tiny_blocks
):
    rng, ticks = random.Random(4), []
    for symbol, price_changes in {
        "SLOW": [-1, 0, 1],
        "FAST": [-9, 9, 4, -4],
        "CLIMB": [1],
        "FALL": [-3, 1],
    }.items():
        price = 1000
        for step in range(1500):
            price += rng.choice(price_changes)
            ticks.append(
                (
                    symbol,
                    when("10:00") + minutes(step),
                    price / 100 if step > 80 else 0,
                    1,
                )
            )
    rows = tick_rows(ticks)
    assert sorted(
        collect_rows(detect_price_move_alerts(make_df(spark, rows, schemas.RAW_TICKS)))
    ) == reference_anchor_alerts(rows)


@pytest.mark.parametrize(
    "spacing", [minutes(0.25), minutes(5)], ids=["crowded", "calm"]
)
def test_spikes_on_arrival(spark, tiny_blocks, spacing):
    rng, rows = random.Random(9), []
    for step in range(900):
        event_time = (
            when("00:00")
            + step * spacing
            - minutes(rng.choices([0, 5, 6, 60, -90], [300, 30, 30, 30, 0.5])[0])
        )
        volume = rng.choice([1, 2, 9, -3]) * 2**59
        ingested_at = when("00:00") + minutes(step // 300)
        rows.append((step, "A", money(1), volume, event_time, ingested_at))
    expected = []
    for tick_id, _, _, volume, event_time, _ in rows[100:]:
        seen_rows = rows[: tick_id + 1]
        volumes = [
            row[3]
            for row in seen_rows
            if event_time - minutes(60) <= row[4] <= event_time
        ]
        if max(row[4] for row in seen_rows) - event_time <= minutes(5) and volume * len(
            volumes
        ) > 2 * sum(volumes):
            expected.append((tick_id, len(volumes)))
    batch_df, history_df = (
        make_df(spark, subset[::-1], schemas.RAW_TICKS)
        for subset in (rows[100:], rows[:100])
    )
    assert len(expected) > 50
    with ExitStack() as exit_stack:
        assert (
            sorted(
                collect_rows(
                    detect_spikes_on_arrival(batch_df, history_df, exit_stack),
                    "id",
                    "frame_ticks",
                )
            )
            == expected
        )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(900, 950)],
        (500, 501),
        (501, 500),
        (700, 700),
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([999, *range(900, 950)], 900)
        | {500: 500, 501: 500}
    )
    assert sorted(
        collect_rows(connected_components(make_df(spark, edges, "a bigint, b bigint")))
    ) == sorted(expected.items())
