"""Small synthetic test tables with a high density of edge cases that are rare in real data.

Timestamps fall on or one microsecond from frame, day and month boundaries, and numbers reach their type limits.
"""

import random
from datetime import timedelta

from tests.support import minutes, money, payload, when, write_table
from tickwright import schemas
from tickwright.functions.clock import MICROSECOND
from tickwright.sources.inputs import input_path

START = when("2024-12-31 22:30")
LAST_LOAD = when("2025-03-10 01:30")
LARGEST = 2**63 - 1
NAN = float("nan")
INFINITY = float("inf")
SYMBOLS = ["ZQVRA", "B", "C", "D", "E", "F", "G", "H", "ÉI"]
SYMBOL_VARIANTS = [
    *["ZQVRA"] * 6,
    "zqvra",
    " ZQVRA",
    "ZQVRA ",
    "ZQVRA\t",
    "éi",
    "",
    "  ",
    *SYMBOLS,
]
WATCHLISTS = [
    None,
    "",
    " ,,",
    "zqvra,\N{NO-BREAK SPACE}b\n,B,flat,none",
    ",".join(SYMBOLS),
    "rising,overlong.sym,c",
]

# Each dict maps a value to its sampling weight.
PRICE_WEIGHTS = {
    100: 30,
    100.01: 6,
    101: 6,
    99: 6,
    102.01: 6,
    0: 1,
    -5: 1,
    0.01: 1,
    99999999.99: 1,
    -99999999.99: 1,
}
VOLUME_WEIGHTS = {
    100: 60,
    400: 8,
    401: 8,
    0: 4,
    -100: 4,
    LARGEST: 0.5,
    -LARGEST - 1: 0.5,
}
DELAY_WEIGHTS = {
    minutes(0): 9,
    minutes(2): 3,
    minutes(2) + MICROSECOND: 1,
    minutes(-9): 0.2,
    minutes(7): 1,
    timedelta(68): 1,
}


def _weighted_choice(rng, weights):
    return rng.choices(list(weights), list(weights.values()))[0]


def _maybe_corrupt(rng, value, *bad_values):
    return value if rng.random() < 0.92 else rng.choice(bad_values)


def _random_timestamp(rng):
    day = rng.choice([0, 0, 0, 0, 1, 68])
    return START + timedelta(
        day, minutes=rng.randrange(200), microseconds=rng.choice([0, 0, 0, 1, -1, 3e7])
    )


def _generate_ticks(rng):
    ticks = {}
    for _ in range(900):
        ticks[rng.choice(SYMBOL_VARIANTS), _random_timestamp(rng)] = money(
            _weighted_choice(rng, PRICE_WEIGHTS)
        ), _weighted_choice(rng, VOLUME_WEIGHTS)
    for step in range(130):
        ticks["FROZEN", START + minutes(step + 5 * (step // 50))] = (
            money(7 + step // 120),
            7,
        )
    for step, volume in enumerate([LARGEST, -LARGEST + 1, LARGEST, -LARGEST]):
        ticks[" " * step + "HUGE", START] = money(1), volume
    ids = rng.sample(range(-2000, 2000), len(ticks))
    return [
        (
            tick_id,
            symbol,
            *values,
            time,
            min(time + _weighted_choice(rng, DELAY_WEIGHTS), LAST_LOAD),
        )
        for tick_id, ((symbol, time), values) in zip(ids, ticks.items())
    ]


def _generate_backfill(rng, ticks):
    for tick_id, symbol, _, _, time, _ in rng.choices(ticks[:60], k=200):
        row = (
            tick_id,
            rng.choice([symbol, "new", "X" * 11]),
            *rng.choice(ticks)[2:4],
            time,
            _random_timestamp(rng),
        )
        yield tuple(_maybe_corrupt(rng, value, None) for value in row)


def _generate_messages(rng, ticks):
    # Synthetic payloads that are intentionally malformed.
    malformed = [
        None,
        b"",
        b"[]",
        b'{"symbol": "B"',
        b'{"symbol": "\xff"}',
        payload(price="n/a"),
        payload(volume=2**63),
    ]
    malformed += [
        payload(symbol="X" * 11),
        payload(timestamp="2025"),
        payload(volume=None),
        payload(price=NAN),
    ]
    for offset in range(400):
        _, symbol, price, volume, time, _ = rng.choice(ticks)
        time += rng.choice([0, 0, 0, 5]) * MICROSECOND
        iso_timestamp = time.isoformat().replace(
            "+00:00", rng.choice(["Z", "Z", "+00:00", ""])
        )
        value = payload(
            symbol,
            rng.choice([float(price), float(price), "2.675"]),
            volume,
            iso_timestamp,
        )
        append_time = time + minutes(rng.choice([0, 0, 1, 5, 6]))
        key = _maybe_corrupt(rng, symbol.encode(), None)
        for copy_index in range(rng.choice([1, 1, 2])):
            row = (
                rng.randrange(4),
                offset * 100_000 + copy_index,
                append_time,
                key,
                _maybe_corrupt(rng, value, *malformed),
            )
            yield from [row] * rng.choice([1, 1, 3])


def _generate_bar_values(rng, price):
    if rng.random() < 0.03:
        return NAN, None, None, -INFINITY, None
    volume = _weighted_choice(rng, {rng.randrange(1, 999): 60, 0.5: 1, 1e19: 1})
    values = price, round(price * 2, 5), round(price, 5), round(price, 3), volume
    return [
        _maybe_corrupt(rng, value, None, NAN, INFINITY, 0.0, -2.675) for value in values
    ]


def _generate_bars(rng):
    market_returns = [rng.gauss(0, 0.01) for _ in range(400)]
    starts = [
        START + minutes(40),
        when("2025-01-02 14:00"),
        when("2025-03-07 20:30"),
        when("2025-03-10 13:00"),
    ]
    for symbol_index, symbol in enumerate(
        [*SYMBOLS, "FLAT", "RISING", "b", 'A,"\\\n ', "", "OVERLONG.SYM"]
    ):
        price = 50.0 + symbol_index
        for step, market_return in enumerate(
            market_returns[: 400 - 20 * (symbol_index % 7)]
        ):
            time = starts[step // 100] + minutes(step % 100)
            price *= 1 + {"FLAT": 0, "RISING": abs(market_return)}.get(
                symbol, market_return * (symbol_index % 3 - 1) + rng.gauss(0, 0.005)
            )
            for version in range(_weighted_choice(rng, {0: 1, 1: 20, 2: 3})):
                row = (
                    symbol,
                    time,
                    *_generate_bar_values(rng, price),
                    time + minutes(1) + timedelta(version * 3),
                )
                yield from [row] * rng.choice([1, 1, 2])


def _generate_frames(rng):
    tickers = ["B", "C", "b", None]
    fields = ["Open", "Close", "Volume", "Adj Close", None]
    times = [START, START + minutes(1), START + minutes(2), None]
    cells = [1.5, 2.5, 3.5, INFINITY, NAN, None]
    for frame_id in range(40):
        headers = [
            None,
            *[
                (rng.choice(tickers), rng.choice(fields))
                for _ in range(rng.randrange(9))
            ],
        ]
        entries = [
            (rng.choice(times), rng.choices(cells, k=rng.randrange(11)) or None)
            for _ in range(5)
        ]
        requested_tickers = rng.choice(["B", " B  B ", "B C", "C D", ""])
        yield frame_id, requested_tickers, START, *[
            _maybe_corrupt(rng, items, None, [])
            for items in (headers, [*entries, None])
        ]


def _generate_probes(rng):
    body = '{"status": "ok", "db_connected": true, "last_message_at": "2025-01-01T00:00:00.000001+05:30"}'
    for probe_id in range(400):
        consumer = rng.choice([1, 1, 1, *range(9)])
        status_code = rng.choice([200, 200, 503, None])
        yield probe_id, consumer, _random_timestamp(rng), status_code, rng.choice(
            [body, body, body[:-1], body + "x", "[]", None]
        )


def _generate_commits(rng):
    for _ in range(30):
        group = rng.choice(["tick_writer", "Tick_Writer", "other"])
        partition = rng.choice([0, 1, 2, 9])
        yield group, partition, rng.randrange(450) * 100_000, START + minutes(
            rng.randrange(3)
        )


def _generate_requests(rng):
    for request_id in range(200):
        start, end = (rng.choice([None, _random_timestamp(rng)]) for _ in range(2))
        row = (
            request_id,
            _random_timestamp(rng),
            rng.choice([*SYMBOL_VARIANTS, None, "NONE"]),
            start,
            end,
        )
        yield from [row] * rng.choice([1, 1, 1, 2])


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    tables = {
        "raw_ticks": ticks,
        "tick_backfill": _generate_backfill(rng, ticks),
        "tick_messages": _generate_messages(rng, ticks),
        "minute_bars": _generate_bars(rng),
        "vendor_frames": _generate_frames(rng),
        "watchlists": enumerate(WATCHLISTS),
        "health_probes": _generate_probes(rng),
        "offset_commits": _generate_commits(rng),
        "panel_requests": _generate_requests(rng),
    }
    for name, generated_rows in tables.items():
        rows = list(generated_rows)
        rng.shuffle(rows)
        write_table(input_path(data_dir, name), rows, schemas.INPUTS[name])
