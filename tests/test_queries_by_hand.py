"""Check queries against hand-calculated results on a small synthetic dataset."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support import (
    bar_rows,
    minutes,
    money,
    payload,
    collect_rows,
    tick_rows,
    when,
    write_table,
)
from tickwright import schemas
from tickwright.queries.index import all_queries
from tickwright.sources.inputs import input_path

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)
LN2 = math.log(2)
MINUTE = 60_000_000

# A's 5-minute moving average is below its 15-minute average at 10:07, above it at 10:10 and below it again at 10:16.
TICKS = [
    ("A", "10:00", 10, 100),
    ("A", "10:05", 10, 100),
    ("A", "10:07", 8, 1000),
    ("A", "10:10", 20, 2000),
    ("A", "10:11", 16, 100),
    ("A", "10:16", 4, 100),
    ("A", "11:10", 25, 100),
    ("b", "10:00:30", 1, 1),
    ("b", "10:02", 2, 1),
    ("b", "10:03:30", 3, 1),
]
# Close prices alternate between 1 and 2 for X, and between 1 and 4 for Y. 14:30 UTC is 09:30 in New York.
OSCILLATING_BARS = [
    *bar_rows("X", [(1, 2 ** (step % 2), 10) for step in range(101)], "14:29"),
    *bar_rows("Y", [(1, 4 ** (step % 2), None) for step in range(101)], "14:29"),
]
TABLES = {
    "raw_ticks": tick_rows(TICKS),
    "minute_bars": [
        *OSCILLATING_BARS,
        *bar_rows("X", [(3, 5, 300), (5, 5, 150)], "2025-02-04 14:30"),
        ("A", when("10:05"), None, 15.99, 8.02, None, None, when("16:00")),
    ],
    "tick_messages": [
        (0, offset, when("12:00") + minutes(offset), None, value)
        for offset, value in [
            (1, payload("a", 10, 100, "2025-02-03T10:00:00Z")),
            (2, payload("A", 11, 100, "2025-02-03T10:05:00Z")),
            (5, payload("A", 7, 7, "2025-02-03T12:00:00Z")),
            (5, payload("A", 7, 7, "2025-02-03T12:00:00Z")),
            (9, payload("A", 8, 8, "2025-02-03T12:00:00Z")),
        ]
    ],
    "offset_commits": [
        ("rewound", 0, 10, when("12:00")),
        ("rewound", 0, 3, when("12:30")),
    ],
    "health_probes": [
        (n, 1, when(f"10:0{2 * n}"), code, None)
        for n, code in enumerate([503, None, 200, 502])
    ],
    "watchlists": [(1, "a,x"), (2, "x, Y"), (3, None)],
    "panel_requests": [
        (1, when("12:00"), " a", when("10:08"), when("10:12")),
        (2, when("10:07"), "A", None, None),
        (3, when("09:00"), "A", None, None),
    ],
    "vendor_frames": [
        (
            1,
            "A B",
            when("16:00"),
            [("B", "Close"), ("A", "Volume"), ("C", "Close")],
            [(when("10:00"), [1, 2, 3])],
        ),
        (
            2,
            "A",
            when("16:00"),
            [(None, "Close")],
            [(when("10:00"), [4.0]), (when("10:01"), [math.nan])],
        ),
    ],
}

# Query name -> (filter condition, columns to compare, expected rows in sorted order).
CASES = {
    "bars_unpivot": (
        "true",
        "frame_id symbol close_price volume",
        [(1, "A", None, 2), (1, "B", 1, None), (2, "A", 4, None)],
    ),
    "consumer_lag": (
        "true",
        "committed_offset pending_messages oldest_pending_at",
        [(3, 2, when("12:05"))],
    ),
    "consumer_outages": (
        "true",
        "first_probe_id duration_micros failed_probes unanswered_probes",
        [(0, 4 * MINUTE, 2, 1), (3, None, 1, 0)],
    ),
    "ingest_outcomes": (
        "true",
        "symbol messages already_stored to_store repeated",
        [("A", 4, 2, 1, 1)],
    ),
    "ingest_freshness": (
        "symbol < 'Y'",
        "symbol is_watched lag_micros is_stale",
        [
            ("A", True, 0, False),
            ("B", False, 66.5 * MINUTE, True),
            ("X", True, None, True),
        ],
    ),
    "topic_table_reconciliation": (
        "true",
        "msg_offset finding message_price stored_price",
        [(2, "differs", 11, 10), (5, "missing", 7, None)],
    ),
    "tick_bar_reconciliation": (
        "true",
        "symbol no_bar in_range out_of_range",
        [("A", 1, 2, 4), ("B", 3, 0, 0)],
    ),
    "chart_downsample": ("id IN (1, 3, 7)", "id bucket", [(1, 0), (3, 99), (7, 999)]),
    "request_price_changes": (
        "true",
        "request_id baseline_price latest_price percent_change",
        [(1, 8, 16, 100), (2, 10, 8, -20), (3, None, None, None)],
    ),
    "stale_quote_runs": (
        "true",
        "symbol run_start run_end tick_count",
        [("A", when("10:00"), when("10:05"), 2)],
    ),
    "moving_average_crossovers": (
        "true",
        "event_timestamp direction moving_average_5m moving_average_15m",
        [
            (when("10:10"), "up", money(12.67), 12),
            (when("10:16"), "down", 10, money(11.6)),
        ],
    ),
    "crossover_backtest": (
        "true",
        "signal_timestamp entry_price exit_timestamp is_open total_profit",
        [(when("10:10"), 16, when("11:10"), False, 9)],
    ),
    "hourly_change_per_tick": (
        "id IN (6, 7)",
        "id baseline_price percent_change",
        [(6, 10, -60), (7, 20, 25)],
    ),
    "price_grid_fill": (
        "symbol = 'B'",
        "grid_time price is_filled",
        [
            (when("10:01"), 1, False),
            (when("10:02"), 2, False),
            (when("10:03"), 2, True),
        ],
    ),
    "spike_episodes": (
        "true",
        "spike_ticks peak_volume peak_ratio start_price end_price",
        [(2, 2000, 2.5, 8, 20)],
    ),
    "spike_price_impact": (
        "id = 4",
        "horizon_minutes later_price percent_change",
        [(5, 16, -20), (15, 4, -80), (60, 25, 25)],
    ),
    "symbol_lookup": (
        "true",
        "id request_count",
        [(tick_id, 1) for tick_id in range(1, 6)],
    ),
    "bar_candles": (
        "symbol = 'X' AND width_minutes = 60",
        "bar_count open_price close_price volume",
        [(2, 3, 5, 450), (10, 1, 1, 100), (31, 1, 1, 310), (60, 1, 1, 600)],
    ),
    "session_vwap": (
        "symbol = 'X'",
        "trade_date session_name bar_count vwap previous_close",
        [
            (MONDAY, "pre", 1, 1, None),
            (MONDAY, "regular", 100, 1.5, None),
            (TUESDAY, "regular", 2, 5, 1),
        ],
    ),
    "relative_volume": (
        "history_days > 0",
        "volume usual_volume relative_volume",
        [(450, 150, 3)],
    ),
    "realized_volatility": (
        "symbol = 'X'",
        "bar_date return_count volatility trailing_volatility",
        [(MONDAY, 100, 10 * LN2, None), (TUESDAY, 1, 0, 10 * LN2)],
    ),
    "market_index": (
        "bar_timestamp < '2025-02-03T14:32:00Z'",
        "advancers market_return index_level advance_decline_line",
        [(0, -1.5 * LN2, 100, 0), (2, 1.5 * LN2, 100 * 2**1.5, 2)],
    ),
    "market_beta": (
        "true",
        "symbol pair_count beta r_squared",
        [("X", 100, 0.5, 1), ("Y", 100, 2, 1)],
    ),
    "watchlist_value_at_risk": (
        "true",
        "watchlist_id holdings minute_count value_at_risk expected_shortfall",
        [(1, 1, 101, 0.5, 0.5), (2, 2, 101, 0.625, 0.625)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("by-hand"))
    for name, schema in schemas.INPUTS.items():
        write_table(input_path(input_dir, name), TABLES.get(name, []), schema)

    def run_query(name):
        condition, columns, _ = CASES[name]
        return sorted(
            collect_rows(
                all_queries()[name](spark, input_dir).filter(condition),
                *columns.split(),
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_rows(results, name):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert [
        tuple(map(approx_if_float, row)) for row in results[name].result()
    ] == CASES[name][2]
