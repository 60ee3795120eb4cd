"""Tests comparing value at risk with a reference implementation that sorts each portfolio's losses."""

import math
import random
import re
from collections import defaultdict

import pytest

from tests.support import arrow_table, assert_same_rows, make_df, minutes, when
from tickwright.operators.strategies import compute_value_at_risk

MEMBERS_SCHEMA = "watchlist_id bigint, symbol string"
RETURNS_SCHEMA = "symbol string, bar_timestamp timestamp, log_return double"
RISKS_SCHEMA = "watchlist_id bigint, holdings bigint, minute_count bigint, value_at_risk double, expected_shortfall double"


def run_value_at_risk(spark, watchlists, returns, one_in):
    members = [
        (watchlist_id, symbol)
        for watchlist_id, symbols in enumerate(watchlists)
        for symbol in symbols
    ]
    rows = [
        (symbol, when("00:00") + minutes(n), log_return)
        for symbol, series in returns.items()
        for n, log_return in series.items()
    ]
    return compute_value_at_risk(
        make_df(spark, members, MEMBERS_SCHEMA),
        make_df(spark, rows, RETURNS_SCHEMA),
        one_in,
    )


def reference_value_at_risk(watchlists, returns, one_in):
    rows = []
    for watchlist_id, symbols in enumerate(watchlists):
        holdings = [symbol for symbol in symbols if symbol in returns]
        losses = defaultdict(float)
        for symbol in holdings:
            for minute, log_return in returns[symbol].items():
                losses[minute] -= (
                    math.expm1(log_return) if log_return < 709 else math.inf
                ) / len(holdings)
        if len(losses) >= one_in:
            tail_losses = sorted(losses.values(), reverse=True)[
                : math.ceil(len(losses) / one_in)
            ]
            rows.append(
                (
                    watchlist_id,
                    len(holdings),
                    len(losses),
                    tail_losses[-1],
                    sum(tail_losses) / len(tail_losses),
                )
            )
    return arrow_table(rows, RISKS_SCHEMA)


@pytest.mark.parametrize("one_in", [1, 20])
def test_tail_losses_are_exact_across_many_tiles_and_chunks(spark, monkeypatch, one_in):
    monkeypatch.setattr("tickwright.operators.tails.TILE_HOLDINGS", 40)
    monkeypatch.setattr("tickwright.operators.tails.SHARE_CELLS", 700)
    rng = random.Random(5)
    returns = {
        "NOISY": {n: rng.gauss(0, 0.01) for n in range(401)},
        "SPARSE": {n: rng.gauss(0, 0.05) for n in range(0, 420, 21)},
        "TIED": {n: rng.choice([-0.01, 0.0, 0.01]) for n in range(100, 300)},
        "FLAT": dict.fromkeys(range(200), 0.0),
        "RISING": {n: rng.uniform(0.01, 0.02) for n in range(0, 400, 3)},
        "WILD": {7: 800.0, 8: -800.0},
    }
    watchlists = [[symbol] for symbol in returns] + [
        rng.sample([*returns, "UNKNOWN"], 3) for _ in range(30)
    ]
    assert_same_rows(
        run_value_at_risk(spark, watchlists, returns, one_in).toArrow(),
        reference_value_at_risk(watchlists, returns, one_in),
    )


def test_plan_avoids_shuffle_by_portfolio_and_minute(spark, capsys):
    rng = random.Random(6)
    returns = {f"S{i}": {n: rng.gauss(0, 0.01) for n in range(1000)} for i in range(12)}
    watchlists = [rng.sample(sorted(returns), 6) for _ in range(300)]
    result_df = run_value_at_risk(spark, watchlists, returns, 100)
    result_df.explain()
    assert not re.search(
        r"hashpartitioning\(portfolio#\d+, bar_timestamp#|Window",
        capsys.readouterr().out,
    )
    assert_same_rows(
        result_df.toArrow(), reference_value_at_risk(watchlists, returns, 100)
    )
