"""Tests for detecting frozen quotes in a feed where most ticks change."""

import re

from tests.support import minutes, collect_rows, make_ticks_df, when
from tickwright.operators.feed import find_frozen_runs


def test_finds_frozen_runs_with_bounded_partitions_and_no_block_aggregation(
    spark, tiny_blocks, capsys
):
    start = when("00:00")
    ticks_df = make_ticks_df(
        spark,
        [("A", start + minutes(n), 1, 0 if 100 <= n <= 400 else n) for n in range(600)],
    )
    runs_df = find_frozen_runs(ticks_df)
    runs_df.explain()
    plan = capsys.readouterr().out
    expected = [(start + minutes(100), start + minutes(400), 301)]
    assert collect_rows(runs_df, "run_start", "run_end", "tick_count") == expected
    assert not re.search(r"Aggregate\(keys?=\[[^]]*\bblock#", plan)
    assert (
        int(re.search(r"hashpartitioning\(symbol#\d+, block#\w+, (\d+)\)", plan)[1])
        >= 600 / 40
    )
