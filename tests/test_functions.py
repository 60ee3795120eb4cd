"""Tests that compare column functions against exact arithmetic in Python."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.support import make_df, collect_rows, when
from tickwright.functions import clock, numbers, ranges, symbols
from tickwright.operators.ticks import MAX_SCAN_RANGES, compute_covering_ranges


def exact_quotient(numerator, denominator):
    if not denominator:
        return None
    quotient = Fraction(numerator, denominator)
    return Decimal(
        f"{'-' if quotient < 0 else ''}{math.floor(abs(quotient) * 100 + Fraction(1, 2))}e-2"
    )


def test_rounded_quotient_avoids_double_rounding_at_any_magnitude(spark):
    rng = random.Random(1)
    pairs = [
        (10_049_999, 10_000_000),
        (1005, 1000),
        (-1005, 1000),
        (1005, -1000),
        (1, 0),
        (2**63 * 10**9, 1),
    ]
    pairs += [(1005 * 10**20 + delta, 10**23) for delta in (-1, 0, 1)]
    pairs += [
        (
            rng.randint(-(10**numerator_exp), 10**numerator_exp),
            rng.randint(-(10**denominator_exp), 10**denominator_exp),
        )
        for numerator_exp in range(1, 29)
        for denominator_exp in range(1, 29)
    ]
    df = make_df(
        spark,
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(38,0), b decimal(30,0)",
    )
    assert collect_rows(df, numbers.rounded_quotient(df.a, df.b, 38)) == [
        (exact_quotient(*pair),) for pair in pairs
    ]


def test_small_quotient_and_mean_price_match_exact_quotient(spark):
    rng = random.Random(12)
    pairs = [
        (total, count)
        for total in range(-60, 60)
        for count in (1, 2, 3, 8, 20, 21, 200)
    ]
    pairs += [
        (rng.randint(-(10**15), 10**15), rng.randint(10**6, 10**12)) for _ in range(500)
    ]
    df = make_df(spark, pairs, "a bigint, b bigint")
    actual = collect_rows(
        df, numbers.small_quotient(df.a, -df.b, 38), numbers.mean_price(df.a, df.b)
    )
    assert actual == [
        (exact_quotient(total, -count), exact_quotient(total, 100 * count))
        for total, count in pairs
    ]


def test_round_to_cents_matches_python_float_rounding(spark):
    rng = random.Random(2)
    values = [
        2.675,
        0.125,
        0.375,
        -2.675,
        1.005,
        5e-324,
        1e300,
        2.0**46 - 0.125,
        2.0**45 + 0.375,
    ]
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 100
        for digits in range(1, 18)
        for _ in range(300)
    ]
    values += [
        value
        for tie in ties
        for value in (tie, math.nextafter(tie, 0), math.nextafter(tie, math.inf))
    ]
    df = make_df(spark, [(value,) for value in values], "value double")
    assert collect_rows(df, numbers.round_to_cents(df.value)) == [
        (round(value, 2),) for value in values
    ]


def test_truncate_to_bigint_returns_null_on_overflow(spark):
    expected = {
        12.9: 12,
        -0.5: 0,
        2.0**63: None,
        2.0**63 - 1024: 2**63 - 1024,
        -(2.0**63): -(2**63),
        math.inf: None,
    }
    df = make_df(spark, [(value,) for value in expected], "value double")
    assert (
        dict(collect_rows(df, "value", numbers.truncate_to_bigint(df.value)))
        == expected
    )


def test_dates_and_months_use_utc_including_before_epoch(spark):
    times = [
        when("2024-12-31 23:59:59.999999"),
        when("2025-01-01 00:00"),
        when("1969-12-31 23:59:59.999999"),
    ]
    df = make_df(spark, [(time,) for time in times], "time timestamp")
    assert collect_rows(
        df,
        clock.utc_date("time"),
        clock.utc_month("time"),
        clock.floor_time("time", clock.HOUR),
    ) == [
        (time.date(), f"{time:%Y_%m}", time.replace(minute=0, second=0, microsecond=0))
        for time in times
    ]


def test_naive_datetime_is_treated_as_utc(spark):
    assert collect_rows(spark.range(1), clock.at(datetime(2025, 2, 3, 10))) == [
        (when("10:00"),)
    ]


def test_symbol_normalizers_trim_expected_whitespace(spark):
    df = make_df(spark, [(" \tstraße é\N{NO-BREAK SPACE} ",)], "symbol string")
    normalized_cols = [
        symbols.normalize_raw_symbol("symbol"),
        symbols.normalize_staged_symbol("symbol"),
        symbols.normalize_watchlist_symbol("symbol"),
    ]
    assert collect_rows(df, *normalized_cols) == [
        (" \tSTRASSE É\xa0 ", "\tSTRASSE É\xa0", "STRASSE É")
    ]


def test_range_and_position_share_one_cell_iff_range_contains_position(spark):
    domain = range(-9, 24)
    ranges_df = make_df(
        spark,
        [(start, stop) for start in domain for stop in domain],
        "start bigint, stop bigint",
    )
    position_rows = collect_rows(
        spark.range(domain.start, domain.stop),
        "id",
        ranges.cells_containing(F.col("id"), 32),
    )
    for start, stop, range_cells in collect_rows(
        ranges_df, "*", ranges.cells_covering(ranges_df.start, ranges_df.stop, 32)
    ):
        for position, position_cells in position_rows:
            assert sum(cell in position_cells for cell in range_cells) == (
                start <= position < stop
            )


def test_scan_ranges_cover_every_hour_and_skip_largest_gaps():
    hours = [n**2 for n in range(30)]
    scan_ranges = compute_covering_ranges(hours)

    def is_covered(timestamp):
        return any(start <= timestamp <= end for start, end in scan_ranges)

    assert len(scan_ranges) == MAX_SCAN_RANGES
    for hour in hours:
        assert is_covered(clock.EPOCH + timedelta(hours=hour))
        assert is_covered(clock.EPOCH + timedelta(hours=hour + 1, microseconds=-1))
    assert not is_covered(clock.EPOCH + timedelta(hours=hours[-1] - 1))
    assert compute_covering_ranges([]) == []
