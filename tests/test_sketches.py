"""Check that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timezone

from tests.support import collect_rows, run_sql
from tickwright.functions.clock import micros
from tickwright.queries import common_sql, marts, monitoring, prices


def assert_quantiles(actual, groups, quantiles):
    assert sorted(row[0] for row in actual) == sorted(groups)
    for key, count, *estimates, max_value in actual:
        values = groups[key]
        assert (count, max_value, estimates) == (
            len(values),
            max(values),
            sorted(estimates),
        )
        for quantile, estimate in zip(quantiles, estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.002) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.002) * count
            )


def period_labels(timestamp, *formats):
    return [
        "all",
        *[timestamp.astimezone(timezone.utc).strftime(fmt) for fmt in formats],
    ]


def test_spike_thresholds(spark, data_dir):
    ratios = defaultdict(list)
    for tick in run_sql(
        data_dir, f"FROM ({marts.VOLUME_SPIKES_SQL}) WHERE spike_ratio IS NOT NULL"
    ).to_pylist():
        ratios[tick["symbol"]].append(tick["spike_ratio"])
    assert_quantiles(
        collect_rows(prices.approx_spike_thresholds(spark, data_dir)),
        ratios,
        [0.5, 0.9, 0.99],
    )


def test_ingest_delay(spark, data_dir):
    delays = defaultdict(list)
    for tick in run_sql(data_dir, "FROM raw_ticks").to_pylist():
        for period in period_labels(tick["ingested_at"], "%Y-%m-%dT%H", "%Y-%m-%d"):
            delays[period].append(micros(tick["ingested_at"] - tick["event_timestamp"]))
    assert_quantiles(
        collect_rows(monitoring.approx_ingest_delay(spark, data_dir)),
        delays,
        [0.5, 0.95, 0.99],
    )


def test_distinct_ticks(spark, data_dir):
    ticks_by_period = defaultdict(set)
    for tick in run_sql(
        data_dir, f"WITH {common_sql.MESSAGES_CTE} FROM decoded"
    ).to_pylist():
        for period in period_labels(tick["appended_at"], "%Y-%m-%d", "%Y-%m"):
            ticks_by_period[period].add((tick["symbol"], tick["event_timestamp"]))
    for period, *estimates, min_timestamp, max_timestamp in collect_rows(
        monitoring.approx_distinct_ticks(spark, data_dir)
    ):
        symbols, timestamps = zip(*ticks_by_period.pop(period))
        assert (min_timestamp, max_timestamp) == (min(timestamps), max(timestamps))
        for estimate, exact in zip(estimates, [len(timestamps), len(set(symbols))]):
            assert abs(estimate - exact) <= max(0.03 * exact, 2)
    assert not ticks_by_period


def test_hot_keys(spark, data_dir):
    append_date = common_sql.utc_date("appended_at")
    sql = f"SELECT {append_date}, hex(msg_key) FROM tick_messages WHERE msg_key IS NOT NULL"
    deliveries = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    key_counts = Counter(deliveries)
    daily_totals = Counter(day for day, _ in deliveries)
    actual = collect_rows(monitoring.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, count in key_counts.items() if count >= 0.02 * daily_totals[key[0]]
    }
    for day, key, estimate, total in actual:
        assert total == daily_totals[day]
        assert key_counts[day, key] >= 0.015 * total
        assert abs(estimate - key_counts[day, key]) <= 0.005 * total
