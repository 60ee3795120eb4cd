"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import make_ticks_df, when
from tickwright.operators import panels
from tickwright.operators.joins import join_skewed
from tickwright.queries.index import all_queries
from tickwright.sources.raw import raw_table


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plan(spark, sample_dir, explain):
    return lambda name: explain(all_queries()[name](spark, sample_dir))


def count_plan_nodes(plan_text, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", ["moving_average", "volume_spikes", "price_bands"])
def test_rolling_statistics_shuffle_once_by_symbol_and_block(plan, name):
    plan_text = plan(name)
    assert [
        count_plan_nodes(plan_text, node_type)
        for node_type in ("Scan", "Exchange", "Sort", "Window")
    ] == [1, 1, 1, 1]
    assert re.search(r"hashpartitioning\(.*_block#", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "tick_decode",
        "movers_history",
        "consumer_lag",
        "request_range_stats",
        "feed_gaps",
        "market_beta",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan, name):
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan(name))


def test_frames_are_unpivoted_without_a_shuffle(plan):
    assert count_plan_nodes(plan("bars_unpivot"), "Exchange") == 0


def test_top_five_limit_is_applied_before_shuffle(plan):
    plan_text = plan("top_gainers_losers")
    assert count_plan_nodes(plan_text, "WindowGroupLimit") == 2
    assert "volume" not in plan_text


@pytest.mark.parametrize(
    "name", ["top_gainers_losers", "latest_prices", "baseline_candidates"]
)
def test_latest_ticks_use_hash_aggregate_instead_of_sort_aggregate(plan, name):
    plan_text = plan(name)
    assert (
        count_plan_nodes(plan_text, "HashAggregate"),
        count_plan_nodes(plan_text, "SortAggregate"),
    ) == (2, 0)


def test_skew_join_splits_hot_key_when_aggregate_cannot_be_broadcast(spark, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(100_000).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in explain(joined_df)


def test_time_range_filter_is_pushed_down_and_prunes_partitions(
    spark, tmp_path, explain
):
    table = raw_table(spark, str(tmp_path))
    table.append(
        make_ticks_df(spark, [("A", "2025-01-01 10:00", 1, 1), ("A", "10:00", 2, 1)])
    )
    series_df = panels.price_series(table.read(), when("09:00"), when("10:00"))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp", explain(series_df)
    )
    # Corrupt the January file so the query fails unless that partition is pruned.
    for january_file in tmp_path.glob("*/event_month=2025_01/*.parquet"):
        january_file.write_bytes(b"rubbish")
    assert [row.value for row in series_df.collect()] == [2]
