"""Tests for table-level data quality checks."""

import pytest

from tests.support import make_df, collect_rows, tick_rows, write_table
from tickwright import schemas
from tickwright.operators import quality
from tickwright.operators.ticks import stage_ticks
from tickwright.sources.inputs import read_parquet

UNIQUE_VALUES = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 65, 2**40, 2**63 - 1]


@pytest.mark.parametrize(
    "again", [[], [63], [-1, -1, 0, 2**63 - 1, -(2**63)], [64] * 200]
)
def test_unique_check_reports_exactly_the_duplicate_values(spark, again):
    df = make_df(
        spark, [(value,) for value in [*UNIQUE_VALUES, None, None, *again]], "id bigint"
    ).repartition(3)
    assert sorted(collect_rows(quality.unique("id").failing_values(df))) == [
        (value,) for value in sorted(set(again))
    ]


def test_unique_ids_are_not_shuffled_and_other_checks_share_one_scan(
    spark, tmp_path, capsys
):
    ticks = [
        ("a", "10:00", 1, 0),
        ("B", "10:00", 0, 0),
        (" b", "10:01", None, 1),
        (None, "10:00", 1, 1),
    ]
    write_table(
        path := str(tmp_path / "ticks.parquet"), tick_rows(ticks), schemas.RAW_TICKS
    )
    checks = quality.build_tick_checks(
        make_df(spark, [("A",), ("A",), (None,)], "symbol string")
    )
    report_df = quality.build_check_report(
        stage_ticks(read_parquet(spark, path, schemas.RAW_TICKS)), checks
    )
    report_df.explain()
    plan_text = capsys.readouterr().out
    assert plan_text.count("FileScan") == 1
    assert "hashpartitioning(id#" not in plan_text
    assert collect_rows(report_df, "check_name", "failures") == [
        ("unique_id", 0),
        ("accepted_values_symbol", 1),
        ("not_null_symbol", 1),
        ("not_null_price", 1),
        ("positive_value_price", 2),
        ("positive_value_volume", 2),
        ("not_null_event_timestamp", 0),
    ]
