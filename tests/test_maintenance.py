"""Tests for compaction, retention and upserting fetched bars."""

from unittest.mock import patch

import pytest

from tests.support import (
    bar_rows,
    make_df,
    minutes,
    money,
    collect_rows,
    stopping_before_commit,
    make_ticks_df,
    when,
)
from tickwright import schemas
from tickwright.operators.feed import finalize_candles
from tickwright.plans import maintenance
from tickwright.sources.raw import raw_table


@pytest.fixture
def raw(spark, tmp_path):
    """Create a raw table with two monthly partitions of four small files each."""
    ticks = [
        ("A", when("2025-01-31 23:50") + minutes(step / 100), step, step)
        for step in range(2000)
    ]
    table = raw_table(spark, str(tmp_path / "raw"))
    table.commit(
        table.write(make_ticks_df(spark, ticks).repartition(4), rebalance=False)
    )
    return table


def test_compaction_merges_files_and_recovers_from_failure(raw):
    rows = sorted(collect_rows(raw.read()))
    with stopping_before_commit("raw"):
        maintenance.compact(raw)
    assert sorted(collect_rows(raw.read())) == rows
    assert maintenance.compact(raw) == [("2025_01", 4, 1), ("2025_02", 4, 1)]
    assert (sorted(collect_rows(raw.read())), len(raw.read().inputFiles())) == (rows, 2)
    folders = raw.folders()
    assert maintenance.compact(raw) == [("2025_01", 1, 1), ("2025_02", 1, 1)]
    assert raw.folders() == folders


def test_compaction_uses_target_size_and_never_increases_file_count(raw):
    assert [
        month.files_after for month in maintenance.compact(raw, target_bytes=100)
    ] == [4, 4]
    assert all(
        1 < month.files_after < 4
        for month in maintenance.compact(raw, target_bytes=14_000)
    )


def test_compaction_keeps_original_files_on_row_count_mismatch(raw):
    folders, original_write = raw.folders(), raw.write
    with patch.object(
        raw, "write", lambda df, rebalance: original_write(df.limit(3), rebalance)
    ):
        with pytest.raises(RuntimeError, match="row count"):
            maintenance.compact(raw)
    assert raw.folders() == folders


def test_compaction_skips_partition_with_concurrent_append(spark, raw):
    concurrent_writer = raw_table(spark, raw.root.path)
    original_commit = raw.commit

    def append_then_commit(add, remove, **options):
        if remove[0].endswith("2025_02"):
            concurrent_writer.append(
                make_ticks_df(spark, [("B", "10:00", 1, 1)], first_id=5000)
            )
        original_commit(add, remove, **options)

    with patch.object(raw, "commit", append_then_commit), patch(
        "tickwright.session.MAX_CONCURRENT_ACTIONS", 1
    ):
        assert [month.files_after for month in maintenance.compact(raw)] == [1, 4]
    assert raw.read().count() == 2001


@pytest.mark.parametrize("stopped_table", ["archive", "raw"])
def test_retention_counts_each_tick_once_after_commit_failure(
    spark, raw, tmp_path, stopped_table
):
    archive = maintenance.archive_table(spark, str(tmp_path / "archive"))
    february_folders = raw.folders(["2025_02"])
    with stopping_before_commit(stopped_table):
        maintenance.archive_old_months(raw, archive, when("10:00"))
    assert raw.read().count() == 2000
    assert [
        maintenance.archive_old_months(raw, archive, when("10:00")) for _ in range(2)
    ] == [["2025_01"], []]
    assert collect_rows(archive.read(), "tick_count") == [(100,)] * 10
    assert raw.folders() == february_folders


def test_compaction_between_archiving_and_partition_drop_does_not_double_count(
    spark, raw, tmp_path
):
    archive = maintenance.archive_table(spark, str(tmp_path / "archive"))
    with stopping_before_commit("raw"):
        maintenance.archive_old_months(raw, archive, when("10:00"))
    assert (raw.read().count(), archive.read().count()) == (2000, 10)
    maintenance.compact(raw)
    maintenance.archive_old_months(raw, archive, when("10:00"))
    assert (raw.read().count(), collect_rows(archive.read(), "tick_count")) == (
        1000,
        [(100,)] * 10,
    )


def test_late_ticks_are_merged_into_archived_candles(spark, raw, tmp_path):
    archive = maintenance.archive_table(spark, str(tmp_path / "archive"))
    maintenance.archive_old_months(raw, archive, when("10:00"))
    raw.append(
        make_ticks_df(spark, [("a", "2025-01-31 23:50:59.9", -1, 7)], first_id=5000)
    )
    maintenance.archive_old_months(raw, archive, when("10:00"))
    first_candle = collect_rows(
        finalize_candles(archive.read()).orderBy("minute_start")
    )[0]
    assert first_candle == (
        "A",
        when("2025-01-31 23:50"),
        *map(money, [0, 99, -1, -1]),
        7,
        101,
    )


def test_upsert_never_overwrites_newer_bars_with_older_fetch(spark, tmp_path):
    table = maintenance.bars_table(spark, str(tmp_path / "bars"))
    existing_rows = bar_rows("A", [(None, float("nan"), None)], fetched="17:00")
    existing_rows += bar_rows("A", [(5, 5, 5)], "2025-01-02 10:00")
    maintenance.upsert_bars(table, make_df(spark, existing_rows, schemas.MINUTE_BARS))
    unaffected_folders = table.folders(["2025-01-02"])
    maintenance.upsert_bars(
        table,
        make_df(spark, bar_rows("A", [(1, 1, 1), (2, 2, 2)]) * 2, schemas.MINUTE_BARS),
    )
    actual = collect_rows(
        table.read().orderBy("bar_timestamp"), "close_price", "is_empty"
    )
    assert actual == [(5, False), (None, True), (2, False)]
    assert table.folders(["2025-01-02"]) == unaffected_folders
