"""Tests for tables, topics, the catalog, the warehouse and scratch storage."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedFailure,
    make_df,
    minutes,
    collect_rows,
    make_ticks_df,
    when,
)
from tickwright import schemas
from tickwright.operators.messages import encode
from tickwright.plans.maintenance import compact
from tickwright.session import setting, run_concurrently
from tickwright.sources import catalog, topic
from tickwright.sources.raw import open_raw_stream_source, read_symbol_ticks, raw_table
from tickwright.sources.scratch import (
    CHECKPOINT_DIR,
    materialized,
    create_scratch_folder,
)
from tickwright.sources.table import (
    POINTERS_DIR,
    SORT_KEY,
    SWAPS_DIR,
    ConcurrentModificationError,
    Table,
)

JANUARY = ("a", "2025-01-31 23:59:59.999999", 1, 1)
FEBRUARY = (" b", "2025-02-01 00:00", 2, 2)


@pytest.fixture
def raw(spark, tmp_path):
    table = raw_table(spark, str(tmp_path / "raw table"))
    table.append(make_ticks_df(spark, [JANUARY, FEBRUARY]), {"load": 1})
    return table


def collect_sorted_ids(df):
    return sorted(row_id for (row_id,) in collect_rows(df, "id"))


def test_partition_overwrite_does_not_affect_other_partitions_or_existing_readers(
    spark, raw
):
    snapshot_df = raw.read()
    january_folders = raw.folders(["2025_01"])
    raw.replace(make_ticks_df(spark, [FEBRUARY], first_id=7), ["2025_02"])
    assert (collect_sorted_ids(snapshot_df), collect_sorted_ids(raw.read())) == (
        [1, 2],
        [1, 7],
    )
    assert (raw.folders(["2025_01"]), raw.progress("load")) == (january_folders, 1)
    assert [path.rpartition("/")[2] for path in raw.unused_folders()] == [
        "event_month=2025_02"
    ]


def test_snapshots_before_and_after_append_are_isolated_in_one_query(spark, raw):
    before_df = raw.read().groupBy("event_month").count()
    raw.append(make_ticks_df(spark, [FEBRUARY], first_id=7))
    union_df = before_df.union(raw.read().groupBy("event_month").count())
    assert sorted(collect_rows(union_df, "count")) == [(1,), (1,), (1,), (2,)]


def test_failed_and_uncommitted_writes_are_not_visible(spark, raw):
    raw.write(make_ticks_df(spark, [FEBRUARY], first_id=7))
    with pytest.raises(Exception, match="made-up failure"):
        raw.replace(
            raw.read().withColumn(
                "volume", F.raise_error("made-up failure").cast("bigint")
            )
        )
    assert collect_sorted_ids(raw.read()) == [1, 2]


def test_folders_cannot_be_replaced_twice(raw):
    folders = raw.folders()
    raw.commit(remove=folders[:1])
    with pytest.raises(ConcurrentModificationError):
        raw.commit(remove=folders)


def test_conflicting_append_fails_without_corrupting_table(spark, raw):
    concurrent_writer = raw_table(spark, raw.root.path)
    create_text = raw.root.create_text

    def create_text_after_concurrent_append(name, text):
        concurrent_writer.append(make_ticks_df(spark, [JANUARY], first_id=8))
        create_text(name, text)

    with patch.object(
        raw.root, "create_text", create_text_after_concurrent_append
    ), pytest.raises(FileExistsError):
        raw.append(make_ticks_df(spark, [JANUARY], first_id=9))
    assert collect_sorted_ids(raw.read()) == [1, 2, 8]
    raw.append(make_ticks_df(spark, [JANUARY], first_id=9))
    assert collect_sorted_ids(raw.read()) == [1, 2, 8, 9]


def test_append_interrupted_after_commit_is_recovered_by_next_job(spark, raw):
    with patch.object(
        raw.root, "move_files", side_effect=SimulatedFailure
    ), pytest.raises(SimulatedFailure):
        raw.append(make_ticks_df(spark, [JANUARY, FEBRUARY], first_id=3), {"load": 2})
    reopened = raw_table(spark, raw.root.path)
    assert (
        reopened.progress("load"),
        collect_sorted_ids(reopened.read()),
        collect_sorted_ids(reopened.loaded(1, 2)),
    ) == (2, [1, 2, 3, 4], [3, 4])


def test_pointer_and_view_metadata_do_not_grow_with_appends(spark, raw, tmp_path):
    def append_and_get_metadata(num_appends):
        for _ in range(num_appends):
            raw.append(make_ticks_df(spark, [JANUARY, FEBRUARY]), rebalance=False)
        root = tmp_path / "raw table"
        return (
            max((root / POINTERS_DIR).iterdir()).stat().st_size,
            set((root / SWAPS_DIR).iterdir()),
            set(root.glob("*/*")),
        )

    assert append_and_get_metadata(1) == append_and_get_metadata(6)


def test_symbol_lookup_normalizes_symbols_and_supports_data_skipping(
    spark, tmp_path, capsys
):
    raw = raw_table(spark, str(tmp_path))
    for load_index, symbol_format in enumerate(["S{:02d}", " s{:02d}"]):
        ticks = [
            (symbol_format.format(i % 40), when("10:00") + minutes(i / 40), i, i)
            for i in range(4000)
        ]
        raw.append(
            make_ticks_df(spark, ticks, first_id=4000 * load_index).repartition(4),
            rebalance=False,
        )
    for _ in ("as loaded", "compacted"):
        result_df = read_symbol_ticks(raw, "s07 ", when("10:00"), when("10:02"))
        assert (
            collect_sorted_ids(result_df),
            read_symbol_ticks(raw, "S07").count(),
        ) == ([7, 47, 4007, 4047], 200)
        keys_per_file = [
            pq.read_table(path.removeprefix("file://"))[SORT_KEY].to_pylist()
            for path in raw.read().inputFiles()
        ]
        assert all(keys == sorted(keys) for keys in keys_per_file)
        compact(raw, target_bytes=40_000)
    assert (
        len(keys_per_file) >= 3
        and sum(keys[0] <= "S07" <= keys[-1] for keys in keys_per_file) <= 2
    )
    result_df.explain("formatted")
    assert f"EqualTo({SORT_KEY},S07)" in capsys.readouterr().out


def test_staging_view_reflects_appends_and_compaction(spark, raw, tmp_path):
    catalog.register_staging_view(spark, raw.root.path, str(tmp_path))
    raw.write(make_ticks_df(spark, [FEBRUARY], first_id=9))
    raw.append(
        make_ticks_df(spark, [FEBRUARY, ("c", "2025-03-01 00:00", 3, 3)], first_id=3)
    )
    compact(raw)
    staged_rows = collect_rows(spark.table(catalog.STAGING_VIEW), "id", "symbol")
    assert sorted(staged_rows) == [(1, "A"), (2, "B"), (3, "B"), (4, "C")]


def test_staging_view_reflects_appends_to_plain_parquet_folder(spark, tmp_path):
    path = str(tmp_path / "plain")
    make_ticks_df(spark, [JANUARY]).write.parquet(path)
    catalog.register_staging_view(spark, path, str(tmp_path))
    assert collect_sorted_ids(spark.table(catalog.STAGING_VIEW)) == [1]
    make_ticks_df(spark, [FEBRUARY], first_id=2).write.parquet(path, "append")
    assert collect_sorted_ids(spark.table(catalog.STAGING_VIEW)) == [1, 2]


def test_stream_source_detects_table_before_first_commit(spark, tmp_path):
    path = str(tmp_path / "raw")
    assert isinstance(open_raw_stream_source(spark, path), Table)
    raw_table(spark, path).write(make_ticks_df(spark, [JANUARY]))
    assert isinstance(open_raw_stream_source(spark, path), Table)
    make_ticks_df(spark, [JANUARY]).write.parquet(str(tmp_path / "plain"))
    assert open_raw_stream_source(spark, str(tmp_path / "plain")).isStreaming


@pytest.mark.parametrize("state", ["emptied", "new"])
def test_staging_view_of_empty_table_has_schema_and_reflects_next_append(
    spark, raw, tmp_path, state
):
    raw.commit(remove=raw.folders())
    table = raw if state == "emptied" else raw_table(spark, str(tmp_path / "new"))
    catalog.register_staging_view(spark, table.root.path, str(tmp_path))
    view_df = spark.table(catalog.STAGING_VIEW)
    assert (view_df.dtypes, view_df.count()) == (
        make_ticks_df(spark, [JANUARY]).dtypes,
        0,
    )
    table.append(make_ticks_df(spark, [JANUARY], first_id=5))
    assert collect_sorted_ids(spark.table(catalog.STAGING_VIEW)) == [5]


@pytest.mark.parametrize(
    "statement, shown", [("ALTER TABLE", [1, 2]), ("ALTER VIEW", [1, 2]), ("DROP", [7])]
)
def test_catalog_table_stays_readable_when_swap_fails_at_any_step(
    spark, raw, tmp_path, statement, shown
):
    catalog.register_table(raw, "mart.ticks", str(tmp_path))
    raw.replace(make_ticks_df(spark, [JANUARY], first_id=7))
    original_sql = spark.sql

    def run_or_fail(sql_text):
        if sql_text.startswith(statement):
            raise SimulatedFailure
        return original_sql(sql_text)

    with patch.object(spark, "sql", run_or_fail), pytest.raises(SimulatedFailure):
        catalog.register_table(raw, "mart.ticks", str(tmp_path))
    assert collect_sorted_ids(spark.table("mart.ticks")) == shown


def test_folder_topic_assigns_increasing_offsets(spark, tmp_path):
    folder_topic = topic.open_topic(spark, str(tmp_path / "topic"))
    assert folder_topic.read().count() == 0
    for tick in (JANUARY, FEBRUARY):
        folder_topic.publish(encode(make_ticks_df(spark, [tick] * 20)))
    actual = collect_rows(
        folder_topic.read().orderBy("msg_offset"), "msg_key", *schemas.MESSAGE_POSITION
    )
    assert [row[0] for row in actual] == [b"a"] * 20 + [b" b"] * 20
    assert len({row[1:] for row in actual}) == 40


def test_kafka_url_parsing_and_record_conversion(spark):
    kafka_topic = topic.open_topic(spark, "kafka://one:9092,two:9092/ticks")
    assert kafka_topic.write_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "ticks",
    }
    with pytest.raises(ValueError):
        topic.open_topic(spark, "kafka://one:9092")
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = topic.from_kafka_records(
        make_df(spark, [(b"k", b"v", "ticks", 3, 9, when("10:00"))], kafka_schema)
    )
    assert messages_df.dtypes == make_df(spark, [], schemas.TICK_MESSAGES).dtypes
    assert collect_rows(messages_df) == [(3, 9, when("10:00"), b"k", b"v")]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (
        Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        for _ in range(2)
    )
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.parent == Path(
        checkpoint_dir.removeprefix("file:")
    )


def test_materialized_result_is_deleted_on_exit(spark):
    with materialized(spark.range(3)) as df:
        folder = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert df.count() == 3
    assert not folder.parent.exists() and folder.parent.parent.exists()


def test_config_is_restored_after_concurrent_overrides(spark):
    config_key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(config_key)

    def read_with_override():
        with setting(spark, config_key, "TIMESTAMP_MILLIS"):
            return spark.conf.get(config_key)

    assert set(run_concurrently(spark, *[read_with_override] * 20)) == {
        "TIMESTAMP_MILLIS"
    }
    assert spark.conf.get(config_key) == original_value
