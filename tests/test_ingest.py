"""Tests that ingestion stores each tick exactly once despite duplicates, reruns and failures."""

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    make_messages_df,
    money,
    payload,
    collect_rows,
    run_sql,
    stopping_before_commit,
    make_ticks_df,
    when,
)
from tickwright import schemas
from tickwright.operators import joins
from tickwright.plans import ingest
from tickwright.queries import common_sql
from tickwright.queries.ingest import NEW_TICKS_SQL, backfill_merge, tick_ingest_append
from tickwright.queries.streams import stream_tick_ingest
from tickwright.sources.raw import raw_table

# Synthetic messages; the last four are deliberately invalid.
VALUES = [
    payload("aapl", 10.0, 5, "2024-02-01T04:30:00Z"),
    payload("AAPL", 99.0, 6, "2024-01-31T23:30:00-05:00"),
    payload(" AAPL", 11.0, 7, "2024-02-01T04:30:00Z"),
    payload("AAPL", "1.5", 12.9, "2024-02-01T04:30:00.000001Z"),
    payload("MSFT", 20.0, 0, "2023-12-31T23:59:59.999999Z"),
    payload("ABCDEFGHIJK"),
    payload(price=100000000),
    payload(volume=None),
    b"not JSON",
]


@pytest.fixture
def raw(spark, tmp_path):
    return raw_table(spark, str(tmp_path / "raw"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return ingest.message_quarantine_table(spark, str(tmp_path / "quarantine"))


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0])
def test_load_messages_is_idempotent(
    spark, raw, quarantine, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    messages_df = make_messages_df(spark, VALUES)
    assert ingest.load_messages(
        messages_df.union(messages_df), raw, quarantine, when("13:00")
    ) == [(0, 4, 1, 4, 8)]
    stored_rows = sorted(collect_rows(raw.read()))
    assert sorted((*row[1:4], *row[5:]) for row in stored_rows) == [
        (" AAPL", money(11), 7, when("13:00"), "2024_02"),
        ("AAPL", money(1.5), 12, when("13:00"), "2024_02"),
        ("AAPL", money(10), 5, when("13:00"), "2024_02"),
        ("MSFT", money(20), 0, when("13:00"), "2023_12"),
    ]
    assert ingest.load_messages(messages_df, raw, quarantine) == [(0, 0, 5, 4, 8)]
    assert sorted(collect_rows(raw.read())) == stored_rows
    assert collect_rows(
        quarantine.read().orderBy("msg_offset"), "msg_value", "reject_reason"
    ) == list(
        zip(VALUES[5:], ["bad_symbol", "bad_price", "missing_field", "malformed"])
    )


def test_failure_before_offset_commit_causes_no_data_loss_or_duplicates(
    spark, raw, quarantine, tmp_path
):
    commits = ingest.commits_table(spark, str(tmp_path / "commits"))
    messages_df = make_messages_df(spark, VALUES)
    rewound_offsets = [
        ("tick_writer", 0, 7, when("10:00")),
        ("tick_writer", 0, 2, when("2999-01-01 00:00")),
    ]
    commits.append(make_df(spark, rewound_offsets, schemas.OFFSET_COMMITS))
    with stopping_before_commit("commits"):
        ingest.resume_ingest(messages_df, commits, raw, quarantine)
    assert collect_rows(
        ingest.resume_ingest(messages_df, commits, raw, quarantine)
    ) == [(0, 2, 0, 3, 4, 9)]
    assert collect_rows(
        ingest.resume_ingest(messages_df, commits, raw, quarantine)
    ) == [(0, 9, 0, 0, 0, 9)]
    assert (raw.read().count(), quarantine.read().count()) == (3, 4)


def test_parallel_load_assigns_unique_ids_with_bounded_gaps(
    spark, raw, quarantine, tiny_blocks
):
    ingest.load_messages(
        make_messages_df(spark, [payload(f"S{i}") for i in range(1000)]),
        raw,
        quarantine,
    )
    tick_ids = {tick_id for (tick_id,) in collect_rows(raw.read(), "id")}
    assert (
        len(tick_ids) == 1000
        and max(tick_ids) <= raw.progress(ingest.LAST_ID_KEY) < 2000
    )


def test_offsets_are_not_committed_when_write_fails(spark, raw, quarantine, tmp_path):
    commits = ingest.commits_table(spark, str(tmp_path / "commits"))
    with stopping_before_commit("raw"):
        ingest.resume_ingest(make_messages_df(spark, VALUES), commits, raw, quarantine)
    assert not commits.exists()


def test_merge_export_is_idempotent_after_failure(spark, raw, tmp_path):
    ingest.import_ticks(raw, make_ticks_df(spark, [("A", "10:00", 1, 1)]))
    rows = [
        (1, "a", money(2), 2, when("10:00"), None),
        (1, "a", money(3), 3, when("2024-09-01 00:00"), None),
    ]
    export_df = make_df(
        spark, rows + [(5, "a", None, 1, when("11:00"), None)] * 2, schemas.RAW_TICKS
    )
    quarantine = ingest.export_quarantine_table(spark, str(tmp_path / "quarantine"))
    with stopping_before_commit("raw"):
        ingest.merge_export(export_df, raw, quarantine)
    assert [ingest.merge_export(export_df, raw, quarantine) for _ in range(2)] == [
        (1, 1, 2),
        (0, 2, 2),
    ]
    assert collect_rows(raw.read().orderBy("id"), "price", "event_month") == [
        (money(1), "2025_02"),
        (money(3), "2024_09"),
    ]
    assert collect_rows(quarantine.read(), "reject_reason") == [("missing_price",)] * 2


def assert_rows_added(table, data_dir, expected_sql):
    columns = f"{', '.join(schemas.TICK_COLUMNS)}, {common_sql.format_utc('event_timestamp', '%Y_%m')} AS event_month"
    expected = run_sql(data_dir, f"SELECT {columns} FROM ({expected_sql})")
    assert_same_rows(table.select(expected.column_names), expected)
    assert table["ingested_at"].null_count == 0


MISSING_BACKFILL_SQL = """
FROM (SELECT * REPLACE (upper(symbol) AS symbol) FROM tick_backfill) ANTI JOIN raw_ticks USING (symbol, event_timestamp)
WHERE length(symbol) <= 10 AND price IS NOT NULL AND volume IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, event_timestamp ORDER BY ingested_at NULLS LAST, price, volume) = 1"""


@pytest.mark.parametrize(
    "query, added",
    [(tick_ingest_append, NEW_TICKS_SQL), (backfill_merge, MISSING_BACKFILL_SQL)],
    ids=["messages", "export"],
)
def test_load_inserts_missing_ticks_and_preserves_existing_rows(
    spark, data_dir, query, added
):
    result_df = query(spark, data_dir)
    assert result_df.select("id").dropna().distinct().count() == result_df.count()
    existing_df = result_df.filter("NOT is_new").select(*schemas.RAW_COLUMNS)
    assert_same_rows(existing_df.toArrow(), run_sql(data_dir, "FROM raw_ticks"))
    assert_rows_added(result_df.filter("is_new").toArrow(), data_dir, added)


def test_stream_stores_first_arrival_of_each_tick(spark, data_dir):
    table = stream_tick_ingest(spark, data_dir).toArrow()
    assert len(table["id"].drop_null().unique()) == table.num_rows
    assert_rows_added(
        table,
        data_dir,
        f"WITH {common_sql.MESSAGES_CTE} FROM decoded QUALIFY {common_sql.IS_FIRST_ARRIVAL}",
    )
