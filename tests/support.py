"""Test helpers for building small tables and comparing results."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright import schemas
from tickwright.sources.inputs import input_path
from tickwright.sources.table import Table


def when(text):
    """Parse a UTC timestamp, defaulting the date to 2025-02-03 if only a time is given."""
    if isinstance(text, datetime):
        return text
    return datetime.fromisoformat(
        text if "-" in text else f"2025-02-03 {text}"
    ).replace(tzinfo=timezone.utc)


def minutes(count):
    return timedelta(minutes=count)


def money(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_table(path, rows, schema):
    pq.write_table(arrow_table(rows, schema), path)


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def tick_rows(ticks, first_id=1, loaded=None):
    """Build raw tick rows from (symbol, time, price, volume). Ingestion time is `loaded`, or else the event time."""
    return [
        (
            tick_id,
            symbol,
            money(price),
            volume,
            when(event_time),
            when(loaded or event_time),
        )
        for tick_id, (symbol, event_time, price, volume) in enumerate(ticks, first_id)
    ]


def make_ticks_df(spark, ticks, **options):
    return make_df(spark, tick_rows(ticks, **options), schemas.RAW_TICKS)


def payload(symbol="AAPL", price=1.0, volume=1, timestamp="2025-02-03T10:00:00Z"):
    return json.dumps(
        {"symbol": symbol, "price": price, "volume": volume, "timestamp": timestamp}
    ).encode()


def message_rows(values, first_offset=0, partition=0):
    """Build topic message rows with consecutive offsets and timestamps one second apart."""
    return [
        (partition, offset, when("12:00") + timedelta(seconds=offset), None, value)
        for offset, value in enumerate(values, first_offset)
    ]


def make_messages_df(spark, values, **options):
    return make_df(spark, message_rows(values, **options), schemas.TICK_MESSAGES)


def bar_rows(symbol, bars, start="10:00", fetched="16:00"):
    """Build consecutive minute bar rows for a symbol from (open, close, volume)."""
    return [
        (
            symbol,
            when(start) + minutes(index),
            open_price,
            None,
            None,
            close_price,
            volume,
            when(fetched),
        )
        for index, (open_price, close_price, volume) in enumerate(bars)
    ]


def make_watchlists_df(spark, *watchlists):
    return make_df(spark, list(enumerate(watchlists)), schemas.WATCHLISTS)


def collect_rows(df, *columns):
    """Collect a DataFrame as tuples, preserving row order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def rows_on_disk(folder):
    """Count the rows in all Parquet files under a folder, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_timestamp(
            actual_col.type
        ), name
        if name in float_columns:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col.cast(actual_col.type)):
            mismatch_index = next(
                index
                for index, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


class SimulatedFailure(Exception):
    """A job failure injected by a test."""


@contextmanager
def stopping_before_commit(table_name):
    """Inject a failure just before the table in the folder named `table_name` commits, and assert that it is raised."""
    original_commit = Table.commit

    def fail_or_commit(table, *args, **kwargs):
        if table.root.path.endswith(f"/{table_name}"):
            raise SimulatedFailure(table_name)
        original_commit(table, *args, **kwargs)

    with patch.object(Table, "commit", fail_or_commit), pytest.raises(
        Exception, match=table_name
    ):
        yield
