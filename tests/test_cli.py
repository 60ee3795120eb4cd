"""End-to-end tests that run the jobs through the CLI."""

import os
import shlex

import pytest

from tests.support import bar_rows, tick_rows, when, write_table
from tickwright import cli, schemas
from tickwright.operators.traffic import aggregate_sliding_windows
from tickwright.plans.maintenance import archive_table, bars_table
from tickwright.sources.raw import read_raw


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to a temporary directory seeded with input files."""
    inputs = {
        "bars": (
            bar_rows("A", [(1, 10, 100), (1, 11, 100), (1, 12, 900)]),
            schemas.MINUTE_BARS,
        ),
        "lists": ([(1, "a")], schemas.WATCHLISTS),
        "probes": ([(1, 1, when("10:00"), 503, None)], schemas.HEALTH_PROBES),
        "ticks": (tick_rows([("A", "2025-01-01 10:00", 5, 5)]), schemas.RAW_TICKS),
        "export": (tick_rows([("A", "2024-12-01 10:00", 5, 0)]), schemas.RAW_TICKS),
    }
    for name, (rows, schema) in inputs.items():
        os.mkdir(tmp_path / name)
        write_table(tmp_path / name / "rows.parquet", rows, schema)
    return lambda command: cli.main(
        shlex.split(command.replace("@", f"{tmp_path}/")), spark
    )


def test_batch_jobs_end_to_end(spark, run, tmp_path, capsys):
    full_refresh = (
        "full-refresh --probes @probes --watchlists @lists --raw @raw --output @marts"
    )
    for command in [
        "create-raw --ticks @ticks --raw @raw",
        "publish-snapshots --watchlists @lists --bars @bars --topic @topic --as-of 2025-02-03T10:03",
        "republish --raw @raw --topic @topic",
        "check-ingest --probes @probes",
        full_refresh,
        "resume --topic @topic --commits @commits --raw @raw --quarantine @rejects",
        "load --topic @topic --raw @raw --quarantine @rejects",
        "refresh --raw @raw --output @marts --watchlists @lists",
        "lookup --raw @raw --symbol a --start 2025-02-01 --output @found",
        "check-data --watchlists @lists --raw @raw",
    ]:
        assert run(command) == 0
    assert spark.table("mart.moving_average").count() == 2
    assert spark.table("mart.top_gainers_losers").first().percent_change == 0
    assert read_raw(spark, f"{tmp_path}/found").count() == 1
    assert (
        run("dashboard --raw @raw --marts @marts --symbol A --end 2025-02-03T10:30")
        == 0
    )
    assert "|Moving Average 15m|12.0 |" in capsys.readouterr().out

    assert run("check-data --watchlists @lists --raw @raw --export @export") == 1
    assert run("backfill --export @export --raw @raw --quarantine @set_aside") == 0
    assert (
        run("schedule --raw @raw --output @marts --watchlists @lists --every once") == 1
    )
    assert (
        run("refresh --raw @raw --output @marts --watchlists @lists")
        == run(full_refresh)
        == 1
    )
    assert spark.table("mart.moving_average").count() == 3

    assert (
        run("compact --raw @raw")
        == run("retire --raw @raw --archive @archive --as-of 2025-02-03")
        == 0
    )
    assert run("build --raw @raw --output @marts") == 0
    assert spark.table("mart.moving_average").count() == 1
    assert archive_table(spark, f"{tmp_path}/archive").partitions() == [
        "2024_12",
        "2025_01",
    ]
    capsys.readouterr()
    assert run("unused-folders --table @raw") == 0
    assert sorted(path[-7:] for path in capsys.readouterr().out.split()) == [
        "2024_12",
        "2025_01",
    ]
