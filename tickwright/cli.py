"""Command-line interface. Each job is a function whose parameters after the SparkSession become CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright import schemas
from tickwright.functions.clock import now
from tickwright.operators import consumers, panels
from tickwright.operators.movers import BUILD_INTERVAL
from tickwright.plans import ingest, maintenance, publish, runs
from tickwright.plans.marts import BuildFailed, Marts, run_build
from tickwright.plans.refresh import apply_new_loads
from tickwright.plans.schedule import run_schedule
from tickwright.plans.warehouse import MART_TABLE, RAW_TABLE, build_in_warehouse
from tickwright.queries.index import all_queries
from tickwright.session import build_session
from tickwright.sources.bar_files import FILE_FORMATS, read_bars
from tickwright.sources.catalog import MART_NAMESPACE
from tickwright.sources.inputs import read_parquet
from tickwright.sources.raw import (
    open_raw_stream_source,
    read_symbol_ticks,
    open_raw,
    raw_table,
    read_raw,
)
from tickwright.sources.scratch import write_parquet
from tickwright.sources.table import Table
from tickwright.sources.topic import open_topic
from tickwright.sources.warehouse import Warehouse
from tickwright.streaming import poller, tick_jobs, topic_jobs
from tickwright.streaming.delivery import DeliveryMatcher
from tickwright.streaming.runner import TRIGGER_INTERVAL

log = logging.getLogger(__name__)

JOBS: dict[str, Callable] = {}


def _interval(text: str) -> timedelta | None:
    return None if text == "once" else timedelta(seconds=float(text))


OPTIONS = {
    "archive": {"help": "path of the table of minute summaries"},
    "as_of": {"help": "ISO-8601 time to take for now", "type": datetime.fromisoformat},
    "bars": {"help": "path of the landed minute bars"},
    "bars_format": {"help": "their file format", "choices": FILE_FORMATS},
    "batch_limit": {
        "help": "most messages (Kafka) or files (a folder) in one batch",
        "type": int,
    },
    "checkpoint": {"help": "folder for the stream's progress"},
    "commits": {"help": "path of the table of committed offsets"},
    "data": {"help": "folder that holds the input tables as NAME.parquet"},
    "day": {
        "help": "UTC day of the bars; by default the latest",
        "type": date.fromisoformat,
    },
    "end": {"help": "end of the time range", "type": datetime.fromisoformat},
    "every": {
        "help": "seconds between batches, or 'once' to take what is waiting and stop",
        "type": _interval,
    },
    "export": {"help": "path of ticks exported by another store"},
    "group": {"help": "name of the consumer group"},
    "line_breaks": {
        "help": "allow quoted line breaks in CSV, and so read each file whole",
        "action": "store_true",
    },
    "mart_name": {"help": "name of the mart's table in the database"},
    "marts": {"help": "path of the marts"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "output": {"help": "path to write to"},
    "probes": {"help": "path of the health probes"},
    "properties": {
        "help": "local file of key=value lines for the connection, such as its login",
        "type": Path,
    },
    "quarantine": {"help": "path of the table of rejected rows"},
    "raw": {"help": "path of the raw table"},
    "raw_name": {"help": "name of the raw table in the database"},
    "reports": {
        "help": "folder in which to list the findings as a table, instead of in the log"
    },
    "settle": {
        "help": "when the job ends, count the messages still waiting as not stored",
        "action": "store_true",
    },
    "start": {"help": "start of the time range", "type": datetime.fromisoformat},
    "symbol": {"help": "the symbol to show"},
    "table": {"help": "path of the table"},
    "ticks": {"help": "path of Parquet files in the raw layout"},
    "topic": {"help": "a folder, or kafka://host:port/name"},
    "url": {"help": "JDBC URL of the database"},
    "watchlists": {"help": "path of the watchlists"},
}


class ChecksFailed(RuntimeError):
    """Raised when a job completes but one or more data quality checks fail."""


def job(function: Callable) -> Callable:
    """Register a function as a CLI subcommand named after it."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def publish_snapshots(
    spark,
    watchlists,
    bars,
    topic,
    bars_format="parquet",
    line_breaks=False,
    day=None,
    as_of=None,
    reports=None,
):
    """Poll once and publish a snapshot for each watchlist symbol."""
    watchlists_df = _read_watchlists(spark, watchlists)
    bars_df = read_bars(spark, bars, bars_format, line_breaks=line_breaks)
    publish.publish_snapshots(
        watchlists_df, bars_df, as_of or now(), open_topic(spark, topic), day, reports
    )


@job
def republish(spark, raw, topic):
    """Replay the ticks in the raw table to the topic."""
    publish.republish(read_raw(spark, raw), open_topic(spark, topic))


@job
def create_raw(spark, ticks, raw):
    """Create a raw table from existing ticks, preserving their IDs."""
    table = raw_table(spark, raw)
    if table.exists():
        raise FileExistsError(f"{raw} is a table already; add to it with backfill")
    ingest.import_ticks(table, read_parquet(spark, ticks, schemas.RAW_TICKS))


@job
def load(spark, topic, raw, quarantine):
    """Ingest ticks from the topic that are not yet in the raw table."""
    messages_df = open_topic(spark, topic).read()
    ingest.load_messages(
        messages_df,
        raw_table(spark, raw),
        ingest.message_quarantine_table(spark, quarantine),
    )


@job
def resume(spark, topic, commits, raw, quarantine, group=ingest.WRITER_GROUP):
    """Resume ingestion from a consumer group's committed offsets, then commit the new offsets."""
    tables = (
        ingest.commits_table(spark, commits),
        raw_table(spark, raw),
        ingest.message_quarantine_table(spark, quarantine),
    )
    ingest.resume_ingest(open_topic(spark, topic).read(), *tables, group).show()


@job
def backfill(spark, export, raw, quarantine):
    """Backfill missing ticks in the raw table from an export."""
    export_df = read_parquet(spark, export, schemas.RAW_TICKS)
    ingest.merge_export(
        export_df,
        raw_table(spark, raw),
        ingest.export_quarantine_table(spark, quarantine),
    )


@job
def upsert_bars(spark, bars, table, bars_format="parquet", line_breaks=False):
    """Upsert fetched bars into the current bars table."""
    bars_df = read_bars(spark, bars, bars_format, line_breaks=line_breaks)
    maintenance.upsert_bars(maintenance.bars_table(spark, table), bars_df)


@job
def build(spark, raw, output, as_of=None, watchlists=None):
    """Register the staging view and rebuild the three marts, then run the data checks if watchlists are given."""
    run_build(spark, raw, output, as_of or now())
    if watchlists:
        check_data(spark, watchlists, raw)


@job
def refresh(spark, raw, output, as_of=None, watchlists=None):
    """Incrementally refresh the marts from new loads, then run the data checks if watchlists are given."""
    apply_new_loads(
        open_raw(spark, raw), Marts(spark, output), as_of or now(), MART_NAMESPACE
    )
    if watchlists:
        check_data(spark, watchlists, raw)


@job
def schedule(spark, raw, output, watchlists=None, every=BUILD_INTERVAL):
    """Refresh the marts on a schedule, even on an idle feed. Run the data checks each cycle if watchlists are given."""
    watchlists_df = _read_watchlists(spark, watchlists)
    run_times = None if every else [now()]
    for cycle in run_schedule(
        spark, raw, watchlists_df, output, every, run_times, MART_NAMESPACE
    ):
        if cycle.failed and not every:
            raise ChecksFailed(f"failed: {', '.join(cycle.failed)}")


@job
def check_ingest(spark, probes, reports=None):
    """Warn about unhealthy consumers without failing the job."""
    runs.check_ingest(
        consumers.get_latest_health(read_parquet(spark, probes, schemas.HEALTH_PROBES)),
        reports,
    )


@job
def consumer_lag(spark, topic, commits, output=None):
    """Show the highest consumer group lags, or write the full result as Parquet."""
    lag_df = consumers.compute_lag(
        ingest.commits_table(spark, commits).read(), open_topic(spark, topic).read()
    )
    _write_or_show(lag_df.orderBy(F.desc("pending_messages")), output)


@job
def check_data(spark, watchlists, raw, export=None):
    """Run the seven data quality checks and fail the job if any of them fails."""
    tables = {
        name: read_raw(spark, path)
        for name, path in [("raw_ticks", raw), ("tick_backfill", export)]
        if path
    }
    report_df = runs.check_ticks(tables, _read_watchlists(spark, watchlists))
    _raise_on_failed_checks(report_df, ~F.col("passed"))


@job
def full_refresh(spark, probes, watchlists, raw, output, as_of=None):
    """Check ingestion health, rebuild the marts and validate the data. Fail if any data check fails."""
    inputs = read_parquet(spark, probes, schemas.HEALTH_PROBES), _read_watchlists(
        spark, watchlists
    )
    _raise_on_failed_checks(
        runs.full_refresh(spark, raw, *inputs, output, as_of or now()),
        F.col("status") == "fail",
    )


@job
def quotes_to_marts(
    spark, watchlists, bars, topic, output, bars_format="parquet", line_breaks=False
):
    """Run the end-to-end pipeline from landed bars to validated marts. Fail if any data check fails."""
    watchlists_df = _read_watchlists(spark, watchlists)
    bars_df = read_bars(spark, bars, bars_format, line_breaks=line_breaks)
    _, report_df = runs.quotes_to_marts(
        watchlists_df, bars_df, open_topic(spark, topic), output
    )
    _raise_on_failed_checks(report_df, ~F.col("passed"))


@job
def warehouse_build(
    spark, url, properties=None, raw_name=RAW_TABLE, mart_name=MART_TABLE
):
    """Rebuild the moving-average mart in a relational warehouse."""
    lines = properties.read_text().splitlines() if properties else []
    warehouse = Warehouse(
        url, dict(line.split("=", 1) for line in lines if "=" in line)
    )
    build_in_warehouse(spark, warehouse, raw_name, mart_name)


@job
def dashboard(spark, raw, marts, symbol, start=None, end=None):
    """Show the first rows of each dashboard panel from the raw table and the marts. Defaults to the last hour."""
    ticks_df = read_raw(spark, raw)
    mart_tables = Marts(spark, marts)
    end = end or now()
    start = start or end - panels.DEFAULT_RANGE
    for panel_df in (
        panels.symbol_list(ticks_df),
        panels.price_series(ticks_df, start, end),
        panels.movers_table(mart_tables.top_gainers_losers.read()),
        panels.spike_counts(mart_tables.volume_spikes.read(), start, end),
        panels.moving_average_series(
            mart_tables.moving_average.read(), symbol, start, end
        ),
    ):
        panel_df.show(truncate=False)


@job
def lookup(spark, raw, symbol, start=None, end=None, output=None):
    """Look up a symbol's ticks and show the first rows, or write the full result as Parquet."""
    _write_or_show(
        read_symbol_ticks(raw_table(spark, raw), symbol, start, end).orderBy(
            "event_timestamp"
        ),
        output,
    )


@job
def compact(spark, raw):
    """Compact small files in the raw table."""
    maintenance.compact(raw_table(spark, raw))


@job
def retire(spark, raw, archive, as_of=None):
    """Archive old months as per-minute aggregates and drop them from the raw table."""
    maintenance.archive_old_months(
        raw_table(spark, raw), maintenance.archive_table(spark, archive), as_of or now()
    )


@job
def unused_folders(spark, table):
    """List the folders that a table no longer references."""
    for path in Table(spark, table, schema="").unused_folders():
        print(path)


@job
def stream_poll(
    spark,
    watchlists,
    bars,
    topic,
    output,
    checkpoint,
    bars_format="parquet",
    line_breaks=False,
    every=TRIGGER_INTERVAL,
):
    """Continuously publish snapshots as new bars arrive."""
    watchlists_df = _read_watchlists(spark, watchlists)
    bars_df = read_bars(
        spark, bars, bars_format, streaming=True, line_breaks=line_breaks
    )
    return poller.start_poller(
        bars_df, watchlists_df, open_topic(spark, topic), output, checkpoint, every
    )


@job
def stream_ingest(
    spark,
    topic,
    raw,
    quarantine,
    checkpoint,
    commits=None,
    group=ingest.WRITER_GROUP,
    every=TRIGGER_INTERVAL,
    batch_limit=None,
):
    """Continuously ingest ticks from the topic. Given a commits table, resume from and advance the group's offsets."""
    tables = raw_table(spark, raw), ingest.message_quarantine_table(spark, quarantine)
    messages_df = open_topic(spark, topic).stream(batch_limit)
    offsets_table = commits and ingest.commits_table(spark, commits)
    return topic_jobs.start_ingest(
        messages_df, *tables, checkpoint, every, offsets_table, group
    )


@job
def stream_latest_prices(
    spark, topic, table, checkpoint, every=TRIGGER_INTERVAL, batch_limit=None
):
    """Continuously update the latest price for each symbol."""
    prices_table = topic_jobs.latest_prices_table(spark, table)
    return topic_jobs.start_latest_prices(
        open_topic(spark, topic).stream(batch_limit), prices_table, checkpoint, every
    )


@job
def stream_topic_metrics(
    spark, topic, table, checkpoint, every=TRIGGER_INTERVAL, batch_limit=None
):
    """Continuously update the topic's traffic metrics."""
    metrics_table = topic_jobs.topic_metrics_table(spark, table)
    return topic_jobs.start_topic_metrics(
        open_topic(spark, topic).stream(batch_limit), metrics_table, checkpoint, every
    )


@job
def stream_delivery_match(
    spark,
    topic,
    raw,
    output,
    checkpoint,
    every=TRIGGER_INTERVAL,
    batch_limit=None,
    settle=False,
):
    """Continuously reconcile topic messages with the ticks in the raw table."""
    matcher = DeliveryMatcher(spark, output)
    messages_df = open_topic(spark, topic).stream(batch_limit)
    matcher.start(
        messages_df, open_raw_stream_source(spark, raw), checkpoint, every
    ).awaitTermination()
    if settle:
        matcher.close()


@job
def stream_marts(spark, raw, output, checkpoint, every=BUILD_INTERVAL, watchlists=None):
    """Continuously refresh the three marts. Run the data checks after each micro-batch if watchlists are given."""
    marts = Marts(spark, output)
    watchlists_df = _read_watchlists(spark, watchlists)
    return tick_jobs.start_marts(
        open_raw_stream_source(spark, raw),
        marts,
        checkpoint,
        every,
        MART_NAMESPACE,
        watchlists_df,
    )


@job
def stream_candles(spark, raw, table, checkpoint, every=TRIGGER_INTERVAL):
    """Continuously aggregate ticks into one-minute candles."""
    return tick_jobs.start_candles(
        open_raw_stream_source(spark, raw),
        tick_jobs.candles_table(spark, table),
        checkpoint,
        every,
    )


@job
def stream_sessions(spark, raw, table, checkpoint, every=TRIGGER_INTERVAL):
    """Continuously sessionize each symbol's feed."""
    return tick_jobs.start_sessions(
        open_raw_stream_source(spark, raw),
        tick_jobs.sessions_table(spark, table),
        checkpoint,
        every,
    )


@job
def stream_spike_alerts(spark, raw, table, checkpoint, every=TRIGGER_INTERVAL):
    """Continuously emit volume-spike alerts."""
    return tick_jobs.start_spike_alerts(
        open_raw_stream_source(spark, raw),
        tick_jobs.alerts_table(spark, table),
        checkpoint,
        every,
    )


@job
def query(spark, name, data, output=None):
    """Run a predefined query and show the first rows, or write the full result as Parquet."""
    _write_or_show(all_queries()[name](spark, data), output)


def _read_watchlists(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_parquet(spark, path, schemas.WATCHLISTS) if path else None


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        write_parquet(df, output)
    else:
        df.show(truncate=False)


def _raise_on_failed_checks(report_df: DataFrame, failure_condition: Column) -> None:
    report_df.show(truncate=False)
    if not report_df.filter(failure_condition).isEmpty():
        raise ChecksFailed("some data checks failed")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickwright", description="Market-tick jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for param in list(inspect.signature(function).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **kwargs, **OPTIONS[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job, awaiting termination if it is streaming. Return 1 if a model or data check failed, otherwise 0."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickwright").setLevel(logging.INFO)
    try:
        result = JOBS[name](spark or build_session(f"tickwright {name}"), **options)
    except (BuildFailed, ChecksFailed) as exc:
        log.error("%s", exc)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return 0
