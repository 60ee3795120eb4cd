"""Scheduled checks and multi-job pipelines."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import consumers, quality
from tickwright.operators.ticks import stage_ticks
from tickwright.operators.timeline import get_time_bounds
from tickwright.operators.watchlists import get_watched_symbols
from tickwright.plans.ingest import load_messages, message_quarantine_table
from tickwright.plans.marts import Marts, build_marts, run_build
from tickwright.plans.publish import publish_history
from tickwright.plans.reporting import report_findings
from tickwright.session import run_concurrently
from tickwright.sources.catalog import MART_NAMESPACE, STAGING_VIEW
from tickwright.sources.inputs import create_literal_df
from tickwright.sources.raw import raw_table, read_raw
from tickwright.sources.topic import Topic

log = logging.getLogger(__name__)

CHECK_REPORT_SCHEMA = (
    "source_table string, check_name string, failures bigint, passed boolean"
)
RUN_REPORT_SCHEMA = "stage string, item string, amount bigint, status string"


def check_ingest(health: DataFrame, reports_dir: str | None = None) -> int:
    """Report unhealthy consumers from `consumers.get_latest_health` with their HTTP codes and return the count."""
    label = F.format_string(
        "%s: %s",
        "consumer_id",
        F.coalesce(F.col("http_code").cast("string"), F.lit("no answer")),
    )
    return report_findings(
        health.filter(~F.col("healthy")), "unhealthy consumers", label, reports_dir
    )


def run_checks(tables: Mapping[str, DataFrame], watchlists: DataFrame) -> list[Row]:
    """Run all seven quality checks on each table's staged ticks, log failures and return a row per table and check."""
    checks = quality.build_tick_checks(get_watched_symbols(watchlists))
    reports = [
        quality.build_check_report(stage_ticks(raw), checks).select(F.lit(name), "*")
        for name, raw in tables.items()
    ]
    results = reduce(DataFrame.union, reports).collect()
    if failed_checks := sorted(
        f"{table}.{check}" for table, check, _, passed in results if not passed
    ):
        log.warning(
            "failed checks: %d (%s)", len(failed_checks), ", ".join(failed_checks)
        )
    return results


def check_ticks(tables: Mapping[str, DataFrame], watchlists: DataFrame) -> DataFrame:
    """Return the results of `run_checks` as a DataFrame."""
    return create_literal_df(
        watchlists.sparkSession, run_checks(tables, watchlists), CHECK_REPORT_SCHEMA
    )


def full_refresh(
    spark: SparkSession,
    raw_path: str,
    probes: DataFrame,
    watchlists: DataFrame,
    output_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Check ingest health, build the marts and run quality checks, reporting each item as `ok`, `warn` or `fail`.

    Unhealthy consumers only warn. A failed build raises before the quality checks. Failed checks cause no rollback.
    """
    unhealthy_count = check_ingest(consumers.get_latest_health(probes))
    results = [
        (
            "ingest_check",
            "consumers",
            unhealthy_count,
            "warn" if unhealthy_count else "ok",
        )
    ]

    marts = run_build(spark, raw_path, output_dir, as_of)
    built_tables = {"staged_ticks": spark.table(STAGING_VIEW)} | {
        name: table.read() for name, table in marts.tables().items()
    }
    row_counts = run_concurrently(spark, *[df.count for df in built_tables.values()])
    results += [
        ("build", name, count, "ok") for name, count in zip(built_tables, row_counts)
    ]

    checks = run_checks({"raw_ticks": read_raw(spark, raw_path)}, watchlists)
    results += [
        ("test", check.check_name, check.failures, "ok" if check.passed else "fail")
        for check in checks
    ]
    failed_count = sum(not check.passed for check in checks)
    return create_literal_df(
        spark,
        [*results, ("run", "overall", failed_count, "fail" if failed_count else "ok")],
        RUN_REPORT_SCHEMA,
    )


def quotes_to_marts(
    watchlists: DataFrame, fetched_bars: DataFrame, topic: Topic, output_dir: str
) -> tuple[Marts, DataFrame]:
    """Sample all landed bars, publish the snapshots, ingest them from the topic, build the marts and check the ticks.

    The raw table, quarantine table and marts are written under `output_dir`. Ingest skips ticks that are already
    stored, so the pipeline can be rerun from the start after an interruption at any stage.
    """
    spark = fetched_bars.sparkSession
    raw = raw_table(spark, f"{output_dir}/raw")
    marts = Marts(spark, f"{output_dir}/marts")
    publish_history(watchlists, fetched_bars, topic)
    load_messages(
        topic.read(), raw, message_quarantine_table(spark, f"{output_dir}/quarantine")
    )
    ticks = raw.read()
    build_marts(
        raw, marts, get_time_bounds(ticks, "event_timestamp")[1], MART_NAMESPACE
    )
    return marts, check_ticks({"raw_ticks": ticks}, watchlists)
