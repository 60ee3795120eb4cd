"""Table maintenance queries: partitioning, compaction, retention and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.clock import DAY, HOUR, floor_slot_number
from tickwright.operators import audits
from tickwright.operators.feed import finalize_candles
from tickwright.operators.joins import broadcast_if_small
from tickwright.operators.ticks import get_last_load_time
from tickwright.operators.timeline import get_max_block_rows
from tickwright.plans import maintenance
from tickwright.plans.ingest import import_ticks
from tickwright.queries import common_sql as sql
from tickwright.sources.inputs import create_literal_df, read_input
from tickwright.sources.raw import raw_table
from tickwright.sources.scratch import create_scratch_folder
from tickwright.sources.table import Table

BAR_LOADS = 3


def _create_scratch_raw_table(ticks: DataFrame) -> Table:
    table = raw_table(
        ticks.sparkSession, create_scratch_folder(ticks.sparkSession, "raw")
    )
    import_ticks(table, ticks)
    return table


def _repartition_by_ingest_hour(ticks: DataFrame) -> DataFrame:
    """Repartition so that each ingest hour is written to separate files, simulating hourly appends."""
    hourly = ticks.withColumn("hour", floor_slot_number("ingested_at", HOUR))
    task_ranges = []
    num_tasks = 0
    max_rows = get_max_block_rows(ticks)
    for hour, row_count in sorted(hourly.groupBy("hour").count().collect()):
        task_ranges.append((hour, num_tasks, row_count // max_rows + 1))
        num_tasks += row_count // max_rows + 1
    lookup = create_literal_df(
        ticks.sparkSession, task_ranges, "hour bigint, first_task int, tasks int"
    )
    task = F.col("first_task") + F.pmod(F.hash("id"), "tasks")
    result = hourly.join(
        broadcast_if_small(lookup, len(task_ranges)), "hour"
    ).repartitionById(max(num_tasks, 1), task)
    return result.select(*ticks.columns)


def raw_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ticks as a quick check that ingestion is working."""
    return read_input(spark, data_dir, "raw_ticks").agg(F.count("*").alias("row_count"))


RAW_COUNT_SQL = "SELECT count(*) AS row_count FROM raw_ticks"


def raw_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks partitioned by UTC month and return summary statistics for each partition."""
    return audits.summarize_months(
        _create_scratch_raw_table(read_input(spark, data_dir, "raw_ticks")).read()
    )


RAW_MONTH_PARTITIONS_SQL = """
SELECT strftime(month, '%Y_%m') AS event_month, make_timestamptz(epoch_us(month)) AS month_start,
    make_timestamptz(epoch_us(month + INTERVAL 1 MONTH)) AS month_end, count(*) AS row_count,
    count(DISTINCT symbol) AS symbol_count, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM (SELECT *, date_trunc('month', make_timestamp(epoch_us(event_timestamp))) AS month FROM raw_ticks)
GROUP BY month"""


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks as small hourly files, compact each monthly partition and return the table's rows."""
    table = _create_scratch_raw_table(
        _repartition_by_ingest_hour(read_input(spark, data_dir, "raw_ticks"))
    )
    maintenance.compact(table)
    return table.read()


RAW_COMPACTION_SQL = f"""SELECT *, {sql.format_utc("event_timestamp", "%Y_%m")} AS event_month FROM raw_ticks"""


def raw_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """In a scratch copy, archive the months before that of the latest load and return their one-minute candles."""
    ticks = read_input(spark, data_dir, "raw_ticks")
    archive = maintenance.archive_table(spark, create_scratch_folder(spark, "archive"))
    maintenance.archive_old_months(
        _create_scratch_raw_table(ticks), archive, get_last_load_time(ticks)
    )
    return finalize_candles(archive.read())


RAW_RETENTION_ROLLUP_SQL = f"""
WITH {sql.TICKS_CTE} {sql.CANDLES}
WHERE instant < epoch_us(date_trunc('month', make_timestamp({sql.AS_OF}))) GROUP BY ALL"""


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched bars into an empty table in batches of whole fetch days and return the current bars."""
    bars = read_input(spark, data_dir, "minute_bars")
    fetch_day = floor_slot_number("fetched_at", DAY)
    table = maintenance.bars_table(spark, create_scratch_folder(spark, "bars"))
    quantiles = [batch_index / BAR_LOADS for batch_index in range(1, BAR_LOADS)]
    remaining = bars
    for next_batch_start in sorted(
        set(bars.agg(F.percentile_approx(fetch_day, quantiles, 100)).first()[0] or [])
    ):
        maintenance.upsert_bars(table, remaining.filter(fetch_day < next_batch_start))
        remaining = bars.filter(fetch_day >= next_batch_start)
    maintenance.upsert_bars(table, remaining)
    return table.read()


BARS_UPSERT_SQL = f"WITH {sql.BARS_CTE} SELECT * EXCLUDE (bar_date), {sql.IS_EMPTY} AS is_empty, bar_date FROM bars"
