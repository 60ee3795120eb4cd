"""Idempotent ingestion of ticks from messages and exports into the raw table."""

import logging
from collections import Counter
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright import schemas
from tickwright.functions.clock import HOUR, at, now, floor_slot_number
from tickwright.functions.symbols import MAX_SYMBOL_LENGTH, normalize_raw_symbol
from tickwright.operators.consumers import positions
from tickwright.operators.joins import broadcast_if_small, anti_join
from tickwright.operators.messages import (
    classify,
    deduplicate_ticks,
    is_valid,
    rejects,
    get_valid_ticks,
)
from tickwright.operators.timeline import get_max_block_rows
from tickwright.schemas import MESSAGE_POSITION, TICK_COLUMNS, TICK_KEY
from tickwright.session import run_concurrently
from tickwright.sources.inputs import create_literal_df
from tickwright.sources.raw import read_hours
from tickwright.sources.scratch import cached, materialized
from tickwright.sources.table import PartitionSpec, SummaryTable, Table

log = logging.getLogger(__name__)

WRITER_GROUP = "tick_writer"
LAST_ID_KEY = "last_id"


class PartitionLoadResult(NamedTuple):
    """Load result for one topic partition, counted over its distinct messages."""

    msg_partition: int
    stored: int
    skipped: int
    rejected: int
    last_offset: int


class LoadTotals(NamedTuple):
    """Total stored, skipped and rejected row counts for a load."""

    stored: int
    skipped: int
    rejected: int

    @classmethod
    def of(cls, results: Collection[PartitionLoadResult]) -> "LoadTotals":
        """Sum the per-partition results."""
        return cls(
            *[sum(getattr(result, name) for result in results) for name in cls._fields]
        )


def message_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for rejected messages."""
    partition_spec = PartitionSpec("append_month", "appended_at", "month")
    return Table(
        spark, path, f"{schemas.TICK_MESSAGES}, reject_reason string", partition_spec
    )


def export_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for rejected export rows."""
    return Table(spark, path, f"{schemas.RAW_TICKS}, reject_reason string")


def commits_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the table of committed consumer offsets. Reads return the latest commit per group and partition."""

    def get_latest_commits(commits: DataFrame) -> DataFrame:
        return positions(commits).select(
            "group_name", "msg_partition", "next_offset", "committed_at"
        )

    return SummaryTable(
        spark, path, schemas.OFFSET_COMMITS, get_latest_commits, split=None
    )


def import_ticks(raw: Table, ticks: DataFrame) -> None:
    """Append ticks that already have ids and ingestion times, without a shuffle. Later loads get higher ids."""
    max_id = ticks.agg(F.max("id")).first()[0]
    raw.append(
        ticks,
        {LAST_ID_KEY: max(max_id or 0, raw.progress(LAST_ID_KEY, 0))},
        rebalance=False,
    )


def _stored_hours_agg(raw: Table) -> Column:
    """Collect the distinct hours of valid rows, limited to stored months so outlier dates cannot inflate the set."""
    may_be_stored = is_valid() & raw.split.column().isin(raw.partitions())
    return F.collect_set(
        F.when(may_be_stored, floor_slot_number("event_timestamp", HOUR))
    )


def _insert_new(
    candidates: DataFrame,
    max_rows: int,
    hours: Collection[int],
    raw: Table,
    loaded_at: datetime | None,
    count_by: Column,
) -> Counter:
    """Append the ticks whose keys are not yet in the table, and return their counts grouped by `count_by`.

    `candidates` holds at most `max_rows` distinct ticks. Only existing keys in the candidates' `hours` are read, and
    for a small load they are not shuffled. One shuffle into hash buckets serves both id assignment and the write. Ids
    are deterministic, so a retried task assigns the same ones, and are interleaved across buckets to leave few gaps.
    """
    num_buckets = max_rows // get_max_block_rows(candidates) + 1
    last_id = raw.progress(LAST_ID_KEY, 0)
    new_ticks = anti_join(
        candidates, max_rows, read_hours(raw, hours).select(*TICK_KEY)
    )
    with cached(
        new_ticks.withColumns(
            {"tally": count_by, "lane": F.pmod(F.xxhash64(*TICK_KEY), num_buckets)}
        )
    ) as bucketed_df:
        group_sizes = bucketed_df.groupingSets(
            [["tally"], ["lane"]], "tally", "lane"
        ).count()
        counts = Counter(dict(group_sizes.groupBy("tally").max("count").collect()))
        if max_bucket_size := counts.pop(None, 0):
            if last_id + max_bucket_size * num_buckets >= 2**63:
                raise OverflowError("the raw table has run out of ids")
            row_number = (
                F.row_number()
                .over(Window.partitionBy("lane").orderBy("event_timestamp", "symbol"))
                .cast("bigint")
            )
            metadata_cols = {
                "id": row_number * num_buckets - F.col("lane") + last_id,
                "ingested_at": at(loaded_at or now()),
            }
            output_df = bucketed_df.withColumns(metadata_cols).select(
                *schemas.RAW_COLUMNS
            )
            raw.append(
                output_df,
                {LAST_ID_KEY: last_id + max_bucket_size * num_buckets},
                rebalance=False,
            )
    return counts


def load_messages(
    messages: DataFrame,
    raw: Table,
    quarantine: Table,
    loaded_at: datetime | None = None,
) -> list[PartitionLoadResult]:
    """Insert the first occurrence of each new tick, regardless of its age, and quarantine invalid messages.

    The load is idempotent: existing rows are never updated, and replaying messages adds nothing to either table.
    """
    invalid_payload_cols = {
        name: F.when(~is_valid(), F.col(name)) for name in ("msg_key", "msg_value")
    }
    with materialized(
        classify(messages).withColumns(invalid_payload_cols).distinct()
    ) as classified_df:
        is_total = F.grouping("msg_partition") == 1
        stats_df = classified_df.rollup("msg_partition").agg(
            F.count_if(is_valid()).alias("valid"),
            F.count_if(~is_valid()).alias("rejected"),
            F.max("msg_offset").alias("last_offset"),
            F.when(is_total, _stored_hours_agg(raw)).alias("hours"),
            F.when(
                is_total, F.collect_set(F.when(~is_valid(), quarantine.split.column()))
            ).alias("reject_months"),
        )
        partition_stats = {row.msg_partition: row for row in stats_df.collect()}
        if not (total := partition_stats.pop(None, None)):
            return []

        def store_valid() -> Counter:
            ticks = deduplicate_ticks(get_valid_ticks(classified_df))
            return _insert_new(
                ticks, total.valid, total.hours, raw, loaded_at, F.col("msg_partition")
            )

        def quarantine_invalid() -> None:
            if total.rejected:
                quarantined_offsets = quarantine.read(total.reject_months).select(
                    *MESSAGE_POSITION
                )
                quarantine.append(
                    anti_join(
                        rejects(classified_df), total.rejected, quarantined_offsets
                    )
                )

        stored, _ = run_concurrently(raw.spark, store_valid, quarantine_invalid)
    results = [
        PartitionLoadResult(
            partition,
            stored[partition],
            row.valid - stored[partition],
            row.rejected,
            row.last_offset,
        )
        for partition, row in sorted(partition_stats.items())
    ]
    log.info("messages stored: %d, skipped: %d, rejected: %d", *LoadTotals.of(results))
    return results


def get_start_offsets(commits: SummaryTable, group: str) -> DataFrame:
    """Return the `start_offset` and commit time for each `msg_partition` on which a consumer group has committed."""
    group_commits = commits.read().filter(F.col("group_name") == group)
    return group_commits.select(
        "msg_partition", "committed_at", F.col("next_offset").alias("start_offset")
    )


def filter_unread(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's `start_offset`. Partitions without one are kept in full."""
    same_partition = messages["msg_partition"] == start_offsets["msg_partition"]
    already_read = same_partition & (F.col("msg_offset") < F.col("start_offset"))
    return messages.join(
        broadcast_if_small(start_offsets, start_offsets.count()),
        already_read,
        "left_anti",
    )


def build_load_report(
    spark: SparkSession, results: list[PartitionLoadResult]
) -> DataFrame:
    """Convert per-partition load results to a DataFrame."""
    return create_literal_df(
        spark,
        results,
        ", ".join(f"{name} bigint" for name in PartitionLoadResult._fields),
    )


def commit_offsets(
    commits: SummaryTable, group: str, results: list[PartitionLoadResult]
) -> None:
    """Advance a consumer group's offsets past the loaded messages. Offsets never decrease."""
    if results:
        offsets_df = build_load_report(commits.spark, results).join(
            get_start_offsets(commits, group), "msg_partition", "left"
        )
        next_offset = F.greatest(F.col("last_offset") + 1, "start_offset").alias(
            "next_offset"
        )
        committed_at = F.greatest("committed_at", at(now())).alias("committed_at")
        commits.add(
            offsets_df.select(
                F.lit(group).alias("group_name"),
                "msg_partition",
                next_offset,
                committed_at,
            )
        )


def resume_ingest(
    messages: DataFrame,
    commits: SummaryTable,
    raw: Table,
    quarantine: Table,
    group: str = WRITER_GROUP,
) -> DataFrame:
    """Load messages from a group's committed offsets, commit the new offsets and return a per-partition report.

    Offsets are committed only after the rows are stored. If the job stops in between, the next run rereads and skips
    the same messages.
    """
    start_offsets = get_start_offsets(commits, group)
    results = load_messages(filter_unread(messages, start_offsets), raw, quarantine)
    commit_offsets(commits, group, results)

    results_df = build_load_report(raw.spark, results)
    next_offset = F.coalesce(F.col("last_offset") + 1, "start_offset").alias(
        "next_offset"
    )
    partitions = messages.select("msg_partition").distinct()
    report = partitions.join(start_offsets, "msg_partition", "left").join(
        results_df, "msg_partition", "left"
    )
    count_cols = LoadTotals._fields
    return report.fillna(0, count_cols).select(
        "msg_partition", "start_offset", *count_cols, next_offset
    )


def merge_export(
    export: DataFrame, raw: Table, quarantine: Table, loaded_at: datetime | None = None
) -> LoadTotals:
    """Backfill the raw table from another store's export, and quarantine rows that violate the table's constraints.

    Duplicate ticks in the export are resolved by earliest ingestion time, then by lowest price and volume.
    """
    reason = F.coalesce(
        *[F.when(F.col(name).isNull(), f"missing_{name}") for name in TICK_COLUMNS],
        F.when(
            F.length(normalize_raw_symbol("symbol")) > MAX_SYMBOL_LENGTH, "bad_symbol"
        ),
    )
    classified_df = export.withColumn("reject_reason", reason)
    accepted, rejected, hours = classified_df.agg(
        F.count_if(is_valid()), F.count_if(~is_valid()), _stored_hours_agg(raw)
    ).first()
    preferred_row = F.min(
        F.struct(F.col("ingested_at").isNull(), "ingested_at", "price", "volume")
    )
    candidates = (
        classified_df.filter(is_valid())
        .groupBy(normalize_raw_symbol("symbol").alias("symbol"), "event_timestamp")
        .agg(
            preferred_row["price"].alias("price"),
            preferred_row["volume"].alias("volume"),
        )
    )
    counts, _ = run_concurrently(
        raw.spark,
        lambda: _insert_new(
            candidates, accepted, hours, raw, loaded_at, raw.split.column()
        ),
        lambda: quarantine.append(
            classified_df.filter(~is_valid()).exceptAll(quarantine.read())
        ),
    )
    stored = counts.total()
    totals = LoadTotals(stored, accepted - stored, rejected)
    log.info("exported rows stored: %d, skipped: %d, rejected: %d", *totals)
    return totals
