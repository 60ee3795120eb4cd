"""Consumer monitoring: health, outages and lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import micros_between, parse_iso
from tickwright.functions.strict_json import parse_object
from tickwright.operators.timeline import (
    TimeBlocks,
    with_running_aggregates,
    with_running_aggregates_by_time,
)

HEALTHY_CODE = 200
# A partition's distinct offsets are counted in blocks of 2**OFFSET_BLOCK_BITS.
OFFSET_BLOCK_BITS = 18


def _is_healthy() -> Column:
    return F.col("http_code").eqNullSafe(HEALTHY_CODE)


def _extract_body_field(name: str, data_type: str) -> Column:
    value = F.col("answer")[name]
    return F.when(
        F.schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )


def get_latest_health(probes: DataFrame) -> DataFrame:
    """Return each consumer's latest probe with its health status and response fields. Only those bodies are parsed."""
    latest = F.max_by(
        F.struct("probed_at", "http_code", "body"), F.struct("probed_at", "probe_id")
    )
    body_schema = "status variant, db_connected variant, kafka_connected variant, last_message_at variant"
    latest_probes = (
        probes.groupBy("consumer_id")
        .agg(latest.alias("probe"))
        .select("consumer_id", "probe.*")
    )
    return latest_probes.withColumn(
        "answer", parse_object(F.col("body"), body_schema)
    ).select(
        "consumer_id",
        "probed_at",
        "http_code",
        _is_healthy().alias("healthy"),
        _extract_body_field("status", "string").alias("status"),
        _extract_body_field("db_connected", "boolean").alias("db_connected"),
        _extract_body_field("kafka_connected", "boolean").alias("kafka_connected"),
        parse_iso(_extract_body_field("last_message_at", "string")).alias(
            "last_message_at"
        ),
    )


def find_outages(probes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed probes for each consumer.

    Grouping by the number of preceding healthy probes puts each run together with the healthy probe that ends it.
    """
    is_failed = ~_is_healthy()
    with_healthy_count = with_running_aggregates_by_time(
        probes.drop("body"),
        TimeBlocks.measure(probes, "probed_at", "consumer_id"),
        ["probed_at", "probe_id"],
        {"healthy_before": (F.sum, _is_healthy().cast("int"))},
        include_self=False,
    )
    runs = with_healthy_count.groupBy(
        "consumer_id", F.coalesce("healthy_before", F.lit(0))
    ).agg(
        F.min(F.struct("probed_at", "probe_id")).alias("first"),
        F.max(F.when(~is_failed, F.col("probed_at"))).alias("recovered_at"),
        F.count_if(is_failed).alias("failed_probes"),
        F.count_if(F.col("http_code").isNull()).alias("unanswered_probes"),
    )
    return runs.filter(F.col("failed_probes") > 0).select(
        "consumer_id",
        F.col("first.probe_id").alias("first_probe_id"),
        F.col("first.probed_at").alias("started_at"),
        "recovered_at",
        micros_between("first.probed_at", "recovered_at").alias("duration_micros"),
        "failed_probes",
        "unanswered_probes",
    )


def positions(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition. After a rewind, this is not the highest offset."""
    latest = F.max(F.struct("committed_at", "next_offset")).alias("commit")
    return (
        commits.groupBy("group_name", "msg_partition")
        .agg(latest)
        .select("group_name", "msg_partition", "commit.*")
    )


def compute_lag(
    commits: DataFrame, messages: DataFrame, group_names: list[str] | None = None
) -> DataFrame:
    """Count messages at or after each group's committed offset per partition, with the oldest one's append time.

    Committed offsets are unioned with message offsets and take a running count from the partition's end, so one pass
    over the messages serves any number of groups. `group_names` defaults to all groups that have a commit.
    """
    groups = (
        F.lit(group_names)
        if group_names
        else commits.agg(F.collect_set("group_name")).scalar()
    )
    group_offsets = (
        messages.groupBy("msg_partition")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("latest_offset"),
        )
        .withColumn("groups", groups)
        .select(
            "msg_partition",
            "first_offset",
            "latest_offset",
            F.explode("groups").alias("group_name"),
        )
        .join(positions(commits), ["group_name", "msg_partition"], "left")
        .withColumn("msg_offset", F.coalesce("next_offset", "first_offset"))
    )
    message_offsets = messages.select(
        "msg_partition", "msg_offset", "appended_at"
    ).distinct()
    pending = with_running_aggregates(
        group_offsets.unionByName(message_offsets, allowMissingColumns=True),
        ["msg_partition"],
        -F.shiftright("msg_offset", OFFSET_BLOCK_BITS),
        [F.desc("msg_offset")],
        {
            "pending_messages": (F.sum, F.col("appended_at").isNotNull().cast("int")),
            "oldest_pending_at": (F.min, F.col("appended_at")),
        },
    )
    return pending.filter(F.col("group_name").isNotNull()).select(
        "group_name",
        "msg_partition",
        F.col("next_offset").alias("committed_offset"),
        "committed_at",
        "latest_offset",
        "pending_messages",
        "oldest_pending_at",
    )
