"""Traffic metrics per topic partition, as partial counts that merge in any order and roll up into sliding windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import floor_time, micros, micros_between, shift_time
from tickwright.operators.messages import classify, is_valid
from tickwright.schemas import MESSAGE_POSITION

LATENESS_THRESHOLD = timedelta(minutes=5)
SPAN_LENGTH = timedelta(minutes=10)
SPAN_STEP = timedelta(minutes=2)
# Each partial aggregate lists the offsets it has counted, and covers at most 2**OFFSET_BLOCK_BITS of them.
OFFSET_BLOCK_BITS = 14
PARTIAL_COUNTS_SCHEMA = (
    "msg_partition bigint, step_start timestamp, offset_block bigint, messages bigint, rejected bigint, late bigint, "
    "value_bytes bigint, newest_event timestamp, offsets array<bigint>"
)


def _build_total_exprs() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("messages", "rejected", "late", "value_bytes")
    ]
    return [*sums, F.max("newest_event").alias("newest_event")]


def build_partial_counts(messages: DataFrame) -> DataFrame:
    """Return one partial aggregate per distinct message, along with its `msg_offset`."""
    is_late = is_valid() & (
        micros_between("event_timestamp", "appended_at") > micros(LATENESS_THRESHOLD)
    )
    metrics_df = classify(messages).select(
        *MESSAGE_POSITION,
        floor_time("appended_at", SPAN_STEP).alias("step_start"),
        (~is_valid()).cast("int").alias("rejected"),
        is_late.cast("int").alias("late"),
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("value_bytes"),
        F.when(is_valid(), F.col("event_timestamp")).alias("newest_event"),
    )
    block = F.shiftright("msg_offset", OFFSET_BLOCK_BITS)
    return metrics_df.distinct().withColumns(
        {"offset_block": block, "messages": F.lit(1), "offsets": F.array("msg_offset")}
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per partition, window step and offset block."""
    offsets = F.sort_array(F.flatten(F.collect_list("offsets"))).alias("offsets")
    return parts.groupBy("msg_partition", "step_start", "offset_block").agg(
        *_build_total_exprs(), offsets
    )


def get_counted_offsets(parts: DataFrame) -> DataFrame:
    """Return the partition and offset of every message counted in the partial aggregates."""
    return parts.select("msg_partition", F.explode("offsets").alias("msg_offset"))


def aggregate_sliding_windows(parts: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per partition and non-empty sliding window."""
    window_starts = F.array(
        *[
            shift_time("step_start", -step * SPAN_STEP)
            for step in range(SPAN_LENGTH // SPAN_STEP)
        ]
    )
    return (
        parts.withColumn("span_start", F.explode(window_starts))
        .groupBy("msg_partition", "span_start")
        .agg(*_build_total_exprs())
    )
