"""Reconcile published messages with stored ticks to detect missed delivery deadlines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.clock import HOUR, micros, micros_between, floor_slot_number
from tickwright.operators.joins import broadcast_if_small, anti_join
from tickwright.operators.messages import decode
from tickwright.schemas import MESSAGE_POSITION, TICK_KEY
from tickwright.sources.raw import EVENT_MONTH_PARTITION, read_hours, raw_table
from tickwright.sources.scratch import cached
from tickwright.sources.table import Table
from tickwright.streaming.runner import (
    TRIGGER_INTERVAL,
    MicroBatch,
    Source,
    open_stream,
    start,
)

DELIVERY_DEADLINE = timedelta(minutes=2)
TICK_CLOCK = "tick_clock"

_MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, symbol string, event_timestamp timestamp"
)


class DeliveryMatcher:
    """Writes one outcome per valid message: the matching tick if it was stored within `deadline`, otherwise nulls.

    Each message is matched against the stored ticks for its event hour, so any partition lag is tolerated. It stays
    pending until its tick is found or the latest tick ingestion time passes its deadline.
    Spark's stream-stream outer join never emits the final unmatched messages; here, `close` flushes them.
    """

    def __init__(
        self, spark: SparkSession, store: str, deadline: timedelta = DELIVERY_DEADLINE
    ):
        outcome_schema = f"{_MESSAGE_SCHEMA}, tick_id bigint, delay_micros bigint"
        self.outcomes = Table(
            spark, f"{store}/outcomes", outcome_schema, EVENT_MONTH_PARTITION
        )
        self.waiting = Table(
            spark, f"{store}/waiting", f"{_MESSAGE_SCHEMA}, appended_at timestamp"
        )
        self._own_ticks = raw_table(spark, f"{store}/ticks")
        self.deadline = deadline

    def start(
        self,
        messages: DataFrame,
        ticks: Source,
        checkpoint: str,
        every: timedelta | None = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start matching the streams; either may lag. Ticks are copied to the store unless `ticks` is the raw table."""
        tick_stream, read_batch = open_stream(ticks)
        history = ticks if isinstance(ticks, Table) else self._own_ticks

        def process_batch(batch: MicroBatch) -> None:
            if not batch.is_new_to(self.waiting):
                return
            with cached(batch.rows) as combined_df:
                is_message = F.col("msg_offset").isNotNull()
                new_ticks = read_batch(
                    combined_df.filter(~is_message).select(*tick_stream.columns)
                )
                max_ingested_at = F.greatest(
                    F.max(F.unix_micros("ingested_at")),
                    F.lit(self.waiting.progress(TICK_CLOCK)),
                )
                high_watermark = new_ticks.agg(max_ingested_at).first()[0]
                if history is not ticks and batch.is_new_to(history):
                    history.append(new_ticks, batch.progress, rebalance=False)
                is_overdue = F.unix_micros("appended_at") + micros(
                    self.deadline
                ) < F.lit(high_watermark)
                self._settle(
                    combined_df.filter(is_message),
                    history,
                    is_overdue,
                    batch.progress | {TICK_CLOCK: high_watermark},
                )

        return start(
            decode(messages).unionByName(tick_stream, allowMissingColumns=True),
            process_batch,
            checkpoint,
            every,
        )

    def close(self) -> None:
        """Record all pending messages as undelivered. Call this once no more ticks are expected."""
        self._settle(self.waiting.read_folders([]), self._own_ticks, F.lit(True), {})

    def _settle(
        self,
        new_messages: DataFrame,
        history: Table,
        is_overdue: Column,
        progress: dict,
    ) -> None:
        """Resolve matched or overdue messages. Those with an outcome are skipped, so duplicates and retries count once."""
        pending = self.waiting.read()
        with cached(
            pending.union(new_messages.select(*pending.columns)).distinct()
        ) as candidates:
            count, hours = candidates.agg(
                F.count("*"), F.collect_set(floor_slot_number("event_timestamp", HOUR))
            ).first()
            unresolved = anti_join(
                candidates,
                count,
                read_hours(self.outcomes, hours).select(*MESSAGE_POSITION),
            )
            lookup_keys = broadcast_if_small(candidates.select(*TICK_KEY), count)
            ticks = (
                read_hours(history, hours)
                .select(*TICK_KEY, "id", "ingested_at")
                .join(lookup_keys, TICK_KEY, "left_semi")
            )
            delay = micros_between("appended_at", "ingested_at")
            is_on_time = delay.between(0, micros(self.deadline))
            outcome_cols = [
                F.when(is_on_time, F.col("id")).alias("tick_id"),
                F.when(is_on_time, delay).alias("delay_micros"),
            ]
            is_resolved = F.col("id").isNotNull() | is_overdue.eqNullSafe(True)
            with cached(
                unresolved.join(broadcast_if_small(ticks, count), TICK_KEY, "left")
            ) as joined_df:
                self.outcomes.append(
                    joined_df.filter(is_resolved).select(
                        *MESSAGE_POSITION, *TICK_KEY, *outcome_cols
                    )
                )
                self.waiting.replace(
                    joined_df.filter(~is_resolved).select(*pending.columns),
                    progress=progress,
                )
