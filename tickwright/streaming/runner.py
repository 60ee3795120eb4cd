"""Helpers for starting micro-batch jobs and applying each batch to a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright.session import setting
from tickwright.sources.scratch import cached
from tickwright.sources.table import POINTERS_DIR, SummaryTable, Table

TRIGGER_INTERVAL = timedelta(seconds=10)

# A streaming DataFrame, or a table whose appends are read as a stream.
Source = DataFrame | Table


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Committing `progress` together with the rows lets a table detect batch retries."""

    rows: DataFrame
    checkpoint: str
    number: int

    @property
    def progress(self) -> dict:
        """The progress metadata to commit with this batch's changes."""
        return {self.checkpoint: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to `table`."""
        last_batch_id = table.progress(self.checkpoint, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.root.path} is ahead of {self.checkpoint}, which must have been reset"
            )
        return last_batch_id < self.number


def open_stream(source: Source) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a source's stream and a function that resolves each micro-batch to the source's rows.

    A table's stream contains only load numbers, so compactions and failed writes produce no rows.
    """
    if not isinstance(source, Table):
        return source, lambda df: df

    def read_appended_rows(pointers: DataFrame) -> DataFrame:
        first_load, last_load = (
            pointers.filter(F.col("arriving").isNotNull())
            .agg(F.min("loads"), F.max("loads"))
            .first()
        )
        return (
            source.loaded(first_load - 1, last_load)
            if last_load
            else source.read_folders([])
        )

    return (
        source.spark.readStream.schema("loads bigint, arriving string").json(
            source.root.make(POINTERS_DIR)
        ),
        read_appended_rows,
    )


def start(
    source: Source,
    handler: Callable[[MicroBatch], object],
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` on each micro-batch at trigger interval `every`; if None, process the available data and stop.

    Spark commits a batch to the checkpoint only after `handler` returns, so an interrupted batch is retried, not lost.
    """
    stream, read_batch = open_stream(source)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(MicroBatch(read_batch(batch_df), checkpoint, batch_id))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    ).start()


def start_summary_stream(
    source: Source,
    build_partials: Callable[[DataFrame], DataFrame],
    table: SummaryTable,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Append each micro-batch's partial aggregates to `table` exactly once."""

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.add(build_partials(batch.rows), batch.progress)

    return start(source, process_batch, checkpoint, every)


def start_upsert_stream(
    aggregate_df: DataFrame,
    table: Table,
    keys: list[str],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregation by upserting updated rows on `keys`.

    Each state partition writes a file per batch, so use one partition per core; `spark.default.parallelism` overrides
    this on the first run. No-data micro-batches are disabled because they would have nothing to write.
    """

    def upsert(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates:
            table.replace(
                table.read().join(updates, keys, "left_anti").unionByName(updates)
            )

    spark = aggregate_df.sparkSession
    with (
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(spark.sparkContext.defaultParallelism),
        ),
        setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"),
    ):
        return start(aggregate_df, upsert, checkpoint, every, "update")
