"""Replay historical data through a streaming job in its original arrival order."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwright.session import run_concurrently
from tickwright.sources.files import Folder
from tickwright.sources.inputs import ensure_parallelism
from tickwright.sources.scratch import create_scratch_folder, write_parquet

NUM_REPLAY_BATCHES = 3
_QUANTILE_ACCURACY = 100


class ReplaySource:
    """A file stream that replays a DataFrame in roughly equal batches, split by arrival time or sequence number."""

    def __init__(self, df: DataFrame, arrival_col: str, deliveries: int):
        spark = df.sparkSession
        self._folder = Folder(spark, create_scratch_folder(spark, "feed"))
        arrival_order = (
            F.unix_micros(arrival_col)
            if dict(df.dtypes)[arrival_col] == "timestamp"
            else F.col(arrival_col)
        )
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        boundaries = (
            df.agg(
                F.percentile_approx(arrival_order, quantiles, _QUANTILE_ACCURACY)
            ).first()[0]
            or []
        )
        batch_index = sum(
            ((arrival_order > boundary).cast("int") for boundary in boundaries[:-1]),
            F.lit(0),
        )
        write_parquet(
            ensure_parallelism(df).withColumn("delivery", batch_index),
            f"{self._folder.path}/held",
            "delivery",
        )
        self.stream = spark.readStream.schema(df.schema).parquet(
            self._folder.make("inbox"), recursiveFileLookup=True
        )

    def deliver(self, batch_index: int) -> None:
        """Move the given batch into the stream's input folder."""
        if self._folder.exists(f"held/delivery={batch_index}"):
            self._folder.move(f"held/delivery={batch_index}", f"inbox/{batch_index}")


def replay(
    tables: Sequence[tuple[DataFrame, str]],
    start_job: Callable[..., StreamingQuery],
    deliveries: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay (DataFrame, arrival column) pairs through a job that stops after processing all available data.

    `start_job` receives one stream per table. The job is restarted for each batch and resumes from its checkpoint.
    """
    spark = tables[0][0].sparkSession
    sources = run_concurrently(
        spark,
        *[
            partial(ReplaySource, df, arrival_col, deliveries)
            for df, arrival_col in tables
        ],
    )
    for batch_index in range(deliveries):
        for source in sources:
            source.deliver(batch_index)
        start_job(*[source.stream for source in sources]).awaitTermination()
