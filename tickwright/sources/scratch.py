"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickwright.session import is_local, setting
from tickwright.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Closely spaced IDs and timestamps compress much better with this codec than with Spark's default.
HIGH_COMPRESSION_CODEC = "zstd"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under `spark.checkpoint.dir` and return its path. It is deleted on application exit."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark), prefix).path


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> None:
    """Write Parquet to a new folder, using TIMESTAMP_MICROS so readers can skip row groups by timestamp statistics."""
    with setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        rows.write.parquet(path, partitionBy=partition_by, compression=codec)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    write_parquet(rows, f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in scratch storage to truncate lineage and give the optimizer accurate size statistics."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a `with` block, so long-running jobs do not accumulate scratch files."""
    folder = TemporaryFolder(
        rows.sparkSession, _get_checkpoint_dir(rows.sparkSession), "step"
    )
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.discard()


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest checkpoint."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state and delete the previous checkpoint, whose DataFrame can no longer be read."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), "step")
        checkpointed = _write_and_read_back(rows, self._folder.path)
        if previous_folder:
            previous_folder.discard()
        return checkpointed


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows in memory or on disk for the duration of a `with` block. Lost partitions are recomputed."""
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
