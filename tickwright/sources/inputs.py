"""Readers for the input tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright import schemas


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `schemas.INPUTS` from `data_dir`."""
    return read_parquet(spark, input_path(data_dir, name), schemas.INPUTS[name])


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work, unless it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tick messages from `data_dir` with enough partitions to decode them in parallel."""
    return ensure_parallelism(read_input(spark, data_dir, "tick_messages"))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def create_literal_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a small list of tuples, such as a job report."""
    if not rows:
        return create_empty_df(spark, schema)
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], names=struct.names), struct
    )
