"""Log returns as one short vector per symbol and day, which tasks stack into matrices of bounded size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import DAY, floor_slot_number

SYMBOLS_PER_TILE = 256


def build_daily_vectors(returns: DataFrame) -> DataFrame:
    """Return one row per `symbol` and UTC `day`, with that day's (`minute`, `value`) pairs as `returns`."""
    entry = F.struct(
        F.unix_micros("bar_timestamp").alias("minute"),
        F.col("log_return").alias("value"),
    )
    entries_df = returns.select(
        "symbol",
        floor_slot_number("bar_timestamp", DAY).alias("day"),
        entry.alias("entry"),
    )
    return (
        entries_df.repartition("symbol", "day")
        .groupBy("symbol", "day")
        .agg(F.collect_list("entry").alias("returns"))
    )


def compute_vector_stats(vectors: DataFrame) -> DataFrame:
    """Compute each symbol's `return_count` and `energy` (sum of squared returns)."""
    sum_squares = F.aggregate("returns.value", F.lit(0.0), lambda acc, x: acc + x * x)
    return vectors.groupBy("symbol").agg(
        F.sum(F.size("returns")).alias("return_count"),
        F.sum(sum_squares).alias("energy"),
    )


def assign_tile(num_tiles: Column | int) -> Column:
    """Hash each symbol into one of `num_tiles` tiles."""
    return F.pmod(F.xxhash64("symbol"), F.lit(num_tiles))


def stack_vectors(
    vectors: pa.Table, missing: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per vector and one column per distinct minute, along with the sorted minutes."""
    list_array = vectors["returns"].combine_chunks()
    entries = list_array.flatten()
    minutes, col_indices = np.unique(
        entries.field("minute").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(list_array), len(minutes)), missing)
    matrix[pc.list_parent_indices(list_array).to_numpy(), col_indices] = entries.field(
        "value"
    ).to_numpy()
    return matrix, minutes


def arrays_to_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def matrix_to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
