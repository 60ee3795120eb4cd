"""Join helpers for large tables and skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 500_000


def join_skewed(
    skewed_df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregate that has one row per key.

    By default Spark reuses the aggregate's partitioning, so it can neither see the aggregate's actual size nor split
    skewed partitions. After a rebalance it broadcasts the aggregate if small, and splits skewed partitions otherwise.
    """
    return skewed_df.join(agg_df.hint("rebalance"), on, how)


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `max_rows` is within the threshold. Otherwise the join shuffles as usual."""
    return F.broadcast(keys) if max_rows <= MAX_BROADCAST_KEYS else keys


def anti_join(df: DataFrame, max_rows: int, keys: DataFrame) -> DataFrame:
    """Left anti join `df`, which has at most `max_rows` rows, on all columns of `keys`, which must be distinct.

    An anti join cannot broadcast its left side. When that side is small, a broadcast semi join prefilters the right
    side during the scan, so a small load never shuffles a large table.
    """
    if max_rows <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(
            keys.join(F.broadcast(df.select(*keys.columns)), keys.columns, "left_semi")
        )
    return df.join(keys, keys.columns, "left_anti")
