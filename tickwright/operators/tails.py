"""Exact tail losses for many portfolios, without materializing a row per portfolio and minute.

Portfolios are partitioned into tiles and minutes into shards (the `share` column). Each task sums one tile's losses in
one shard, in two passes. The first finds each shard's tail threshold. The global threshold lies between the minimum and
maximum of these, so the second pass only counts and sums the losses above that band and collects those inside it.
Any partitioning gives the same result; hash partitioning gives shards similar distributions, keeping the band narrow.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import join_skewed
from tickwright.operators.kernels import Columns, apply_by_group
from tickwright.session import run_concurrently
from tickwright.sources.scratch import materialize

# Target number of holdings per tile and of matrix cells (symbols times minutes) per shard.
TILE_HOLDINGS = 500_000
SHARE_CELLS = 4_000_000
_BATCH_CELLS = 250_000
_TASK_KEYS = ["tile", "share"]


def _iter_portfolio_losses(
    portfolios: pa.Table, losses: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, minute counts and per-minute losses for each batch of portfolios.

    Minutes with no loss data for any holding are set to negative infinity so that they rank last.
    """
    if not losses.num_rows:
        return
    symbols, minutes = (
        pc.dictionary_encode(losses[name].combine_chunks(), "encode")
        for name in ("symbol", "bar_timestamp")
    )
    # The extra last row is a placeholder for holdings with no loss data in this shard.
    shape = len(symbols.dictionary) + 1, len(minutes.dictionary)
    flat_indices = np.ravel_multi_index(
        (symbols.indices.to_numpy(), minutes.indices.to_numpy()), shape
    )
    loss_matrix = np.bincount(
        flat_indices, losses["loss"].to_numpy(), shape[0] * shape[1]
    ).reshape(shape)
    is_missing = np.ones(shape, bool)
    is_missing.flat[flat_indices] = False

    symbol_lists = portfolios["symbols"].combine_chunks()
    symbol_indices = (
        pc.index_in(symbol_lists.flatten(), symbols.dictionary)
        .fill_null(shape[0] - 1)
        .to_numpy()
    )
    sizes = pc.list_value_length(symbol_lists).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        same_size_rows = np.flatnonzero(sizes == size)
        batch_size = max(_BATCH_CELLS // (size * shape[1]), 1)
        for rows in np.split(
            same_size_rows, range(batch_size, len(same_size_rows), batch_size)
        ):
            holdings = symbol_indices[offsets[rows] + np.arange(size)[:, None]]
            totals = loss_matrix[holdings].sum(axis=0)
            all_missing = is_missing[holdings].all(axis=0)
            np.putmask(totals, all_missing, -np.inf)
            yield rows, shape[1] - np.count_nonzero(all_missing, axis=1), totals


def _compute_tail_thresholds(
    portfolios: pa.Table, losses: pa.Table, one_in: int
) -> Columns:
    """Return the minute count and the smallest loss in the worst 1 / `one_in` for portfolios with data in a shard."""
    minute_counts = np.zeros(len(portfolios), np.int64)
    thresholds = np.zeros(len(portfolios))
    for rows, counts, totals in _iter_portfolio_losses(portfolios, losses):
        tail_sizes = np.maximum(-(-counts // one_in), 1)
        totals.partition(-tail_sizes.max(), axis=1)
        top_losses = np.sort(totals[:, -tail_sizes.max() :], axis=1)
        minute_counts[rows], thresholds[rows] = (
            counts,
            top_losses[np.arange(len(rows)), -tail_sizes],
        )
    non_empty_rows = np.flatnonzero(minute_counts)
    return {
        "portfolio": portfolios["portfolio"].take(non_empty_rows),
        "minute_count": minute_counts[non_empty_rows],
        "start": thresholds[non_empty_rows],
    }


def _compute_partial_tails(portfolios: pa.Table, losses: pa.Table) -> Columns:
    """Count and sum each portfolio's losses above `high`, and collect those in (`low`, `high`] as `band`."""
    low, high = (portfolios[name].to_numpy() for name in ("low", "high"))
    count_above = np.zeros(len(portfolios), np.int64)
    sum_above = np.zeros(len(portfolios))
    band_rows = [np.empty(0, np.int64)]
    band_losses = [np.empty(0)]
    for rows, _, totals in _iter_portfolio_losses(portfolios, losses):
        candidate_indices = np.flatnonzero(totals > low[rows, None])
        batch_rows = candidate_indices // totals.shape[1]
        values = totals.ravel()[candidate_indices]
        is_above = values > high[rows][batch_rows]
        count_above[rows] = np.bincount(batch_rows[is_above], minlength=len(rows))
        sum_above[rows] = np.bincount(batch_rows[is_above], values[is_above], len(rows))
        band_rows.append(rows[batch_rows[~is_above]])
        band_losses.append(values[~is_above])
    band_rows = np.concatenate(band_rows)
    lengths = np.bincount(band_rows, minlength=len(portfolios))
    bands = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)),
        np.concatenate(band_losses)[np.argsort(band_rows)],
    )
    partial_tails = pa.table(
        {
            "portfolio": portfolios["portfolio"],
            "above": count_above,
            "total": sum_above,
            "band": bands,
        }
    )
    return dict(
        zip(
            partial_tails.column_names,
            partial_tails.filter(count_above + lengths > 0).columns,
        )
    )


def _hash_bucket(column: str, bucket_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(bucket_count)).cast("int")


def compute_tail_losses(
    portfolios: DataFrame, losses: DataFrame, one_in: int
) -> DataFrame:
    """Return each `portfolio` with its `minute_count` and the `least` and `mean` of its worst 1 / `one_in` of losses.

    A portfolio's loss at a `bar_timestamp` is the sum of `loss` over its `symbols`. Portfolios with fewer than
    `one_in` minutes are excluded. Both inputs are scanned multiple times.
    """
    spark = losses.sparkSession
    (holding_count,), (symbol_count, minute_count) = run_concurrently(
        spark,
        portfolios.agg(F.sum(F.size("symbols"))).first,
        losses.agg(
            F.approx_count_distinct("symbol"), F.approx_count_distinct("bar_timestamp")
        ).first,
    )
    tile_count = ceil((holding_count or 1) / TILE_HOLDINGS)
    shard_count = max(
        ceil(symbol_count * minute_count / SHARE_CELLS),
        ceil(spark.sparkContext.defaultParallelism / tile_count),
    )

    tiled = portfolios.select(
        "portfolio", "symbols", _hash_bucket("portfolio", tile_count).alias("tile")
    )
    tiles_by_symbol = tiled.select(
        "tile", F.explode("symbols").alias("symbol")
    ).groupBy("symbol")
    sharded_losses = join_skewed(
        losses, tiles_by_symbol.agg(F.collect_set("tile").alias("tiles")), "symbol"
    ).select(
        F.explode("tiles").alias("tile"),
        _hash_bucket("bar_timestamp", shard_count).alias("share"),
        *losses.columns,
    )

    def apply_per_shard(
        df: DataFrame, kernel: Callable[..., Columns], schema: str
    ) -> DataFrame:
        # These partitions are compute-heavy relative to their size in bytes, so Spark must not coalesce them.
        replicated = df.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1)))
        )
        left, right = (
            side.repartition(2 * tile_count * shard_count, *_TASK_KEYS)
            for side in (replicated, sharded_losses)
        )
        return apply_by_group(
            left, _TASK_KEYS, kernel, f"portfolio binary, {schema}", beside=right
        )

    bounds = materialize(
        apply_per_shard(
            tiled,
            partial(_compute_tail_thresholds, one_in=one_in),
            "minute_count bigint, start double",
        )
        .groupBy("portfolio")
        .agg(
            F.sum("minute_count").alias("minute_count"),
            F.min("start").alias("low"),
            F.max("start").alias("high"),
        )
        .filter(F.col("minute_count") >= one_in)
    )
    partial_tails = (
        apply_per_shard(
            tiled.join(bounds, "portfolio"),
            _compute_partial_tails,
            "above bigint, total double, band array<double>",
        )
        .repartition("portfolio")
        .groupBy("portfolio")
        .agg(
            F.sum("above").alias("above"),
            F.sum("total").alias("total"),
            F.collect_list("band").alias("bands"),
        )
    )
    # If the band has too few losses to complete the tail, the remaining losses all equal `low`.
    remaining_count = (
        F.ceil(F.col("minute_count") / one_in) - F.coalesce("above", F.lit(0))
    ).cast("int")
    band = F.sort_array(F.coalesce(F.flatten("bands"), F.array()), asc=False)
    remaining_losses = F.slice(
        F.concat(band, F.array_repeat("low", remaining_count)), 1, remaining_count
    )
    tail_sum = F.aggregate(
        "rest", F.coalesce("total", F.lit(0.0)), lambda acc, loss: acc + loss
    )
    return (
        bounds.join(partial_tails, "portfolio", "left")
        .withColumn("rest", remaining_losses)
        .withColumns(
            {
                "least": F.array_min("rest"),
                "mean": tail_sum / F.ceil(F.col("minute_count") / one_in),
            }
        )
        .select("portfolio", "minute_count", "least", "mean")
    )
