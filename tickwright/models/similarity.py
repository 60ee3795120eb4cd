"""Exact nearest-neighbor search over symbols by the cosine similarity of their returns.

Symbols are hash-partitioned into tiles, and each tile pair is processed once. A pair's similarities are accumulated
day by day in one matrix, so memory use does not grow with the history, and only each symbol's top neighbors are
emitted. There is no approximate pruning: within a sector, or in a market without structure, similarities are too close
together for a sketch to distinguish.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.market import MIN_RETURNS
from tickwright.operators.vectors import (
    build_daily_vectors,
    stack_vectors,
    assign_tile,
    compute_vector_stats,
)
from tickwright.session import get_parallelism
from tickwright.sources.scratch import materialize

NUM_NEIGHBORS = 5
SYMBOLS_PER_TILE = 512
_TILE_PAIR_KEYS = ["low_tile", "high_tile"]


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `keys`, yielding each group's key values and an iterator over its batches."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(
                    np.diff([batch[key].to_numpy() for key in keys]).any(axis=0)
                )
                + 1
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return groupby(
        split_batches(), lambda chunk: [chunk[key][0].as_py() for key in keys]
    )


def _select_top_neighbors(
    similarities: np.ndarray,
    queries: dict[int, str],
    candidates: dict[int, str],
    count: int,
) -> pa.RecordBatch:
    """Select at least the top `count` candidates per query symbol, excluding itself. Ties go to the lower index."""
    rows, columns = (
        np.array([lookup[index] for index in range(len(lookup))], object)
        for lookup in (queries, candidates)
    )
    similarities = similarities[: len(rows), : len(columns)]
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, : count + 1]
    symbols = np.repeat(rows, top_indices.shape[1])
    neighbors = columns[top_indices].ravel()
    not_self = symbols != neighbors
    values = np.take_along_axis(similarities, top_indices, axis=1).ravel()
    pairs = {
        "symbol": pa.array(symbols[not_self], pa.string()),
        "neighbor": pa.array(neighbors[not_self], pa.string()),
    }
    return pa.record_batch(pairs | {"similarity": values[not_self]})


def _find_tile_pair_neighbors(
    batches: Iterator[pa.RecordBatch], seats: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each symbol's nearest neighbors in the paired tile.

    The input must be sorted by tile pair and day. `seats` is the number of symbols in the largest tile.
    """
    for (low, high), pair_batches in _iter_groups(batches, _TILE_PAIR_KEYS):
        similarities, symbols_by_tile = np.zeros((seats, seats)), {low: {}, high: {}}
        for _, day_batches in _iter_groups(pair_batches, ["day"]):
            day_table = pa.Table.from_batches(day_batches)
            matrix = stack_vectors(day_table)[0] / day_table["norm"].to_numpy()[:, None]
            indices = day_table["seat"].to_numpy()
            masks = {
                tile: day_table["tile"].to_numpy() == tile for tile in symbols_by_tile
            }
            similarities[np.ix_(indices[masks[low]], indices[masks[high]])] += (
                matrix[masks[low]] @ matrix[masks[high]].T
            )
            for tile, mask in masks.items():
                symbols_by_tile[tile].update(
                    zip(indices[mask].tolist(), day_table["symbol"].to_numpy()[mask])
                )
        yield _select_top_neighbors(
            similarities, symbols_by_tile[low], symbols_by_tile[high], count
        )
        if low != high:
            yield _select_top_neighbors(
                similarities.T, symbols_by_tile[high], symbols_by_tile[low], count
            )


def _rank_neighbors(pairs: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "neighbor")
    )
    top_neighbors = pairs.withColumn("rank", rank).filter(F.col("rank") <= count)
    return top_neighbors.select(
        "symbol", F.col("rank").cast("bigint"), "neighbor", "similarity"
    )


def find_similar_symbols(
    returns: DataFrame, count: int = NUM_NEIGHBORS, tile_symbols: int = SYMBOLS_PER_TILE
) -> DataFrame:
    """Find each symbol's `count` nearest neighbors, treating missing returns as zero.

    Neighbors and similarities are exact for a history of any length. Every return is shuffled once per tile, so the
    cost is linear in the history length and quadratic in the number of symbols.
    """
    vectors = materialize(build_daily_vectors(returns))
    eligible = compute_vector_stats(vectors).filter(
        (F.col("return_count") >= MIN_RETURNS) & (F.col("energy") > 0)
    )
    norms = materialize(eligible.select("symbol", F.sqrt("energy").alias("norm")))
    num_tiles = norms.count() // tile_symbols + 1
    tiled = norms.withColumn("tile", assign_tile(num_tiles))
    max_tile_size = tiled.groupBy("tile").count().agg(F.max("count")).first()[0] or 0
    indexed = tiled.withColumn(
        "seat", F.row_number().over(Window.partitionBy("tile").orderBy("symbol")) - 1
    )
    tile_pair_vectors = (
        vectors.join(indexed, "symbol")
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .withColumns(
            {
                "low_tile": F.least("tile", "facing"),
                "high_tile": F.greatest("tile", "facing"),
            }
        )
        .repartition(get_parallelism(returns.sparkSession), *_TILE_PAIR_KEYS)
        .sortWithinPartitions(*_TILE_PAIR_KEYS, "day")
    )
    find_neighbors = partial(
        _find_tile_pair_neighbors, seats=max_tile_size, count=count
    )
    return _rank_neighbors(
        tile_pair_vectors.mapInArrow(
            find_neighbors, "symbol string, neighbor string, similarity double"
        ),
        count,
    )
