"""Two-dimensional dominance sums: aggregate the rows at or before each row on both axes, without a self-join."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.kernels import Columns, apply_by_group

# The `side` arguments of `numpy.searchsorted` for inclusive and exclusive upper bounds, respectively.
_UP_TO, _BEFORE = "right", "left"


def sum_weights_below_rank(
    ranks: np.ndarray,
    weights: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    rank_bound: np.ndarray,
) -> np.ndarray:
    """For each query, sum each row of `weights` over the positions in `[low, high)` with rank below `rank_bound`.

    All queries traverse a wavelet matrix together, one rank bit at a time.
    """
    totals = np.zeros((len(weights), len(rank_bound)), np.int64)
    for bit in reversed(range(len(ranks).bit_length())):
        rank_bit_set = (ranks >> bit & 1).astype(bool)
        bound_bit_set = (rank_bound >> bit & 1).astype(bool)
        zeros_before = np.append(0, np.cumsum(~rank_bit_set))
        order = np.argsort(rank_bit_set, kind="stable")
        ranks = ranks[order]
        weights = weights.take(order, axis=1)
        prefix_sums = np.cumsum(np.insert(weights, 0, 0, axis=1), axis=1)
        zeros_low = zeros_before[low]
        zeros_high = zeros_before[high]
        totals += bound_bit_set * (
            prefix_sums.take(zeros_high, axis=1) - prefix_sums.take(zeros_low, axis=1)
        )
        low = np.where(bound_bit_set, zeros_before[-1] + low - zeros_low, zeros_low)
        high = np.where(bound_bit_set, zeros_before[-1] + high - zeros_high, zeros_high)
    return totals


def _sum_dominated_within_groups(
    points: DataFrame,
    keys: list[str],
    sides: dict[str, str],
    weights: Sequence[str],
    passthrough: list[str],
) -> DataFrame:
    """Return each point's `passthrough` columns and the summed weights of the points it dominates in its group.

    `sides` maps each of the two axes to an inclusive or exclusive bound.
    """

    def kernel(group: pa.Table) -> Columns:
        (x, x_side), (y, y_side) = (
            (group[axis].to_numpy(), side) for axis, side in sides.items()
        )
        x_order, sorted_y = np.argsort(x), np.sort(y)
        sums = sum_weights_below_rank(
            np.searchsorted(sorted_y, y[x_order]),
            np.array([group[name].to_numpy()[x_order] for name in weights], np.int64),
            np.zeros(len(x), np.int64),
            np.searchsorted(x[x_order], x, x_side),
            np.searchsorted(sorted_y, y, y_side),
        )
        return {name: group[name] for name in passthrough} | dict(zip(weights, sums))

    projected = points.select(*dict.fromkeys([*keys, *sides, *passthrough, *weights]))
    return apply_by_group(
        projected,
        keys,
        kernel,
        ", ".join(f"{name} bigint" for name in [*passthrough, *weights]),
    )


def compute_dominance_sums(
    points: DataFrame, key: str, weights: Sequence[str]
) -> DataFrame:
    """For each query point (non-null `asker`), sum `weights` over same-key points whose `x` and `y` are at most its own.

    `x_cell` and `y_cell` partition the axes into strips that each fit in one task. A dominated point lies in the
    query's x strip, otherwise in its y strip, otherwise in a fully dominated grid cell, which is pre-aggregated.
    """
    cell_keys = ["x_cell", "y_cell"]
    sum_exprs = [F.sum(name).alias(name) for name in weights]
    x_strip_sums = _sum_dominated_within_groups(
        points, [key, "x_cell"], {"x": _UP_TO, "y": _UP_TO}, weights, ["asker"]
    )
    y_strip_sums = _sum_dominated_within_groups(
        points, [key, "y_cell"], {"x_cell": _BEFORE, "y": _UP_TO}, weights, ["asker"]
    )
    grid = _sum_dominated_within_groups(
        points.groupBy(key, *cell_keys).agg(*sum_exprs),
        [key],
        dict.fromkeys(cell_keys, _BEFORE),
        weights,
        cell_keys,
    )
    full_cell_sums = points.select(key, *cell_keys, "asker").join(
        grid, [key, *cell_keys]
    )
    x_part, y_part, grid_part = (
        part.select("asker", *weights)
        for part in (x_strip_sums, y_strip_sums, full_cell_sums)
    )
    return (
        x_part.union(y_part)
        .union(grid_part)
        .filter(F.col("asker").isNotNull())
        .groupBy("asker")
        .agg(*sum_exprs)
    )
