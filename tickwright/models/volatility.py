"""Per-symbol GARCH(1,1) with variance targeting: the long-run variance is fixed at the mean squared return.

Given long-run variance `m`, each return's conditional variance is `m + alpha / (1 - beta) * (level - m)`, where `level`
is the exponential moving average (EMA) of earlier squared returns with smoothing factor `1 - beta`. One pass over the
returns per beta can therefore be reused for every alpha. The likelihood can have several local maxima, so the search
starts with a coarse grid over the whole parameter range and then refines it around the best few.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.clock import floor_slot_number
from tickwright.operators.bars import BAR_BLOCK_WIDTH
from tickwright.operators.joins import join_skewed
from tickwright.operators.kernels import BlockScan, Columns, apply_by_group, compute_ema
from tickwright.operators.timeline import get_max_block_rows
from tickwright.operators.vectors import arrays_to_matrix
from tickwright.session import get_parallelism
from tickwright.sources.scratch import materialize

MIN_RETURNS = 100
MAX_PERSISTENCE = 0.999
NUM_SEARCH_PEAKS = 3
MAX_REFINEMENTS = 16
# The search has converged when no peak varies enough across its grid to exceed the best log-likelihood by this much.
CONVERGENCE_TOLERANCE = 0.25

# The grid is parameterized by ln(1 - beta) and logit(alpha / (1 - beta)), where the likelihood's peaks are broad.
_GRID_AXES = (
    np.linspace(np.log(1 - MAX_PERSISTENCE), 0.0, 18),
    np.linspace(-14.0, 7.0, 18),
)
_NEIGHBOR_OFFSETS = np.array(
    [(row, column) for row in range(-2, 3) for column in range(-2, 3)]
)
_POINTS_SCHEMA = "points array<double>"
_FIT_SCHEMA = f"alpha double, beta double, log_likelihood double, next_volatility double, is_settled boolean, {_POINTS_SCHEMA}"


def _build_initial_grid() -> np.ndarray:
    return np.stack(np.meshgrid(*_GRID_AXES, indexing="ij"), axis=-1).reshape(-1, 2)


def _refine_grid(points: np.ndarray, scores: np.ndarray, refinement: int) -> np.ndarray:
    """Build a grid with half the spacing around each peak.

    The first refinement uses the highest local maxima, and later ones use the best point of each grid.
    """
    if refinement == 0:
        surface = scores.reshape(len(_GRID_AXES[0]), -1)
        neighborhoods = np.lib.stride_tricks.sliding_window_view(
            np.pad(surface, 1, constant_values=-np.inf), (3, 3)
        )
        peaks = np.flatnonzero(surface >= neighborhoods.max(axis=(2, 3)))
        best_indices = peaks[
            np.unique(-scores[peaks], return_index=True)[1][:NUM_SEARCH_PEAKS]
        ]
    else:
        grid_scores = scores.reshape(-1, len(_NEIGHBOR_OFFSETS))
        best_indices = grid_scores.argmax(axis=1) + np.arange(len(grid_scores)) * len(
            _NEIGHBOR_OFFSETS
        )
    spacing = np.array([axis[1] - axis[0] for axis in _GRID_AXES]) / 2 ** (
        refinement + 1
    )
    return (points[best_indices, None] + _NEIGHBOR_OFFSETS * spacing).reshape(-1, 2)


def _to_garch_params(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert grid points to alpha and beta, clipped to the valid range."""
    beta = np.clip(1 - np.exp(points[:, 0]), 0.0, MAX_PERSISTENCE)
    max_alpha = np.maximum(MAX_PERSISTENCE - beta - 1e-15, 0.0)
    return np.minimum((1 - beta) / (1 + np.exp(-points[:, 1])), max_alpha), beta


def _compute_log_likelihood(
    squared_returns: np.ndarray,
    mean_square: float,
    points: np.ndarray,
    initial_levels: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood and the one-step-ahead variance at each grid point.

    `initial_levels` holds each point's EMA level before the first return, for returns that start mid-series.
    """
    alphas, betas = _to_garch_params(points)
    scores = np.empty(len(points))
    next_variances = np.empty(len(points))
    for beta in np.unique(betas):
        point_indices = np.flatnonzero(betas == beta)
        initial_level = (
            mean_square if initial_levels is None else initial_levels[point_indices[0]]
        )
        excess = (
            np.append(
                initial_level, compute_ema(squared_returns, 1 - beta, initial_level)
            )
            - mean_square
        )
        for index in point_indices:
            variances = mean_square + alphas[index] / (1 - beta) * excess
            scores[index] = -0.5 * (
                np.log(variances[:-1]).sum() + (squared_returns / variances[:-1]).sum()
            )
            next_variances[index] = variances[-1]
    return scores, next_variances


def _select_best_fit(
    points: np.ndarray, scores: np.ndarray, next_variances: np.ndarray, refinement: int
) -> Columns:
    """Return one row with the best fit and the `points` to evaluate next, which are null once the search ends."""
    best_index = [scores.argmax()]
    alpha, beta = _to_garch_params(points[best_index])
    fit = {
        "alpha": alpha,
        "beta": beta,
        "log_likelihood": scores[best_index],
        "next_volatility": np.sqrt(next_variances[best_index]),
    }
    if refinement:
        grid_scores = scores.reshape(-1, len(_NEIGHBOR_OFFSETS))
        estimated_upper_bound = (
            grid_scores.max(axis=1) + np.ptp(grid_scores, axis=1)
        ).max()
        has_converged = estimated_upper_bound < scores.max() + CONVERGENCE_TOLERANCE
        if has_converged or refinement == MAX_REFINEMENTS:
            return fit | {"is_settled": [has_converged], "points": [None]}
    return fit | {
        "is_settled": [False],
        "points": [_refine_grid(points, scores, refinement).ravel()],
    }


def _get_first_array(table: pa.Table, column: str) -> np.ndarray:
    return table[column][0].values.to_numpy()


def _fit_in_one_task(blocks: pa.Table) -> Columns:
    squared_returns = (
        blocks.sort_by("block")["squares"].combine_chunks().flatten().to_numpy()
    )
    mean_square = blocks["mean_square"][0].as_py()
    points = _build_initial_grid()
    for refinement in range(MAX_REFINEMENTS + 1):
        fit = _select_best_fit(
            points,
            *_compute_log_likelihood(squared_returns, mean_square, points),
            refinement,
        )
        if fit["points"][0] is None:
            break
        points = fit["points"][0].reshape(-1, 2)
    return fit


class _BlockLikelihood(BlockScan):
    """Computes grid point log-likelihoods per block. A block of n returns decays its initial level by `beta ** n`."""

    order = ("block",)
    summary_schema = "mean_square double, kept array<double>, added array<double>"
    state_schema = "levels array<double>"
    result_schema = "position bigint, points array<double>, scores array<double>, following array<double>"

    def summarize(self, block: pa.Table) -> dict:
        squared_returns, (_, betas) = _get_first_array(
            block, "squares"
        ), _to_garch_params(_get_first_array(block, "points").reshape(-1, 2))
        ema_by_beta = {
            beta: compute_ema(squared_returns, 1 - beta, 0.0)[-1]
            for beta in np.unique(betas)
        }
        mean_square = block["mean_square"][0].as_py()
        return {
            "mean_square": mean_square,
            "kept": betas ** len(squared_returns),
            "added": [ema_by_beta[beta] for beta in betas],
        }

    def advance(self, state: dict | None, summary: dict) -> dict:
        initial_levels = state["levels"] if state else summary["mean_square"]
        return {
            "levels": np.multiply(initial_levels, summary["kept"]) + summary["added"]
        }

    def finish(self, block: pa.Table, state: dict | None) -> Columns:
        points = _get_first_array(block, "points")
        mean_square = block["mean_square"][0].as_py()
        initial_levels = np.array(state["levels"]) if state else None
        scores, next_variances = _compute_log_likelihood(
            _get_first_array(block, "squares"),
            mean_square,
            points.reshape(-1, 2),
            initial_levels,
        )
        return {
            "position": block["block"],
            "points": [points],
            "scores": [scores],
            "following": [next_variances],
        }


def _select_best_fit_from_blocks(parts: pa.Table, refinement: int) -> Columns:
    points = _get_first_array(parts, "points").reshape(-1, 2)
    scores = arrays_to_matrix(parts["scores"]).sum(axis=0)
    return _select_best_fit(
        points,
        scores,
        _get_first_array(parts.sort_by([("position", "descending")]), "following"),
        refinement,
    )


def _fit_across_tasks(blocks: DataFrame) -> DataFrame:
    """Run the grid search on series too long for one task. Each refinement is one parallel pass over their blocks."""
    symbols = blocks.select("symbol").distinct()
    fits = []
    pending_grids = apply_by_group(
        symbols,
        ["symbol"],
        lambda _: {"points": [_build_initial_grid().ravel()]},
        _POINTS_SCHEMA,
    )
    for refinement in range(MAX_REFINEMENTS + 1):
        blocks_with_grids = join_skewed(blocks, pending_grids, "symbol").repartition(
            get_parallelism(blocks.sparkSession), "symbol", "block"
        )
        select_fit = partial(_select_best_fit_from_blocks, refinement=refinement)
        best_fits = materialize(
            apply_by_group(
                _BlockLikelihood().run(blocks_with_grids),
                ["symbol"],
                select_fit,
                _FIT_SCHEMA,
            )
        )
        fits.append(best_fits.filter(F.col("points").isNull()))
        pending_grids = best_fits.filter(F.col("points").isNotNull()).select(
            "symbol", "points"
        )
        if pending_grids.isEmpty():
            break
    return reduce(DataFrame.union, fits)


def forecast_volatility(returns: DataFrame) -> DataFrame:
    """Fit GARCH(1,1) by maximum likelihood for each symbol with enough returns and forecast next-minute volatility."""
    entry = F.struct("bar_timestamp", (F.col("log_return") ** 2).alias("square"))
    blocks = materialize(
        returns.select(
            "symbol",
            floor_slot_number("bar_timestamp", BAR_BLOCK_WIDTH).alias("block"),
            entry.alias("entry"),
        )
        .repartition("symbol", "block")
        .groupBy("symbol", "block")
        .agg(
            F.sort_array(F.collect_list("entry"))["square"].alias("squares"),
            F.count("*").alias("length"),
            F.sum("entry.square").alias("total"),
        )
    )
    symbol_stats = (
        blocks.groupBy("symbol")
        .agg(
            F.sum("length").alias("return_count"),
            (F.sum("total") / F.sum("length")).alias("mean_square"),
        )
        .filter((F.col("return_count") >= MIN_RETURNS) & (F.col("mean_square") > 0))
    )
    blocks_with_stats = join_skewed(
        blocks.select("symbol", "block", "squares"), symbol_stats, "symbol"
    )
    is_long_series = F.col("return_count") > get_max_block_rows(returns)
    short_series = blocks_with_stats.filter(~is_long_series).repartition(
        get_parallelism(returns.sparkSession), "symbol"
    )
    fits = apply_by_group(short_series, ["symbol"], _fit_in_one_task, _FIT_SCHEMA)
    if not symbol_stats.filter(is_long_series).isEmpty():
        fits = fits.union(_fit_across_tasks(blocks_with_stats.filter(is_long_series)))
    return symbol_stats.join(fits.drop("points"), "symbol")
