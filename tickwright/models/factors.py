"""The leading common factors of all symbols' returns.

Factors are computed by subspace iteration (Halko, Martinsson and Tropp, 2011). Per-symbol weights and per-minute scores
stay distributed, and only small matrices of the subspace dimension are decomposed on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import join_skewed
from tickwright.operators.kernels import Columns, apply_by_group
from tickwright.operators.market import MIN_RETURNS
from tickwright.operators.vectors import (
    matrix_to_arrays,
    build_daily_vectors,
    arrays_to_matrix,
    stack_vectors,
    assign_tile,
    compute_vector_stats,
)
from tickwright.session import run_concurrently
from tickwright.sources.inputs import create_empty_df
from tickwright.sources.scratch import IterationCheckpointer, materialize

NUM_FACTORS = 3
SUBSPACE_DIM = 16
SYMBOLS_PER_TILE = 1024
MAX_ITERATIONS = 300
# Stop iterating when the estimated remaining gain in explained energy (sum of squares) falls below this fraction.
TOLERANCE = 0.002

LOADINGS_SCHEMA = "symbol string, factor int, return_count bigint, loading double, explained_share double"
_BASIS_SCHEMA = "symbol string, weights array<double>"
# Each iteration retains this fraction of the previous basis, so directions with zero eigenvalues do not collapse.
_SHIFT = 1e-9


def _array_sum(column: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(column))).alias(column)


def _compute_gram_matrix(df: DataFrame, column: str, dim: int) -> np.ndarray:
    """Compute the Gram matrix `A.T @ A` of the tall matrix whose rows are stored in `column`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            arrays_to_matrix(batch[column]) for batch in batches if batch.num_rows
        )
        total = sum((matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim)))
        yield pa.record_batch({"products": matrix_to_arrays(total.reshape(1, -1))})

    partial_sums = df.select(column).mapInArrow(
        compute_partial_sums, "products array<double>"
    )
    return np.reshape(partial_sums.agg(_array_sum("products")).first()[0], (dim, dim))


def _init_random_basis(symbols: DataFrame, dim: int) -> DataFrame:
    def init_tile_weights(tile: pa.Table) -> Columns:
        noise = np.random.default_rng(tile["tile"][0].as_py()).standard_normal(
            (tile.num_rows, dim)
        )
        u, _, vt = np.linalg.svd(noise, full_matrices=False)
        return {"symbol": tile["symbol"].sort(), "weights": matrix_to_arrays(u @ vt)}

    return apply_by_group(
        symbols.select("tile", "symbol"), ["tile"], init_tile_weights, _BASIS_SCHEMA
    )


def _compute_scores(vectors: DataFrame, basis: DataFrame) -> DataFrame:
    """Project each minute's returns across all symbols onto the basis."""

    def project_tile(tile: pa.Table) -> Columns:
        returns, minutes = stack_vectors(tile)
        return {
            "minute": minutes,
            "scores": matrix_to_arrays(returns.T @ arrays_to_matrix(tile["weights"])),
        }

    with_weights = vectors.join(basis, ["tile", "symbol"])
    partial_scores = apply_by_group(
        with_weights,
        ["tile", "day"],
        project_tile,
        "minute bigint, scores array<double>",
    )
    return partial_scores.groupBy("day", "minute").agg(_array_sum("scores"))


def _rotate_basis(basis: DataFrame, rotation: np.ndarray) -> DataFrame:
    def rotate_tile(tile: pa.Table) -> Columns:
        return {
            "symbol": tile["symbol"],
            "weights": matrix_to_arrays(arrays_to_matrix(tile["weights"]) @ rotation),
        }

    return apply_by_group(basis, ["tile"], rotate_tile, _BASIS_SCHEMA)


def _update_basis(
    vectors: DataFrame,
    basis: DataFrame,
    scores: DataFrame,
    rotation: np.ndarray,
    eigenvalues: np.ndarray,
) -> DataFrame:
    """Multiply the returns by the scores to get the next basis, rescaling each direction to preserve its norm."""
    shift = eigenvalues[0] * _SHIFT
    scaled_rotation = rotation / (np.maximum(eigenvalues, 0) + shift)

    def back_project_tile(tile: pa.Table, day_scores: pa.Table) -> Columns:
        (returns, minutes), day_scores = stack_vectors(tile), day_scores.sort_by(
            "minute"
        )
        aligned_scores = arrays_to_matrix(day_scores["scores"])[
            np.searchsorted(day_scores["minute"].to_numpy(), minutes)
        ]
        return {
            "symbol": tile["symbol"],
            "weights": matrix_to_arrays(returns @ aligned_scores @ scaled_rotation),
        }

    tile_scores = scores.join(vectors.select("tile", "day").distinct(), "day")
    partial_weights = apply_by_group(
        vectors, ["tile", "day"], back_project_tile, _BASIS_SCHEMA, beside=tile_scores
    ).drop("day")
    return (
        partial_weights.union(_rotate_basis(basis, scaled_rotation * shift))
        .groupBy("tile", "symbol")
        .agg(_array_sum("weights"))
    )


def _compute_rayleigh_ritz(
    basis: DataFrame, scores: DataFrame, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transform that orthonormalizes the basis, and the eigenvalues, both in descending eigenvalue order."""
    basis_gram, scores_gram = run_concurrently(
        basis.sparkSession,
        lambda: _compute_gram_matrix(basis, "weights", dim),
        lambda: _compute_gram_matrix(scores, "scores", dim),
    )
    whitening = np.linalg.inv(np.linalg.cholesky(basis_gram)).T
    eigenvalues, eigenvectors = np.linalg.eigh(whitening.T @ scores_gram @ whitening)
    return whitening @ eigenvectors[:, ::-1], eigenvalues[::-1]


def _run_subspace_iteration(
    vectors: DataFrame,
    symbols: DataFrame,
    count: int,
    num_factors: int,
    tile_symbols: int,
) -> tuple[DataFrame, np.ndarray]:
    """Iterate to convergence and return each symbol's factor `weights` and the factors' eigenvalues."""
    dim = min(max(SUBSPACE_DIM, 2 * num_factors), count)
    tile = assign_tile(count // tile_symbols + 1)
    vectors = materialize(vectors.withColumn("tile", tile))
    basis_checkpointer = IterationCheckpointer()
    scores_checkpointer = IterationCheckpointer()
    basis = basis_checkpointer.advance(
        _init_random_basis(symbols.withColumn("tile", tile), dim)
    )
    explained_energy = 0.0
    for iteration in range(1, MAX_ITERATIONS + 1):
        scores = scores_checkpointer.advance(_compute_scores(vectors, basis))
        rotation, eigenvalues = _compute_rayleigh_ritz(basis, scores, dim)
        gain = eigenvalues[:num_factors].sum() - explained_energy
        explained_energy = eigenvalues[:num_factors].sum()
        if gain * iteration <= explained_energy * TOLERANCE:
            return (
                _rotate_basis(basis, rotation[:, :num_factors]),
                eigenvalues[:num_factors],
            )
        basis = basis_checkpointer.advance(
            _update_basis(vectors, basis, scores, rotation, eigenvalues)
        )
    raise RuntimeError(
        f"the factors were still gaining energy after {MAX_ITERATIONS} steps"
    )


def compute_factor_loadings(
    returns: DataFrame,
    num_factors: int = NUM_FACTORS,
    tile_symbols: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Compute each symbol's loadings on the orthonormal factors that best explain the total sum of squared returns.

    Missing returns are treated as zero. Returns are not centered or scaled.
    """
    all_vectors = materialize(build_daily_vectors(returns))
    symbols = compute_vector_stats(all_vectors).filter(
        F.col("return_count") >= MIN_RETURNS
    )
    num_symbols, total_energy = symbols.agg(F.count("*"), F.sum("energy")).first()
    if not num_symbols:
        return create_empty_df(returns.sparkSession, LOADINGS_SCHEMA)
    vectors = join_skewed(all_vectors, symbols.select("symbol"), "symbol")
    weights, eigenvalues = _run_subspace_iteration(
        vectors, symbols, num_symbols, num_factors, tile_symbols
    )

    factor_energy = F.lit(np.maximum(eigenvalues, 0).tolist())[F.col("index")]
    loadings = weights.select(
        "symbol", F.posexplode("weights").alias("index", "loading")
    )
    return loadings.join(symbols, "symbol").select(
        "symbol",
        (F.col("index") + 1).alias("factor"),
        "return_count",
        "loading",
        F.try_divide(factor_energy, F.lit(total_energy)).alias("explained_share"),
    )
