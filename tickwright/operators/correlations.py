"""Compute correlations between symbols that share a watchlist, and group the strongly correlated ones."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.numbers import trunc_div
from tickwright.operators.graph import connected_components
from tickwright.operators.joins import join_skewed
from tickwright.operators.kernels import Columns, apply_by_group
from tickwright.operators.market import MIN_RETURNS
from tickwright.operators.vectors import (
    SYMBOLS_PER_TILE,
    build_daily_vectors,
    arrays_to_matrix,
    stack_vectors,
    assign_tile,
    compute_vector_stats,
)
from tickwright.sources.scratch import materialize

STRONG_CORRELATION = 0.5
# A variance below this fraction of the mean square is rounding error, so the returns are treated as constant.
_EPSILON = 1e-13
_MOMENT_COLUMNS = ["minutes", "sum_a", "sum_b", "squares_a", "squares_b", "products"]
_WORD_BITS = 64
_TILE_PAIR_KEYS = ["low_tile", "high_tile"]


def _assign_tile_positions(symbols: DataFrame, tile_symbols: int) -> DataFrame:
    """Assign each symbol a `tile` and a zero-based position within it (`seat`), less than `tile_symbols`."""
    num_buckets = symbols.count() // tile_symbols + 1
    row_index = (
        F.row_number().over(
            Window.partitionBy(assign_tile(num_buckets)).orderBy("symbol")
        )
        - 1
    )
    tile = trunc_div(F.col("place"), tile_symbols) * num_buckets + assign_tile(
        num_buckets
    )
    indexed = symbols.withColumn("place", row_index)
    return indexed.select(
        "symbol", tile.alias("tile"), (F.col("place") % tile_symbols).alias("seat")
    )


def _build_partner_masks(
    members: DataFrame, seats: DataFrame, tile_symbols: int
) -> DataFrame:
    """Build a `partners` bitmask per symbol and `other_tile`, marking the positions that share a watchlist with it.

    Each watchlist becomes one bitmask per tile and a symbol's masks are ORed, which avoids exploding pairs into rows.
    """
    word_indices = range(math.ceil(tile_symbols / _WORD_BITS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("seat") % _WORD_BITS
    )
    mask_words = [
        F.bit_or(F.when(trunc_div(F.col("seat"), _WORD_BITS) == i, bit).otherwise(0))
        for i in word_indices
    ]
    member_positions = join_skewed(members, seats, "symbol")
    masks = member_positions.groupBy(
        "watchlist_id", F.col("tile").alias("other_tile")
    ).agg(F.array(*mask_words).alias("mask"))
    return (
        member_positions.join(masks, "watchlist_id")
        .groupBy("symbol", "tile", "seat", "other_tile")
        .agg(
            F.array(*[F.bit_or(F.col("mask")[i]) for i in word_indices]).alias(
                "partners"
            )
        )
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
    )


def _compute_daily_moments(meeting: pa.Table) -> Columns:
    """Sum moments over common minutes for the watchlist pairs in one tile pair and day, using matrix products."""
    meeting = meeting.sort_by("symbol")
    partner_bits = np.unpackbits(
        arrays_to_matrix(meeting["partners"]).astype("<i8").view(np.uint8),
        axis=1,
        bitorder="little",
    )
    tile_matches = (
        meeting["other_tile"].to_numpy()[:, None] == meeting["tile"].to_numpy()
    )
    a, b = np.nonzero(
        np.triu(partner_bits[:, meeting["seat"].to_numpy()] & tile_matches, 1)
    )
    matrix, _ = stack_vectors(meeting, missing=np.nan)
    present = (~np.isnan(matrix)).astype(float)
    values = np.nan_to_num(matrix)
    sums = values @ present.T
    squares = values**2 @ present.T
    moments = [
        moment[a, b]
        for moment in (
            present @ present.T,
            sums,
            sums.T,
            squares,
            squares.T,
            values @ values.T,
        )
    ]
    return {
        "symbol_a": meeting["symbol"].take(a),
        "symbol_b": meeting["symbol"].take(b),
    } | dict(zip(_MOMENT_COLUMNS, moments))


def compute_watchlist_correlations(
    members: DataFrame,
    returns: DataFrame,
    min_minutes: int = MIN_RETURNS,
    tile_symbols: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation over common minutes for each pair of symbols that share a watchlist.

    To avoid a pairwise join of returns, symbols are hashed into tiles and each daily vector is replicated once per
    tile containing a symbol it is paired with. Only six sums are emitted per pair and day.
    """
    vectors = materialize(build_daily_vectors(returns))
    eligible = (
        compute_vector_stats(vectors)
        .filter(F.col("return_count") >= min_minutes)
        .select("symbol")
    )
    daily_moments = apply_by_group(
        vectors.join(
            _build_partner_masks(
                members, _assign_tile_positions(eligible, tile_symbols), tile_symbols
            ),
            "symbol",
        ),
        [*_TILE_PAIR_KEYS, "day"],
        _compute_daily_moments,
        "symbol_a string, symbol_b string, "
        + ", ".join(f"{name} double" for name in _MOMENT_COLUMNS),
    )
    pair_moments = daily_moments.groupBy("symbol_a", "symbol_b").agg(
        *[F.sum(name).alias(name) for name in _MOMENT_COLUMNS]
    )

    def centered_sum(product_sum: str, left_sum: str, right_sum: str) -> Column:
        return F.col(product_sum) - F.col(left_sum) * F.col(right_sum) / F.col(
            "minutes"
        )

    def centered_norm(side: str) -> Column:
        sum_of_squares = centered_sum(f"squares_{side}", f"sum_{side}", f"sum_{side}")
        return F.when(
            sum_of_squares > F.col(f"squares_{side}") * _EPSILON, F.sqrt(sum_of_squares)
        )

    correlation = centered_sum("products", "sum_a", "sum_b") / (
        centered_norm("a") * centered_norm("b")
    )
    return pair_moments.filter(F.col("minutes") >= min_minutes).select(
        "symbol_a",
        "symbol_b",
        F.col("minutes").cast("bigint").alias("common_minutes"),
        F.when(F.abs(correlation) > 1, F.signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def find_comovement_groups(
    correlations: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Find connected components over correlations of at least `threshold`, labeling each by its first symbol."""
    edges = materialize(
        correlations.filter(F.col("correlation") >= threshold).select(
            "symbol_a", "symbol_b"
        )
    )
    components = connected_components(edges).toDF("symbol", "group_symbol")
    sizes = components.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    endpoints = edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
    degrees = endpoints.groupBy("symbol").agg(F.count("*").alias("link_count"))
    enriched = join_skewed(components, sizes, "group_symbol").join(degrees, "symbol")
    return enriched.select("symbol", "group_symbol", "group_size", "link_count")
