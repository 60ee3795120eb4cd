"""Parse watchlists of comma-separated tickers into rows and filter by watched symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.symbols import normalize_watchlist_symbol
from tickwright.operators.joins import join_skewed


def explode_members(watchlists: DataFrame) -> DataFrame:
    """Return one row per `watchlist_id` and distinct `symbol`. Blank entries and null lists produce no rows."""
    symbols = F.array_distinct(
        F.transform(
            F.split("symbols", ","), lambda entry: normalize_watchlist_symbol(entry)
        )
    )
    return watchlists.select("watchlist_id", F.explode(symbols).alias("symbol")).filter(
        F.col("symbol") != ""
    )


def get_watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return each distinct watched `symbol` with the number of watchlists that contain it."""
    return (
        explode_members(watchlists)
        .groupBy("symbol")
        .agg(F.count("*").alias("watchlist_count"))
    )


def filter_watched(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose symbol is in `symbols`, using a semi join so that no row is duplicated."""
    return join_skewed(df, symbols.select("symbol"), "symbol", "left_semi").select(
        *df.columns
    )
