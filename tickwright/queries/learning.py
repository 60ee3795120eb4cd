"""Queries that train a model on the input tables and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.models import (
    anomalies,
    clusters,
    factors,
    forecasts,
    similarity,
    volatility,
)
from tickwright.operators import bars
from tickwright.operators.rolling import volume_spikes
from tickwright.operators.ticks import get_last_load_time, stage_ticks
from tickwright.plans.reporting import report_findings
from tickwright.sources.inputs import read_input
from tickwright.sources.scratch import materialize, create_scratch_folder


def _read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "minute_bars")


def spike_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's volume spike probability for each minute of the last day, training on earlier days."""
    raw = read_input(spark, data_dir, "raw_ticks")
    model_path = f"{create_scratch_folder(spark, 'spikes')}/model"
    return forecasts.forecast_spikes(
        volume_spikes(stage_ticks(raw)), get_last_load_time(raw).date(), model_path
    ).predictions


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the volume for each traded minute of the last day, training on earlier days."""
    fetched_bars = _read_minute_bars(spark, data_dir)
    model_path = f"{create_scratch_folder(spark, 'volume')}/model"
    return forecasts.forecast_volume(
        bars.get_traded_bars(fetched_bars), bars.last_bar_day(fetched_bars), model_path
    ).predictions


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a time-varying volatility model per symbol and forecast the next minute. Warn if a fit does not converge."""
    fits = materialize(
        volatility.forecast_volatility(
            bars.compute_log_returns(_read_minute_bars(spark, data_dir))
        )
    )
    report_findings(
        fits.filter(~F.col("is_settled")),
        "volatility fits that did not settle",
        F.col("symbol"),
    )
    return fits.drop("is_settled")


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by volatility and traded volume."""
    return clusters.cluster_symbols(
        bars.with_returns(_read_minute_bars(spark, data_dir))
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each minute with its market regime: calm, normal or turbulent."""
    return clusters.classify_market_regimes(
        bars.with_returns(_read_minute_bars(spark, data_dir))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loadings on the three common factors that explain the most variance in returns."""
    return factors.compute_factor_loadings(
        bars.compute_log_returns(_read_minute_bars(spark, data_dir))
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors across the market by return similarity."""
    return similarity.find_similar_symbols(
        bars.compute_log_returns(_read_minute_bars(spark, data_dir))
    )


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick by how anomalous its price change, volume, tick interval and ingest lag are for its symbol."""
    return anomalies.anomaly_scores(
        stage_ticks(read_input(spark, data_dir, "raw_ticks"))
    )
