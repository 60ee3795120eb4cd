"""Validate the models against brute-force results, synthetic data with known structure and held-out days."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    bar_rows,
    make_df,
    minutes,
    money,
    collect_rows,
    run_sql,
    make_watchlists_df,
    when,
)
from tickwright import schemas
from tickwright.functions.clock import at
from tickwright.models import anomalies, clusters, factors, forecasts, similarity
from tickwright.operators import bars, correlations
from tickwright.operators.rolling import volume_spikes
from tickwright.operators.ticks import stage_ticks
from tickwright.operators.watchlists import explode_members
from tickwright.queries import common_sql, learning, market, marts
from tickwright.sources.inputs import read_input

LAST_SAMPLE_DAY = date(2025, 2, 4)


def return_matrix(data_dir, min_returns=30):
    """Build a minute-by-symbol matrix of log returns, with NaN for missing values."""
    returns = run_sql(
        data_dir, f"WITH {common_sql.RETURNS_CTE} FROM returns"
    ).to_pandas()
    return returns.pivot(
        index="bar_timestamp", columns="symbol", values="log_return"
    ).dropna(axis=1, thresh=min_returns)


def make_synthetic_market(spark, symbols, sectors, length):
    """Generate returns driven by one sector factor per symbol, as a Spark DataFrame and a pandas matrix."""
    rng = np.random.default_rng(6)
    returns = rng.normal(size=(length, sectors))[:, np.arange(symbols) % sectors]
    returns += rng.normal(size=(length, symbols))
    matrix = pd.DataFrame(returns / 100, columns=[f"S{i:03d}" for i in range(symbols)])
    rows = [
        (symbol, when("23:00") + minutes(step), value)
        for symbol in matrix
        for step, value in enumerate(matrix[symbol])
    ]
    return (
        make_df(
            spark, rows, "symbol string, bar_timestamp timestamp, log_return double"
        ),
        matrix,
    )


def assert_neighbors(actual, matrix, min_recall):
    vectors = matrix.fillna(0).loc[:, lambda df: df.any()]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=0)
    cosines, hits = unit_vectors.T @ unit_vectors, 0
    assert sorted(set(actual.symbol)) == sorted(vectors)
    for symbol, neighbors in actual.sort_values("rank").groupby("symbol"):
        similarities = cosines[symbol].drop(symbol)
        assert list(neighbors["rank"]) == [1, 2, 3, 4, 5]
        assert (
            neighbors.neighbor.is_unique
            and neighbors.similarity.is_monotonic_decreasing
        )
        np.testing.assert_allclose(
            neighbors.similarity, similarities[neighbors.neighbor], atol=1e-12
        )
        hits += (neighbors.similarity >= similarities.nlargest(5).min() - 1e-12).sum()
    assert hits >= min_recall * len(actual)


def test_similarity_has_full_recall_on_short_history(spark, data_dir):
    assert_neighbors(
        learning.approx_similar_symbols(spark, data_dir).toPandas(),
        return_matrix(data_dir),
        1,
    )


def test_similarity_is_independent_of_tile_size(spark, awkward_dir):
    actual_df = similarity.find_similar_symbols(
        bars.compute_log_returns(read_input(spark, awkward_dir, "minute_bars")),
        tile_symbols=1,
    )
    assert_neighbors(actual_df.toPandas(), return_matrix(awkward_dir), 1)


@pytest.mark.parametrize("symbols", [1, 2])
def test_symbol_count_limits_neighbors_factors_and_clusters(spark, symbols):
    returns_df, _ = make_synthetic_market(spark, symbols, sectors=1, length=40)
    assert similarity.find_similar_symbols(returns_df).count() == symbols * (
        symbols - 1
    )
    assert factors.compute_factor_loadings(returns_df).count() == symbols * symbols
    clusters_df = clusters.cluster_symbols(returns_df.withColumn("volume", F.lit(1.0)))
    assert sorted(collect_rows(clusters_df, "cluster")) == [
        (cluster_id,) for cluster_id in range(symbols)
    ]


def test_similarity_has_full_recall_when_sectors_span_tiles(spark):
    returns_df, matrix = make_synthetic_market(
        spark, symbols=160, sectors=10, length=600
    )
    assert_neighbors(
        similarity.find_similar_symbols(returns_df, tile_symbols=40).toPandas(),
        matrix,
        1,
    )


@pytest.mark.parametrize("loading", [1, 0], ids=["large sectors", "no structure"])
def test_similarity_has_full_recall_on_long_history(spark, tmp_path, loading):
    rng = np.random.default_rng(7)
    symbols = 120
    length = 20_000
    returns = loading * rng.normal(size=(length, 2))[
        :, np.arange(symbols) % 2
    ] + rng.normal(size=(length, symbols))
    timestamps = pd.date_range(
        "2025-01-01",
        periods=length,
        freq="min",
        tz="UTC",
        unit="us",
        name="bar_timestamp",
    )
    matrix = pd.DataFrame(
        returns / 100, timestamps, [f"S{i:03d}" for i in range(symbols)]
    )
    path = str(tmp_path / "returns.parquet")
    matrix.reset_index().melt(
        "bar_timestamp", var_name="symbol", value_name="log_return"
    ).to_parquet(path)
    actual = similarity.find_similar_symbols(
        spark.read.parquet(path), tile_symbols=50
    ).toPandas()
    assert len(actual) == 5 * symbols
    assert_neighbors(actual, matrix, 1)


def test_similarity_has_full_recall_on_uncorrelated_returns(spark):
    returns_df, matrix = make_synthetic_market(
        spark, symbols=150, sectors=150, length=300
    )
    assert_neighbors(
        similarity.find_similar_symbols(returns_df, tile_symbols=40).toPandas(),
        matrix,
        1,
    )


def assert_factors(actual, matrix):
    loadings = actual.pivot(index="symbol", columns="factor", values="loading")
    assert sorted(loadings.index) == sorted(matrix)
    assert dict(zip(actual.symbol, actual.return_count)) == matrix.count().to_dict()
    returns = matrix.fillna(0)
    sums_of_squares = ((returns @ loadings) ** 2).sum()
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-8)
    np.testing.assert_allclose(
        actual.explained_share,
        sums_of_squares[actual.factor] / (returns**2).sum().sum(),
        atol=1e-9,
    )
    assert actual.sort_values("factor").explained_share.is_monotonic_decreasing
    assert (
        sums_of_squares.sum()
        >= 0.99 * (np.linalg.svd(returns, compute_uv=False)[:3] ** 2).sum()
    )


def test_factors_maximize_explained_share(spark, data_dir):
    assert_factors(
        learning.return_factors(spark, data_dir).toPandas(), return_matrix(data_dir)
    )


def test_factors_across_multiple_tiles(spark):
    returns_df, matrix = make_synthetic_market(spark, symbols=90, sectors=4, length=100)
    assert_factors(
        factors.compute_factor_loadings(returns_df, tile_symbols=32).toPandas(), matrix
    )


def test_factors_stay_orthonormal_when_only_one_symbol_has_nonzero_returns(spark):
    returns_df, matrix = make_synthetic_market(spark, symbols=20, sectors=1, length=40)
    matrix.iloc[:, 1:] = 0.0
    rank_one_df = returns_df.withColumn(
        "log_return",
        F.when(F.col("symbol") == "S000", F.col("log_return")).otherwise(0.0),
    )
    assert_factors(factors.compute_factor_loadings(rank_one_df).toPandas(), matrix)


def test_correlations_are_independent_of_tile_size(spark, awkward_dir):
    members_df = explode_members(read_input(spark, awkward_dir, "watchlists"))
    raw_bars_df = read_input(spark, awkward_dir, "minute_bars")
    actual_df = correlations.compute_watchlist_correlations(
        members_df, bars.compute_log_returns(raw_bars_df), tile_symbols=3
    )
    assert_same_rows(
        actual_df.toArrow(), run_sql(awkward_dir, market.WATCHLIST_CORRELATIONS_SQL)
    )


def test_correlations_cover_only_pairs_sharing_a_watchlist(spark):
    returns_df, matrix = make_synthetic_market(spark, symbols=300, sectors=3, length=90)
    rng = np.random.default_rng(10)
    watchlists = [
        sorted(rng.choice(matrix.columns, size, replace=False))
        for size in (2, 5, 5, 30, 150)
    ]
    actual_df = correlations.compute_watchlist_correlations(
        explode_members(make_watchlists_df(spark, *map(",".join, watchlists))),
        returns_df,
    )
    corr_matrix = matrix.corr()
    expected = {
        pair: corr_matrix.at[pair]
        for symbols in watchlists
        for pair in combinations(symbols, 2)
    }
    assert {row[:2]: row[3] for row in collect_rows(actual_df)} == pytest.approx(
        expected, abs=1e-12
    )


def garch(returns, alpha, beta):
    mean_square = np.mean(returns**2)
    variance = mean_square + 0 * alpha
    log_likelihood = 0
    for value in returns:
        log_likelihood -= (np.log(variance) + value**2 / variance) / 2
        variance = (1 - alpha - beta) * mean_square + alpha * value**2 + beta * variance
    return mean_square, log_likelihood, np.sqrt(variance)


def test_garch_fit_likelihood_is_near_grid_search_optimum(spark, data_dir):
    persistence, alpha_share = np.meshgrid(
        1 - np.geomspace(0.001, 1, 70), np.r_[np.geomspace(1e-5, 0.1, 40), 0:1:50j]
    )
    matrix = return_matrix(data_dir, 100).loc[:, lambda df: df.any()]
    actual = collect_rows(learning.volatility_forecast(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(matrix)
    for symbol, count, mean_square, alpha, beta, log_likelihood, volatility in actual:
        returns = matrix[symbol].dropna().to_numpy()
        assert count == len(returns) and min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert (mean_square, log_likelihood, volatility) == pytest.approx(
            garch(returns, alpha, beta), rel=1e-9
        )
        assert (
            log_likelihood
            >= garch(
                returns, persistence * alpha_share, persistence * (1 - alpha_share)
            )[1].max()
            - 0.25
        )


def test_symbol_clusters_are_compact_and_converged(spark, data_dir):
    actual = (
        learning.symbol_clusters(spark, data_dir)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    matrix = return_matrix(data_dir).loc[:, lambda df: df.any()]
    traded_bars = run_sql(
        data_dir, f"WITH {common_sql.BARS_CTE} FROM bars WHERE volume > 0"
    ).to_pandas()
    assert list(actual.index) == sorted(set(matrix) & set(traded_bars.symbol)) and set(
        actual.cluster
    ) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        actual.log_volume,
        np.log(traded_bars.groupby("symbol").volume.mean())[actual.index],
    )
    np.testing.assert_allclose(
        actual.log_volatility, np.log((matrix**2).mean())[actual.index] / 2
    )
    features = actual[["log_volatility", "log_volume"]]
    points = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (points.to_numpy()[:, None] - points.groupby(actual.cluster).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == actual.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(actual)), actual.cluster].sum()
        <= (points**2).sum().sum() / 2
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    points_df = make_df(
        spark, [(0.1, 7.0), (0.1, 7.0), (0.3, 7.0)], "x double, y double"
    )
    assert sorted(
        collect_rows(clusters.with_clusters(points_df, ["x", "y"], 4), "cluster")
    ) == [(0,), (0,), (1,)]


def test_four_distinct_points_form_four_clusters_despite_imbalance(spark):
    points_df = make_df(
        spark,
        [(0.0, 0.0)] * 300 + [(1e-4, 0.0), (0.0, 1e-4), (50.0, 50.0)],
        "x double, y double",
    )
    cluster_sizes = Counter(
        collect_rows(clusters.with_clusters(points_df, ["x", "y"], 4), "cluster")
    )
    assert sorted(cluster_sizes.values()) == [1, 1, 1, 300]


def test_regime_classification_recovers_synthetic_regimes(spark):
    rng = np.random.default_rng(7)
    true_regimes = np.repeat([1, 0, 2, 1], 150)
    scale = np.array([0.25, 1, 4])[true_regimes]
    rows = []
    for i in range(8):
        closes = 100 * np.exp(np.cumsum(rng.normal(size=600) * scale * (i + 1) / 1000))
        rows += bar_rows(
            f"S{i}", zip(closes, closes, 10**i * scale * rng.lognormal(size=600))
        )
    regimes_df = clusters.classify_market_regimes(
        bars.with_returns(make_df(spark, rows, schemas.MINUTE_BARS))
    )
    actual = [
        regime
        for (regime,) in collect_rows(regimes_df.orderBy("bar_timestamp"), "regime")
    ]
    assert np.mean(np.array(clusters.REGIMES)[true_regimes] == actual) > 0.93


def test_every_minute_gets_one_regime(spark, data_dir):
    actual = learning.market_regimes(spark, data_dir).toArrow()
    expected_minutes = run_sql(
        data_dir, "SELECT DISTINCT bar_timestamp FROM minute_bars"
    )
    assert_same_rows(actual.select(["bar_timestamp"]), expected_minutes)
    assert (
        tuple(
            actual.to_pandas().groupby("regime").turbulence.mean().sort_values().index
        )
        == clusters.REGIMES
    )


def test_injected_anomalies_are_flagged_with_main_cause(spark):
    rng = np.random.default_rng(8)
    rows = []
    timestamp = when("10:00")
    for tick_id in range(1000):
        timestamp += timedelta(seconds=rng.uniform(9, 11) + 900 * (tick_id == 300))
        price = 100 + rng.normal(0, 0.05) + 20 * (tick_id >= 100)
        volume = int(rng.lognormal(7, 0.4)) * (10_000 if tick_id == 200 else 1)
        delay = timedelta(seconds=rng.uniform(1, 2) + 86_400 * (tick_id == 400))
        rows.append((tick_id, "A", money(price), volume, timestamp, timestamp + delay))
        rows.append((-1 - tick_id, "STILL", money(0), 0, timestamp, timestamp))
    scored_df = anomalies.anomaly_scores(make_df(spark, rows, schemas.RAW_TICKS))
    assert scored_df.where(F.col("anomaly_score").between(0, 1e9)).count() == len(rows)
    causes = dict(collect_rows(scored_df.where("is_anomaly"), "id", "main_cause"))
    assert causes == {
        100: "price_move",
        200: "volume",
        300: "spacing",
        -301: "spacing",
        400: "load_delay",
    }


def test_every_tick_gets_a_finite_anomaly_score(spark, data_dir):
    scored = learning.tick_anomaly_scores(spark, data_dir).toArrow()
    assert sorted(scored["id"].to_pylist()) == sorted(
        run_sql(data_dir, "FROM raw_ticks")["id"].to_pylist()
    )
    assert np.isfinite(scored["anomaly_score"].to_numpy()).all()


def test_spike_forecast_beats_base_rate_on_holdout_day(spark, data_dir):
    sql = f"""
    SELECT symbol, {common_sql.floor_time("event_timestamp", common_sql.MINUTE)} AS minute_start,
        bool_or(is_volume_spike) AS has_spike,
        epoch_us(minute_start) // {common_sql.DAY} < {common_sql.AS_OF} // {common_sql.DAY} AS trains
    FROM ({marts.VOLUME_SPIKES_SQL}) GROUP BY symbol, minute_start
    QUALIFY lag(minute_start) OVER (PARTITION BY symbol ORDER BY minute_start) = minute_start - INTERVAL 1 MINUTE"""
    examples = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    actual = collect_rows(learning.spike_forecast(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        row[:3] for row in examples if not row[3]
    )
    labels, probabilities = np.array([row[2:] for row in actual], float).T
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if len(actual) >= 1000:
        base_rate = np.mean([row[2] for row in examples if row[3]])
        assert np.mean((probabilities - labels) ** 2) <= 0.9 * np.mean(
            (base_rate - labels) ** 2
        )


def test_volume_forecast_beats_naive_baseline_on_holdout_day(spark, data_dir):
    sql = f"""
    WITH {common_sql.BARS_CTE}
    SELECT symbol, bar_timestamp, volume,
        lag(volume) OVER (PARTITION BY symbol ORDER BY bar_timestamp) AS previous_volume
    FROM bars WHERE volume > 0 QUALIFY previous_volume IS NOT NULL AND bar_date = (SELECT max(bar_date) FROM bars)"""
    predictions = learning.volume_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        predictions.drop_columns("predicted_volume"), run_sql(data_dir, sql)
    )
    actual, previous, predicted = (
        np.log(column.to_numpy()) for column in predictions.columns[2:]
    )
    assert np.mean((predicted - actual) ** 2) <= 0.9 * np.mean((previous - actual) ** 2)


def test_spike_forecast_has_no_lookahead_bias(spark, sample_dir, tmp_path):
    ticks_df = stage_ticks(read_input(spark, sample_dir, "raw_ticks"))
    cutoff = at(when("2025-02-04 15:30"))
    is_before_cutoff = F.col("event_timestamp") < cutoff
    altered_df = ticks_df.withColumn(
        "volume", F.when(is_before_cutoff, F.col("volume")).otherwise(F.col("id") % 7)
    )
    prediction_dfs = [
        forecasts.forecast_spikes(
            volume_spikes(df), LAST_SAMPLE_DAY, str(tmp_path / name)
        ).predictions
        for name, df in {"real": ticks_df, "altered": altered_df}.items()
    ]
    assert_same_rows(
        *[
            df.where(F.col("minute_start") <= cutoff).drop("has_spike").toArrow()
            for df in prediction_dfs
        ]
    )
    assert (tmp_path / "real" / "metadata").exists()


def test_volume_forecast_has_no_lookahead_bias(spark, sample_dir, tmp_path):
    traded_df = bars.get_traded_bars(read_input(spark, sample_dir, "minute_bars"))
    cutoff = at(when("2025-02-04 15:30"))
    altered_df = traded_df.withColumn(
        "volume",
        F.when(F.col("bar_timestamp") < cutoff, F.col("volume")).otherwise(1.0),
    )
    prediction_dfs = [
        forecasts.forecast_volume(df, LAST_SAMPLE_DAY, str(tmp_path / name)).predictions
        for name, df in {"real": traded_df, "altered": altered_df}.items()
    ]
    assert_same_rows(
        *[
            df.where(F.col("bar_timestamp") <= cutoff).drop("volume").toArrow()
            for df in prediction_dfs
        ]
    )


def test_volume_features_are_independent_of_partition_boundaries(spark, monkeypatch):
    def compute_features(start):
        rows = bar_rows(
            "A", [(1, 1, 1 + step * 37 % 101) for step in range(200)], start
        )
        examples_df = forecasts.build_volume_examples(
            bars.get_traded_bars(make_df(spark, rows, schemas.MINUTE_BARS))
        )
        return collect_rows(examples_df.orderBy("bar_timestamp"), "features")

    expected = compute_features("2025-01-29 22:30")
    monkeypatch.setattr(forecasts, "RUN_BARS", 25)
    np.testing.assert_allclose(
        compute_features("2025-01-28 22:30"), expected, atol=1e-12
    )


def test_volume_model_beats_baseline_with_small_training_set(spark, tmp_path):
    rng, rows = np.random.default_rng(11), []
    for start, length in [("2025-02-02 10:00", 25), ("2025-02-03 10:00", 600)]:
        volumes = np.exp(
            7 + np.cumsum(rng.normal(0, 0.15, length)) + rng.normal(0, 0.4, length)
        )
        rows += bar_rows("A", [(1, 1, volume) for volume in volumes], start)
    traded_df = bars.get_traded_bars(make_df(spark, rows, schemas.MINUTE_BARS))
    forecast = forecasts.forecast_volume(
        traded_df, date(2025, 2, 3), str(tmp_path / "model")
    )
    assert forecast.model_error < forecast.baseline_error


def test_forecasts_fall_back_to_baseline_without_training_data(
    spark, awkward_dir, tmp_path
):
    ticks_df = stage_ticks(read_input(spark, awkward_dir, "raw_ticks"))
    raw_bars_df = read_input(spark, awkward_dir, "minute_bars")
    spike_forecast = forecasts.forecast_spikes(
        volume_spikes(ticks_df), date(2000, 1, 1), str(tmp_path / "spikes")
    )
    assert set(collect_rows(spike_forecast.predictions, "probability")) == {(0.5,)}
    volume_forecast = forecasts.forecast_volume(
        bars.get_traded_bars(raw_bars_df), date(2000, 1, 1), str(tmp_path / "volumes")
    )
    assert volume_forecast.model_error == volume_forecast.baseline_error > 0
