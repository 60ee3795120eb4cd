"""Symbol clustering and market regime classification with k-means."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import DAY, micros
from tickwright.operators.joins import join_skewed
from tickwright.operators.market import MIN_RETURNS
from tickwright.operators.timeline import with_block_overlap
from tickwright.sources.scratch import materialize

log = logging.getLogger(__name__)

SYMBOL_CLASSES = 4
REGIMES = ("calm", "normal", "turbulent")
REGIME_SMOOTHING = timedelta(minutes=10)
# Cap absolute returns at this multiple of the symbol's median, so one bad tick does not trigger a turbulent regime.
MAX_RELATIVE_MOVE = 5.0
# Down-weight volume so that the regime is driven mainly by prices.
ACTIVITY_WEIGHT = 0.5

_SEEDS = range(5)
_MAX_ITERATIONS = 100
_NOISE = 1e-12


def with_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    count: int,
    weights: Sequence[float] = (),
) -> DataFrame:
    """Add a `cluster` column by fitting k-means with `count` clusters on the standardized features.

    Clusters are numbered in ascending order of their centroid's first feature. A fit that leaves a cluster empty or
    over half of the variance unexplained is retried with a different seed.
    """
    weights = weights or [1.0] * len(feature_cols)
    row_count, *moments = df.agg(
        F.count("*"),
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols]
    ).first()
    if not row_count:
        return df.withColumn("cluster", F.lit(0))
    scales = [
        weight / stddev if stddev > abs(mean) * _NOISE else 0.0
        for weight, (mean, stddev) in zip(weights, moments)
    ]
    scaled = [
        (F.col(name) - mean) * scale
        for name, (mean, _), scale in zip(feature_cols, moments, scales)
    ]
    points = df.withColumn("features", array_to_vector(F.array(*scaled)))
    total_sum_squares = sum(
        row_count * (stddev * scale) ** 2 for (_, stddev), scale in zip(moments, scales)
    )

    models = []
    for seed in _SEEDS:
        # The block solver fails when there are fewer distinct points than clusters.
        models.append(
            KMeans(
                k=count, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3, solver="row"
            ).fit(points)
        )
        summary = models[-1].summary
        all_nonempty = sum(size > 0 for size in summary.clusterSizes) == count
        if summary.trainingCost <= total_sum_squares * (
            0.5 if all_nonempty else _NOISE
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "the classes of %s were still moving after %d steps",
            ", ".join(feature_cols),
            _MAX_ITERATIONS,
        )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(points).select(
        *df.columns, cluster_ids[F.col("prediction")].alias("cluster")
    )


def cluster_symbols(bars: DataFrame, count: int = SYMBOL_CLASSES) -> DataFrame:
    """Cluster symbols by volatility and traded volume, given the output of `bars.with_returns`."""
    profiles = bars.groupBy("symbol").agg(
        F.count("log_return").alias("return_count"),
        F.log(F.sqrt(F.avg(F.col("log_return") ** 2))).alias("log_volatility"),
        F.log(F.avg(F.when(F.col("volume") > 0, F.col("volume")))).alias("log_volume"),
    )
    eligible = (
        profiles.filter(F.col("return_count") >= MIN_RETURNS)
        .drop("return_count")
        .dropna()
    )
    return with_clusters(materialize(eligible), ["log_volatility", "log_volume"], count)


def _rolling_mean(totals: Column) -> Column:
    day_window = Window.partitionBy("_block").orderBy(F.unix_micros("bar_timestamp"))
    trailing_window = day_window.rangeBetween(-micros(REGIME_SMOOTHING) + 1, 0)
    return F.try_divide(
        F.sum(totals["sum"]).over(trailing_window),
        F.sum(totals["count"]).over(trailing_window),
    )


def classify_market_regimes(bars: DataFrame) -> DataFrame:
    """Label every minute of `bars.with_returns` as calm, normal or turbulent.

    Each symbol is normalized against its own baseline, so the mix of symbols in a minute does not bias the label.
    `turbulence` is the mean normalized absolute return (baseline 1), and `activity` is the mean centered log volume
    (baseline 0). Both use a trailing ten-minute window, since a regime lasts longer than a bar.
    """
    bar_features = bars.select(
        "symbol",
        "bar_timestamp",
        F.abs("log_return").alias("move"),
        F.log("volume").alias("size"),
    )
    baselines = bar_features.groupBy("symbol").agg(
        F.percentile_approx(F.nullif("move", F.lit(0.0)), 0.5, 1000).alias(
            "usual_move"
        ),
        F.avg("size").alias("usual_size"),
    )
    relative_move = F.col("move") / F.col("usual_move")
    metrics = {
        "turbulence": F.when(
            relative_move > MAX_RELATIVE_MOVE, MAX_RELATIVE_MOVE
        ).otherwise(relative_move),
        "activity": F.col("size") - F.col("usual_size"),
    }
    totals = [
        F.struct(F.sum(value), F.count(value)).alias(name)
        for name, value in metrics.items()
    ]
    by_minute = join_skewed(bar_features, baselines, "symbol").groupBy("bar_timestamp")
    minute_totals = by_minute.agg(F.count("*").alias("symbol_count"), *totals)
    rolling_means = {
        name: _rolling_mean(F.col(name).cast("struct<sum double, count bigint>"))
        for name in metrics
    }
    with_overlap = with_block_overlap(
        minute_totals, "bar_timestamp", F.lit(micros(DAY)), micros(REGIME_SMOOTHING)
    )
    minute_means = (
        with_overlap.withColumns(rolling_means)
        .filter("_is_own")
        .select(*minute_totals.columns)
    )
    smoothed = materialize(minute_means.fillna({"turbulence": 1.0, "activity": 0.0}))
    regime_features = smoothed.withColumn("root_turbulence", F.sqrt("turbulence"))
    clustered = with_clusters(
        regime_features,
        ["root_turbulence", "activity"],
        len(REGIMES),
        [1.0, ACTIVITY_WEIGHT],
    )
    return clustered.select(
        *smoothed.columns, F.lit(list(REGIMES))[F.col("cluster")].alias("regime")
    )
