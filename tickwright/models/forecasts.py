"""Next-minute volume and volume spike forecasts, trained on earlier days."""

import logging
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import (
    MINUTE,
    at,
    floor_time,
    micros,
    micros_between,
    shift_time,
    floor_slot_number,
)
from tickwright.functions.numbers import floor_div
from tickwright.operators.bars import BAR_BLOCK_WIDTH
from tickwright.operators.timeline import with_running_aggregates
from tickwright.sources.scratch import materialize

log = logging.getLogger(__name__)

RECENT_BARS = (2, 5, 20, 60)
RUN_BARS = 10_000
# L2 regularization strength in pseudo-observations. It stabilizes small training sets and is negligible on large ones.
_PRIOR_EXAMPLES = 20
# Clipping bounds: larger ratios add no signal about the next minute, and larger exponents risk overflowing a double.
_MAX_RATIO = 4.0
_MAX_EXPONENT = 700.0


class Forecast(NamedTuple):
    """Test set predictions, with the mean squared errors of the model and a naive baseline on that set."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _split_train_test(
    examples: DataFrame, minute: str, test_start_date: date
) -> tuple[DataFrame, DataFrame]:
    dataset = materialize(examples).withColumn("features", array_to_vector("features"))
    is_train = F.col(minute) < at(datetime.combine(test_start_date, time.min))
    return dataset.filter(is_train), dataset.filter(~is_train)


def _fit_save_and_predict(
    train_df: DataFrame, size: int, test_df: DataFrame, model_path: str
) -> DataFrame:
    """Fit a linear regression in one pass, save it, and use the reloaded model to add `prediction` to the test set."""
    LinearRegression(solver="normal", regParam=_PRIOR_EXAMPLES / size).fit(
        train_df
    ).save(model_path)
    return LinearRegressionModel.load(model_path).transform(test_df)


def _evaluate_forecast(
    name: str, predictions: DataFrame, model_residual: Column, baseline_residual: Column
) -> Forecast:
    errors = predictions.agg(
        F.avg(model_residual**2), F.avg(baseline_residual**2)
    ).first()
    log.info("%s: mean squared error %s, baseline %s", name, *errors)
    return Forecast(predictions, *errors)


def build_spike_examples(flagged_ticks: DataFrame) -> DataFrame:
    """Build an example per symbol and minute from `volume_spikes` rows, with `features` from the previous minute.

    Both minutes must have ticks. The same volume is sampled repeatedly until the next bar arrives, so the last tick
    of a minute is the most informative.
    """
    spike = F.col("is_volume_spike").cast("double")
    event_time = F.col("event_timestamp")
    last_tick = F.max(F.struct(event_time, "id", spike.alias("spike"), "spike_ratio"))
    minute_fraction = micros_between(
        floor_time(F.max(event_time), MINUTE), F.max(event_time)
    ) / micros(MINUTE)
    features = {
        "last_spike": last_tick["spike"],
        "last_ratio": _clamp(last_tick["spike_ratio"].cast("double"), 0.0, _MAX_RATIO),
        "late_spike": last_tick["spike"] * minute_fraction,
        "spike_share": F.avg(spike),
    }
    minute_stats = flagged_ticks.groupBy(
        "symbol", floor_time(event_time, MINUTE).alias("minute")
    ).agg(
        F.max(spike).alias("label"),
        *[value.alias(name) for name, value in features.items()],
    )
    # Each minute provides the label for its own example and the features for the next minute's example.
    is_label_minute = F.col("minute") == F.col("minute_start")
    examples = (
        minute_stats.withColumn(
            "minute_start", F.explode(F.array("minute", shift_time("minute", MINUTE)))
        )
        .groupBy("symbol", "minute_start")
        .agg(
            F.max(F.when(is_label_minute, F.col("label"))).alias("label"),
            F.array(
                *[F.max(F.when(~is_label_minute, F.col(name))) for name in features]
            ).alias("features"),
            F.count("*").alias("minutes"),
        )
    )
    return examples.filter(F.col("minutes") == 2).drop("minutes")


def forecast_spikes(
    flagged_ticks: DataFrame, test_start_date: date, model_path: str
) -> Forecast:
    """Predict spike probability per symbol and minute from `test_start_date` on, by regression on the previous minute.

    The model is saved to `model_path`, which must not exist. The baseline always predicts the training spike rate.
    """
    train_df, test_df = _split_train_test(
        build_spike_examples(flagged_ticks), "minute_start", test_start_date
    )
    train_size, base_rate = train_df.agg(F.count("*"), F.avg("label")).first()
    probability = F.lit(0.5)
    if train_size:
        test_df = _fit_save_and_predict(train_df, train_size, test_df, model_path)
        probability = _clamp(F.col("prediction"), 0.0, 1.0)
    predictions = test_df.select(
        "symbol",
        "minute_start",
        (F.col("label") > 0).alias("has_spike"),
        probability.alias("probability"),
    )
    label = F.col("has_spike").cast("double")
    return _evaluate_forecast(
        "spike forecast",
        predictions,
        F.col("probability") - label,
        F.lit(base_rate) - label,
    )


def build_volume_examples(traded_bars: DataFrame) -> DataFrame:
    """Build an example for every traded bar except each symbol's first.

    Log volumes in `label` and `features` are expressed as differences from the previous bar's log volume.
    """
    log_volume = F.log("volume")
    prev_log_volume = F.log("previous_volume")
    block = floor_slot_number("bar_timestamp", BAR_BLOCK_WIDTH)
    aggregates = {
        "previous": (F.max, F.struct("bar_timestamp", "volume")),
        "earlier_total": (F.sum, log_volume),
        "earlier_bars": (F.sum, F.lit(1)),
    }
    bars = traded_bars.select("symbol", "bar_timestamp", "volume")
    history = with_running_aggregates(
        bars, ["symbol"], block, ["bar_timestamp"], aggregates, include_self=False
    )
    # Partition into chunks of consecutive bars, each overlapping the previous by the longest moving average window.
    bar_index = F.coalesce("earlier_bars", F.lit(0))
    chunk_ids = F.sequence(
        *[floor_div(bar_index + offset, RUN_BARS) for offset in (0, max(RECENT_BARS))]
    )
    history = history.select("*", F.posexplode(chunk_ids).alias("copy", "run"))
    chunk_window = Window.partitionBy("symbol", "run").orderBy("bar_timestamp")
    means = [
        F.coalesce(
            F.avg(log_volume).over(chunk_window.rowsBetween(-lookback, -1)),
            prev_log_volume,
        )
        for lookback in RECENT_BARS
    ]
    means.append(F.col("earlier_total") / F.col("earlier_bars"))
    # After a long gap, the long-run mean is more predictive than the most recent bars.
    gap_hours = F.least(
        micros_between("previous.bar_timestamp", "bar_timestamp") / micros(60 * MINUTE),
        F.lit(1.0),
    )
    deltas = [mean - prev_log_volume for mean in means]
    return (
        history.withColumn("previous_volume", F.col("previous.volume"))
        .withColumns(
            {
                "label": log_volume - prev_log_volume,
                "features": F.array(*deltas, gap_hours, gap_hours * deltas[-1]),
            }
        )
        .filter((F.col("copy") == 0) & F.col("previous_volume").isNotNull())
        .select(*bars.columns, "previous_volume", "label", "features")
    )


def forecast_volume(
    traded_bars: DataFrame, test_start_date: date, model_path: str
) -> Forecast:
    """Predict each traded bar's volume from `test_start_date` on, by linear regression on the symbol's past log volumes.

    The model is saved to `model_path`, which must not exist. The baseline predicts the previous bar's volume.
    """
    train_df, test_df = _split_train_test(
        build_volume_examples(traded_bars), "bar_timestamp", test_start_date
    )
    predicted_volume = F.col("previous_volume")
    if train_size := train_df.count():
        test_df = _fit_save_and_predict(train_df, train_size, test_df, model_path)
        predicted_volume = F.exp(
            _clamp(
                F.log("previous_volume") + F.col("prediction"),
                -_MAX_EXPONENT,
                _MAX_EXPONENT,
            )
        )
    predictions = test_df.select(
        "symbol",
        "bar_timestamp",
        "volume",
        "previous_volume",
        predicted_volume.alias("predicted_volume"),
    )
    residuals = [
        F.log(column) - F.log("volume")
        for column in ("predicted_volume", "previous_volume")
    ]
    return _evaluate_forecast("volume forecast", predictions, *residuals)
