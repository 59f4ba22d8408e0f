"""Day-ahead hourly temperature forecasts for each device."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.temperature import NOMINAL_MAX, NOMINAL_MIN
from thermotide.functions.time import HOUR, epoch_seconds, in_day_range
from thermotide.operators.readings import compute_hourly_means
from thermotide.scratch import write_table

# Shrinks the daily amplitude toward zero for devices that only report at the same few hours.
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class Forecast:
    """Saved tables of hourly forecasts and the mean absolute errors of the model and baseline."""

    hours: DataFrame
    errors: DataFrame


def forecast_day(
    readings: DataFrame,
    day: date,
    history_days: int = 7,
    min_hours: int = 48,
    half_life_hours: float = 24,
) -> DataFrame:
    """Forecast the 24 hourly means of `day` using only the preceding `history_days`.

    Each forecast is the device's daily seasonal component plus an exponentially weighted level
    with a half-life of `half_life_hours`. The output also includes a baseline (the device's
    unweighted mean) and the actual hourly means.
    """
    first_hour = epoch_seconds(day) // HOUR
    history = readings.filter(
        in_day_range("reading_time", day - timedelta(history_days), history_days)
    )
    angle = F.pmod("hour", 24) * (2 * math.pi / 24)
    fourier_terms = {"s": F.sin(angle), "c": F.cos(angle)}
    weight = F.pow(0.5, (first_hour - F.col("hour")) / half_life_hours)
    moments = [
        "count(*) AS hours",
        "avg(mean) AS baseline_temperature",
        f"var_pop(s) + {_RIDGE_PENALTY} AS ss",
        f"var_pop(c) + {_RIDGE_PENALTY} AS cc",
        "covar_pop(s, c) AS sc",
        "covar_pop(s, mean) AS st",
        "covar_pop(c, mean) AS ct",
        *(f"sum(weight * {v}) / sum(weight) AS recent_{v}" for v in ("mean", "s", "c")),
    ]
    models = (
        compute_hourly_means(history)
        .withColumns({**fourier_terms, "weight": weight})
        .groupBy("device_id")
        .agg(*map(F.expr, moments))
        .filter(F.col("hours") >= min_hours)
        .selectExpr(
            "*",
            "(st * cc - ct * sc) / (ss * cc - sc * sc) AS a",
            "(ct * ss - st * sc) / (ss * cc - sc * sc) AS b",
        )
    )
    prediction = F.round(
        F.expr("recent_mean + a * (s - recent_s) + b * (c - recent_c)"), 4
    )
    clamped_prediction = F.least(
        F.greatest(prediction, F.lit(NOMINAL_MIN)), F.lit(NOMINAL_MAX)
    )
    actuals = compute_hourly_means(readings.filter(in_day_range("reading_time", day)))
    return (
        models.selectExpr(
            "*", f"explode(sequence({first_hour}L, {first_hour + 23}L)) AS hour"
        )
        .withColumns(fourier_terms)
        .join(actuals, ["device_id", "hour"], "left")
        .select(
            "device_id",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            clamped_prediction.alias("forecast_temperature"),
            F.col("mean").alias("actual_temperature"),
            "baseline_temperature",
        )
    )


def run_forecast(readings: DataFrame, day: date, output_dir: str) -> Forecast:
    """Write the forecasts for `day` and their error metrics to `output_dir`."""
    forecasts = write_table(forecast_day(readings, day), f"{output_dir}/forecasts")
    errors = forecasts.selectExpr(
        "count(actual_temperature) AS scored_hours",
        "avg(abs(forecast_temperature - actual_temperature)) AS forecast_error",
        "avg(abs(baseline_temperature - actual_temperature)) AS baseline_error",
    )
    return Forecast(forecasts, write_table(errors, f"{output_dir}/errors"))
