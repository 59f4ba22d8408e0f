"""Least-squares fit of each device's temperature level, drift and daily amplitude."""

import math
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.time import DAY, epoch_seconds, hour_of_day, in_day_range
from thermotide.operators.readings import select_nominal_readings

_ALL_HOURS_MASK = 2**24 - 1

# Regression variables: days since the origin (d), daily sine (s) and cosine (c), temperature (t).
_VARIABLES = "dsct"


def fit_daily_cycle(
    readings: DataFrame, origin: date, since: date, until: date
) -> DataFrame:
    """Fit `level + drift_per_day * d + a sin(2 pi d) + b cos(2 pi d)`, `d` in days from `origin`.

    Uses nominal readings in [`since`, `until`). A device needs data on at least three days and in
    all 24 hours of the day, or drift cannot be separated from the daily cycle. One aggregation
    computes the means and covariances, then column expressions solve the normal equations.
    """
    elapsed_days = (F.unix_seconds("reading_time") - epoch_seconds(origin)) / DAY
    observations = select_nominal_readings(
        readings.filter(in_day_range("reading_time", since, (until - since).days))
    ).select(
        "device_id",
        elapsed_days.alias("d"),
        F.sin(2 * math.pi * elapsed_days).alias("s"),
        F.cos(2 * math.pi * elapsed_days).alias("c"),
        F.col("temperature").cast("double").alias("t"),
        F.floor(elapsed_days).alias("day"),
        hour_of_day("reading_time").alias("hour"),
    )
    moments = [
        "count(*) AS readings",
        "bit_or(shiftleft(1, hour)) AS hours",
        # The sum of (day - first) * (last - day) is positive only with three or more distinct days.
        "(min(day) + max(day)) * sum(day) - sum(day * day) - count(*) * min(day) * max(day)"
        " AS middle",
        *(f"avg({v}) AS mean_{v}" for v in _VARIABLES),
        *(
            f"covar_pop({v}, {w}) AS {v}{w}"
            for v, w in combinations_with_replacement(_VARIABLES, 2)
        ),
    ]
    detrended_covariances = {
        f"{v}{w}": F.expr(f"{v}{w} - d{v} * d{w} / dd")
        for v, w in combinations_with_replacement("sct", 2)
    }
    return (
        observations.groupBy("device_id")
        .agg(*map(F.expr, moments))
        .filter(f"middle > 0 AND hours = {_ALL_HOURS_MASK}")
        .withColumns(detrended_covariances)
        .selectExpr(
            "*",
            "(st * cc - ct * sc) / (ss * cc - sc * sc) AS a",
            "(ct * ss - st * sc) / (ss * cc - sc * sc) AS b",
        )
        .selectExpr("*", "(dt - a * ds - b * dc) / dd AS drift_per_day")
        .selectExpr(
            "device_id",
            "readings",
            "mean_t - drift_per_day * mean_d - a * mean_s - b * mean_c AS level",
            "drift_per_day",
            "hypot(a, b) AS amplitude",
            "sqrt(greatest(tt - a * st - b * ct, 0)) AS rmse",
        )
    )
