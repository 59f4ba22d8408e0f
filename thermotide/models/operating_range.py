"""Estimate each device's normal temperature range by iterative sigma clipping."""

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.shipping import runs_in_tasks
from thermotide.operators.joins import join_lookup
from thermotide.operators.readings import (
    select_measured_readings,
    compute_temperature_histogram,
)
from thermotide.scratch import materialize

_CLIPPING_COLUMNS = ["kept", "kept_sum", "passes", "low", "high"]


def compute_operating_range(
    readings: DataFrame, deviations: int = 3, max_values_in_task: int = 20_000
) -> DataFrame:
    """Iteratively drop values more than `deviations` standard deviations from the mean.

    Uses exact integer arithmetic on histograms, so values on the boundary are retained. A device
    with at most `max_values_in_task` distinct values is clipped in a single task. Larger histograms
    are clipped by repeated distributed aggregations and are never collected into one task.
    """
    histogram = materialize(
        compute_temperature_histogram(select_measured_readings(readings)), "histogram"
    )
    devices = histogram.groupBy("device_id").agg(
        (F.count("*") > max_values_in_task).alias("is_wide"),
        F.sum("weight").alias("total"),
    )
    high_cardinality_devices = devices.where("is_wide").select("device_id", "total")
    results = [
        _sigma_clip_in_tasks(
            histogram.join(high_cardinality_devices, "device_id", "anti"), deviations
        ),
        *_sigma_clip_distributed(histogram, high_cardinality_devices, deviations),
    ]
    return reduce(DataFrame.unionByName, results).selectExpr(
        "device_id",
        "kept AS kept_readings",
        "total - kept AS dropped_readings",
        "passes AS rounds",
        "low AS min_temperature",
        "high AS max_temperature",
        "kept_sum / kept AS mean_temperature",
    )


@runs_in_tasks
def _compute_clip_bounds(
    count: int, total: int, squares: int, deviations: int
) -> tuple[int, int]:
    """Return the min and max integers within `deviations` standard deviations of the mean."""
    scaled_margin = isqrt(deviations**2 * (count * squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


@runs_in_tasks
def _sigma_clip(values: list[int], weights: list[int], deviations: int) -> tuple:
    """Compute one device's `_CLIPPING_COLUMNS`. Inliers are always a slice of the sorted values."""
    prefix_sums = [
        [0, *accumulate(w * v**power for v, w in zip(values, weights))]
        for power in range(3)
    ]
    start, stop, iterations = 0, len(values), 0
    while True:
        count, total, squares = (sums[stop] - sums[start] for sums in prefix_sums)
        low, high = _compute_clip_bounds(count, total, squares, deviations)
        if low <= values[start] and values[stop - 1] <= high:
            return count, float(total), iterations, values[start], values[stop - 1]
        start, stop = bisect_left(values, low, start, stop), bisect_right(
            values, high, start, stop
        )
        iterations += 1


def _sigma_clip_in_tasks(histogram: DataFrame, deviations: int) -> DataFrame:
    @F.pandas_udf("kept bigint, kept_sum double, passes int, low int, high int")
    def sigma_clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        rows = [
            _sigma_clip(v.tolist(), w.tolist(), deviations)
            for v, w in zip(values, weights)
        ]
        return pd.DataFrame(rows, columns=_CLIPPING_COLUMNS)

    return (
        histogram.groupBy("device_id")
        .agg(
            F.sum("weight").alias("total"),
            F.sort_array(F.collect_list(F.struct("temperature", "weight"))).alias(
                "bars"
            ),
        )
        .withColumn("peeled", sigma_clip_udf("bars.temperature", "bars.weight"))
        .select("device_id", "total", "peeled.*")
    )


def _sigma_clip_distributed(
    histogram: DataFrame, devices: DataFrame, deviations: int
) -> list[DataFrame]:
    """Return the devices that converge in each iteration, tracking only clip bounds in between."""

    @F.pandas_udf("floor bigint, ceiling bigint")
    def clip_bounds_udf(
        counts: pd.Series, totals: pd.Series, squares: pd.Series
    ) -> pd.DataFrame:
        rows = [
            _compute_clip_bounds(*map(int, sums), deviations)
            for sums in zip(counts, totals, squares)
        ]
        return pd.DataFrame(rows, columns=["floor", "ceiling"])

    converged = []
    pending = devices.selectExpr("*", f"{-(2**31)}L AS floor", f"{2**31}L AS ceiling")
    while not pending.isEmpty():
        inlier_stats = (
            join_lookup(
                histogram, pending, ["device_id"], F.shiftright("temperature", 16)
            )
            .where("temperature BETWEEN floor AND ceiling")
            .withColumn("weighted", F.expr("CAST(weight AS DECIMAL(16)) * temperature"))
            .groupBy("device_id", "total")
            .agg(
                F.sum("weight").alias("kept"),
                F.sum("weighted").alias("kept_sum"),
                F.sum(F.col("weighted") * F.col("temperature")).alias("squares"),
                F.lit(len(converged)).alias("passes"),
                F.min("temperature").alias("low"),
                F.max("temperature").alias("high"),
            )
            .withColumn("next", clip_bounds_udf("kept", "kept_sum", "squares"))
            .withColumn(
                "is_final", F.expr("next.floor <= low AND high <= next.ceiling")
            )
            .withColumn("kept_sum", F.col("kept_sum").cast("double"))
        )
        inlier_stats = materialize(inlier_stats, "peeled")
        converged.append(
            inlier_stats.where("is_final").select(
                "device_id", "total", *_CLIPPING_COLUMNS
            )
        )
        pending = inlier_stats.where("NOT is_final").selectExpr(
            "device_id",
            "total",
            "greatest(next.floor, low) AS floor",
            "least(next.ceiling, high) AS ceiling",
        )
    return converged
