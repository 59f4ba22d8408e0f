"""Per-device temperature time series: resampling, interpolation, time weighting and smoothing."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.functions.temperature import is_nominal
from thermotide.functions.time import DAY, HOUR, period_index, seconds_between
from thermotide.operators.readings import (
    device_series,
    select_measured_readings,
    select_nominal_readings,
)

# Weights this small have no effect at double precision.
_NEGLIGIBLE_WEIGHT = 1e-20


def _build_validity_intervals(readings: DataFrame, max_duration: int) -> DataFrame:
    """Return each temperature with its validity interval [`since`, `until`) in epoch seconds."""
    since = F.unix_seconds("reading_time")
    until = F.least(F.unix_seconds("next_reading_time"), since + max_duration)
    with_next_time = device_series().with_neighbours(
        readings, ["reading_time"], ["next"]
    )
    return with_next_time.select(
        "device_id", "temperature", since.alias("since"), until.alias("until")
    )


def time_weighted_daily_mean(
    readings: DataFrame, max_duration: int = HOUR, hot_threshold: int = 100
) -> DataFrame:
    """Compute the time-weighted mean and the seconds above `hot_threshold` per device and day.

    Each nominal temperature is valid until the next one, for at most `max_duration` seconds.
    """
    explode_days = (
        f"explode(sequence(floor(since / {DAY}), floor((until - 1) / {DAY}))) AS day"
    )
    overlap_seconds = F.expr(
        f"least(until, (day + 1) * {DAY}) - greatest(since, day * {DAY})"
    )
    return (
        _build_validity_intervals(select_nominal_readings(readings), max_duration)
        .selectExpr("*", explode_days)
        .withColumn("seconds", overlap_seconds)
        .groupBy("device_id", F.expr("date_from_unix_date(int(day)) AS day"))
        .agg(
            F.expr("sum(seconds) AS covered_seconds"),
            F.expr("sum(seconds * temperature) / sum(seconds) AS mean_temperature"),
            F.expr(
                f"sum(IF(temperature > {hot_threshold}, seconds, 0)) AS hot_seconds"
            ),
        )
    )


def resample_to_grid(
    readings: DataFrame, step: int = 900, max_age: int = 2 * HOUR
) -> DataFrame:
    """Resample each device every `step` seconds, forward-filling values newer than `max_age`."""
    return (
        _build_validity_intervals(select_measured_readings(readings), max_age)
        .selectExpr(
            "*",
            f"ceil(since / {step}) AS first",
            f"floor((until - 1) / {step}) AS last",
        )
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS mark")
        .selectExpr(
            "device_id",
            f"timestamp_seconds(mark * {step}) AS grid_time",
            "temperature",
            f"mark * {step} - since AS age_seconds",
        )
    )


def interpolate_missing_temperatures(
    readings: DataFrame, max_gap: int = 4 * HOUR
) -> DataFrame:
    """Linearly interpolate null or out-of-range temperatures from the adjacent nominal readings.

    The filled value is null if those readings are more than `max_gap` seconds apart.
    """
    masked = readings.select(
        "device_id",
        "reading_time",
        "temperature",
        F.when(is_nominal(), F.col("reading_time")).alias("time"),
        F.when(is_nominal(), F.col("temperature")).alias("value"),
    )
    gap = seconds_between("previous_time", "next_time")
    delta = F.col("next_value") - F.col("previous_value")
    interpolated = (
        F.col("previous_value")
        + delta * seconds_between("previous_time", "reading_time") / gap
    )
    return (
        device_series()
        .with_neighbours(
            masked, ["time", "value"], ["previous", "next"], skip_nulls=True
        )
        .filter("value IS NULL")
        .select(
            "device_id",
            "reading_time",
            "temperature",
            F.col("previous_time").alias("before_time"),
            F.col("next_time").alias("after_time"),
            F.when(gap <= max_gap, interpolated).alias("filled_temperature"),
        )
    )


def rolling_temperature_range(readings: DataFrame, length: int = DAY) -> DataFrame:
    """Compute each reading's rolling per-device count, min, max and mean over `length` seconds.

    Spark recomputes a sliding frame for every row, which is quadratic for high-frequency devices.
    Instead, split time into blocks of `length`. Each window is then a prefix of its own block plus
    a suffix of the previous one, both running aggregates (the van Herk / Gil-Werman algorithm).
    """
    exploded = readings.select(
        "device_id",
        "temperature",
        F.pmod(F.unix_seconds("reading_time"), length).alias("second"),
        period_index("reading_time", length).alias("block"),
        F.explode(F.array(F.lit(True), F.lit(False))).alias("own"),
    )
    exploded = exploded.filter("own OR temperature IS NOT NULL").withColumn(
        "block", F.expr("IF(own, block, block + 1)")
    )

    def build_running_aggs(
        prefix: str, value: Column, *order_by: Column
    ) -> dict[str, Column]:
        block_window = Window.partitionBy("device_id", "block").orderBy(*order_by)
        frame = block_window.rowsBetween(Window.unboundedPreceding, 0)
        aggregates = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
        return {
            f"{prefix}_{name}": agg(value).over(frame)
            for name, agg in aggregates.items()
        }

    # In descending order, a reading sorts ahead of the one exactly `length` earlier, excluding it.
    return (
        exploded.withColumn("earlier", F.expr("IF(own, NULL, temperature)"))
        .withColumns(
            build_running_aggs("end", F.col("earlier"), F.desc("second"), F.desc("own"))
        )
        .filter("own")
        .withColumns(build_running_aggs("start", F.col("temperature"), F.asc("second")))
        .selectExpr(
            "device_id",
            f"timestamp_seconds(block * {length} + second) AS reading_time",
            "start_count + end_count AS temperature_count",
            "least(start_min, end_min) AS min_temperature",
            "greatest(start_max, end_max) AS max_temperature",
            "try_divide(coalesce(start_sum, 0) + coalesce(end_sum, 0), start_count + end_count)"
            " AS mean_temperature",
        )
    )


def smoothed_temperature(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute the exponentially weighted moving average of each device's nominal temperatures.

    The recurrence is unrolled into a running sum of temperatures scaled by powers of `1 - alpha`.
    The sum restarts in blocks short enough for those powers to fit in a double, but long enough
    that only the previous block contributes at double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))

    index = F.col("number") - 1
    weight = F.when(index == 0, 1.0).otherwise(alpha)
    terms = (
        device_series()
        .with_running(select_nominal_readings(readings), {"number": (F.sum, F.lit(1))})
        .select(
            "device_id",
            "reading_time",
            "temperature",
            F.floor(index / block_size).alias("block"),
            (index % block_size).alias("step"),
            (weight * F.col("temperature") / F.pow(decay, index % block_size)).alias(
                "term"
            ),
        )
    )
    carryover = terms.groupBy("device_id", (F.col("block") + 1).alias("block")).agg(
        F.lit(-1).alias("step"), (F.sum("term") * decay**block_size).alias("term")
    )
    block_window = Window.partitionBy("device_id", "block").orderBy("step")
    smoothed = F.sum("term").over(block_window) * F.pow(decay, "step")
    return (
        terms.unionByName(carryover, allowMissingColumns=True)
        .withColumn("smoothed_temperature", smoothed)
        .filter("step >= 0")
        .select("device_id", "reading_time", "temperature", "smoothed_temperature")
    )
