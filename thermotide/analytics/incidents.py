"""Device incident detection: outages, temperature jumps, stuck values, overheating and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.functions.time import HOUR, seconds_between, utc_day
from thermotide.operators.joins import join_lookup, join_as_of
from thermotide.operators.layout import repartition_for_sort
from thermotide.operators.medians import middle_values
from thermotide.operators.readings import (
    device_series,
    select_measured_readings,
    compute_temperature_histogram,
)
from thermotide.scratch import materialize


def reporting_gaps(readings: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps longer than `factor` times the device's most frequent reporting interval."""
    series = device_series()
    intervals = (
        series.with_neighbours(
            readings.select("device_id", "reading_time"), ["reading_time"]
        )
        .select(
            "device_id",
            "reading_time",
            seconds_between("previous_reading_time", "reading_time").alias("step"),
        )
        .filter("step IS NOT NULL")
    )
    intervals = materialize(intervals, "steps")
    modal_intervals = (
        intervals.groupBy("device_id", "step")
        .count()
        .groupBy("device_id")
        .agg(F.expr("min_by(step, struct(-count, step)) AS usual_interval"))
    )
    return (
        join_lookup(intervals, modal_intervals, ["device_id"], series.chunk)
        .filter(F.col("step") > factor * F.col("usual_interval"))
        .selectExpr(
            "device_id",
            "timestamp_seconds(unix_seconds(reading_time) - step) AS gap_start",
            "reading_time AS gap_end",
            "step AS gap_seconds",
            "usual_interval",
            "step DIV usual_interval - 1 AS missed_readings",
        )
    )


def temperature_jumps(
    readings: DataFrame,
    min_change: int = 20,
    max_seconds: int = HOUR,
    spike_tolerance: int = 5,
) -> DataFrame:
    """Find sudden temperature changes, flagging as spikes those that revert on the next reading."""
    previous_temp = F.col("previous_temperature").cast("long")
    is_spike = F.abs(F.col("next_temperature") - previous_temp) <= spike_tolerance
    return (
        device_series()
        .with_neighbours(
            select_measured_readings(readings),
            ["reading_time", "temperature"],
            ["previous", "next"],
        )
        .select(
            "device_id",
            "reading_time",
            "temperature",
            "previous_temperature",
            (F.col("temperature") - previous_temp).alias("delta"),
            seconds_between("previous_reading_time", "reading_time").alias(
                "elapsed_seconds"
            ),
            F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
        )
        .filter(
            (F.abs("delta") >= min_change) & (F.col("elapsed_seconds") <= max_seconds)
        )
    )


def stuck_sensor_runs(
    readings: DataFrame, min_readings: int = 10, min_seconds: int = HOUR
) -> DataFrame:
    """Find long runs of consecutive readings in which a device reports the same temperature.

    Runs are first computed within each day. Only a day's first and last runs can cross a day
    boundary, so at most two rows per device and day take part in the merge across days.
    """
    is_long = (F.col("readings") >= min_readings) & (
        seconds_between("run_start", "run_end") >= min_seconds
    )
    day_window = Window.partitionBy("device_id", "day")
    time_window = day_window.orderBy("reading_time")
    readings_with_day = select_measured_readings(readings).withColumn(
        "day", utc_day("reading_time")
    )
    daily_runs = (
        repartition_for_sort(readings_with_day, "device_id", "day")
        .withColumn(
            "changed", F.col("temperature") != F.lag("temperature").over(time_window)
        )
        .withColumn("run", F.count_if("changed").over(time_window))
        .groupBy("device_id", "day", "run", "temperature")
        .agg(
            F.min("reading_time").alias("run_start"),
            F.max("reading_time").alias("run_end"),
            F.count("*").alias("readings"),
        )
    )

    # A day's inner runs are already complete, so they get a separate window partition per day.
    is_inner = (F.col("run") > 0) & (F.col("run") < F.max("run").over(day_window))
    merge_window = Window.partitionBy("device_id", "inner_day").orderBy("run_start")
    is_continuation = (
        F.col("temperature") == F.lag("temperature").over(merge_window)
    ) & (F.col("day") > F.lag("day").over(merge_window))
    return (
        daily_runs.withColumn("inner_day", F.when(is_inner, F.col("day")))
        .filter(F.col("inner_day").isNull() | is_long)
        .withColumn("changed", ~is_continuation)
        .withColumn("run", F.count_if("changed").over(merge_window))
        .groupBy("device_id", "inner_day", "run", "temperature")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("readings").alias("readings"),
        )
        .filter(is_long)
        .select("device_id", "run_start", "run_end", "temperature", "readings")
    )


def overheat_episodes(
    readings: DataFrame, open_threshold: int = 100, close_threshold: int = 95
) -> DataFrame:
    """Find overheating episodes, using hysteresis to prevent flapping.

    Readings above `close_threshold` are grouped by the next reading at or below it. If any of them
    exceeds `open_threshold`, an episode runs from the first such reading to the end of the group.
    """
    if close_threshold > open_threshold:
        raise ValueError("an episode cannot close above the temperature that opens it")
    close_time = F.when(F.col("temperature") <= close_threshold, F.col("reading_time"))
    lookahead_aggs = {"ended_at": (F.min, close_time), "remaining": (F.sum, F.lit(1))}
    overheat_filter = f"FILTER (WHERE temperature > {open_threshold})"
    return (
        device_series()
        .with_running(select_measured_readings(readings), lookahead_aggs, backward=True)
        .filter(F.col("temperature") > close_threshold)
        .groupBy("device_id", "ended_at")
        .agg(
            F.expr(f"min(reading_time) {overheat_filter} AS started_at"),
            F.expr(
                f"max(remaining) {overheat_filter} - min(remaining) + 1 AS readings"
            ),
            F.expr("max(temperature) AS peak_temperature"),
            F.expr(
                "min_by(reading_time, struct(-bigint(temperature), reading_time)) AS peak_at"
            ),
        )
        .filter("started_at IS NOT NULL")
        .select(
            "device_id",
            "started_at",
            "ended_at",
            "readings",
            "peak_temperature",
            "peak_at",
        )
    )


def robust_outliers(
    readings: DataFrame, threshold: float = 5, min_readings: int = 20
) -> DataFrame:
    """Find readings over `threshold` median absolute deviations (MAD) from the device's median."""
    measured_readings = select_measured_readings(readings)
    histogram = materialize(
        compute_temperature_histogram(measured_readings), "histogram"
    )
    # Doubled medians and deviations are integers, which keeps the MAD exact.
    medians = (
        middle_values(histogram, ["device_id"], "temperature")
        .filter(F.col("total") >= min_readings)
        .selectExpr("device_id", "bigint(lower) + upper AS doubled_median")
    )
    deviations = histogram.join(medians, "device_id").withColumn(
        "doubled_deviation", F.expr("abs(2L * temperature - doubled_median)")
    )
    device_stats = middle_values(
        deviations, ["device_id", "doubled_median"], "doubled_deviation"
    ).selectExpr(
        "device_id",
        "doubled_median / 2 AS median_temperature",
        "(lower + upper) / 4 AS median_deviation",
    )
    score = F.expr("(temperature - median_temperature) / greatest(median_deviation, 1)")
    return (
        join_lookup(
            measured_readings, device_stats, ["device_id"], device_series().chunk
        )
        .withColumn("score", score)
        .filter(F.abs("score") > threshold)
    )


def reading_at_inspection(
    inspections: DataFrame, readings: DataFrame, lookback: int = HOUR
) -> DataFrame:
    """Return the device's latest reading as of each inspection and its error against the probe."""
    probes = inspections.withColumn("second", F.unix_seconds("inspected_at"))
    events = select_measured_readings(readings).selectExpr(
        "device_id",
        "unix_seconds(reading_time) AS second",
        "(reading_time, temperature) AS match",
    )
    # The join truncates inspection times to seconds, so a match can be just outside the lookback.
    age_micros = F.unix_micros("inspected_at") - F.unix_micros("match.reading_time")
    return (
        join_as_of(probes, events, ["device_id"], lookback)
        .withColumn("match", F.when(age_micros <= lookback * 10**6, F.col("match")))
        .selectExpr(
            "inspection_id",
            "match.reading_time",
            "match.temperature",
            "bigint(match.temperature) - probe_temperature AS probe_error",
        )
    )
