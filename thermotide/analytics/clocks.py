"""Estimate device clock skew from arrival delays and correct reading timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.time import DAY
from thermotide.operators.joins import hashed_chunk, join_materialized_lookup
from thermotide.operators.medians import middle_values
from thermotide.schemas import ARRIVAL_ORDER, READING_VALUE_COLUMNS
from thermotide.scratch import materialize, write_table


def correct_clocks(
    valid_messages: DataFrame,
    folder: str,
    max_skew_seconds: int = 30 * DAY,
    tolerance: int = 60,
    min_arrivals: int = 5,
) -> DataFrame:
    """Write per-device clock `offsets` and corrected `readings` to `folder`; return the readings.

    Messages are deduplicated by device and event time, keeping the latest values and the earliest
    arrival time so that retries do not shift timestamps. An absolute delay above `max_skew_seconds`
    indicates an unset clock, and the reading falls back to its `arrival` time. The clock offset is
    the lower median of the remaining delays, using the minimum per arrival time so that a buffered
    upload counts once; it is null with fewer than `min_arrivals` arrivals. Other timestamps are
    `shifted` if the absolute offset is at least `tolerance` seconds, and otherwise `kept`.
    """
    latest_message = F.max(F.struct(*ARRIVAL_ORDER, *READING_VALUE_COLUMNS)).alias(
        "last"
    )
    readings = (
        valid_messages.groupBy("device_id", "time_ms")
        .agg(latest_message, F.min(F.unix_millis("msg_time")).alias("arrival_ms"))
        .select(
            "device_id",
            "time_ms",
            "arrival_ms",
            *(f"last.{name}" for name in READING_VALUE_COLUMNS),
        )
    )
    readings = materialize(readings, "dated-readings")
    delay_ms = F.col("arrival_ms") - F.col("time_ms")
    is_clock_unset = F.abs(delay_ms) > 1000 * max_skew_seconds
    delays = (
        readings.filter(~is_clock_unset)
        .groupBy("device_id", "arrival_ms")
        .agg(F.min(delay_ms).alias("delay"))
        .groupBy("device_id", "delay")
        .agg(F.count("*").alias("weight"))
    )
    # Materialize the delays because the median calculation scans them twice.
    delays = materialize(delays.sortWithinPartitions("device_id", "delay"), "delays")
    offsets = middle_values(delays, ["device_id"], "delay").select(
        "device_id",
        F.col("total").alias("arrivals"),
        F.when(F.col("total") >= min_arrivals, F.col("lower")).alias("offset_ms"),
    )
    offsets = write_table(offsets, f"{folder}/offsets")

    is_clock_skewed = F.abs("offset_ms") >= 1000 * tolerance
    corrected_ms = (
        F.when(is_clock_unset, F.col("arrival_ms"))
        .when(is_clock_skewed, F.col("time_ms") + F.col("offset_ms"))
        .otherwise(F.col("time_ms"))
    )
    readings = join_materialized_lookup(
        readings, offsets, ["device_id"], hashed_chunk("time_ms"), "left"
    )
    corrected_readings = readings.select(
        "device_id",
        "time_ms",
        *READING_VALUE_COLUMNS,
        "offset_ms",
        F.when(is_clock_unset, "arrival")
        .when(is_clock_skewed, "shifted")
        .otherwise("kept")
        .alias("action"),
        F.timestamp_millis(corrected_ms).alias("corrected_time"),
    )
    return write_table(corrected_readings, f"{folder}/readings")
