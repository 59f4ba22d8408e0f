"""Hourly sensor health metrics used for fault prediction and anomaly detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.temperature import is_nominal
from thermotide.functions.time import DAY, HOUR, period_index, seconds_between
from thermotide.operators.readings import device_series

JUMP_THRESHOLD = 15

# Integer counters that can be summed over any range of hours. A step is the absolute difference
# between two consecutive nominal temperatures.
COUNTERS = {
    "readings": "count(*)",
    "nulls": "count_if(temperature IS NULL)",
    "good": "count(value)",
    "total": "sum(value)",
    "squares": "sum(value * value)",
    "steps": "count(step)",
    "movement": "sum(step)",
    "repeats": "count_if(step = 0)",
    "jumps": f"count_if(step >= {JUMP_THRESHOLD})",
}


def compute_hourly_health(readings: DataFrame) -> DataFrame:
    """Aggregate `COUNTERS` per device and `hour`, without looking ahead to later readings.

    Also returns `longest_pause`, the longest gap since a previous reading on the same day, and the
    times of the hour's `first` and `last` readings in seconds since midnight.
    """
    values = readings.select(
        "device_id",
        "reading_time",
        "temperature",
        F.when(is_nominal(), F.col("temperature")).alias("value"),
    )
    gap_seconds = seconds_between("previous_reading_time", "reading_time")
    second_of_day = F.pmod(F.unix_seconds("reading_time"), DAY)
    return (
        device_series()
        .with_neighbours(values, ["reading_time", "value"], skip_nulls=True)
        .withColumn("step", F.expr("abs(value - previous_value)"))
        .groupBy("device_id", period_index("reading_time", HOUR).alias("hour"))
        .agg(
            *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in COUNTERS.items()),
            F.max(F.when(gap_seconds <= second_of_day, gap_seconds)).alias(
                "longest_pause"
            ),
            F.min(second_of_day).alias("first"),
            F.max(second_of_day).alias("last"),
        )
    )
