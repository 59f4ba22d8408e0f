"""Temperature range validation and aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sensors' measurement range. Values outside it are spikes or error codes.
NOMINAL_MIN = 0
NOMINAL_MAX = 130


def is_nominal() -> Column:
    """Check whether the temperature is within the sensor range; null if the temperature is null."""
    return F.col("temperature").between(NOMINAL_MIN, NOMINAL_MAX)


def extremes(
    temperature: Column | str = "temperature", prefix: str = ""
) -> list[Column]:
    """Return the `max_temperature` and `min_temperature` aggregate expressions."""
    return [
        F.max(temperature).alias(f"{prefix}max_temperature"),
        F.min(temperature).alias(f"{prefix}min_temperature"),
    ]


def merged_extremes() -> list[Column]:
    """Return expressions that merge pre-aggregated `max_temperature` and `min_temperature`."""
    return [
        F.max("max_temperature").alias("max_temperature"),
        F.min("min_temperature").alias("min_temperature"),
    ]


def temperature_count() -> Column:
    """Return the `temperature_count` aggregate, which counts non-null temperatures."""
    return F.count("temperature").alias("temperature_count")
