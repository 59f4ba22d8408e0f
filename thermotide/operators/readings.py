"""Views of the readings table shared by many reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.geo import has_usable_coordinates
from thermotide.functions.temperature import is_nominal
from thermotide.functions.time import DAY, HOUR, period_index
from thermotide.operators.series import Series

_TEMPERATURE_COLUMNS = ("device_id", "reading_time", "temperature")


def device_series() -> Series:
    """Return the per-device time series. The store's key caps a daily chunk at 86,400 rows."""
    return Series(["device_id"], ["reading_time"], period_index("reading_time", DAY))


def select_measured_readings(readings: DataFrame) -> DataFrame:
    """Select device, time and temperature from readings with any non-null temperature."""
    return readings.filter("temperature IS NOT NULL").select(*_TEMPERATURE_COLUMNS)


def select_nominal_readings(readings: DataFrame) -> DataFrame:
    """Select device, time and temperature from readings in the nominal temperature range."""
    return readings.filter(is_nominal()).select(*_TEMPERATURE_COLUMNS)


def compute_temperature_histogram(
    readings: DataFrame, key_cols: Sequence[str] = ("device_id",)
) -> DataFrame:
    """Count readings (`weight`) per key and temperature; the key defaults to the device."""
    return readings.groupBy(*key_cols, "temperature").agg(F.count("*").alias("weight"))


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the `mean` nominal temperature per device and `hour` since the epoch."""
    hour = period_index("reading_time", HOUR).alias("hour")
    return (
        select_nominal_readings(readings)
        .groupBy("device_id", hour)
        .agg(F.avg("temperature").alias("mean"))
    )


def positions(readings: DataFrame) -> DataFrame:
    """Return each device's latest usable coordinates, omitting devices that have none."""
    latest_coords = [
        F.max_by(name, "reading_time").alias(name) for name in ("latitude", "longitude")
    ]
    return (
        readings.filter(has_usable_coordinates())
        .groupBy("device_id")
        .agg(*latest_coords)
    )
