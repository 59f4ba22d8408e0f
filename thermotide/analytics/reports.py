"""Temperature extremes and counts per device: the reports that the store exists for."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.functions.temperature import extremes, temperature_count
from thermotide.functions.time import (
    DAY,
    epoch_seconds,
    local_day,
    in_day_range,
    utc_day,
    parse_date_prefix,
)


def _is_on_day(day: date, readings: DataFrame) -> Column:
    """Instants count by their UTC day, and times kept as text by the date as it is written."""
    if "reading_time" in readings.columns:
        return in_day_range("reading_time", day)
    return F.col("time_text").startswith(day.isoformat()) & (
        parse_date_prefix("time_text") == day
    )


def readings_on_day(readings: DataFrame, day: date) -> DataFrame:
    """The readings of one day."""
    return readings.filter(_is_on_day(day, readings))


def temperature_range_per_device(readings: DataFrame) -> DataFrame:
    """Each device's highest and lowest temperature."""
    return readings.groupBy("device_id").agg(*extremes())


def count_per_device(readings: DataFrame) -> DataFrame:
    """How many temperatures each device has sent; readings without one do not count."""
    return readings.groupBy("device_id").agg(temperature_count())


def temperature_range_on_day(readings: DataFrame, day: date) -> DataFrame:
    """The extremes of each device that reported on a UTC day."""
    by_device = readings_on_day(readings, day).groupBy(
        "device_id", F.lit(day).alias("day")
    )
    return by_device.agg(*extremes())


def device_report(readings: DataFrame, day: date, *extra: Column) -> DataFrame:
    """All three reports side by side from one scan, with the day's number of `day_readings`."""
    on_day = _is_on_day(day, readings)
    return readings.groupBy("device_id").agg(
        *extremes(),
        temperature_count(),
        *extremes(F.when(on_day, F.col("temperature")), prefix="day_"),
        F.count_if(on_day).alias("day_readings"),
        *extra,
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Counts and extremes per device and UTC day."""
    return readings.groupBy("device_id", utc_day("reading_time").alias("day")).agg(
        F.count("*").alias("readings"), temperature_count(), *extremes()
    )


def local_day_report(readings: DataFrame, zone: str) -> DataFrame:
    """Counts and extremes per device and calendar day of `zone`, and when each first occurred."""
    # One integer ranks by temperature and then by time, which keeps the aggregate hash-based. A
    # local day lies within a day of the UTC one, so its seconds span less than 2**20.
    second = (
        F.unix_seconds("reading_time") - F.unix_date("local_day").cast("long") * DAY
    )
    warmth = F.col("temperature").cast("long") * 2**20
    return (
        readings.withColumn("local_day", local_day("reading_time", zone))
        .groupBy("device_id", "local_day")
        .agg(
            F.count("*").alias("readings"),
            temperature_count(),
            F.max("temperature").alias("max_temperature"),
            F.min_by("reading_time", second - warmth).alias("max_at"),
            F.min("temperature").alias("min_temperature"),
            F.min_by("reading_time", second + warmth).alias("min_at"),
        )
    )


@dataclass(frozen=True)
class SqlReports:
    """The same questions for people who work in SQL, answered over a temporary view."""

    maximums: DataFrame
    counts: DataFrame
    day_readings: DataFrame


MAX_PER_DEVICE_SQL = """
    SELECT device_id, max(temperature) AS max_temp FROM IDENTIFIER(:view) GROUP BY device_id
"""
COUNT_PER_DEVICE_SQL = """
    SELECT device_id, count(temperature) AS temperature_count
    FROM IDENTIFIER(:view) GROUP BY device_id
"""
READINGS_ON_DAY_SQL = """
    SELECT * EXCEPT (utc_day) FROM IDENTIFIER(:view)
    WHERE utc_day = :day
      AND reading_time >= timestamp_seconds(:start) AND reading_time < timestamp_seconds(:end)
"""
TEXT_TIME_READINGS_ON_DAY_SQL = """
    SELECT * EXCEPT (day) FROM IDENTIFIER(:view) WHERE startswith(time_text, :day) AND day = :day
"""


def create_sql_reports(
    readings: DataFrame, view: str, day: date, day_statement: str = READINGS_ON_DAY_SQL
) -> SqlReports:
    """Offer readings with their day as the temporary view `view`, which stays for further queries.

    A filter on that day prunes folders, and one on the time prunes within files.
    """
    readings.createOrReplaceTempView(view)
    sql = readings.sparkSession.sql
    start = epoch_seconds(day)
    bounds = {"day": day.isoformat(), "start": start, "end": start + DAY}
    return SqlReports(
        maximums=sql(MAX_PER_DEVICE_SQL, {"view": view}),
        counts=sql(COUNT_PER_DEVICE_SQL, {"view": view}),
        day_readings=sql(day_statement, {"view": view, **bounds}),
    )
