"""Per-device and fleet-wide reports on the readings store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.analytics import fleet, reports
from thermotide.jobs.reports import (
    run_device_reports,
    run_sql_reports,
    run_text_time_reports,
)
from thermotide.plans.defaults import LOCAL_ZONE, REPORT_DAY
from thermotide.schemas import READING_SCHEMA
from thermotide.sources.datasets import load_readings, open_readings_table


def device_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each device's overall temperature min, max and count, plus its min and max on `day`."""
    return run_device_reports(spark, open_readings_table(data_dir), day).combined


def temperature_range_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum temperature per device."""
    return reports.temperature_range_per_device(load_readings(spark, data_dir))


def count_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the temperature values per device."""
    return reports.count_per_device(load_readings(spark, data_dir))


def temperature_range_on_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the minimum and maximum temperature on `day` for each device that reported."""
    return reports.temperature_range_on_day(load_readings(spark, data_dir), day)


def readings_view(
    spark: SparkSession, data_dir: str, view: str = "sensor"
) -> DataFrame:
    """Register the store as a temporary view and return its reading columns."""
    open_readings_table(data_dir).with_days(spark).createOrReplaceTempView(view)
    return spark.table(view).select(*READING_SCHEMA.names)


def sql_max_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature per device using Spark SQL."""
    return run_sql_reports(spark, open_readings_table(data_dir), REPORT_DAY).maximums


def sql_count_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the temperature values per device using Spark SQL."""
    return run_sql_reports(spark, open_readings_table(data_dir), REPORT_DAY).counts


def sql_readings_on_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the readings for `day` using Spark SQL."""
    return run_sql_reports(spark, open_readings_table(data_dir), day).day_readings


def sql_device_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Join the three SQL reports into one row per device."""
    sql_reports = run_sql_reports(spark, open_readings_table(data_dir), day)
    day_counts = sql_reports.day_readings.groupBy("device_id").agg(
        F.count("*").alias("day_readings")
    )
    return (
        sql_reports.maximums.join(sql_reports.counts, "device_id")
        .join(day_counts, "device_id", "left")
        .fillna({"day_readings": 0})
    )


def text_time_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build the device report directly from the legacy table, which has string timestamps."""
    table = open_readings_table(data_dir, "legacy_readings")
    return run_text_time_reports(spark, table, day).figures.select(
        "device_id",
        "max_temperature",
        "min_temperature",
        "temperature_count",
        "day_readings",
        "day_max_temperature",
        "day_min_temperature",
        "undated_readings",
    )


def local_day_report(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return min and max temperatures and their timestamps per device and calendar day in `zone`."""
    return reports.local_day_report(load_readings(spark, data_dir), zone)


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the temperature min, max, count and mean by hour, day, week and month."""
    return fleet.temperature_rollup(load_readings(spark, data_dir))


def hottest_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest devices per day with their rank on the previous day."""
    return fleet.hottest_devices_per_day(load_readings(spark, data_dir))


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature percentiles per device."""
    return fleet.temperature_percentiles(load_readings(spark, data_dir))


def fleet_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active, new, returning and last-seen devices per day."""
    return fleet.fleet_daily_activity(load_readings(spark, data_dir))


def store_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and out-of-range values per day."""
    return fleet.store_quality_profile(load_readings(spark, data_dir))


def sample_readings_per_device(
    spark: SparkSession, data_dir: str, seed: int = 7
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample of readings per device."""
    return fleet.sample_per_device(load_readings(spark, data_dir), seed=seed)
