"""Batch reports over a readings table in any format, using the DataFrame API or Spark SQL."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.analytics.reports import (
    TEXT_TIME_READINGS_ON_DAY_SQL,
    SqlReports,
    device_report,
    create_sql_reports,
)
from thermotide.functions.time import parse_date_prefix
from thermotide.schemas import LEGACY_READING_SCHEMA
from thermotide.scratch import materialize
from thermotide.sources.store import ReadingsTable


@dataclass(frozen=True)
class DeviceReports:
    """Three reports derived from `figures`, which has one row of aggregates per device."""

    figures: DataFrame
    day: date

    @property
    def combined(self) -> DataFrame:
        return self.figures.drop("day_readings")

    @property
    def extremes(self) -> DataFrame:
        return self.figures.select("device_id", "max_temperature", "min_temperature")

    @property
    def counts(self) -> DataFrame:
        return self.figures.select("device_id", "temperature_count")

    @property
    def day_extremes(self) -> DataFrame:
        return self.figures.filter("day_readings > 0").select(
            "device_id",
            F.lit(self.day).alias("day"),
            F.col("day_max_temperature").alias("max_temperature"),
            F.col("day_min_temperature").alias("min_temperature"),
        )

    def separately(self) -> dict[str, DataFrame]:
        """Return the reports by name, materializing the aggregates to scan the readings once."""
        reports = DeviceReports(materialize(self.figures, "device-figures"), self.day)
        return {
            "extremes": reports.extremes,
            "counts": reports.counts,
            "day_extremes": reports.day_extremes,
        }


def run_device_reports(
    spark: SparkSession, table: ReadingsTable, day: date
) -> DeviceReports:
    """Compute each device's overall temperature min, max and count, and its min and max on `day`."""
    return DeviceReports(device_report(table.read(spark), day), day)


def run_sql_reports(
    spark: SparkSession, table: ReadingsTable, day: date, view: str = "sensor"
) -> SqlReports:
    """Register the table as a SQL view and query maximums, counts and the readings on `day`."""
    return create_sql_reports(table.with_days(spark), view, day)


def run_text_time_reports(
    spark: SparkSession, table: ReadingsTable, day: date
) -> DeviceReports:
    """Run the device reports on a legacy table with `time_text` timestamps, without migrating it.

    All rows are included and dated by the date prefix of `time_text`, ignoring the time zone.
    Rows without a date prefix are counted as `undated_readings`.
    """
    undated_count = F.count_if(parse_date_prefix("time_text").isNull()).alias(
        "undated_readings"
    )
    return DeviceReports(
        device_report(table.read_as(spark, LEGACY_READING_SCHEMA), day, undated_count),
        day,
    )


def run_text_time_sql_reports(
    spark: SparkSession, table: ReadingsTable, day: date, view: str = "sensor"
) -> SqlReports:
    """Run the SQL reports on a legacy table. The view has its columns plus a derived `day`."""
    readings = table.read_as(spark, LEGACY_READING_SCHEMA).withColumn(
        "day", parse_date_prefix("time_text")
    )
    return create_sql_reports(readings, view, day, TEXT_TIME_READINGS_ON_DAY_SQL)
