"""Model fitting, forecasting, clustering and scoring queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from thermotide.models import (
    clusters,
    daily_cycle,
    faults,
    forecast,
    operating_range,
    unusual_days,
)
from thermotide.plans.defaults import REPORT_DAY
from thermotide.scratch import new_scratch_path
from thermotide.sources.datasets import load, load_readings


def normal_operating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's temperature range after removing outliers."""
    return operating_range.compute_operating_range(load_readings(spark, data_dir))


def score_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank device-days by how anomalous their level, shape, noise and gaps are."""
    return unusual_days.score_unusual_days(load_readings(spark, data_dir))


def daily_cycle_fit(
    spark: SparkSession, data_dir: str, origin: date = REPORT_DAY
) -> DataFrame:
    """Fit each device's level, trend and daily amplitude over the origin and previous years."""
    start_date = date(origin.year - 1, 1, 1)
    end_date = date(origin.year + 1, 1, 1)
    return daily_cycle.fit_daily_cycle(
        load_readings(spark, data_dir), origin, start_date, end_date
    )


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each device's hourly forecast for one day, with actuals and a baseline."""
    output_dir = new_scratch_path(spark, "forecast")
    return forecast.run_forecast(load_readings(spark, data_dir), day, output_dir).hours


def cluster_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by daily profile."""
    return clusters.cluster_devices(
        load_readings(spark, data_dir), new_scratch_path(spark, "centres")
    )


def predict_sensor_faults(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2018, 6, 4)
) -> DataFrame:
    """Train a fault model on inspections before `cutoff` and score those at or after it."""
    inspections = load(spark, data_dir, "device_inspections")
    output_dir = new_scratch_path(spark, "faults")
    return faults.predict_faults(
        inspections, load_readings(spark, data_dir), cutoff, output_dir
    ).scores
