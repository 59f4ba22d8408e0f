"""Per-device time series analysis: signal processing and incident detection."""

from pyspark.sql import DataFrame, SparkSession

from thermotide.analytics import incidents, signals
from thermotide.sources.datasets import load, load_readings


def time_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means and high-temperature duration, weighted for irregular intervals."""
    return signals.time_weighted_daily_mean(load_readings(spark, data_dir))


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all devices to a common 15-minute grid."""
    return signals.resample_to_grid(load_readings(spark, data_dir))


def interpolate_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing or out-of-range temperatures from the previous and next valid values."""
    return signals.interpolate_missing_temperatures(load_readings(spark, data_dir))


def rolling_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-device statistics over a trailing 24-hour window to each reading."""
    return signals.rolling_temperature_range(load_readings(spark, data_dir))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean temperature per device."""
    return signals.smoothed_temperature(load_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages relative to each device's reporting interval."""
    return incidents.reporting_gaps(load_readings(spark, data_dir))


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden temperature changes and classify them as transient spikes or step changes."""
    return incidents.temperature_jumps(load_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive readings in which a sensor reports the same temperature."""
    return incidents.stuck_sensor_runs(load_readings(spark, data_dir))


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overheating episodes, suppressing flapping around the threshold."""
    return incidents.overheat_episodes(load_readings(spark, data_dir))


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier readings relative to each device's typical values."""
    return incidents.robust_outliers(load_readings(spark, data_dir))


def reading_at_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device's latest reading as of each inspection."""
    inspections = load(spark, data_dir, "device_inspections")
    return incidents.reading_at_inspection(inspections, load_readings(spark, data_dir))
