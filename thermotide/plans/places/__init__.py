"""Geospatial queries over device locations."""

from pyspark.sql import DataFrame, SparkSession

from thermotide.analytics import peers, places
from thermotide.sources.datasets import load_readings


def grid_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures on a grid of 0.1-degree cells."""
    return places.grid_temperature_map(load_readings(spark, data_dir))


def device_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's daily travel distance and implausible position jumps."""
    return places.device_travel(load_readings(spark, data_dir))


def nearest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's three nearest neighbours, to use as fallbacks if it fails."""
    return places.nearest_devices(load_readings(spark, data_dir))


def peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature correlation between nearby devices."""
    return peers.peer_correlation(load_readings(spark, data_dir))


def device_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby devices into sites and report each site's extremes."""
    return places.device_sites(load_readings(spark, data_dir))


def restart_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the device IDs that each physical sensor used across restarts."""
    return places.restart_chains(load_readings(spark, data_dir))


def heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat events spanning adjacent grid cells and hours."""
    return places.heat_events(load_readings(spark, data_dir))


def fill_outages_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use nearby devices to impute hours with no readings or no usable temperature."""
    return peers.fill_outages(load_readings(spark, data_dir))
