"""Loaders for a data directory, where each table is a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from thermotide import schemas
from thermotide.operators.layout import repartition_for_parallelism
from thermotide.sources.brokers import FileBroker
from thermotide.sources.store import ReadingsTable

TABLE_SCHEMAS = {
    "sensor_messages": schemas.MESSAGE_SCHEMA,
    "sensor_readings": schemas.READING_SCHEMA,
    "reading_writes": schemas.WRITE_LOG_SCHEMA,
    "legacy_readings": schemas.LEGACY_READING_SCHEMA,
    "device_samples": schemas.SAMPLE_SCHEMA,
    "consumer_commits": schemas.COMMIT_SCHEMA,
    "device_inspections": schemas.INSPECTION_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def open_recorded_broker(data_dir: str) -> FileBroker:
    """Open the recorded messages as a `FileBroker`, for jobs that take a broker."""
    return FileBroker(get_table_path(data_dir, "sensor_messages"))


def open_readings_table(data_dir: str, name: str = "sensor_readings") -> ReadingsTable:
    """Open a `ReadingsTable`, for jobs that take a table by format and location."""
    return ReadingsTable("parquet", get_table_path(data_dir, name))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings from the keyed store."""
    return load(spark, data_dir, "sensor_readings")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded broker messages."""
    return load(spark, data_dir, "sensor_messages")


def load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded broker messages, repartitioned for parallel parsing."""
    return repartition_for_parallelism(load_messages(spark, data_dir), "msg_offset")


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the device samples measured by the producers."""
    return load(spark, data_dir, "device_samples")
