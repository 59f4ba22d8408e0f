"""File-based and Cassandra readings stores, and the quarantine table for rejected messages."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType, TimestampType

from thermotide.functions.time import in_day_range, parse_timestamp, utc_day
from thermotide.operators.keys import conform_to_schema, get_latest_per_key
from thermotide.schemas import (
    ARRIVAL_ORDER,
    DEVICE_FIRST_KEY,
    MESSAGE_SCHEMA,
    OFFSET_KEY,
    READING_SCHEMA,
    READING_KEY,
    BROKER_METADATA_SCHEMA,
    build_struct,
)
from thermotide.sources.files import HadoopFileSystem, create_empty_df
from thermotide.sources.folder_table import (
    DAY_COLUMN,
    LAYER_COLUMN,
    PartitionValue,
    open_daily_table,
)
from thermotide.sources.keyed_table import KeyedPartitionedTable

# Deduplication order for messages with the same device and second: keep the latest by broker
# arrival or by event time. Ties are broken by the highest temperature, latitude and longitude.
BY_ARRIVAL = ARRIVAL_ORDER
BY_MEASUREMENT = ("time_ms",)

CASSANDRA = "org.apache.spark.sql.cassandra"

# File formats that round-trip every value losslessly, and the options they need to do so.
_FILE_FORMATS = {"parquet": {}, "orc": {}, "avro": {}, "json": {"timeZone": "UTC"}}

VERSION_COLUMNS = (*BY_ARRIVAL, *BY_MEASUREMENT, "revision")
_VERSIONED_READING = build_struct(
    READING_SCHEMA, BROKER_METADATA_SCHEMA, time_ms=LongType(), revision=LongType()
)


class ReadingsSink(Protocol):
    """Sink interface for the ingestion job."""

    def upsert(self, df: DataFrame) -> None:
        """Upsert readings from valid messages. Must be idempotent and order-independent."""

    def read(self) -> DataFrame:
        """Return one reading per device and second."""


@dataclass(frozen=True)
class FileStore:
    """A keyed table partitioned by UTC day, shared by ingestion, maintenance and reporting.

    Each row holds the five reading columns plus the `VERSION_COLUMNS` of its source message. A
    repair increments `revision` and preserves the other version columns, so a replayed message
    never overwrites the repair, but a newer message does.
    """

    table: KeyedPartitionedTable
    precedence: Sequence[str]

    @property
    def path(self) -> str:
        return self.table.versions.path

    def create(self, readings: DataFrame) -> None:
        """Create the store if absent, with unversioned readings that any message supersedes."""
        self.table.create(conform_to_schema(readings, READING_SCHEMA))

    def upsert(self, df: DataFrame, is_cached: bool = False) -> None:
        self.table.upsert(df.select(*READING_SCHEMA.names, *self.precedence), is_cached)

    def read(self, days: Iterable[PartitionValue] | None = None) -> DataFrame:
        return self.table.read(days).select(*READING_SCHEMA.names)

    def ranked_days_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows, including version columns, for the days present in `df`.

        Intended for writers, as it first commits any pending partition overwrites.
        """
        self.table.versions.finish_replacing()
        return self.table.read(self.table.versions.names_of(df))


def open_file_store(
    spark: SparkSession,
    path: str,
    precedence: Sequence[str] = BY_ARRIVAL,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> FileStore:
    """The store at `path`, which may be new. A table in another layout is refused."""
    if format not in _FILE_FORMATS:
        raise ValueError(
            f"a {format} table cannot keep one exact row per device and second;"
            f" use {', '.join(_FILE_FORMATS)} or {CASSANDRA}"
        )
    fs = HadoopFileSystem(spark, path)
    sample_dir = next(fs.matching(f"{path}/{DAY_COLUMN}=*"), path)
    if fs.is_file(path) or any(map(fs.is_file, fs.matching(f"{sample_dir}/[!_.]*"))):
        raise ValueError(
            f"{path} holds a table in another layout; copy it into a store first"
        )
    table_kwargs = {
        "format": format,
        "options": {**_FILE_FORMATS[format], **(options or {})},
    }
    versions = open_daily_table(
        spark,
        path,
        _VERSIONED_READING,
        "reading_time",
        order=DEVICE_FIRST_KEY,
        **table_kwargs,
    )
    return FileStore(
        KeyedPartitionedTable(versions, DEVICE_FIRST_KEY, VERSION_COLUMNS), precedence
    )


def open_quarantine_table(spark: SparkSession, path: str) -> KeyedPartitionedTable:
    """Open the table of raw rejected messages and their `reason`, deduplicated by offset."""
    versions = open_daily_table(
        spark, path, build_struct(MESSAGE_SCHEMA, reason=StringType()), "msg_time"
    )
    return KeyedPartitionedTable(versions, OFFSET_KEY[::-1], ())


@dataclass(frozen=True)
class ReadingsTable:
    """A readings table identified by format and location: a file store, plain files or a database.

    `options` are passed to the connector. `columns` maps this library's column names to the
    table's where they differ, for example `{"device_id": "deviceId", "reading_time": "time"}`.
    """

    format: str = "parquet"
    location: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def identity(self) -> str:
        """Return a stable identifier for the table."""
        return (self.location or "").rstrip("/") or repr(sorted(self.options.items()))

    def read(self, spark: SparkSession, day: date | None = None) -> DataFrame:
        """Read the table as `READING_SCHEMA`, optionally filtered to one UTC day."""
        readings = self.with_days(spark, None if day is None else [day])
        if day is not None:
            partition_filter = F.col(DAY_COLUMN) == day.isoformat()
            readings = readings.filter(
                in_day_range("reading_time", day) & partition_filter
            )
        return readings.drop(DAY_COLUMN)

    def with_days(
        self, spark: SparkSession, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the table as `READING_SCHEMA` plus `utc_day`, which allows partition pruning.

        If `days` is given, a file store lists only those partitions. Other sources ignore it.
        """
        if self._is_file_store(spark):
            store = open_file_store(
                spark, self.location, format=self.format, options=self.options
            )
            return store.table.scan(days).select(*READING_SCHEMA.names, DAY_COLUMN)
        df = self._load(spark, READING_SCHEMA)
        if DAY_COLUMN in df.columns:
            return conform_to_schema(
                df, StructType([*READING_SCHEMA, df.schema[DAY_COLUMN]])
            )
        return conform_to_schema(df, READING_SCHEMA).withColumn(
            DAY_COLUMN, utc_day("reading_time")
        )

    def read_as(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table as `schema` (e.g. with string timestamps), matching columns by name."""
        return conform_to_schema(self._load(spark, schema), schema)

    def sink(
        self, spark: SparkSession, precedence: Sequence[str] = BY_ARRIVAL
    ) -> ReadingsSink:
        """Open the table as an upsert sink. Fails unless it can losslessly keep one row per key."""
        if self.format == CASSANDRA:
            return CassandraStore(spark, self, precedence)
        if self.format in _FILE_FORMATS and (self.columns or not self.location):
            raise ValueError(
                "a store on files needs a location, and has its own column names"
            )
        return open_file_store(
            spark, self.location, precedence, self.format, self.options
        )

    def _is_file_store(self, spark: SparkSession) -> bool:
        if (
            self.format not in _FILE_FORMATS
            or not self.location
            or HadoopFileSystem.is_pattern(self.location)
        ):
            return False
        layer_glob = f"{self.location}/{DAY_COLUMN}=*/{LAYER_COLUMN}=*"
        return any(HadoopFileSystem(spark, self.location).matching(layer_glob))

    def _load(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Load the table, apply the column mapping and cast string columns to `schema` types."""
        try:
            df = spark.read.load(self.location, self.format, **self.options)
        except AnalysisException as error:
            # A day-partitioned store has no files to infer a schema from until its first reading.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return create_empty_df(spark, schema)
        df = df.withColumnsRenamed(
            {source: target for target, source in self.columns.items()}
        )
        string_columns = {
            name.lower() for name, dtype in df.dtypes if dtype == "string"
        }
        return df.withColumns(
            {
                f.name: _cast_column(f.name, f.dataType)
                for f in schema
                if f.name in string_columns
            }
        )


def _cast_column(column: str, dtype: DataType) -> Column:
    return (
        parse_timestamp(F.col(column))
        if dtype == TimestampType()
        else F.col(column).cast(dtype)
    )


@dataclass(frozen=True)
class CassandraStore:
    """A Cassandra readings table with a primary key of device and second.

    Cassandra resolves conflicts by last-write-wins, so the write time comes from the message
    rather than the wall clock. Conflicts across batches are resolved at millisecond precision.
    """

    spark: SparkSession
    table: ReadingsTable
    precedence: Sequence[str]

    def upsert(self, df: DataFrame) -> None:
        self.records(df).write.save(
            format=CASSANDRA, mode="append", **self.write_options()
        )

    def read(self) -> DataFrame:
        return self.table.read(self.spark)

    def records(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key with its `write_time`, using the table's column names."""
        versioned_df = df.select(*READING_SCHEMA.names, *self.precedence)
        write_time_expr = (
            "unix_micros(msg_time)"
            if "msg_time" in self.precedence
            else "time_ms * 1000"
        )
        return (
            get_latest_per_key(versioned_df, READING_KEY, self.precedence)
            .selectExpr(*READING_SCHEMA.names, f"{write_time_expr} AS write_time")
            .withColumnsRenamed(dict(self.table.columns))
        )

    def write_options(self) -> dict[str, str]:
        """Build the connector options for an upsert."""
        return {**self.table.options, "writetime": "write_time"}
