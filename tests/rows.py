"""Helpers for building test rows, DataFrames and Parquet tables."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermotide.sources.datasets import TABLE_SCHEMAS, get_table_path

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_datetime(iso_string: str = "2018-06-05", seconds: float = 0) -> datetime:
    """Parse an ISO date or timestamp as UTC and add an optional offset in seconds."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_reading(
    device_id: str,
    temperature: int | None,
    event_time: datetime,
    location: tuple = (1.5, 2.5),
) -> tuple:
    return device_id, temperature, *location, event_time


def make_envelope(
    device_id: object,
    temperature: object,
    event_time: object,
    location: tuple = (1.5, 2.5),
) -> bytes:
    data = {
        "deviceId": device_id,
        "temperature": temperature,
        "location": {"latitude": location[0], "longitude": location[1]},
        "time": (
            to_epoch_millis(event_time)
            if isinstance(event_time, datetime)
            else event_time
        ),
    }
    return json.dumps({"data": data}).encode()


def make_message(
    offset: int,
    payload: bytes | None,
    timestamp: datetime | None = None,
    topic: str = "readings-main",
    partition: int = 0,
    key: bytes | None = None,
) -> tuple:
    """Build a broker record. The timestamp defaults to `offset` seconds into the report day."""
    return (
        key,
        payload,
        topic,
        partition,
        offset,
        timestamp or utc_datetime(seconds=offset),
    )


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_data_dir(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            get_table_path(folder, name),
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a data directory without using Spark."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()
