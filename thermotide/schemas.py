"""Schemas and key columns for each pipeline stage, from producer samples to stored readings."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


COORDINATES_SCHEMA = build_struct(latitude=DoubleType(), longitude=DoubleType())

SAMPLE_SCHEMA = build_struct(
    device_id=StringType(),
    temperature=LongType(),
    coords=COORDINATES_SCHEMA,
    time_ms=LongType(),
)

# JSON payload sent by devices; `time` is in epoch milliseconds.
ENVELOPE_SCHEMA = build_struct(
    data=build_struct(
        deviceId=StringType(),
        temperature=LongType(),
        location=COORDINATES_SCHEMA,
        time=LongType(),
    )
)

BROKER_METADATA_SCHEMA = build_struct(
    topic=StringType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
)

MESSAGE_SCHEMA = build_struct(
    build_struct(msg_key=BinaryType(), msg_value=BinaryType()), BROKER_METADATA_SCHEMA
)

READING_SCHEMA = build_struct(
    device_id=StringType(),
    temperature=IntegerType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    reading_time=TimestampType(),
)

WRITE_LOG_SCHEMA = build_struct(READING_SCHEMA, write_seq=LongType())

LEGACY_READING_SCHEMA = build_struct(
    device_id=StringType(),
    temperature=LongType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    time_text=StringType(),
)

COMMIT_SCHEMA = build_struct(
    group_name=StringType(),
    topic=StringType(),
    partition_id=LongType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)

POSITION_SCHEMA = build_struct(
    topic=StringType(), partition_id=LongType(), next_offset=LongType()
)

INSPECTION_SCHEMA = build_struct(
    inspection_id=LongType(),
    device_id=StringType(),
    inspected_at=TimestampType(),
    probe_temperature=IntegerType(),
    faulty=BooleanType(),
)

# The timestamp comes first because it sorts faster than a device ID that most adjacent rows share.
READING_KEY = ("reading_time", "device_id")
# For large shuffles and files: rows clustered by device compress well regardless of fleet size.
DEVICE_FIRST_KEY = READING_KEY[::-1]
READING_VALUE_COLUMNS = ("temperature", "latitude", "longitude")

TOPIC_PARTITION_KEY = ("topic", "partition_id")
OFFSET_KEY = (*TOPIC_PARTITION_KEY, "msg_offset")
ARRIVAL_ORDER = ("msg_time", *OFFSET_KEY)
