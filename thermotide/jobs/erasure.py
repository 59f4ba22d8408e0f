"""Erasure of device data across tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.functions.envelope import decode_message_key, decode_utf8
from thermotide.operators.joins import join_materialized_lookup
from thermotide.operators.messages import validate_messages
from thermotide.scratch import materialize
from thermotide.sources.files import write_atomic_if_absent

_OWNER_COLUMN = "erasure_owner"

# Captures the first complete JSON string value of a "deviceId" key, including its quotes.
_DEVICE_ID_PATTERN = (
    r'"deviceId"\s*:\s*("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
)


def erase_devices(
    devices: DataFrame, tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each table to `output_dir`, excluding rows for any `device_id` in `devices`.

    Each table must have a `device_id` column or contain raw messages. Valid messages are matched
    on the device ID in the payload. Rejected messages are matched on the message key or, if there
    is none, the first device ID found in the payload. All other rows are copied unchanged.

    Returns the written receipt, with `removed_rows` and `table_rows_left` per device and table.
    Each table is verified after it is written. An interrupted run can be resumed in the same
    directory. Inputs are not modified; the caller is responsible for replacing them with the copies.
    """
    spark = devices.sparkSession

    def write_and_read_back(name: str, df: DataFrame) -> DataFrame:
        write_atomic_if_absent(spark, f"{output_dir}/{name}", df.write.parquet)
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    erased_ids = (
        devices.filter("device_id != ''")
        .select(F.col("device_id").alias(_OWNER_COLUMN))
        .distinct()
    )
    erased_ids = materialize(erased_ids, "erased-devices")
    receipts = []
    for name, table in tables.items():
        retained = write_and_read_back(
            name, _join_erased_devices(table, erased_ids, "anti").select(*table.columns)
        )
        removed_per_device = materialize(
            _join_erased_devices(table, erased_ids, "semi")
            .groupBy(_OWNER_COLUMN)
            .count(),
            "removed",
        )
        retained_count = retained.count()
        removed_count = removed_per_device.agg(F.sum("count")).first()[0] or 0
        if (
            retained_count + removed_count != table.count()
            or not _join_erased_devices(retained, erased_ids, "semi").isEmpty()
        ):
            raise RuntimeError(
                f"{output_dir}/{name} is not that table without these devices"
            )
        receipts.append(
            erased_ids.join(removed_per_device, _OWNER_COLUMN, "left").select(
                F.col(_OWNER_COLUMN).alias("device_id"),
                F.lit(name).alias("table_name"),
                F.coalesce("count", F.lit(0)).alias("removed_rows"),
                F.lit(retained_count).cast("long").alias("table_rows_left"),
            )
        )
    return write_and_read_back("receipt", reduce(DataFrame.union, receipts))


def _join_erased_devices(
    table: DataFrame, erased_ids: DataFrame, how: str
) -> DataFrame:
    """Return the rows that match (`semi`) or do not match (`anti`) an erased device."""
    if "device_id" in table.columns:
        with_join_key = table.withColumn(_OWNER_COLUMN, F.col("device_id"))
    else:
        with_join_key = validate_messages(table).select(
            *table.columns, _resolve_message_device_id().alias(_OWNER_COLUMN)
        )
    return join_materialized_lookup(
        with_join_key,
        erased_ids,
        [_OWNER_COLUMN],
        F.pmod(F.xxhash64(*table.columns), 1024),
        how,
    )


def _resolve_message_device_id() -> Column:
    device_id_json = F.regexp_extract(decode_utf8("msg_value"), _DEVICE_ID_PATTERN, 1)
    return (
        F.when(F.col("reason").isNull(), F.col("device_id"))
        .when(F.length("msg_key") > 0, decode_message_key())
        .otherwise(F.try_parse_json(device_id_json).cast("string"))
    )
