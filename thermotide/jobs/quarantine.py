"""Quarantine invalid messages and recover readings from repairable payloads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.functions.envelope import json_elements, decode_utf8
from thermotide.functions.time import parse_utc_millis_text
from thermotide.operators.messages import (
    WIRE_FIELDS,
    filter_accepted,
    validate_wire_readings,
    filter_rejected,
    validate_messages,
    clear_accepted_bytes,
)
from thermotide.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA, OFFSET_KEY, READING_SCHEMA
from thermotide.scratch import write_table
from thermotide.sources.files import write_partitioned, write_atomic_if_absent


@dataclass(frozen=True)
class SplitResult:
    """The output tables of a split: parsed readings and quarantined messages."""

    readings: DataFrame
    quarantine: DataFrame


def split_messages(messages: DataFrame, output_dir: str) -> SplitResult:
    """Write accepted readings and rejected messages separately, and verify that none were lost.

    Writes the `verdict=accepted` and `verdict=rejected` partitions of `output_dir` in a single
    pass with no shuffle. Raises RuntimeError if the directory holds output from a different input.
    """
    spark = messages.sparkSession
    verdict = F.expr("IF(reason IS NULL, 'accepted', 'rejected')")
    hashed_df = messages.withColumn("digest", F.xxhash64(*MESSAGE_SCHEMA.names))
    validated_df = clear_accepted_bytes(validate_messages(hashed_df)).withColumn(
        "verdict", verdict
    )
    write_atomic_if_absent(
        spark,
        output_dir,
        lambda staging_path: write_partitioned(validated_df, staging_path, "verdict"),
    )

    written_df = spark.read.schema(validated_df.schema).parquet(output_dir)
    actual, expected = (
        df.selectExpr("count(*)", "sum(CAST(digest AS DECIMAL(38)))").first()
        for df in (written_df, hashed_df)
    )
    if actual != expected:
        raise RuntimeError(
            f"{output_dir} holds {actual[0]} messages that are not these {expected[0]}"
            f" (written: {actual[0]} of {expected[0]})"
        )
    return SplitResult(
        readings=written_df.filter("verdict = 'accepted'").select(
            *READING_SCHEMA.names, *ARRIVAL_ORDER
        ),
        quarantine=filter_rejected(written_df.filter("verdict = 'rejected'")),
    )


def describe_rejects(quarantine: DataFrame) -> DataFrame:
    """Return each quarantined message's offset key, reason, decoded payload and size in bytes."""
    return quarantine.select(
        *OFFSET_KEY,
        "reason",
        decode_utf8("msg_value").alias("payload"),
        F.length("msg_value").cast("long").alias("payload_bytes"),
    )


def recover_rejects(quarantine: DataFrame, output_dir: str) -> SplitResult:
    """Write repaired readings and unrecoverable messages to separate tables.

    Recovered readings are not added to the store, so they can be reviewed first.
    """
    readings = write_table(repaired_readings(quarantine), f"{output_dir}/recovered")
    unrecoverable_df = quarantine.join(readings, list(OFFSET_KEY), "anti").select(
        *quarantine.columns
    )
    return SplitResult(
        readings, write_table(unrecoverable_df, f"{output_dir}/quarantine")
    )


def repaired_readings(quarantine: DataFrame) -> DataFrame:
    """Extract readings from corrupt payloads that can be repaired unambiguously.

    Handles envelopes batched in an array, quoted numbers, UTC timestamp strings and fractional
    temperatures, which are rounded half away from zero. Misspelled field names are not corrected.
    """
    raw_columns = {}
    for name, path in {**WIRE_FIELDS, "location": "location"}.items():
        value = F.try_variant_get("candidate", f"$.data.{path}", "variant")
        raw_columns[name] = value.try_cast("string")
        raw_columns[f"{name}_kind"] = F.schema_of_variant(value)

    def is_numeric(name: str) -> Column:
        is_numeric_string = F.col(name).rlike(r"\A-?\d+(\.\d+)?\z")
        return is_numeric_string | F.col(f"{name}_kind").rlike(r"\A(DECIMAL|DOUBLE)")

    raw_time = F.col("time_ms")
    is_integer = F.col("time_ms_kind").isin("BIGINT", "STRING") & raw_time.rlike(
        r"\A-?\d+\z"
    )
    repairs = {
        "device_id": F.when(F.col("device_id_kind") == "STRING", F.col("device_id")),
        "temperature": F.when(
            is_numeric("temperature"), F.col("temperature").try_cast("decimal(38)")
        ),
        "location": F.when(
            F.col("location_kind").startswith("OBJECT"), F.col("location")
        ),
        "latitude": F.when(
            is_numeric("latitude"), F.col("latitude").try_cast("double")
        ),
        "longitude": F.when(
            is_numeric("longitude"), F.col("longitude").try_cast("double")
        ),
        "time_ms": F.when(is_integer, raw_time.try_cast("long")).otherwise(
            parse_utc_millis_text(raw_time)
        ),
    }
    repair_failures = [
        F.col(name).isNotNull() & repaired.isNull()
        for name, repaired in repairs.items()
    ]
    wire_df = (
        quarantine.filter("reason = 'corrupt'")
        .select(
            *OFFSET_KEY,
            F.posexplode(json_elements("msg_value")).alias(
                "element_index", "candidate"
            ),
        )
        .withColumns(raw_columns)
        .withColumns({**repairs, "is_corrupt": F.greatest(*repair_failures)})
    )
    return filter_accepted(validate_wire_readings(wire_df)).select(
        *OFFSET_KEY, "element_index", *READING_SCHEMA.names
    )
