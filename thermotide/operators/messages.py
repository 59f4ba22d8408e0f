"""Convert between broker messages and readings. All but `deduplicate_readings` support streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.functions.envelope import encode_envelope, parse_envelope, decode_utf8
from thermotide.functions.time import (
    is_valid_epoch_millis,
    format_with_offset,
    truncate_to_seconds,
)
from thermotide.operators.keys import conform_to_schema, get_latest_per_key
from thermotide.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    READING_KEY,
    SAMPLE_SCHEMA,
)

REJECT_REASONS = ("corrupt", "key_missing", "out_of_range")

# Maps each flat column of a wire reading to its field path within the envelope's `data`.
WIRE_FIELDS = {
    "device_id": "deviceId",
    "temperature": "temperature",
    "latitude": "location.latitude",
    "longitude": "location.longitude",
    "time_ms": "time",
}


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add `message_key` and `payload`: the key and value decoded as UTF-8, without trimming."""
    return messages.withColumns(
        {"message_key": decode_utf8("msg_key"), "payload": decode_utf8("msg_value")}
    )


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add `is_corrupt` and the five wire fields as sent, all null for a corrupt payload."""
    # The generator blocks predicate pushdown, so each payload is parsed once however it is used.
    parsed = messages.select("*", F.inline(F.array(parse_envelope("msg_value"))))
    field_exprs = [
        f"IF(unparsed IS NULL, data.{path}, NULL) AS {name}"
        for name, path in WIRE_FIELDS.items()
    ]
    flattened = parsed.selectExpr(
        "*", "unparsed IS NOT NULL AS is_corrupt", *field_exprs
    )
    return flattened.drop("data", "unparsed")


def validate_wire_readings(wire_readings: DataFrame) -> DataFrame:
    """Cast parsed rows to their storage types and add a rejection `reason`, null if valid."""
    time_ms = F.col("time_ms")
    temperature = F.col("temperature").try_cast("int")
    overflows_int = F.col("temperature").isNotNull() & temperature.isNull()
    reason = (
        F.when(F.col("is_corrupt"), "corrupt")
        .when(
            F.expr("device_id IS NULL OR device_id = '' OR time_ms IS NULL"),
            "key_missing",
        )
        .when(overflows_int | ~is_valid_epoch_millis(time_ms), "out_of_range")
    )
    output_cols = {
        "reason": reason,
        "temperature": temperature,
        "reading_time": truncate_to_seconds(time_ms),
    }
    return wire_readings.withColumns(output_cols).drop("is_corrupt")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return every message with its parsed reading, `time_ms` and rejection `reason`, if any."""
    return validate_wire_readings(parse_envelopes(messages))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the raw broker messages that failed validation, with their `reason`."""
    return validated.filter("reason IS NOT NULL").select(
        *MESSAGE_SCHEMA.names, "reason"
    )


def clear_accepted_bytes(validated: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid messages, since only the quarantine needs them."""
    return validated.withColumns(
        {
            name: F.expr(f"IF(reason IS NULL, NULL, {name})")
            for name in ("msg_key", "msg_value")
        }
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages, each with its parsed reading and `time_ms`."""
    return filter_accepted(validate_messages(messages))


def deduplicate_readings(valid_messages: DataFrame) -> DataFrame:
    """Deduplicate readings by device and second, keeping the last valid one to arrive."""
    readings = valid_messages.select(*READING_SCHEMA.names, *ARRIVAL_ORDER)
    return get_latest_per_key(readings, READING_KEY, ARRIVAL_ORDER).select(
        *READING_SCHEMA.names
    )


def delay_ms() -> Column:
    """Return a valid message's delay in reaching the broker; negative if its clock is ahead."""
    return F.unix_millis("msg_time") - F.col("time_ms")


def flatten_samples(samples: DataFrame) -> DataFrame:
    """Flatten the nested coordinates of samples into top-level columns."""
    return conform_to_schema(samples, SAMPLE_SCHEMA).select(
        "device_id", "coords.latitude", "coords.longitude", "temperature", "time_ms"
    )


def normalize_time(wire_readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add `time_ms` truncated to seconds as a timestamp, a UTC string and a string in `zone`."""
    return wire_readings.withColumn(
        "reading_time", truncate_to_seconds(F.col("time_ms"))
    ).withColumns(
        {
            "time_text": format_with_offset("reading_time"),
            "local_time_text": format_with_offset("reading_time", zone),
        }
    )


def encode_samples(samples: DataFrame, topic: str) -> DataFrame:
    """Encode each sample as an outgoing message, keyed by device to preserve per-device order."""
    if not topic:
        raise ValueError("a topic is required")
    payload = encode_envelope(**{name: F.col(name) for name in WIRE_FIELDS})
    return flatten_samples(samples).select(
        F.coalesce("device_id", F.lit("")).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        F.lit(topic).alias("topic"),
    )
