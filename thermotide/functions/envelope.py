"""Serialization and deserialization of JSON message envelopes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from thermotide.schemas import ENVELOPE_SCHEMA, build_struct

STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def decode_message_key() -> Column:
    """Decode the message key as a device ID; null if the key is missing or not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_key").cast("string"))


def parse_envelope(column: str) -> Column:
    """Parse an envelope into a struct of `data` and the corrupt-record field `unparsed`."""
    schema = build_struct(ENVELOPE_SCHEMA, unparsed=StringType())
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unparsed"}
    return F.from_json(F.col(column).cast("string"), schema, options)


def encode_envelope(
    device_id: Column,
    temperature: Column,
    latitude: Column,
    longitude: Column,
    time_ms: Column,
) -> Column:
    """Serialize an envelope as strict JSON, omitting null, NaN and infinite values."""
    location = F.struct(
        _finite_or_null(latitude).alias("latitude"),
        _finite_or_null(longitude).alias("longitude"),
    )
    data = F.struct(
        device_id.alias("deviceId"),
        temperature.alias("temperature"),
        location.alias("location"),
        time_ms.alias("time"),
    )
    return F.to_json(F.struct(data.alias("data")))


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def json_elements(column: str) -> Column:
    """Parse a payload's top-level JSON values into an array of variants.

    A JSON array yields its elements, any other JSON value yields one element, and invalid JSON
    yields a single null.
    """
    text = F.col(column).cast("string")
    return F.coalesce(_array_elements(text), F.array(F.try_parse_json(text)))


def json_element_texts(column: str) -> Column:
    """Return a payload's top-level JSON values as strings. Non-arrays pass through unparsed."""
    text = F.col(column).cast("string")
    return F.coalesce(
        F.transform(_array_elements(text), lambda e: F.to_json(e)), F.array(text)
    )


def _array_elements(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A\s*\["), F.try_parse_json(text).try_cast("array<variant>")
    )
