"""Reading, parsing, inspecting and publishing messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermotide.analytics import payloads
from thermotide.jobs import inspection, quarantine
from thermotide.operators import messages
from thermotide.operators.layout import repartition_for_parallelism
from thermotide.plans.defaults import LOCAL_ZONE, MAIN_TOPIC, PRODUCTION_TOPICS
from thermotide.schemas import OFFSET_KEY
from thermotide.scratch import materialize, new_scratch_path
from thermotide.sources.brokers import TimeBound, FileBroker, Topics
from thermotide.sources.datasets import (
    load_messages,
    load_payloads,
    load_samples,
    open_recorded_broker,
)
from thermotide.streaming.publish import publish_samples, parse_published_samples


def message_batch_source(
    spark: SparkSession, data_dir: str, topics: Topics = None
) -> DataFrame:
    """Read the topics as a batch DataFrame of raw messages."""
    return open_recorded_broker(data_dir).read(spark, topics)


def topic_range_read(
    spark: SparkSession,
    data_dir: str,
    topics: Topics = PRODUCTION_TOPICS,
    start: TimeBound = datetime(2018, 6, 5),
    end: TimeBound = datetime(2018, 6, 8),
) -> DataFrame:
    """Read an offset range resolved from timestamps, decoding keys and payloads as text."""
    return inspection.decode_messages(
        open_recorded_broker(data_dir).read(spark, topics, start, end)
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's payload as text."""
    return messages.decode_payloads(load_messages(spark, data_dir)).select(
        *OFFSET_KEY, "payload"
    )


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a flat wire reading, flagging corrupt payloads."""
    parsed = messages.parse_envelopes(load_payloads(spark, data_dir))
    return parsed.select(*OFFSET_KEY, "is_corrupt", *messages.WIRE_FIELDS)


def parse_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all payloads with one inferred schema, so fields from new firmware become columns."""
    return inspection.inspect_topics(spark, open_recorded_broker(data_dir)).records()


def topic_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields found across all payloads, with their inferred and declared types."""
    return inspection.inspect_topics(
        spark, open_recorded_broker(data_dir)
    ).schema_report()


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and types seen per topic and day."""
    return payloads.schema_drift(load_payloads(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into valid readings and quarantined rejects, and list the rejects."""
    split = quarantine.split_messages(
        load_payloads(spark, data_dir), new_scratch_path(spark, "split")
    )
    return quarantine.describe_rejects(split.quarantine)


def recover_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from quarantined messages by applying simple repairs."""
    rejects = messages.filter_rejected(
        messages.validate_messages(load_payloads(spark, data_dir))
    )
    output_dir = new_scratch_path(spark, "recovery")
    return quarantine.recover_rejects(
        materialize(rejects, "quarantine"), output_dir
    ).readings


def flatten_readings(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Flatten samples, with their time truncated to seconds as a timestamp and as strings."""
    flattened = messages.flatten_samples(load_samples(spark, data_dir))
    return messages.normalize_time(flattened, zone).drop("time_ms")


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's epoch milliseconds and its stored, whole-second timestamp."""
    normalized = messages.normalize_time(
        messages.valid_messages(load_payloads(spark, data_dir))
    )
    return normalized.select(*OFFSET_KEY, "time_ms", "reading_time", "time_text")


def encode_envelopes(
    spark: SparkSession, data_dir: str, topic: str = MAIN_TOPIC
) -> DataFrame:
    """Return each sample's JSON envelope along with the values a consumer parses from it."""
    samples = repartition_for_parallelism(load_samples(spark, data_dir))
    return parse_published_samples(messages.encode_samples(samples, topic))


def publish_readings(
    spark: SparkSession, data_dir: str, topic: str = MAIN_TOPIC
) -> DataFrame:
    """Publish the samples table and read the messages back."""
    sink = FileBroker(new_scratch_path(spark, "topics"))
    publish_samples(
        repartition_for_parallelism(load_samples(spark, data_dir)), sink, topic
    )
    return parse_published_samples(sink.read(spark))
