"""Inspect a topic without assuming a payload schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from thermotide.analytics import payloads
from thermotide.operators.layout import repartition_for_parallelism
from thermotide.operators.messages import decode_payloads
from thermotide.schemas import OFFSET_KEY
from thermotide.sources.brokers import EARLIEST, LATEST, TimeBound, Broker, Topics


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and payloads from bytes to strings."""
    return decode_payloads(messages).select(
        *OFFSET_KEY, "msg_time", "message_key", "payload"
    )


@dataclass(frozen=True)
class TopicInspection:
    """A snapshot of messages and the fields inferred from their payloads."""

    messages: DataFrame
    fields: DataFrame

    def texts(self) -> DataFrame:
        """Return the messages with their raw payloads decoded as strings."""
        return decode_messages(self.messages)

    def schema_report(self) -> DataFrame:
        """Return the inferred and declared type of each field."""
        return payloads.add_declared_types(self.fields)

    def records(self) -> DataFrame:
        """Parse the payloads into one column per field, including undeclared fields."""
        return payloads.build_inferred_table(self.messages, self.fields)


def inspect_topics(
    spark: SparkSession,
    source: Broker,
    topics: Topics = None,
    start: TimeBound = EARLIEST,
    end: TimeBound = LATEST,
) -> TopicInspection:
    """Infer a single schema from all payloads in a snapshot, without sampling."""
    messages = repartition_for_parallelism(
        source.read(spark, topics, start, end), "msg_offset"
    )
    return TopicInspection(messages, payloads.infer_fields(messages))
