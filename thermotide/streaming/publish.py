"""The sample producer and the end-to-end pipeline from samples to reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermotide.analytics.reports import device_report
from thermotide.jobs.reports import DeviceReports
from thermotide.operators.messages import (
    WIRE_FIELDS,
    decode_payloads,
    encode_samples,
    parse_envelopes,
)
from thermotide.sources.brokers import EARLIEST, Broker, Delivery, FileBroker
from thermotide.sources.store import (
    BY_MEASUREMENT,
    ReadingsTable,
    open_quarantine_table,
)
from thermotide.streaming.ingest import Ingest
from thermotide.streaming.runtime import AVAILABLE_NOW, DEFAULT_INTERVAL, start_query


def publish_samples(
    samples: DataFrame,
    sink: Broker,
    topic: str,
    producer_config: Delivery = Delivery(),
    progress: str | None = None,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery | None:
    """Publish every sample as a JSON envelope keyed by device, without validation or filtering.

    A batch DataFrame is published immediately. A streaming DataFrame requires a checkpoint location
    in `progress`, and its query is returned.
    """
    messages = encode_samples(samples, topic)
    if not samples.isStreaming:
        sink.publish(messages, producer_config)
        return None
    if progress is None:
        raise ValueError("publishing a stream needs a folder for its progress")
    return start_query(sink.publisher(messages, producer_config), progress, interval)


def parse_published_samples(messages: DataFrame) -> DataFrame:
    """Return each message's topic, decoded key and payload, and parsed sample fields."""
    parsed_df = parse_envelopes(decode_payloads(messages))
    return parsed_df.select("topic", "message_key", "payload", *WIRE_FIELDS)


class TelemetryPipeline:
    """Runs the producer, ingestion and reporting, with checkpoints and quarantine in `folder`.

    `broker` and `store` may be external services; by default they are backed by files in `folder`.

    Samples are published in parallel, so they reach the broker in no particular order. A device's
    readings within one second are therefore deduplicated by latest event time, not arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str,
        broker: Broker | None = None,
        store: ReadingsTable | None = None,
        producer_config: Delivery = Delivery(),
    ):
        self.folder = folder
        self.topic = topic
        self.delivery = producer_config
        self.broker = broker or FileBroker(f"{folder}/topics")
        store = store or ReadingsTable("parquet", f"{folder}/readings")
        self.table = store.sink(spark, BY_MEASUREMENT)
        self.quarantine = open_quarantine_table(spark, f"{folder}/quarantine")
        self._ingest = Ingest(
            spark,
            self.broker,
            [topic],
            self.table,
            self.quarantine,
            f"{folder}/ingest_progress",
        )

    def start(
        self, samples: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start or resume the producer and ingest queries."""
        checkpoint_path = f"{self.folder}/producer_progress"
        producer_query = publish_samples(
            samples, self.broker, self.topic, self.delivery, checkpoint_path, interval
        )
        if interval is AVAILABLE_NOW:
            producer_query.awaitTermination()
        return [producer_query, self._ingest.start(EARLIEST, interval)]

    def reports(self, day: date) -> DeviceReports:
        """Build the device reports from the readings stored so far."""
        return DeviceReports(device_report(self.table.read(), day), day)
