"""Kafka broker implementation using Spark's Kafka connector and its bundled Java client."""

import json
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from thermotide.functions.time import epoch_millis
from thermotide.schemas import POSITION_SCHEMA
from thermotide.sources.brokers import (
    EARLIEST,
    LATEST,
    TimeBound,
    Broker,
    Delivery,
    FileBroker,
    Subscription,
    Topics,
    validate_time_bounds,
    filter_by_topics,
    parse_topics,
)

# Sentinels for the earliest and latest offsets in the connector's per-partition offset JSON.
_OFFSET_SENTINELS = {EARLIEST: -2, LATEST: -1}
_CLIENT_PREFIX = "kafka."

Offsets = dict[tuple[str, int], int]


class KafkaAdmin:
    """Admin client for end offsets and consumer group offsets, keyed by topic and partition."""

    def __init__(self, spark: SparkSession, client_config: Mapping[str, str]):
        self._kafka = spark._jvm.org.apache.kafka
        self._client = self._kafka.clients.admin.AdminClient.create(dict(client_config))

    def ends(self, topics: list[str] | None) -> Offsets:
        topic_names = topics or list(self._client.listTopics().names().get())
        latest = self._kafka.clients.admin.OffsetSpec.latest()
        offset_specs = {
            self._kafka.common.TopicPartition(name, partition_info.partition()): latest
            for name, topic in self._client.describeTopics(topic_names)
            .allTopicNames()
            .get()
            .items()
            for partition_info in topic.partitions()
        }
        return self._offsets(self._client.listOffsets(offset_specs).all().get())

    def committed(self, group: str) -> Offsets:
        result = self._client.listConsumerGroupOffsets(group)
        return self._offsets(result.partitionsToOffsetAndMetadata().get())

    def commit(self, group: str, offsets: Offsets) -> None:
        partition_cls = self._kafka.common.TopicPartition
        offset_cls = self._kafka.clients.consumer.OffsetAndMetadata
        java_offsets = {
            partition_cls(*tp): offset_cls(offset) for tp, offset in offsets.items()
        }
        self._client.alterConsumerGroupOffsets(group, java_offsets).all().get()

    def close(self) -> None:
        self._client.close()

    @staticmethod
    def _offsets(java_offsets: Mapping) -> Offsets:
        return {
            (tp.topic(), tp.partition()): offset_info.offset()
            for tp, offset_info in java_offsets.items()
            if offset_info is not None
        }


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger`, `minPartitions` or
    `kafka.security.protocol`. Offsets can only be committed for a group with no active members.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    admin: Callable[[SparkSession, Mapping[str, str]], KafkaAdmin] = KafkaAdmin

    def read(
        self,
        spark: SparkSession,
        topics: Topics = None,
        start: TimeBound = EARLIEST,
        end: TimeBound = LATEST,
        headers: bool = False,
    ) -> DataFrame:
        reader = spark.read.format("kafka").option("includeHeaders", headers)
        return self.from_records(reader.load(**self.range_options(topics, start, end)))

    def stream(
        self, spark: SparkSession, subscription: Subscription, progress_path: str
    ) -> DataFrame:
        reader = spark.readStream.format("kafka")
        return self.from_records(reader.load(**self.read_options(subscription)))

    def publish(
        self,
        messages: DataFrame,
        config: Delivery = Delivery(),
        label: str | None = None,
    ) -> None:
        self.to_records(messages).write.format("kafka").save(
            **self.write_options(config)
        )

    def publisher(
        self, messages: DataFrame, config: Delivery = Delivery()
    ) -> DataStreamWriter:
        writer = self.to_records(messages).writeStream.format("kafka")
        return writer.options(**self.write_options(config))

    def ends(self, spark: SparkSession, topics: Topics = None) -> DataFrame:
        with self._admin(spark) as admin:
            return _offsets_to_df(spark, admin.ends(parse_topics(topics)))

    def committed(
        self, spark: SparkSession, group: str, topics: Topics = None
    ) -> DataFrame:
        with self._admin(spark) as admin:
            return filter_by_topics(
                _offsets_to_df(spark, admin.committed(group)), topics
            )

    def commit(self, group: str, offsets_df: DataFrame) -> None:
        if offsets := _df_to_offsets(offsets_df):
            with self._admin(offsets_df.sparkSession) as admin:
                admin.commit(group, offsets)

    def read_options(self, subscription: Subscription) -> dict[str, str]:
        """Build the connector options for a subscription."""
        topic_names = parse_topics(subscription.topics)
        starting_offsets = subscription.starting
        if subscription.positions is not None:
            starting_offsets = json.dumps(self._starting_offsets(subscription))
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **(
                {"subscribe": ",".join(topic_names)}
                if topic_names
                else {"subscribePattern": ".*"}
            ),
            "startingOffsets": starting_offsets,
            **self.options,
        }

    def range_options(
        self, topics: Topics, start: TimeBound, end: TimeBound
    ) -> dict[str, str]:
        """Build the connector options for a bounded read. Kafka resolves offsets by timestamp."""
        validate_time_bounds(start, end)
        options = self.read_options(Subscription(topics))
        if start != EARLIEST:
            del options["startingOffsets"]
            options["startingTimestamp"] = str(epoch_millis(start))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        if end != LATEST:
            options["endingTimestamp"] = str(epoch_millis(end))
        return options

    def write_options(self, config: Delivery) -> dict[str, str]:
        """Build the connector options for a producer."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": config.acks,
            "kafka.retries": str(config.retries),
            "kafka.linger.ms": str(config.linger_ms),
            **self.options,
        }

    def _admin(self, spark: SparkSession) -> closing:
        client_config = {
            name.removeprefix(_CLIENT_PREFIX): value
            for name, value in self.options.items()
            if name.startswith(_CLIENT_PREFIX)
        }
        return closing(
            self.admin(
                spark, {"bootstrap.servers": self.bootstrap_servers, **client_config}
            )
        )

    def _starting_offsets(
        self, subscription: Subscription
    ) -> dict[str, dict[int, int]]:
        """Return a starting offset for every partition, as the connector rejects partial lists."""
        explicit_offsets = _df_to_offsets(subscription.positions)
        with self._admin(subscription.positions.sparkSession) as admin:
            partitions = admin.ends(parse_topics(subscription.topics))
        offsets: dict[str, dict[int, int]] = {}
        for topic, partition in sorted(partitions):
            start = explicit_offsets.get(
                (topic, partition), _OFFSET_SENTINELS[subscription.starting]
            )
            offsets.setdefault(topic, {})[partition] = start
        return offsets

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Map the connector's columns to this library's message schema."""
        return records.selectExpr(
            "key AS msg_key",
            "value AS msg_value",
            "topic",
            "CAST(partition AS BIGINT) AS partition_id",
            "offset AS msg_offset",
            "timestamp AS msg_time",
            *({"headers"} & set(records.columns)),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Rename outgoing message columns to the names the connector expects."""
        return messages.withColumnsRenamed({"msg_key": "key", "msg_value": "value"})


def open_broker(
    format: str,
    location: str,
    options: Mapping[str, str] | None = None,
    commits_path: str | None = None,
) -> Broker:
    """Open a broker. `location` is the bootstrap servers for `kafka`, or a path for `parquet`."""
    if format == "kafka":
        return KafkaBroker(location, options or {})
    if format == "parquet":
        return FileBroker(location, options or {}, commits_path)
    raise ValueError(f"a broker's format is 'kafka' or 'parquet', not {format!r}")


def _offsets_to_df(spark: SparkSession, offsets: Offsets) -> DataFrame:
    return spark.createDataFrame(
        [(*tp, offset) for tp, offset in offsets.items()], POSITION_SCHEMA
    )


def _df_to_offsets(offsets_df: DataFrame) -> Offsets:
    rows = offsets_df.select(*POSITION_SCHEMA.names).collect()
    return {(topic, partition): offset for topic, partition, offset in rows}
