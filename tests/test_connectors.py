"""Test the options and records passed to Kafka and Cassandra, using fake addresses and no connections."""

import json
from dataclasses import dataclass

from tests.compare import assert_rows_equal
from tests.rows import (
    utc_datetime,
    make_envelope,
    create_df,
    make_message,
    to_epoch_millis,
    make_reading,
)
from thermotide.operators.messages import encode_samples, valid_messages
from thermotide.schemas import MESSAGE_SCHEMA, POSITION_SCHEMA, SAMPLE_SCHEMA
from thermotide.sources.brokers import (
    EARLIEST,
    LATEST,
    Delivery,
    FileBroker,
    Subscription,
)
from thermotide.sources.kafka import KafkaBroker, open_broker
from thermotide.sources.store import (
    CASSANDRA,
    ReadingsTable,
    open_file_store,
    open_quarantine_table,
)
from thermotide.streaming.ingest import Ingest
from thermotide.streaming.runtime import AVAILABLE_NOW, await_queries

SERVERS = "broker.invalid:9092"


class FakeAdmin:
    """In-memory Kafka admin client that tracks partition end offsets and consumer group offsets."""

    def __init__(self, end_offsets: dict, **groups: dict):
        self._ends, self.groups = end_offsets, groups

    def __call__(self, spark, settings):
        self.settings = settings
        return self

    def ends(self, topics):
        return {
            tp: offset
            for tp, offset in self._ends.items()
            if not topics or tp[0] in topics
        }

    def committed(self, group):
        return dict(self.groups.get(group, {}))

    def commit(self, group, offsets):
        self.groups.setdefault(group, {}).update(offsets)

    def close(self):
        pass


def test_kafka_options(spark):
    kafka = open_broker("kafka", SERVERS, {"minPartitions": "64"})
    assert kafka.read_options(Subscription("a, b", LATEST)) == {
        "kafka.bootstrap.servers": SERVERS,
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    producer_options = {
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.linger.ms": "5",
    }
    assert producer_options.items() <= kafka.write_options(Delivery()).items()


def test_kafka_range_options_set_read_bounds():
    kafka = KafkaBroker(SERVERS)
    assert kafka.range_options("a", utc_datetime(), utc_datetime(seconds=1)) == {
        "kafka.bootstrap.servers": SERVERS,
        "subscribe": "a",
        "startingTimestamp": str(to_epoch_millis(utc_datetime())),
        "startingOffsetsByTimestampStrategy": "latest",
        "endingTimestamp": str(to_epoch_millis(utc_datetime()) + 1000),
    }
    assert kafka.range_options(None, EARLIEST, LATEST)["startingOffsets"] == "earliest"


def test_kafka_discovers_partitions_through_admin_client(spark):
    admin = FakeAdmin({("a", 0): 7, ("a", 1): 50, ("z", 0): 9})
    kafka = KafkaBroker(
        SERVERS, {"kafka.security.protocol": "SSL", "minPartitions": "2"}, admin
    )
    positions_df = create_df(spark, [("a", 1, 40), ("z", 0, 9)], POSITION_SCHEMA)
    offsets = kafka.read_options(Subscription("a", LATEST, positions_df))[
        "startingOffsets"
    ]
    assert json.loads(offsets) == {"a": {"0": -1, "1": 40}}
    assert admin.settings == {"bootstrap.servers": SERVERS, "security.protocol": "SSL"}


def test_consumer_group_resumes_from_and_commits_kafka_offsets(spark, tmp_path):
    messages = [
        make_message(
            offset,
            make_envelope(f"d{partition}", offset, utc_datetime(seconds=offset)),
            topic="a",
            partition=partition,
        )
        for offset in range(3)
        for partition in range(2)
    ]
    create_df(spark, messages, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/topics")

    @dataclass(frozen=True)
    class FileBackedKafkaBroker(KafkaBroker):
        """Streams from files, starting at the offsets that would be passed to the Kafka connector."""

        def stream(self, spark, subscription, progress):
            starting_offsets = json.loads(
                self.read_options(subscription)["startingOffsets"]
            )["a"]
            positions_df = create_df(
                spark,
                [
                    ("a", int(partition), offset)
                    for partition, offset in starting_offsets.items()
                ],
                POSITION_SCHEMA,
            )
            file_broker = FileBroker(f"{tmp_path}/topics")
            return file_broker.stream(
                spark, Subscription("a", EARLIEST, positions_df), progress
            )

    admin = FakeAdmin(
        {("a", 0): 3, ("a", 1): 3}, writer={("a", 0): 1}, other={("a", 0): 0}
    )
    tables = open_file_store(spark, f"{tmp_path}/store"), open_quarantine_table(
        spark, f"{tmp_path}/rejects"
    )
    kafka = FileBackedKafkaBroker(SERVERS, {}, admin)
    ingest = Ingest(spark, kafka, "a", *tables, f"{tmp_path}/progress")
    await_queries([ingest.resume("writer", interval=AVAILABLE_NOW)])
    assert_rows_equal(
        ingest.table.read().select("device_id", "temperature"), [("d0", 1), ("d0", 2)]
    )
    assert admin.groups == {
        "writer": {("a", 0): 3, ("a", 1): 3},
        "other": {("a", 0): 0},
    }


def test_kafka_record_schemas(spark):
    columns = "key binary, value binary, topic string, partition int, offset bigint"
    records_df = create_df(
        spark,
        [(b"k", b"v", "t", 1, 2, utc_datetime(), 0)],
        f"{columns}, timestamp timestamp, timestampType int",
    )
    assert KafkaBroker.from_records(records_df).schema == MESSAGE_SCHEMA
    outgoing_df = KafkaBroker.to_records(
        encode_samples(create_df(spark, [], SAMPLE_SCHEMA), "t")
    )
    assert outgoing_df.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("topic", "string"),
    ]


def test_cassandra_uses_arrival_time_as_write_time(spark):
    column_mapping = {"device_id": "deviceId", "reading_time": "time"}
    store = ReadingsTable(
        CASSANDRA, None, {"keyspace": "k", "table": "t"}, column_mapping
    ).sink(spark)
    same_key_messages = [
        make_message(offset, make_envelope("a", offset, utc_datetime()))
        for offset in (2, 1)
    ]
    records_df = store.records(
        valid_messages(create_df(spark, same_key_messages, MESSAGE_SCHEMA))
    )
    assert (
        records_df.columns
        == "deviceId temperature latitude longitude time write_time".split()
    )
    assert_rows_equal(
        records_df,
        [
            (
                *make_reading("a", 2, utc_datetime()),
                1000 * to_epoch_millis(utc_datetime(seconds=2)),
            )
        ],
    )
    assert store.write_options() == {
        "keyspace": "k",
        "table": "t",
        "writetime": "write_time",
    }
