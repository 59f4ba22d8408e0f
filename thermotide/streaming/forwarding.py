"""Streaming jobs that forward messages to a clean topic or a durable archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from thermotide.functions.time import HOUR, period_index, utc_day
from thermotide.operators.messages import WIRE_FIELDS, decode_payloads, valid_messages
from thermotide.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_SCHEMA,
    TOPIC_PARTITION_KEY,
    OFFSET_KEY,
    READING_VALUE_COLUMNS,
    BROKER_METADATA_SCHEMA,
    build_struct,
)
from thermotide.session import bind_to_session, get_working_session
from thermotide.sources.brokers import Broker, FileBroker
from thermotide.sources.files import CONCURRENT_WRITERS_CONF, HadoopFileSystem
from thermotide.streaming.runtime import (
    DEFAULT_INTERVAL,
    StreamJob,
    cached,
    start_query,
)
from thermotide.streaming.state import (
    DEFAULT_BUCKET_SECONDS,
    HistoryTable,
    create_time_layout,
)

_BUCKET_SECONDS = 6 * HOUR
_DENSE_BUCKET_SECONDS = 60
_MESSAGES_PER_SPAN = 1_000_000


class OutOfOrder(RuntimeError):
    """Raised when a message precedes, in arrival order, one already forwarded for its reading."""


class CleanTopic(StreamJob):
    """Deduplicates and forwards valid messages, keyed by device, with source metadata in headers.

    Messages are duplicates if all five payload fields match, however far apart they arrive. That
    state is unbounded, so it is kept in a history table partitioned by event time into
    `bucket`-second intervals.

    Messages for one reading are published in arrival order, so a correction follows the message it
    corrects. A lagging partition can make that impossible, as published messages cannot be
    retracted. The job then raises `OutOfOrder` before publishing the batch. Set `allow_disorder` to
    skip this check if consumers order messages by the headers.

    Delivery is exactly-once to files and at-least-once to Kafka. If a batch is republished after a
    crash, the headers identify the duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str,
        sink: Broker | None = None,
        allow_disorder: bool = False,
        bucket: int = DEFAULT_BUCKET_SECONDS,
    ):
        super().__init__(spark, folder)
        self._topic = topic
        self._allow_disorder = allow_disorder
        if sink is None:
            sink = FileBroker(f"{folder}/topics")
            HadoopFileSystem(spark, folder).make_folder(sink.path)
        self.sink = sink
        self._forwarded = HistoryTable(
            spark,
            f"{folder}/forwarded",
            "device_id string, temperature int, latitude double, longitude double,"
            f" time_ms bigint, reading_time timestamp, {BROKER_METADATA_SCHEMA.toDDL()}",
            create_time_layout("reading_time", bucket),
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        return self._for_each_batch(
            valid_messages(messages).drop("msg_key"), self._write, interval
        )

    def result(self) -> DataFrame:
        """Read forwarded messages from the sink, with their source topic, partition and offset."""
        forwarded_df = decode_payloads(
            self.sink.read(self.spark, [self._topic], headers=True)
        )
        headers = F.map_from_entries("headers")
        offset_columns = [
            headers[f"source_{name}"]
            .cast("string")
            .cast(MESSAGE_SCHEMA[name].dataType)
            .alias(name)
            for name in OFFSET_KEY
        ]
        return forwarded_df.select(*offset_columns, "message_key", "payload")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            history_df = self._forwarded.near(batch_df, batch_id)
            if self._is_crowded(batch_df):
                deduped_df = self._news(
                    self._first_copies(batch_df), history_df, _DENSE_BUCKET_SECONDS
                )
            else:
                deduped_df = self._news(
                    batch_df,
                    history_df,
                    (
                        _DENSE_BUCKET_SECONDS
                        if self._is_crowded(history_df)
                        else _BUCKET_SECONDS
                    ),
                )
            with cached(deduped_df) as new_df:
                if not self._allow_disorder:
                    self._check_order(new_df)
                self.sink.publish(self._outgoing(new_df), label=f"batch-{batch_id}")
                self._forwarded.append(new_df, batch_id)

    @staticmethod
    def _is_crowded(messages: DataFrame) -> bool:
        """Detect skew: estimate from hashed counts if a device's time bucket overloads a task."""
        key_hash = F.xxhash64(
            "device_id", period_index("reading_time", _BUCKET_SECONDS)
        )
        counts_df = messages.groupBy(F.pmod(key_hash, 1024)).count()
        excess = counts_df.agg(F.max("count") - F.sum("count") / 1024).first()[0]
        return (excess or 0) > _MESSAGES_PER_SPAN

    @staticmethod
    def _first_copies(batch_df: DataFrame) -> DataFrame:
        """Deduplicate by earliest arrival, aggregating to reduce duplicates before the shuffle."""
        return (
            batch_df.groupBy("reading_time", *WIRE_FIELDS)
            .agg(F.min(F.struct(*ARRIVAL_ORDER, "msg_value")).alias("first"))
            .select("reading_time", *WIRE_FIELDS, "first.*")
        )

    @staticmethod
    def _news(
        batch_df: DataFrame, history_df: DataFrame, bucket_seconds: int
    ) -> DataFrame:
        """Return the first occurrence of each message that is not in `history_df`.

        `last_sent` holds the arrival order of the last message forwarded for the same reading.
        One shuffle, by device and time bucket, serves both deduplication and ordered publishing,
        while still spreading a high-volume device across many tasks.
        """
        reading_key = ["device_id", "span", "reading_time"]
        dedup_window = Window.partitionBy(
            *reading_key, "time_ms", *READING_VALUE_COLUMNS
        )
        is_first = (
            F.lag("sent")
            .over(dedup_window.orderBy(F.desc("sent"), *ARRIVAL_ORDER))
            .isNull()
        )
        last_sent = F.max(F.when(F.col("sent"), F.struct(*ARRIVAL_ORDER)))
        return (
            batch_df.withColumn("sent", F.lit(False))
            .unionByName(
                history_df.withColumn("sent", F.lit(True)), allowMissingColumns=True
            )
            .withColumn("span", period_index("reading_time", bucket_seconds))
            # A device's payloads are similar, so sorting by device improves shuffle compression.
            .sortWithinPartitions("device_id")
            .repartition("device_id", "span")
            .withColumn("is_first", is_first)
            .withColumn("last_sent", last_sent.over(Window.partitionBy(*reading_key)))
            .filter("is_first AND NOT sent")
            .drop("span", "is_first", "sent")
        )

    @staticmethod
    def _check_order(new_df: DataFrame) -> None:
        if (
            late_row := new_df.filter(F.struct(*ARRIVAL_ORDER) < F.col("last_sent"))
            .select(*OFFSET_KEY)
            .first()
        ):
            raise OutOfOrder(
                f"{tuple(late_row)} arrived before a message that was forwarded already"
            )

    def _outgoing(self, messages: DataFrame) -> DataFrame:
        """Build output records, sorted by device and arrival order within each Spark partition."""
        header_exprs = {
            **{name: name for name in OFFSET_KEY},
            "time_ms": "unix_millis(msg_time)",
        }
        headers = [
            F.expr(f"('source_{name}' AS key, binary(string({value})) AS value)")
            for name, value in header_exprs.items()
        ]
        return messages.sortWithinPartitions("device_id", *ARRIVAL_ORDER).select(
            F.col("device_id").cast("binary").alias("msg_key"),
            "msg_value",
            F.array(*headers).alias("headers"),
            F.lit(self._topic).alias("topic"),
        )


class TopicArchive(StreamJob):
    """Archives every message byte for byte, partitioned by topic and arrival date.

    The file sink's metadata log provides exactly-once writes, and nothing is parsed or shuffled.
    Point a `FileBroker` at `path` to replay the messages.
    """

    # Keep one writer open per output partition so tasks do not have to sort raw messages.
    settings = CONCURRENT_WRITERS_CONF

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.path = f"{folder}/archive"

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        dated_df = messages.select(
            *MESSAGE_SCHEMA.names, utc_day("msg_time").alias("day")
        )
        writer = dated_df.writeStream.format("parquet").partitionBy("topic", "day")
        return [start_query(writer.option("path", self.path), self.progress, interval)]

    def messages(self) -> DataFrame:
        """Read the archived messages, including the `day` partition column."""
        reader = get_working_session(self.spark).read.schema(
            build_struct(MESSAGE_SCHEMA, day=DateType())
        )
        archived_df = bind_to_session(reader.parquet(self.path), self.spark)
        # Empty partition values are read back as null. Topics are never null, so restore them.
        return archived_df.fillna({"topic": ""})

    def result(self) -> DataFrame:
        """Return the archive manifest: counts, offsets and sizes per topic partition and day."""
        return (
            self.messages()
            .groupBy(*TOPIC_PARTITION_KEY, "day")
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("min(msg_offset) AS first_offset"),
                F.expr("max(msg_offset) AS last_offset"),
                F.expr("count_if(msg_value IS NULL) AS null_payloads"),
                F.expr("coalesce(sum(length(msg_key)), 0) AS key_bytes"),
                F.expr("coalesce(sum(length(msg_value)), 0) AS payload_bytes"),
            )
        )
