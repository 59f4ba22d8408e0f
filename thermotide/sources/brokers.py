"""Message broker interface and a Parquet-backed implementation that can replace Kafka.

Every broker returns the columns of `schemas.MESSAGE_SCHEMA` and accepts `msg_key`, `msg_value`,
`topic` and optionally `headers`, so jobs are independent of the broker implementation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, BinaryType, StringType

from thermotide.functions.time import timestamp_literal
from thermotide.operators.joins import join_materialized_lookup
from thermotide.schemas import (
    COMMIT_SCHEMA,
    MESSAGE_SCHEMA,
    TOPIC_PARTITION_KEY,
    POSITION_SCHEMA,
    build_struct,
)
from thermotide.scratch import materialize
from thermotide.sources.files import (
    HadoopFileSystem,
    read_parquet_stream,
    lookup,
    create_empty_df,
    write_atomic_if_absent,
)

EARLIEST = "earliest"
LATEST = "latest"

_MESSAGE_WITH_HEADERS = build_struct(
    MESSAGE_SCHEMA,
    headers=ArrayType(build_struct(key=StringType(), value=BinaryType())),
)
_FILE_POSITION_EXPRS = {
    "partition_id": "shiftrightunsigned(xxhash64(_metadata.file_name), 1)",
    "msg_offset": "_metadata.row_index",
}

Topics = str | Sequence[str] | None

# Start or end of a bounded read: `EARLIEST`, `LATEST`, or a timestamp, which resolves to each
# partition's first offset received at or after that time.
TimeBound = datetime | str


def parse_topics(topics: Topics) -> list[str] | None:
    """Parse topic names from a sequence or comma-separated string. None means all topics."""
    if topics is None:
        return None
    parts = topics.split(",") if isinstance(topics, str) else topics
    names = [part.strip() for part in parts if part.strip()]
    if not names:
        raise ValueError("the list of topics is empty")
    return names


def filter_by_topics(df: DataFrame, topics: Topics) -> DataFrame:
    """Filter `df` to the given topics, or return it unchanged if `topics` is None."""
    names = parse_topics(topics)
    return df.filter(F.col("topic").isin(names)) if names else df


def validate_time_bounds(start: TimeBound, end: TimeBound) -> None:
    """Raise ValueError unless `start` is a datetime or `EARLIEST` and `end` a datetime or `LATEST`."""
    for bound, sentinel in ((start, EARLIEST), (end, LATEST)):
        if bound != sentinel and not isinstance(bound, datetime):
            raise ValueError(f"expected an instant or {sentinel!r}, got {bound!r}")


@dataclass(frozen=True)
class Subscription:
    """Topics and starting offsets for a stream's first run; later runs resume from the checkpoint.

    `positions` sets `next_offset` for specific partitions. All others begin at `starting`.
    """

    topics: Topics = None
    starting: str = EARLIEST
    positions: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.starting not in (EARLIEST, LATEST):
            raise ValueError(
                f"start at {EARLIEST!r} or {LATEST!r}, not at {self.starting!r}"
            )


@dataclass(frozen=True)
class Delivery:
    """Kafka producer settings for acknowledgements, retries and batching."""

    acks: str = "all"
    retries: int = 3
    linger_ms: int = 5


class Broker(Protocol):
    """A message source and sink that also tracks consumer group offsets."""

    def read(
        self,
        spark: SparkSession,
        topics: Topics = None,
        start: TimeBound = EARLIEST,
        end: TimeBound = LATEST,
        headers: bool = False,
    ) -> DataFrame:
        """Read each partition's retained messages from `start` (inclusive) to `end` (exclusive)."""

    def stream(
        self, spark: SparkSession, subscription: Subscription, checkpoint_dir: str
    ) -> DataFrame:
        """Return an unbounded stream for a query that checkpoints to `checkpoint_dir`."""

    def publish(
        self,
        messages: DataFrame,
        producer_config: Delivery = Delivery(),
        label: str | None = None,
    ) -> None:
        """Publish a batch of messages, using `label` as an idempotency key where supported."""

    def publisher(
        self, messages: DataFrame, producer_config: Delivery = Delivery()
    ) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of messages."""

    def ends(self, spark: SparkSession, topics: Topics = None) -> DataFrame:
        """Return each partition's end offset (last offset + 1) as `next_offset`."""

    def committed(
        self, spark: SparkSession, group: str, topics: Topics = None
    ) -> DataFrame:
        """Return the group's latest committed `next_offset` for each partition with a commit."""

    def commit(self, group: str, offsets: DataFrame) -> None:
        """Commit the group's `next_offset` for the given partitions."""


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return the end offset (max offset + 1) of each partition in `messages` as `next_offset`."""
    return messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest (even if rewound) and highest committed offset per group and partition."""
    return commits.groupBy("group_name", *TOPIC_PARTITION_KEY).agg(
        F.max(F.struct("committed_at", "next_offset"))["next_offset"].alias(
            "next_offset"
        ),
        F.max("next_offset").alias("furthest_offset"),
    )


@dataclass(frozen=True)
class FileBroker:
    """Parquet-backed broker. `options` are passed to the stream reader, e.g. `maxFilesPerTrigger`.

    Recorded messages keep their original partition and offset. Messages published here have
    neither, so each file is treated as a partition and its row indexes as offsets. These values are
    stable and need no coordination between writers. A directory used as a streaming sink must have
    no other writers, because readers then rely on the sink's metadata log to list files.

    Consumer groups require `commits`, a directory for their offset commit history.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    commits: str | None = None

    def read(
        self,
        spark: SparkSession,
        topics: Topics = None,
        start: TimeBound = EARLIEST,
        end: TimeBound = LATEST,
        headers: bool = False,
    ) -> DataFrame:
        validate_time_bounds(start, end)
        records = spark.read.schema(_MESSAGE_WITH_HEADERS).parquet(
            self.path, **lookup(spark, self.path)
        )
        # Scan recorded and published messages separately so filters on recorded partitions and
        # offsets are pushed down. Each scan skips the other's files using Parquet statistics.
        position_columns = {
            name: F.expr(expr) for name, expr in _FILE_POSITION_EXPRS.items()
        }
        published = records.filter("msg_offset IS NULL").withColumns(position_columns)
        messages = filter_by_topics(
            records.filter("msg_offset IS NOT NULL").unionByName(published), topics
        )
        if (start, end) != (EARLIEST, LATEST):
            messages = _filter_by_time_bounds(messages, start, end)
        return messages.select(
            *(_MESSAGE_WITH_HEADERS if headers else MESSAGE_SCHEMA).names
        )

    def stream(
        self, spark: SparkSession, subscription: Subscription, checkpoint_dir: str
    ) -> DataFrame:
        position_columns = {
            name: F.expr(f"coalesce({name}, {expr})")
            for name, expr in _FILE_POSITION_EXPRS.items()
        }
        records = read_parquet_stream(
            spark, self.path, _MESSAGE_WITH_HEADERS, self.options
        ).withColumns(position_columns)
        messages = filter_by_topics(records, subscription.topics).select(
            *MESSAGE_SCHEMA.names
        )
        if subscription.starting == EARLIEST and subscription.positions is None:
            return messages
        start_offsets = self._first_positions(
            spark, subscription, f"{checkpoint_dir}/first_positions"
        )
        is_unread = "next_offset IS NULL OR msg_offset >= next_offset"
        return (
            messages.join(start_offsets, list(TOPIC_PARTITION_KEY), "left")
            .filter(is_unread)
            .select(*MESSAGE_SCHEMA.names)
        )

    def publish(
        self,
        messages: DataFrame,
        producer_config: Delivery = Delivery(),
        label: str | None = None,
    ) -> None:
        writer = self._records(messages).write
        if label is None:
            writer.parquet(self.path, "append")
        else:
            write_atomic_if_absent(
                messages.sparkSession, f"{self.path}/{label}", writer.parquet
            )

    def publisher(
        self, messages: DataFrame, producer_config: Delivery = Delivery()
    ) -> DataStreamWriter:
        return (
            self._records(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def ends(self, spark: SparkSession, topics: Topics = None) -> DataFrame:
        if not HadoopFileSystem(spark, self.path).exists(self.path):
            return create_empty_df(spark, POSITION_SCHEMA)
        return get_end_offsets(self.read(spark, topics))

    def committed(
        self, spark: SparkSession, group: str, topics: Topics = None
    ) -> DataFrame:
        history = filter_by_topics(self._history(spark, group), topics)
        return get_committed_offsets(history).select(*POSITION_SCHEMA.names)

    def commit(self, group: str, offsets: DataFrame) -> None:
        # This commit must be the group's latest, even if clock skew put an earlier one in the future.
        history = self._history(offsets.sparkSession, group)
        min_commit_ms = history.select(
            F.max(F.unix_millis("committed_at")) + 1
        ).first()[0]
        committed_at = F.timestamp_millis(
            F.greatest(F.unix_millis(F.current_timestamp()), F.lit(min_commit_ms))
        )
        commits = offsets.withColumns(
            {"group_name": F.lit(group), "committed_at": committed_at}
        )
        commits.to(COMMIT_SCHEMA).write.parquet(self.commits, "append")

    def _history(self, spark: SparkSession, group: str) -> DataFrame:
        if self.commits is None:
            raise ValueError(
                "a broker on files needs a folder for its consumer groups' commits"
            )
        if not HadoopFileSystem(spark, self.commits).exists(self.commits):
            return create_empty_df(spark, COMMIT_SCHEMA)
        return (
            spark.read.schema(COMMIT_SCHEMA)
            .parquet(self.commits)
            .filter(F.col("group_name") == group)
        )

    def _first_positions(
        self, spark: SparkSession, subscription: Subscription, path: str
    ) -> DataFrame:
        """Persist starting offsets on the first run so 'latest' skips no messages after a restart."""

        def write_offsets(staging_path: str) -> None:
            offsets = subscription.positions
            if subscription.starting == LATEST:
                end_offsets = self.ends(spark, subscription.topics)
                if offsets is not None:
                    fallback_offsets = end_offsets.join(
                        offsets, list(TOPIC_PARTITION_KEY), "anti"
                    )
                    end_offsets = fallback_offsets.unionByName(
                        offsets.select(*POSITION_SCHEMA.names)
                    )
                offsets = end_offsets
            offsets.to(POSITION_SCHEMA).write.parquet(staging_path)

        write_atomic_if_absent(spark, path, write_offsets)
        return spark.read.schema(POSITION_SCHEMA).parquet(path)

    @staticmethod
    def _records(messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "msg_time", F.date_trunc("millisecond", F.current_timestamp())
        )


def _filter_by_time_bounds(
    messages: DataFrame, start: TimeBound, end: TimeBound
) -> DataFrame:
    """Resolve time bounds to offsets without reading payloads, then push down the overall range."""

    def is_at_or_after(bound: TimeBound) -> Column:
        if bound in (EARLIEST, LATEST):
            return F.lit(bound == EARLIEST)
        return F.col("msg_time") >= timestamp_literal(bound)

    def get_first_offset(bound: TimeBound) -> Column:
        return F.min(
            F.when(is_at_or_after(bound), F.col("msg_offset")).otherwise(2**63 - 1)
        )

    offset_bounds = (
        messages.filter(is_at_or_after(start) | is_at_or_after(end))
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            get_first_offset(start).alias("first"),
            get_first_offset(end).alias("beyond"),
        )
    )
    offset_bounds = materialize(offset_bounds, "offset-bounds")
    min_offset, max_offset = offset_bounds.agg(F.min("first"), F.max("beyond")).first()
    candidates = messages.filter(
        F.col("msg_offset").between(min_offset or 0, max_offset or 0)
    )
    messages_with_bounds = join_materialized_lookup(
        candidates, offset_bounds, TOPIC_PARTITION_KEY, F.shiftright("msg_offset", 14)
    )
    return messages_with_bounds.filter("msg_offset >= first AND msg_offset < beyond")
