"""Replay recorded tables through a streaming job, to test it or to rebuild its output.

A table is copied once into slices, regardless of its original file layout. The slices are released
one at a time, and the job is restarted from its checkpoint for each.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thermotide.operators.joins import join_lookup
from thermotide.operators.layout import repartition_for_parallelism
from thermotide.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA, TOPIC_PARTITION_KEY
from thermotide.scratch import new_scratch_path
from thermotide.session import get_working_session
from thermotide.sources.brokers import FileBroker, Topics, filter_by_topics
from thermotide.sources.files import (
    HadoopFileSystem,
    read_parquet_stream,
    write_partitioned,
)
from thermotide.streaming.runtime import await_queries

MIN_BATCHES = 3
BATCH_ROWS_SETTING = "spark.thermotide.replayBatchRows"
DEFAULT_BATCH_ROWS = 500_000_000

_SAMPLE_ROWS_PER_SLICE = 40


@dataclass(frozen=True)
class ReplayFeed:
    """A streaming source directory that receives the staged slices in `waiting` one at a time."""

    spark: SparkSession
    path: str
    schema: StructType
    waiting: Sequence[str]

    def stream(self) -> DataFrame:
        """Read the source directory as a streaming DataFrame."""
        return read_parquet_stream(
            get_working_session(self.spark), self.path, self.schema
        )

    def broker(self) -> FileBroker:
        """Return a broker backed by the source directory, which must contain messages."""
        return FileBroker(self.path)

    def batches(self) -> int:
        """Count the non-empty slices that have not been released yet."""
        return sum(map(HadoopFileSystem(self.spark, self.path).exists, self.waiting))

    def largest_batch(self) -> int:
        """Return the row count of the largest unreleased slice."""
        reader = self.spark.read.schema(self.schema)
        staged_paths = filter(
            HadoopFileSystem(self.spark, self.path).exists, self.waiting
        )
        return max((reader.parquet(path).count() for path in staged_paths), default=0)

    def release(self, index: int) -> None:
        """Move a whole slice into the source directory, skipping missing or empty slices."""
        fs = HadoopFileSystem(self.spark, self.path)
        if index < len(self.waiting) and fs.exists(self.waiting[index]):
            fs.move(self.waiting[index], f"{self.path}/{index}")


@dataclass(frozen=True, kw_only=True)
class BacklogBroker(FileBroker):
    """A feed-backed broker that simulates a backlog by reporting `known_ends` as end offsets."""

    known_ends: DataFrame

    def ends(self, spark: SparkSession, topics: Topics = None) -> DataFrame:
        return filter_by_topics(self.known_ends, topics)


def create_sliced_feed(df: DataFrame, slice_index: Column, slices: int) -> ReplayFeed:
    """Create a feed by staging a copy of `df`, partitioned by the zero-based `slice_index`."""
    folder = new_scratch_path(df.sparkSession, "feed")
    write_partitioned(df.withColumn("slice", slice_index), f"{folder}/waiting", "slice")
    staged_paths = [f"{folder}/waiting/slice={index}" for index in range(slices)]
    return ReplayFeed(
        df.sparkSession, f"{folder}/released", df.drop("slice").schema, staged_paths
    )


def compute_batch_count(df: DataFrame) -> int:
    """Return the replay batch count for the configured batch size, at least `MIN_BATCHES`."""
    batch_rows = int(
        df.sparkSession.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS))
    )
    return max(MIN_BATCHES, math.ceil(df.count() / batch_rows))


def create_message_feed(messages: DataFrame, slices: int) -> ReplayFeed:
    """Create a feed that replays recorded messages in arrival order."""
    arrival_order = [F.unix_micros(ARRIVAL_ORDER[0]), *map(F.col, ARRIVAL_ORDER[1:])]
    slice_index = _assign_quantile_slices(messages, arrival_order, slices)
    return create_sliced_feed(
        repartition_for_parallelism(messages, "msg_offset"), slice_index, slices
    )


def create_sample_feed(samples: DataFrame, slices: int) -> ReplayFeed:
    """Create a feed that replays recorded samples in event-time order."""
    return create_sliced_feed(
        samples, _assign_quantile_slices(samples, [F.col("time_ms")], slices), slices
    )


def create_backlog_feed(messages: DataFrame, slices: int) -> ReplayFeed:
    """Create a catch-up feed in which each slice holds every partition's next offset range."""
    offset_ranges_df = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
    )
    fraction_sql = "(double(msg_offset) - first) / (double(last) - first + 1)"
    df = repartition_for_parallelism(messages, "msg_offset")
    df = join_lookup(
        df, offset_ranges_df, TOPIC_PARTITION_KEY, F.shiftright("msg_offset", 14)
    )
    sliced_df = df.selectExpr(
        *MESSAGE_SCHEMA.names, f"floor({fraction_sql} * {slices}) AS slice"
    )
    last_slice = F.lit(slices - 1)
    return create_sliced_feed(sliced_df, F.least("slice", last_slice), slices)


def _assign_quantile_slices(
    df: DataFrame, order: Sequence[Column], slices: int
) -> Column:
    """Return each row's slice index, using quantiles of `order` from a hash-based sample."""
    sort_keys_df = df.select(
        *(column.alias(f"col{n}") for n, column in enumerate(order, start=1))
    )
    hash_ordered_df = sort_keys_df.dropna().orderBy(F.xxhash64(*sort_keys_df.columns))
    sample = hash_ordered_df.take(_SAMPLE_ROWS_PER_SLICE * slices)
    if not sample or slices == 1:
        return F.lit(0)
    sample.sort()
    bounds = [sample[len(sample) * index // slices] for index in range(1, slices)]
    starts = F.array(
        *(F.struct(*map(F.lit, bound)).cast(sort_keys_df.schema) for bound in bounds)
    )
    sort_key = F.struct(*order).cast(sort_keys_df.schema)
    return F.size(F.filter(starts, lambda start: sort_key >= start))


def replay(
    start_queries: Callable[[], Iterable[StreamingQuery]], *feeds: ReplayFeed
) -> None:
    """Release one slice per feed at a time, running the queries to completion after each step."""
    for index in range(max(len(feed.waiting) for feed in feeds)):
        for feed in feeds:
            feed.release(index)
        await_queries(start_queries())


def create_replay_session(spark: SparkSession) -> SparkSession:
    """Return a session configured for replay, without modifying the caller's session.

    Unlike batch shuffles, streaming state partitions are never coalesced, so Spark's default of 200
    would overload a single machine. On a cluster, or if the shuffle partition count was set
    explicitly, `spark` is returned as is.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if spark.conf.get(conf_key, None) is not None or not sc.master.startswith("local"):
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(conf_key, sc.defaultParallelism)
    return session
