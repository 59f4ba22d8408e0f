"""Shared runtime for streaming jobs: query lifecycle and result table management."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from thermotide.operators.keys import get_latest_per_key
from thermotide.operators.layout import repartition_for_sort
from thermotide.sources.folder_table import DAY_COLUMN, open_daily_table
from thermotide.sources.keyed_table import KeyedPartitionedTable

DEFAULT_INTERVAL = "5 seconds"

# Pass as the trigger interval to process all currently available data, then stop.
AVAILABLE_NOW = None

BatchWriter = Callable[[DataFrame, int], None]


def start_query(
    writer: DataStreamWriter, progress: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to `progress` and triggers every `interval`."""
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch across multiple writes. Lost partitions are recomputed from the source."""
    # Compression is not worth its cost for a short-lived cache, and a small batch needs few
    # partitions. These settings only affect the streaming query's own session.
    batch.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", False)
    batch.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
    )
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column identifying the micro-batch that produced the rows."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


class ResultTable:
    """A streaming output table that resolves each key to its row from the latest batch.

    The table is partitioned by the day of `time_column`, so it can be read and compacted one day
    at a time regardless of how long the stream has run. The key must determine that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: Sequence[str],
        time_column: str,
    ):
        schema = StructType.fromDDL(f"{columns}, batch_id bigint, present boolean")
        versions_table = open_daily_table(spark, path, schema, time_column, order=key)
        self._table = KeyedPartitionedTable(
            versions_table, key, ["batch_id", "present"]
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows. `present=False` deletes a key unless the batch also has a live row for it."""
        if "present" not in df.columns:
            df = df.withColumn("present", F.lit(True))
        self._table.upsert(with_batch_id(df, batch_id))

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._table.read(days).filter("present").drop("batch_id", "present")

    def read_together(
        self, group_column: str, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read current rows, partitioned so grouping by `utc_day` and `group_column` needs no shuffle.

        `group_column` must be a key column with a bounded number of rows per value per day.
        """
        table = self._table
        versions_df = repartition_for_sort(
            table.versions.scan(days and set(days)), group_column, DAY_COLUMN
        )
        latest_df = get_latest_per_key(
            versions_df, [*table.key, DAY_COLUMN], table.version
        )
        return latest_df.filter("present").drop("batch_id", "present")

    def compact(self, days: Sequence[date]) -> None:
        """Drop superseded rows and merge small files for the given days. Stop the stream first."""
        self._table.compact(days)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under a single `folder`.

    The three are linked by batch ID and must be kept together. Restarting with the same folder
    resumes the job; a new folder starts it from scratch.
    """

    # Spark config for the session that opens the job's stream. Does not affect results.
    settings: ClassVar[Mapping[str, str]] = {}
    # Whether Spark's state store is keyed by device, so every message in a batch may access it.
    has_state_per_device: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.progress = f"{folder}/progress"

    @abstractmethod
    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the job's queries on the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def _for_each_batch(
        self, stream_df: DataFrame, write_batch: BatchWriter, interval: str | None
    ) -> list[StreamingQuery]:
        writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
        return [start_query(writer, self.progress, interval)]
