"""Streaming ingestion from broker topics into the keyed readings table.

The job is stateless, so late readings are never dropped. Each batch is parsed once and written
before it is checkpointed. Writes to both tables are idempotent, so batches are safe to retry.
"""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermotide.operators.keys import get_latest_per_key
from thermotide.operators.layout import repartition_for_parallelism
from thermotide.operators.messages import (
    filter_accepted,
    filter_rejected,
    validate_messages,
    clear_accepted_bytes,
)
from thermotide.schemas import (
    ARRIVAL_ORDER,
    DEVICE_FIRST_KEY,
    TOPIC_PARTITION_KEY,
    OFFSET_KEY,
)
from thermotide.sources.brokers import (
    EARLIEST,
    LATEST,
    Broker,
    Subscription,
    Topics,
    get_end_offsets,
)
from thermotide.sources.files import HadoopFileSystem
from thermotide.sources.keyed_table import KeyedPartitionedTable
from thermotide.sources.store import FileStore, ReadingsSink
from thermotide.streaming.runtime import (
    AVAILABLE_NOW,
    DEFAULT_INTERVAL,
    BatchWriter,
    cached,
    start_query,
)


@dataclass(frozen=True)
class Ingest:
    """Reads `topics` from `source`, upserts into `table` and keeps its checkpoint in `progress`."""

    spark: SparkSession
    source: Broker
    topics: Topics
    table: ReadingsSink
    quarantine: KeyedPartitionedTable
    progress: str

    def start(
        self,
        starting: str = LATEST,
        interval: str | None = DEFAULT_INTERVAL,
        start_offsets_df: DataFrame | None = None,
        after_write: BatchWriter | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. `after_write` runs between a batch's writes and checkpoint."""

        def write_batch(raw_df: DataFrame, batch_id: int) -> None:
            validated_df = validate_messages(
                repartition_for_parallelism(raw_df, "msg_offset")
            )
            with cached(clear_accepted_bytes(validated_df)) as batch_df:
                if isinstance(self.table, FileStore):
                    self.table.upsert(filter_accepted(batch_df), is_cached=True)
                else:
                    self.table.upsert(filter_accepted(batch_df))
                self.quarantine.upsert(filter_rejected(batch_df))
                if after_write is not None:
                    after_write(batch_df, batch_id)

        subscription = Subscription(self.topics, starting, start_offsets_df)
        messages = self.source.stream(self.spark, subscription, self.progress)
        return start_query(
            messages.writeStream.foreachBatch(write_batch), self.progress, interval
        )

    def resume(
        self,
        group: str,
        starting: str = LATEST,
        interval: str | None = DEFAULT_INTERVAL,
        after_write: BatchWriter | None = None,
    ) -> StreamingQuery:
        """Resume ingestion from a consumer group's committed offsets.

        Offsets are committed after each batch's writes, so another consumer can take over without
        this one's checkpoint. Partitions with no committed offset begin at `starting`. For `LATEST`
        the initial offsets are committed too, so the next consumer does not skip ahead.
        """

        def commit_offsets(batch_df: DataFrame, batch_id: int) -> None:
            if after_write is not None:
                after_write(batch_df, batch_id)
            self.source.commit(group, get_end_offsets(batch_df))

        def get_committed_offsets() -> DataFrame:
            return self.source.committed(self.spark, group, self.topics)

        is_first_run = not any(
            HadoopFileSystem(self.spark, self.progress).matching(f"{self.progress}/*")
        )
        if starting == LATEST and is_first_run:
            end_offsets_df = self.source.ends(self.spark, self.topics)
            self.source.commit(
                group,
                end_offsets_df.join(
                    get_committed_offsets(), list(TOPIC_PARTITION_KEY), "anti"
                ),
            )
        return self.start(
            starting, interval, get_committed_offsets(), after_write=commit_offsets
        )


class CrashRecoveryCheck:
    """Verifies a deployment's crash recovery by injecting one failure and restarting ingestion.

    The failure is the worst case: after batch `batch_id` is written but before it is checkpointed.
    """

    _REASON = "planned failure of the crash drill"

    def __init__(self, ingest: Ingest, batch_id: int):
        self._ingest = ingest
        self._batch_id = batch_id
        self.has_crashed = False

    def run(self) -> StreamingQuery:
        """Process available data, restarting on the injected failure, and return the last query."""
        query = self._start()
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if self._REASON not in str(exc):
                raise
            return self._start()
        return query

    def _start(self) -> StreamingQuery:
        return self._ingest.start(EARLIEST, AVAILABLE_NOW, after_write=self._crash_once)

    def _crash_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == self._batch_id and not self.has_crashed:
            self.has_crashed = True
            raise RuntimeError(self._REASON)


def build_ingest_reconciliation(
    store: FileStore, quarantine: KeyedPartitionedTable
) -> DataFrame:
    """Count messages by outcome for each topic partition, using the ingest job's output tables.

    A message is `stored`, `superseded` by a later one for the same reading key, or `rejected`. The
    store must rank versions by arrival order. Compaction removes superseded messages from the counts.
    """

    def count_by_partition(messages: DataFrame, count_column: str) -> DataFrame:
        return messages.groupBy(*TOPIC_PARTITION_KEY).agg(
            F.count("*").alias(count_column), F.max("msg_offset").alias("last_offset")
        )

    versions_df = store.table.versions.read().select(*DEVICE_FIRST_KEY, *ARRIVAL_ORDER)
    latest_df = get_latest_per_key(versions_df, DEVICE_FIRST_KEY, ARRIVAL_ORDER)
    counts_df = (
        count_by_partition(versions_df.select(*OFFSET_KEY).distinct(), "valid")
        .unionByName(count_by_partition(latest_df, "stored"), allowMissingColumns=True)
        .unionByName(
            count_by_partition(quarantine.read(), "rejected"), allowMissingColumns=True
        )
        .fillna(0, ["valid", "stored", "rejected"])
    )
    return counts_df.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.expr("sum(stored) AS stored"),
        F.expr("sum(valid - stored) AS superseded"),
        F.expr("sum(rejected) AS rejected"),
        F.expr("max(last_offset) + 1 AS next_offset"),
    )
