"""Simulate a handover between two consumers in a consumer group, using recorded messages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.functions.time import timestamp_literal
from thermotide.operators.joins import join_materialized_lookup
from thermotide.schemas import MESSAGE_SCHEMA, TOPIC_PARTITION_KEY
from thermotide.scratch import materialize
from thermotide.session import get_working_session
from thermotide.sources.brokers import LATEST
from thermotide.sources.keyed_table import KeyedTable
from thermotide.sources.store import open_file_store, open_quarantine_table
from thermotide.streaming.ingest import Ingest
from thermotide.streaming.replay import (
    BacklogBroker,
    create_backlog_feed,
    compute_batch_count,
    replay,
)
from thermotide.streaming.runtime import AVAILABLE_NOW, with_batch_id

_BATCH_COUNTS_SCHEMA = (
    "topic string, partition_id bigint, batch_id bigint, read bigint, rejected bigint"
)


def simulate_handover(
    messages: DataFrame,
    commits_path: str,
    group: str,
    cutoff: datetime,
    folder: str,
    starting: str = LATEST,
) -> DataFrame:
    """Ingest into `folder` with two consumers that share only the offsets in `commits_path`.

    In the first run, each partition ends before its first message at or after `cutoff`. Returns,
    per partition, the group's offsets before, between and after the runs, and their message counts.
    """
    cutoff_offset = F.min(
        F.when(F.col("msg_time") >= timestamp_literal(cutoff), F.col("msg_offset"))
    )
    end_offset = F.max("msg_offset") + 1
    offset_ranges_df = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.min("msg_offset").alias("first"),
        F.coalesce(cutoff_offset, end_offset).alias("cut"),
        end_offset.alias("end"),
    )
    offset_ranges_df = materialize(offset_ranges_df, "extents")
    first_run_df, second_run_df = (
        _run_consumer(
            messages,
            offset_ranges_df,
            end_column,
            commits_path,
            group,
            starting,
            folder,
        ).alias(name)
        for name, end_column in (("one", "cut"), ("two", "end"))
    )
    default_offset_column = "cut" if starting == LATEST else "first"
    return (
        offset_ranges_df.join(first_run_df, list(TOPIC_PARTITION_KEY))
        .join(second_run_df, list(TOPIC_PARTITION_KEY))
        .selectExpr(
            *TOPIC_PARTITION_KEY,
            f"coalesce(one.before, {default_offset_column}) AS start_offset",
            f"coalesce(one.after, {default_offset_column}) AS handover_offset",
            "two.after AS final_offset",
            "one.read AS first_messages",
            "two.read AS second_messages",
            "one.rejected + two.rejected AS rejected",
        )
    )


def _run_consumer(
    messages: DataFrame,
    offset_ranges_df: DataFrame,
    end_column: str,
    commits_path: str,
    group: str,
    starting: str,
    folder: str,
) -> DataFrame:
    """Run a new consumer up to the offsets in `end_column` and return per-partition metrics."""
    spark = messages.sparkSession
    key = list(TOPIC_PARTITION_KEY)
    end_offsets_df = offset_ranges_df.select(
        *key, F.col(end_column).alias("next_offset")
    )
    backlog_df = join_materialized_lookup(
        messages, end_offsets_df, key, F.shiftright("msg_offset", 14)
    )
    backlog_df = backlog_df.filter("msg_offset < next_offset").select(
        *MESSAGE_SCHEMA.names
    )
    feed = create_backlog_feed(backlog_df, compute_batch_count(backlog_df))
    broker = BacklogBroker(feed.path, commits=commits_path, known_ends=end_offsets_df)
    store = open_file_store(spark, f"{folder}/readings")
    quarantine = open_quarantine_table(spark, f"{folder}/quarantine")
    checkpoint_path = f"{folder}/progress-to-{end_column}"
    ingest = Ingest(
        get_working_session(spark), broker, None, store, quarantine, checkpoint_path
    )
    schema = StructType.fromDDL(_BATCH_COUNTS_SCHEMA)
    counts = KeyedTable(
        spark, f"{folder}/counts-to-{end_column}", schema, [*key, "batch_id"], []
    )

    def record_counts(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = F.count("*").alias("read"), F.count("reason").alias("rejected")
        counts.upsert(with_batch_id(batch_df.groupBy(*key).agg(*aggregates), batch_id))

    def snapshot_offsets(name: str) -> DataFrame:
        return materialize(broker.committed(spark, group).toDF(*key, name), "positions")

    start_offsets_df = snapshot_offsets("before")
    replay(
        lambda: [
            ingest.resume(group, starting, AVAILABLE_NOW, after_write=record_counts)
        ],
        feed,
    )
    totals_df = (
        counts.read()
        .groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in ("read", "rejected")))
    )
    offsets_df = (
        offset_ranges_df.select(*key)
        .join(start_offsets_df, key, "left")
        .join(snapshot_offsets("after"), key, "left")
    )
    return offsets_df.join(totals_df, key, "left").fillna(0, ["read", "rejected"])
