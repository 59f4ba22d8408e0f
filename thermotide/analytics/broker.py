"""Broker health metrics from record partitions, offsets and timestamps. Payloads are not parsed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.functions.envelope import decode_utf8
from thermotide.functions.time import HOUR, period_start
from thermotide.operators.joins import join_lookup
from thermotide.operators.series import Series
from thermotide.schemas import TOPIC_PARTITION_KEY, OFFSET_KEY
from thermotide.sources.brokers import get_committed_offsets

CONSUMER_KEY = ("group_name", *TOPIC_PARTITION_KEY)

_CHUNK_BITS = 14
_LOOKUP_BITS = 7


def _offset_block(bits: int = _CHUNK_BITS) -> Column:
    """Bucket offsets into blocks of `2 ** bits`. Unique offsets per partition bound block size."""
    return F.shiftright("msg_offset", bits)


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Count pending messages and those to be replayed, per consumer group and partition."""
    committed_offsets = get_committed_offsets(commits)
    is_pending = "msg_offset >= next_offset"
    backlog = (
        join_lookup(messages, committed_offsets, TOPIC_PARTITION_KEY, _offset_block())
        .groupBy(*CONSUMER_KEY)
        .agg(
            F.expr("max(msg_offset) + 1 AS end_offset"),
            F.expr(f"count_if({is_pending}) AS pending_messages"),
            F.expr(f"min(msg_time) FILTER (WHERE {is_pending}) AS oldest_pending_at"),
            F.expr(
                f"count_if({is_pending} AND msg_offset < furthest_offset) AS replayed_messages"
            ),
        )
    )
    return (
        committed_offsets.drop("furthest_offset")
        .join(backlog, list(CONSUMER_KEY), "left")
        .fillna(0, ["pending_messages", "replayed_messages"])
    )


def commit_latency(
    messages: DataFrame, commits: DataFrame, slow_threshold_ms: int = 5000
) -> DataFrame:
    """Compute message-to-commit latency per consumer group, topic and hour.

    Commits are first converted to ranges of offsets committed together. Each message is then
    joined only to the ranges in its offset block, and is shuffled once for all consumer groups.
    """
    bucketed_messages = messages.select(
        *OFFSET_KEY, "msg_time", _offset_block(_LOOKUP_BITS).alias("block")
    )
    return (
        bucketed_messages.join(
            _build_committed_ranges(bucketed_messages, commits),
            [*TOPIC_PARTITION_KEY, "block"],
        )
        .filter("msg_offset BETWEEN first_offset AND last_offset")
        .withColumn("latency", F.unix_millis("done_at") - F.unix_millis("msg_time"))
        .groupBy(
            "group_name", "topic", period_start("msg_time", HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("latency").isNull()).alias("unprocessed"),
            F.count_if(F.col("latency") > slow_threshold_ms).alias("slow"),
            F.avg("latency").alias("mean_latency_ms"),
            F.max("latency").alias("max_latency_ms"),
        )
    )


def _build_committed_ranges(
    bucketed_messages: DataFrame, commits: DataFrame
) -> DataFrame:
    """Split non-empty offset blocks into ranges at each consumer group's committed offsets.

    A range's `done_at` is the earliest commit time at or beyond its end, including later blocks.
    """
    consumers = commits.select(*CONSUMER_KEY).distinct()
    blocks = bucketed_messages.select(*TOPIC_PARTITION_KEY, "block").distinct()
    block_ends = join_lookup(
        blocks, consumers, TOPIC_PARTITION_KEY, F.shiftright("block", 16)
    ).selectExpr(
        *CONSUMER_KEY,
        f"shiftleft(block, {_LOOKUP_BITS}) + {2**_LOOKUP_BITS - 1} AS msg_offset",
    )
    range_ends = (
        commits.selectExpr(
            *CONSUMER_KEY, "try_subtract(next_offset, 1) AS msg_offset", "committed_at"
        )
        .unionByName(block_ends, allowMissingColumns=True)
        .groupBy(*CONSUMER_KEY, "msg_offset")
        .agg(F.min("committed_at").alias("committed_at"))
    )
    series = Series(CONSUMER_KEY, ["msg_offset"], _offset_block())
    previous_end = F.lag("msg_offset").over(
        Window.partitionBy(*CONSUMER_KEY, "block").orderBy("msg_offset")
    )
    return (
        series.with_running(
            range_ends, {"done_at": (F.min, F.col("committed_at"))}, backward=True
        )
        .withColumn("block", _offset_block(_LOOKUP_BITS))
        .select(
            *CONSUMER_KEY,
            "block",
            F.coalesce(previous_end + 1, F.shiftleft("block", _LOOKUP_BITS)).alias(
                "first_offset"
            ),
            F.col("msg_offset").alias("last_offset"),
            "done_at",
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    series = Series(TOPIC_PARTITION_KEY, ["msg_offset"], _offset_block())
    return (
        series.with_neighbours(
            messages.select(*OFFSET_KEY, "msg_time"), ["msg_offset", "msg_time"]
        )
        .filter("msg_offset > previous_msg_offset + 1")
        .selectExpr(
            *TOPIC_PARTITION_KEY,
            "previous_msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous_msg_offset - 1 AS missing_offsets",
            "previous_msg_time AS time_before",
            "msg_time AS time_after",
        )
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's share of its topic's messages and its most frequent key."""
    per_key = messages.groupBy(*TOPIC_PARTITION_KEY, "msg_key").agg(
        F.expr("count(*) AS sent"),
        F.expr("coalesce(sum(length(msg_value)), 0) AS bytes"),
    )
    keyed_filter = "FILTER (WHERE length(msg_key) > 0)"
    per_partition = per_key.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.expr("sum(sent) AS messages"),
        F.expr("sum(bytes) AS payload_bytes"),
        F.expr(
            f"sum(sent) - coalesce(sum(sent) {keyed_filter}, 0) AS unkeyed_messages"
        ),
        F.expr(f"count(*) {keyed_filter} AS distinct_keys"),
        F.expr(f"min_by(msg_key, struct(-sent, msg_key)) {keyed_filter} AS top_key"),
        F.expr(f"coalesce(max(sent) {keyed_filter}, 0) AS top_key_messages"),
    )
    topic_share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("topic")
    )
    return per_partition.select(
        *TOPIC_PARTITION_KEY,
        "messages",
        "payload_bytes",
        topic_share.alias("topic_share"),
        "unkeyed_messages",
        "distinct_keys",
        decode_utf8("top_key").alias("top_key"),
        "top_key_messages",
    )


def micro_batch_load(messages: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Compute hourly micro-batch size statistics for a trigger interval of `batch_seconds`."""
    if batch_seconds <= 0 or HOUR % batch_seconds:
        raise ValueError("the batches must divide an hour evenly")
    batches_per_hour = HOUR // batch_seconds

    def build_percentile_expr(percent: int) -> str:
        rank = -(-percent * batches_per_hour // 100)
        return f"coalesce(get(loads, {rank - 1 - batches_per_hour} + size(loads)), 0)"

    return (
        messages.groupBy(period_start("msg_time", batch_seconds).alias("batch_start"))
        .agg(F.count("*").alias("load"))
        .groupBy(period_start("batch_start", HOUR).alias("hour_start"))
        .agg(
            F.expr("sum(load) AS messages"),
            F.expr("sort_array(collect_list(load)) AS loads"),
            F.expr("min_by(batch_start, struct(-load, batch_start)) AS peak_start"),
        )
        .selectExpr(
            "hour_start",
            "messages",
            f"{batches_per_hour}L - size(loads) AS empty_batches",
            f"{build_percentile_expr(50)} AS median_messages",
            f"{build_percentile_expr(99)} AS p99_messages",
            "array_max(loads) AS peak_messages",
            "peak_start",
        )
    )
