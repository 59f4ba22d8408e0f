"""Daily broker traffic metrics that scale to large device fleets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.functions.time import utc_day
from thermotide.operators.messages import delay_ms


def _arrival_day() -> Column:
    return utc_day("msg_time").alias("day")


def daily_device_sketches(
    valid_messages: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Compute the message count and a HyperLogLog sketch of device IDs per topic and day.

    With 14 bits a sketch takes at most 16 KB and has a standard error under one percent.
    """
    return valid_messages.groupBy("topic", _arrival_day()).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg("device_id", precision_bits).alias("devices"),
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per topic for each day and its trailing seven-day window."""
    week_window = (
        Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "topic",
        "day",
        "messages",
        F.hll_sketch_estimate("devices").alias("day_devices"),
        F.hll_sketch_estimate(F.hll_union_agg("devices").over(week_window)).alias(
            "week_devices"
        ),
    )


def delay_quantiles(valid_messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate arrival delay quantiles per topic and day, with rank error up to `1 / accuracy`."""
    quantiles = F.percentile_approx(delay_ms(), [0.5, 0.9, 0.99], accuracy)
    return valid_messages.groupBy("topic", _arrival_day()).agg(
        F.count("*").alias("messages"),
        F.max(delay_ms()).alias("max_delay_ms"),
        quantiles[0].alias("p50_delay_ms"),
        quantiles[1].alias("p90_delay_ms"),
        quantiles[2].alias("p99_delay_ms"),
    )


def chatty_devices(
    valid_messages: DataFrame, min_percent: float = 2, num_shards: int = 256
) -> DataFrame:
    """Find heavy hitters: devices sending at least `min_percent` of a day's messages.

    Counts are exact. Each day's devices are hashed into shards. A device that meets the threshold
    for the day also meets it within its shard, so each shard emits only its total and at most
    `100 / min_percent` candidates.
    """
    counts = valid_messages.groupBy(_arrival_day(), "device_id").agg(
        F.count("*").alias("sent")
    )
    shard_window = Window.partitionBy(
        "day", F.pmod(F.xxhash64("device_id"), num_shards)
    )

    def meets_threshold(total_col: str) -> Column:
        return F.col("sent") * 100 >= F.col(total_col) * min_percent

    candidates = counts.withColumns(
        {
            "shard_messages": F.sum("sent").over(shard_window),
            "carries_total": F.row_number().over(shard_window.orderBy("device_id"))
            == 1,
        }
    ).filter(F.col("carries_total") | meets_threshold("shard_messages"))
    day_messages = F.expr(
        "sum(IF(carries_total, shard_messages, 0)) OVER (PARTITION BY day)"
    )
    return (
        candidates.withColumn("day_messages", day_messages)
        .filter(meets_threshold("day_messages"))
        .selectExpr("day", "device_id", "day_messages", "sent AS estimated_messages")
    )
