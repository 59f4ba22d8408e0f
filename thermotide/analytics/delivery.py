"""Device-to-store delivery metrics and reconciliation. `valid_df` holds the valid messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.temperature import extremes
from thermotide.functions.time import HOUR, in_day_range, period_index
from thermotide.operators.medians import middle_values
from thermotide.operators.messages import delay_ms, deduplicate_readings
from thermotide.operators.series import Series
from thermotide.schemas import ARRIVAL_ORDER, READING_KEY, READING_VALUE_COLUMNS
from thermotide.scratch import materialize


def out_of_order_stats(valid_df: DataFrame) -> DataFrame:
    """Compute delivery delay and out-of-order statistics for each device.

    A message's setback is how far its event time lags the latest event time received before it.
    """
    arrivals = materialize(
        valid_df.select("device_id", "time_ms", *ARRIVAL_ORDER), "arrivals"
    )
    series, balanced_df = Series(
        ["device_id"], ARRIVAL_ORDER, period_index("msg_time", HOUR)
    ).balanced(arrivals)
    arrival_stats = (
        series.with_running(balanced_df, {"newest_ms": (F.max, F.col("time_ms"))})
        .groupBy("device_id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(time_ms < newest_ms) AS out_of_order"),
            F.expr("max(newest_ms - time_ms) AS max_setback_ms"),
            F.min(delay_ms()).alias("min_delay_ms"),
            F.max(delay_ms()).alias("max_delay_ms"),
        )
    )
    delay_histogram = arrivals.groupBy("device_id", delay_ms().alias("delay")).agg(
        F.count("*").alias("weight")
    )
    return arrival_stats.join(
        middle_values(delay_histogram, ["device_id"], "delay"), "device_id"
    ).selectExpr(
        "device_id",
        "messages",
        "out_of_order",
        "max_setback_ms",
        "min_delay_ms",
        "lower AS median_delay_ms",
        "max_delay_ms",
    )


def second_collisions(valid_df: DataFrame) -> DataFrame:
    """Find seconds in which a device has multiple messages, of which the store keeps only one.

    Each collision is classified as a 'burst' (distinct measurements), a 'correction' (the same
    measurement with different values) or a 'retry' (exact duplicates).
    """
    values = F.struct(*READING_VALUE_COLUMNS)
    collision_type = (
        F.when(F.min("time_ms") != F.max("time_ms"), "burst")
        .when(F.min(values) != F.max(values), "correction")
        .otherwise("retry")
    )
    return (
        valid_df.groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("messages"),
            collision_type.alias("kind"),
            F.max_by("temperature", F.struct(*ARRIVAL_ORDER)).alias("kept_temperature"),
            *extremes(),
        )
        .filter("messages > 1")
        .select(
            "device_id",
            "reading_time",
            "messages",
            "kind",
            "kept_temperature",
            "max_temperature",
            "min_temperature",
        )
    )


def delivery_audit(
    samples: DataFrame, valid_df: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count each device's samples that were lost, duplicated, or delivered but never stored."""
    sample_key = ["device_id", "time_ms"]
    sampled = samples.dropna(subset=sample_key).selectExpr(
        *sample_key, "true AS taken", "0 AS deliveries"
    )
    delivered = valid_df.selectExpr(*sample_key, "false AS taken", "1 AS deliveries")
    delivery_counts = (
        sampled.unionByName(delivered)
        .groupBy(*sample_key)
        .agg(F.max("taken").alias("taken"), F.sum("deliveries").alias("deliveries"))
        .filter("taken")
        .withColumn("second", F.expr("time_ms DIV 1000"))
    )
    stored = readings.selectExpr(
        "device_id", "unix_seconds(reading_time) AS second", "1 AS stored"
    )
    return (
        delivery_counts.join(stored, ["second", "device_id"], "left")
        .groupBy("device_id")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("count_if(deliveries = 0) AS lost"),
            F.expr("count_if(deliveries = 1) AS delivered_once"),
            F.expr("count_if(deliveries > 1) AS delivered_repeatedly"),
            F.expr("count_if(deliveries > 0 AND stored IS NULL) AS not_stored"),
        )
    )


def reconcile(
    valid_df: DataFrame, readings: DataFrame, first_day: date, num_days: int
) -> DataFrame:
    """Compare topics and store over a range of UTC days; return missing or mismatched readings."""
    in_range = in_day_range("reading_time", first_day, num_days)
    values_expr = "(temperature, nanvl(latitude, NULL) AS latitude, nanvl(longitude, NULL) AS longitude)"
    topic_df = deduplicate_readings(valid_df.filter(in_range)).selectExpr(
        *READING_KEY, f"{values_expr} AS topic"
    )
    store_df = readings.filter(in_range).selectExpr(
        *READING_KEY, f"{values_expr} AS store"
    )
    mismatch_type = (
        F.when(F.col("store").isNull(), "missing_in_store")
        .when(F.col("topic").isNull(), "missing_in_topic")
        .otherwise("differs")
    )
    return (
        topic_df.join(store_df, list(READING_KEY), "full")
        .filter("NOT topic <=> store")
        .select(
            "device_id",
            "reading_time",
            mismatch_type.alias("finding"),
            F.col("topic.temperature").alias("topic_temperature"),
            F.col("store.temperature").alias("store_temperature"),
        )
    )
