"""Audits of the broker, its consumers and end-to-end delivery from the devices to the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermotide.analytics import broker, clocks, delivery, firmware, traffic
from thermotide.operators.messages import valid_messages
from thermotide.plans.defaults import REPORT_DAY
from thermotide.scratch import new_scratch_path, write_table
from thermotide.session import bind_to_session, get_working_session
from thermotide.sources.datasets import (
    load,
    load_messages,
    load_payloads,
    load_readings,
    load_samples,
)


def _load_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_messages(load_payloads(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and partition."""
    commits = load(spark, data_dir, "consumer_commits")
    return broker.consumer_lag(commits, load_messages(spark, data_dir))


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from message arrival to commit for each consumer group."""
    commits = load(spark, data_dir, "consumer_commits")
    return broker.commit_latency(load_messages(spark, data_dir), commits)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the topics."""
    return broker.offset_gaps(load_messages(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message skew across partitions and the hot key that causes it."""
    return broker.partition_load(load_messages(spark, data_dir))


def micro_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the typical and peak ingestion micro-batch size per hour."""
    return broker.micro_batch_load(load_messages(spark, data_dir))


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order arrival statistics per device."""
    return delivery.out_of_order_stats(_load_valid_messages(spark, data_dir))


def second_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retries, corrections and bursts hidden by deduplication on the store's key."""
    return delivery.second_collisions(_load_valid_messages(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each device's samples from producer to topic to store."""
    samples = load_samples(spark, data_dir)
    return delivery.delivery_audit(
        samples, _load_valid_messages(spark, data_dir), load_readings(spark, data_dir)
    )


def reconcile_topic_with_store(
    spark: SparkSession, data_dir: str, first_day: date = REPORT_DAY, days: int = 2
) -> DataFrame:
    """Find readings that differ between the topics and the store."""
    readings = load_readings(spark, data_dir)
    return delivery.reconcile(
        _load_valid_messages(spark, data_dir), readings, first_day, days
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active devices per topic from persisted daily sketches."""
    sketches = traffic.daily_device_sketches(_load_valid_messages(spark, data_dir))
    return traffic.active_devices(
        write_table(sketches, new_scratch_path(spark, "device-sketches"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of device-to-broker delay per topic and day."""
    return traffic.delay_quantiles(_load_valid_messages(spark, data_dir))


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter devices by message volume."""
    return traffic.chatty_devices(_load_valid_messages(spark, data_dir))


def clock_offset_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, correcting timestamps from clocks unset or off by minutes to hours."""
    valid_messages = _load_valid_messages(get_working_session(spark), data_dir)
    return bind_to_session(
        clocks.correct_clocks(valid_messages, new_scratch_path(spark, "clocks")), spark
    )


def firmware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the firmware releases each device ran, with its rejected message count for each."""
    history = firmware.firmware_history(load_payloads(spark, data_dir))
    return write_table(history, new_scratch_path(spark, "firmware"))
