"""Store maintenance jobs: daily backfills, retention and archiving."""

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.analytics.reports import readings_on_day
from thermotide.functions.time import (
    HOUR,
    epoch_millis,
    timestamp_literal,
    period_start,
)
from thermotide.operators.keys import get_latest_per_key
from thermotide.operators.layout import repartition_for_sort, scale_shuffle_partitions
from thermotide.operators.messages import valid_messages
from thermotide.schemas import DEVICE_FIRST_KEY, READING_SCHEMA
from thermotide.session import read_with_small_splits
from thermotide.sources.files import HadoopFileSystem, write_atomic_if_absent
from thermotide.sources.store import FileStore, ReadingsTable

# Merge partial hourly aggregates. A single reading is treated as a partial aggregate of one row.
_HOURLY_MERGE_EXPRS = (
    "sum(readings) AS readings",
    "sum(temperature_count) AS temperature_count",
    "sum(temperature_sum) AS temperature_sum",
    "min(min_temperature) AS min_temperature",
    "max(max_temperature) AS max_temperature",
    "min_by(first_temperature, first_at) AS first_temperature",
    "max_by(last_temperature, last_at) AS last_temperature",
    "min(first_at) AS first_at",
    "max(last_at) AS last_at",
)


def backfill_day(store: FileStore, messages: DataFrame, day: date) -> None:
    """Overwrite one UTC day's partition from the retained messages, regardless of arrival time."""
    valid_df = readings_on_day(valid_messages(messages), day).select(
        *READING_SCHEMA.names, *store.precedence
    )
    valid_df = scale_shuffle_partitions(valid_df, messages.count())
    store.table.versions.finish_replacing()
    store.table.replace(
        get_latest_per_key(valid_df, DEVICE_FIRST_KEY, store.precedence), also=[day]
    )


def expire_readings(
    source: ReadingsTable, cutoff: datetime, archive_path: str, target: FileStore
) -> None:
    """Archive readings before `cutoff` as hourly summaries, then write the rest to `target`.

    The source is not modified; `target` supersedes it as the source of the next run. Archive parts
    are named by source and cutoff, so reruns are idempotent, a later cutoff archives only the range
    since the previous one, and late readings for an archived hour still aggregate correctly.
    `target` is created, or purged of expired rows if it exists, only after row counts reconcile.
    """
    spark = target.table.versions.spark
    if source.identity() == target.path.rstrip("/"):
        raise ValueError("the kept readings need a store of their own")
    readings = read_with_small_splits(spark, source.read)
    source_count = readings.count()
    is_expired = F.col("reading_time") < timestamp_literal(cutoff)
    part_prefix = f"{archive_path}/part-{hashlib.sha256(source.identity().encode()).hexdigest()[:16]}-until"
    existing_parts = HadoopFileSystem(spark, archive_path).matching(f"{part_prefix}*")
    prior_cutoffs = [int(part.rpartition("until")[2]) for part in existing_parts]
    if prior_cutoffs and max(prior_cutoffs) > epoch_millis(cutoff):
        raise ValueError("this source has been archived beyond the cutoff already")
    is_new = (
        F.unix_millis("reading_time") >= max(prior_cutoffs)
        if prior_cutoffs
        else F.lit(True)
    )
    summaries = hourly_summaries(
        scale_shuffle_partitions(readings.filter(is_expired & is_new), source_count)
    )
    write_atomic_if_absent(
        spark, f"{part_prefix}{epoch_millis(cutoff)}", summaries.write.parquet
    )

    target_exists = target.table.versions.files.exists(target.path)
    target.table.versions.finish_replacing()
    archived_count = (
        spark.read.parquet(f"{part_prefix}*").agg(F.sum("readings")).first()[0] or 0
    )
    retained_count = (
        (target.read() if target_exists else readings).filter(~is_expired).count()
    )
    if archived_count + retained_count != source_count:
        raise RuntimeError(
            f"{archived_count} archived and {retained_count} kept of {source_count} readings"
        )
    if not target_exists:
        target.create(readings.filter(~is_expired))
    elif days := target.table.versions.names_of(
        expired_df := target.read().filter(is_expired)
    ):
        if not expired_df.exceptAll(readings.filter(is_expired)).isEmpty():
            raise RuntimeError(f"{target.path} has old readings that the archive lacks")
        target.table.replace(target.table.read(days).filter(~is_expired), also=days)


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one mergeable summary per device and UTC hour."""
    measured_at = "IF(temperature IS NULL, NULL, reading_time)"
    partials = readings.withColumn(
        "hour_start", period_start("reading_time", HOUR)
    ).selectExpr(
        "device_id",
        "hour_start",
        "1 AS readings",
        "int(temperature IS NOT NULL) AS temperature_count",
        "temperature AS temperature_sum",
        *(
            f"temperature AS {stat}_temperature"
            for stat in ("min", "max", "first", "last")
        ),
        *(f"{measured_at} AS {stat}_at" for stat in ("first", "last")),
    )
    return _merge_hourly_summaries(partials)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all archive parts and merge their hourly summaries."""
    partials = spark.read.parquet(archive_path, recursiveFileLookup=True)
    return _merge_hourly_summaries(repartition_for_sort(partials, "device_id")).drop(
        "first_at", "last_at"
    )


def _merge_hourly_summaries(partials: DataFrame) -> DataFrame:
    return partials.groupBy("device_id", "hour_start").agg(
        *map(F.expr, _HOURLY_MERGE_EXPRS)
    )
