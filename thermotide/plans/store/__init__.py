"""Read, write and maintain the keyed store. Jobs that modify it operate on a copy."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from thermotide.analytics import deadband
from thermotide.functions.time import in_day_range
from thermotide.jobs import erasure, lifecycle, migration, upserts
from thermotide.operators.keys import conform_to_schema
from thermotide.operators.messages import valid_messages
from thermotide.plans.defaults import REPORT_DAY
from thermotide.schemas import DEVICE_FIRST_KEY, READING_SCHEMA
from thermotide.scratch import new_scratch_path, write_table
from thermotide.session import read_with_small_splits
from thermotide.sources.datasets import (
    load,
    load_payloads,
    load_readings,
    open_readings_table,
    get_table_path,
)
from thermotide.sources.store import FileStore, ReadingsTable, open_file_store


def _copy_store(spark: SparkSession, data_dir: str) -> FileStore:
    store = open_file_store(spark, new_scratch_path(spark, "store"))
    store.create(read_with_small_splits(spark, load_readings, data_dir))
    return store


def _load_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its on-disk schema, for jobs that validate their input columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def readings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store by format and location."""
    return open_readings_table(data_dir).read(spark)


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the write log to `READING_SCHEMA`, matching columns by name."""
    return conform_to_schema(
        _load_raw_table(spark, data_dir, "reading_writes"), READING_SCHEMA
    )


def readings_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid messages into a keyed table with one row per device and second."""
    table = open_file_store(spark, new_scratch_path(spark, "readings"))
    table.upsert(valid_messages(load_payloads(spark, data_dir)))
    return table.read()


def readings_on_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Partition the store by day and read one day using partition pruning."""
    return ReadingsTable("parquet", _copy_store(spark, data_dir).path).read(spark, day)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log to the latest write per key."""
    writes = _load_raw_table(spark, data_dir, "reading_writes")
    return upserts.compact_writes(writes, new_scratch_path(spark, "compacted"))


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the write log into the store and return each row with its merge outcome."""
    store = _copy_store(spark, data_dir)
    outcomes = upserts.merge_writes(
        store, _load_raw_table(spark, data_dir, "reading_writes")
    )
    merged = store.read().join(outcomes.hint("merge"), list(DEVICE_FIRST_KEY), "left")
    return merged.select(*READING_SCHEMA.names, "outcome").fillna(
        {"outcome": "untouched"}
    )


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the write log to a change feed."""
    writes = _load_raw_table(spark, data_dir, "reading_writes")
    scratch_dir = new_scratch_path(spark, "change-feed")
    return upserts.write_change_feed(
        load_readings(spark, data_dir), writes, scratch_dir
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a summary by device and day, then refresh it incrementally from the write log."""
    store = _copy_store(spark, data_dir)
    summary = upserts.DailySummary(spark, new_scratch_path(spark, "daily-summary"))
    summary.build(store)
    summary.refresh(store, load(spark, data_dir, "reading_writes"))
    return summary.read()


def backfill_day(
    spark: SparkSession, data_dir: str, day: date = date(2018, 6, 6)
) -> DataFrame:
    """Backfill one day from the retained messages and return the updated store."""
    store = _copy_store(spark, data_dir)
    lifecycle.backfill_day(
        store, read_with_small_splits(spark, load_payloads, data_dir), day
    )
    return store.read()


def migrate_legacy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy string-timestamp table into the store and return each row's outcome."""
    quarantine = migration.open_legacy_quarantine(
        spark, new_scratch_path(spark, "legacy-quarantine")
    )
    legacy = _load_raw_table(spark, data_dir, "legacy_readings")
    return migration.migrate_legacy(legacy, _copy_store(spark, data_dir), quarantine)


def expire_and_downsample(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2018, 6, 3)
) -> DataFrame:
    """Replace expired readings with hourly aggregates and return the aggregates."""
    scratch_dir = new_scratch_path(spark, "retention")
    retained_store = open_file_store(spark, f"{scratch_dir}/store")
    lifecycle.expire_readings(
        open_readings_table(data_dir), cutoff, f"{scratch_dir}/archive", retained_store
    )
    return lifecycle.read_archive(spark, f"{scratch_dir}/archive")


def deadband_compress(
    spark: SparkSession, data_dir: str, max_error: int = 2, max_pause: int = 21_600
) -> DataFrame:
    """Apply deadband compression and write the retained readings to a separate table."""
    compressed = deadband.deadband_compress(
        load_readings(spark, data_dir), max_error, max_pause
    )
    return write_table(compressed, new_scratch_path(spark, "compressed"))


def erase_devices(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Erase devices found faulty on `day` from four tables and return the erasure report."""
    faulty_inspections = load(spark, data_dir, "device_inspections").filter("faulty")
    table_names = ("sensor_readings", "reading_writes", "legacy_readings")
    tables = {name: _load_raw_table(spark, data_dir, name) for name in table_names}
    tables["sensor_messages"] = load_payloads(spark, data_dir)
    devices = faulty_inspections.filter(in_day_range("inspected_at", day))
    return erasure.erase_devices(devices, tables, new_scratch_path(spark, "erasure"))
