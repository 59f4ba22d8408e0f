"""Apply a write log as full-row upserts. The highest `write_seq` per key takes precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from thermotide.analytics.reports import daily_summary
from thermotide.functions.time import day_start, utc_day
from thermotide.operators.keys import conform_to_schema
from thermotide.operators.series import RANGE_COLUMN, Series
from thermotide.schemas import (
    DEVICE_FIRST_KEY,
    READING_SCHEMA,
    READING_KEY,
    READING_VALUE_COLUMNS,
    WRITE_LOG_SCHEMA,
    build_struct,
)
from thermotide.scratch import materialize, write_table
from thermotide.session import bind_to_session, get_working_session
from thermotide.sources.folder_table import open_daily_table
from thermotide.sources.keyed_table import KeyedPartitionedTable
from thermotide.sources.store import VERSION_COLUMNS, FileStore

_KEY = list(READING_KEY)


def _values_struct(name: str) -> Column:
    """Pack a reading's value columns into a struct for null-safe and NaN-safe comparison."""
    return F.struct(*READING_VALUE_COLUMNS).alias(name)


def winning_writes(writes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest write per key, with `extra_aggs` computed over all of the key's writes."""
    # Writes with the same sequence number are identical, so max_by can be applied per column.
    latest_values = [
        F.max_by(name, "write_seq").alias(name)
        for name in (*READING_VALUE_COLUMNS, "write_seq")
    ]
    return (
        conform_to_schema(writes, WRITE_LOG_SCHEMA)
        .groupBy(*_KEY)
        .agg(*latest_values, *extra_aggs)
    )


def _apply_upserts(stored_df: DataFrame, upserts: DataFrame) -> DataFrame:
    unmatched_df = stored_df.join(upserts, list(DEVICE_FIRST_KEY), "anti")
    return unmatched_df.unionByName(upserts.select(*stored_df.columns))


def compact_writes(writes: DataFrame, path: str) -> DataFrame:
    """Save the latest write and the `versions` count for each key, partitioned by day.

    If `path` already holds another compacted log, only the partitions that differ are replaced.
    """
    schema = build_struct(WRITE_LOG_SCHEMA, versions=LongType())
    table = open_daily_table(writes.sparkSession, path, schema, "reading_time")
    compacted_df = winning_writes(
        writes, F.count_distinct("write_seq").alias("versions")
    )
    if table.files.exists(path):
        table.finish_replacing()
        new_df = materialize(compacted_df.select(*schema.names), "compacted")
        old_df = table.read()
        changed_days = table.names_of(
            new_df.exceptAll(old_df).union(old_df.exceptAll(new_df))
        )
        table.replace(
            new_df.filter(table.folder_of.cast("string").isin(changed_days)),
            also=changed_days,
        )
    else:
        table.create(compacted_df)
    return table.read()


def merge_writes(store: FileStore, writes: DataFrame) -> DataFrame:
    """Merge writes into the store, and return each written key's `outcome`.

    The outcome is 'inserted', 'updated' or 'unchanged'. Only day partitions with writes are read,
    and only those that change are rewritten, so repeating a merge is a no-op.
    """
    spark = writes.sparkSession
    latest_writes = bind_to_session(winning_writes(writes), get_working_session(spark))
    latest_writes = materialize(
        latest_writes.sortWithinPartitions(*DEVICE_FIRST_KEY), "winners"
    )
    invalid_writes = latest_writes.filter(
        "device_id IS NULL OR reading_time IS NULL OR write_seq IS NULL"
    )
    if not invalid_writes.isEmpty():
        raise ValueError(
            "every write needs a device_id, a reading_time and a write_seq"
        )

    stored_df = store.ranked_days_of(latest_writes).select(
        *_KEY, *VERSION_COLUMNS, _values_struct("stored")
    )
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == F.struct(*READING_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    outcomes = latest_writes.join(stored_df, list(DEVICE_FIRST_KEY), "left").withColumn(
        "outcome", outcome
    )
    outcomes = materialize(
        outcomes.select(*READING_SCHEMA.names, *VERSION_COLUMNS, "outcome"), "outcomes"
    )

    changes = outcomes.filter("outcome != 'unchanged'")
    upserts = changes.withColumn("revision", F.expr("coalesce(revision, 0) + 1"))
    # Force a sort-merge join: the files compress too well for a reliable broadcast size estimate.
    store.table.replace(
        _apply_upserts(store.ranked_days_of(changes), upserts.hint("merge"))
    )
    return bind_to_session(outcomes.select(*_KEY, "outcome"), spark)


def build_change_feed(readings: DataFrame, writes: DataFrame) -> DataFrame:
    """Return inserts and updates with their old and new values, excluding no-op writes."""
    stored_df = conform_to_schema(readings, READING_SCHEMA).select(
        *_KEY, _values_struct("stored")
    )
    previous_values = F.struct(
        *(F.col(f"previous_{name}").alias(name) for name in READING_VALUE_COLUMNS)
    )
    distinct_writes = conform_to_schema(writes, WRITE_LOG_SCHEMA).distinct()
    transitions = _add_adjacent_write_columns(
        distinct_writes, "previous", ["write_seq", *READING_VALUE_COLUMNS]
    ).select(
        *_KEY,
        "write_seq",
        _values_struct("new"),
        F.when(F.col("previous_write_seq").isNotNull(), previous_values).alias("old"),
    )
    # Only the first write per key is joined to the store, so each join key has at most one row.
    first_writes = transitions.filter("old IS NULL").join(stored_df, _KEY, "left")
    changes = (
        first_writes.selectExpr(*_KEY, "write_seq", "new", "stored AS old")
        .unionByName(transitions.filter("old IS NOT NULL"))
        .filter("NOT new <=> old")
        .selectExpr(
            "write_seq",
            "device_id",
            "reading_time",
            "IF(old IS NULL, 'insert', 'update') AS change_type",
            "old.temperature AS old_temperature",
            "new.temperature AS new_temperature",
            "old IS NOT NULL AND (old.latitude, old.longitude) != (new.latitude, new.longitude)"
            " AS position_changed",
        )
    )
    changes_with_next = _add_adjacent_write_columns(changes, "next", ["write_seq"])
    return changes_with_next.withColumnRenamed("next_write_seq", "superseded_by")


def _add_adjacent_write_columns(
    writes: DataFrame, direction: str, columns: list[str]
) -> DataFrame:
    """Add `columns` from the previous or next write of the same key, handling skewed keys."""
    series = Series(_KEY, ["write_seq"], F.shiftright("write_seq", 16))
    series, balanced_df = series.balanced(materialize(writes, "writes"))
    return series.with_neighbours(balanced_df, columns, [direction]).drop(RANGE_COLUMN)


def write_change_feed(readings: DataFrame, writes: DataFrame, path: str) -> DataFrame:
    """Write the change feed as a table and return its rows."""
    return write_table(build_change_feed(readings, writes), path)


class DailySummary:
    """An incrementally maintained table of counts and min/max temperatures per device and day.

    Applied writes are persisted, so they can arrive out of order or more than once. A refresh
    reads only the affected day partitions and upserts only the affected device-days.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "device_id string, day date, readings bigint, temperature_count bigint,"
            " max_temperature int, min_temperature int, refresh bigint"
        )
        summary_table = open_daily_table(
            spark, f"{path}/summary", schema, day_start("day")
        )
        self._table = KeyedPartitionedTable(
            summary_table, ["device_id", "day"], ["refresh"]
        )
        writes_table = open_daily_table(
            spark, f"{path}/writes", WRITE_LOG_SCHEMA, "reading_time"
        )
        self._writes = KeyedPartitionedTable(writes_table, READING_KEY, ["write_seq"])

    def build(self, store: FileStore) -> None:
        """Build the summary from the whole store if it does not already exist."""
        self._table.create(daily_summary(store.read()))

    def refresh(self, store: FileStore, writes: DataFrame) -> None:
        """Recompute the device-days affected by `writes`, whether or not the store has them yet."""
        join_keys = ["device_id", "day"]
        day = utc_day("reading_time")
        latest_writes = materialize(winning_writes(writes), "winners")
        self._writes.upsert(latest_writes)
        days = self._writes.versions.names_of(latest_writes)
        affected_keys = latest_writes.select("device_id", day.alias("day")).distinct()
        stored_df, logged_writes = (
            table.read(days)
            .withColumn("day", day)
            .join(affected_keys, join_keys, "semi")
            for table in (store, self._writes)
        )
        last_refresh = (
            self._table.versions.read(days).agg(F.max("refresh")).first()[0] or 0
        )
        summary_df = daily_summary(_apply_upserts(stored_df.drop("day"), logged_writes))
        self._table.upsert(
            summary_df.withColumn("refresh", F.lit(last_refresh + 1).cast("long"))
        )

    def read(self) -> DataFrame:
        """Return the current summary; `refreshed` flags rows recomputed after a write."""
        is_refreshed = F.col("refresh").isNotNull()
        return self._table.read().withColumn("refreshed", is_refreshed).drop("refresh")
