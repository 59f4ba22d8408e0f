"""Migrate readings from the legacy schema, which has string timestamps, to the typed schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from thermotide.functions.time import parse_text_with_offset
from thermotide.operators.keys import conform_to_schema
from thermotide.schemas import LEGACY_READING_SCHEMA, READING_KEY, build_struct
from thermotide.scratch import materialize
from thermotide.sources.keyed_table import KeyedTable
from thermotide.sources.store import FileStore


def open_legacy_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of legacy rows that failed conversion, stored as is with their `outcome`."""
    schema = build_struct(LEGACY_READING_SCHEMA, outcome=StringType())
    return KeyedTable(spark, path, schema, ["device_id", "time_text"], [])


def migrate_legacy(
    legacy_df: DataFrame, store: FileStore, quarantine: KeyedTable
) -> DataFrame:
    """Insert legacy rows that are missing from the store, and return each row's `outcome`.

    'bad_time' and 'bad_temperature' rows are quarantined. When a device's rows parse to the same
    timestamp, the one with the greatest `time_text` is kept and the others are 'superseded'.
    The kept row is either 'already_stored' or 'inserted'.
    """
    reject_reason = F.when(F.col("reading_time").isNull(), "bad_time").when(
        F.expr("original_temperature IS NOT NULL AND temperature IS NULL"),
        "bad_temperature",
    )
    typed_df = (
        conform_to_schema(legacy_df, LEGACY_READING_SCHEMA)
        .withColumns(
            {
                "original_temperature": F.col("temperature"),
                "temperature": F.col("temperature").try_cast("int"),
                "reading_time": parse_text_with_offset(F.col("time_text")),
            }
        )
        .withColumn("outcome", reject_reason)
    )
    valid_df = typed_df.filter("outcome IS NULL")

    stored_keys = store.ranked_days_of(valid_df).select(
        *READING_KEY, F.lit(True).alias("stored")
    )
    # A timestamp has one string form per UTC offset, so a window has at most a few thousand rows.
    max_time_text = F.max("time_text").over(Window.partitionBy(*READING_KEY))
    outcome = (
        F.when(F.col("time_text") < max_time_text, "superseded")
        .when(F.col("stored"), "already_stored")
        .otherwise("inserted")
    )
    classified_df = valid_df.join(stored_keys, list(READING_KEY), "left").withColumn(
        "outcome", outcome
    )
    outcomes = typed_df.filter("outcome IS NOT NULL").unionByName(
        classified_df.drop("stored")
    )
    outcomes = materialize(outcomes, "migration")

    invalid_df = outcomes.filter(F.col("outcome").startswith("bad_"))
    quarantine.upsert(
        invalid_df.withColumn("temperature", F.col("original_temperature"))
    )
    store.table.upsert(outcomes.filter("outcome = 'inserted'"))
    return outcomes.select(
        "device_id", "time_text", "reading_time", "temperature", "outcome"
    )
