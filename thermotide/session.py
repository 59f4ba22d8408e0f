"""Spark session helpers and recommended settings. The settings do not affect results."""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with fleet size, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# Telemetry is many times larger in memory than on disk. With Spark's default 128 MB input
# splits or 64 MB shuffle partitions, every sort would spill.
_TASK_BYTE_LIMITS = {
    _SPLIT_BYTES_SETTING: 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    # A scan cannot split a row group.
    "parquet.block.size": 8 << 20,
}
_PARQUET_DEFAULTS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "thermotide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit override the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_working_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session based on `spark` that keeps tasks small regardless of input size.

    Parquet output defaults to zstd unless configured otherwise. `spark` itself is never modified.
    """
    return _get_session_with_limits(
        spark, _TASK_BYTE_LIMITS, _PARQUET_DEFAULTS, settings or {}
    )


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[..., DataFrame], *args
) -> DataFrame:
    """Return `read_fn(spark, *args)`, read with the input split size of a working session.

    A later shuffle is no substitute: it cannot split the rows that one task emits for a single key.
    """
    return bind_to_session(
        read_fn(_get_session_with_limits(spark, [_SPLIT_BYTES_SETTING], {}, {}), *args),
        spark,
    )


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind `df` to `spark`, preserving the original input splits of its scans."""
    if df.sparkSession is spark:
        return df
    null_row_df = spark.range(1).select(F.lit(None).cast(df.schema).alias("row"))
    return null_row_df.select("row.*").limit(0).union(df)


def _get_session_with_limits(
    spark: SparkSession,
    limit_names: Iterable[str],
    defaults: Mapping[str, str],
    settings: Mapping[str, str],
) -> SparkSession:
    current_conf = spark.conf.getAll
    target_conf = {**defaults, **current_conf, **settings}
    for name in limit_names:
        if (
            name not in target_conf
            or _parse_byte_size(target_conf[name]) > _TASK_BYTE_LIMITS[name]
        ):
            target_conf[name] = str(_TASK_BYTE_LIMITS[name])
    if target_conf == current_conf:
        return spark
    return _get_session_with_settings(
        spark.sparkContext, frozenset(target_conf.items())
    )


@lru_cache(maxsize=16)
def _get_session_with_settings(
    context: SparkContext, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = SparkSession(context).newSession()
    overrides = settings - session.conf.getAll.items()
    # Apply legacy flags first, since one controls which other settings a session may change.
    for name, value in sorted(
        overrides, key=lambda setting: ".legacy." not in setting[0]
    ):
        session.conf.set(name, value)
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * ["", *"kmgtp"].index(unit)
