"""Merge time intervals per device."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(intervals: DataFrame, gap_ms: int, *agg_exprs: Column) -> DataFrame:
    """Merge each device's intervals (`start_ms` to `end_ms`) that are at most `gap_ms` apart.

    All of a device's intervals are processed in one task, so the input must be pre-aggregated to
    roughly one row per `gap_ms`.
    """
    device_window = Window.partitionBy("device_id").orderBy("start_ms")
    previous_max_end = F.max("end_ms").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", F.col("start_ms") - previous_max_end > gap_ms)
        .withColumn("number", F.count_if("opens").over(device_window))
        .groupBy("device_id", "number")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *agg_exprs
        )
        .drop("number")
    )
