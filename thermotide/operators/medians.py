"""Exact integer medians without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAND_BITS = 16


def middle_values(histogram: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Return a histogram's `total` weight and its `lower` and `upper` medians for each key.

    `histogram` holds an integer `value` and its `weight`. The two medians are equal when the total
    is odd. Values are first bucketed into bands of width 65,536, and only the one or two bands
    containing the medians are then sorted.
    """
    lower_rank = "(total + 1) DIV 2"
    upper_rank = "total DIV 2 + 1"
    banded = histogram.withColumn("band", F.shiftright(value, BAND_BITS))
    key_window = Window.partitionBy(*key)
    median_bands = (
        banded.groupBy(*key, "band")
        .agg(F.sum("weight").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(key_window),
                "before": F.sum("size").over(key_window.orderBy("band"))
                - F.col("size"),
            }
        )
        .filter(f"before < {upper_rank} AND before + size >= {lower_rank}")
    )
    band_window = Window.partitionBy(*key, "band").orderBy(value)
    return (
        banded.join(median_bands, [*key, "band"])
        .withColumn("rank", F.col("before") + F.sum("weight").over(band_window))
        .groupBy(*key)
        .agg(
            F.max("total").alias("total"),
            F.expr(f"min({value}) FILTER (WHERE rank >= {lower_rank}) AS lower"),
            F.expr(f"min({value}) FILTER (WHERE rank >= {upper_rank}) AS upper"),
        )
    )
