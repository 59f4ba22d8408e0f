"""Correlation between nearby devices, and imputation of missing hourly means from them.

Both analyses use every pair of neighbours, so their cost is quadratic in the size of a site. Pairs
that cannot share enough hours are pruned before the means are joined, the means are shuffled as
one array per day, and the pairs of a dense site are distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.functions.geo import cartesian, chord_m, distance_m
from thermotide.operators import proximity
from thermotide.operators.readings import compute_hourly_means, positions
from thermotide.scratch import materialize


def peer_correlation(
    readings: DataFrame, radius_m: float = 500, min_hours: int = 24
) -> DataFrame:
    """Compute the correlation of hourly means for each pair of devices within `radius_m`."""
    correlation = F.expr(
        "IF(min(a) < max(a) AND min(b) < max(b),"
        " covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)), NULL) AS correlation"
    )
    mean_abs_diff = F.expr("avg(abs(a - b)) AS mean_abs_difference")
    return _aggregate_peer_pairs(
        readings,
        _hourly_means_by_day(readings),
        radius_m,
        min_hours,
        correlation,
        mean_abs_diff,
    )


def fill_outages(
    readings: DataFrame, radius_m: float = 500, min_hours: int = 24
) -> DataFrame:
    """Impute missing hourly means between a device's first and last hour, where a peer has data.

    Peers are within `radius_m` and share at least `min_hours` hours with the device. Each peer's
    mean is adjusted by the device's average offset from that peer. The estimate is the average of
    the adjusted means, and `spread` is their range.
    """
    means_by_day = _hourly_means_by_day(readings)
    peer_offsets = _aggregate_peer_pairs(
        readings, means_by_day, radius_m, min_hours, F.expr("avg(a - b) AS shift")
    )
    symmetric_pairs_expr = (
        "stack(2, device_a, device_b, shift, device_b, device_a, -shift)"
    )
    return (
        peer_offsets.selectExpr(f"{symmetric_pairs_expr} AS (device_id, peer, shift)")
        .join(_device_active_spans(means_by_day), "device_id")
        .join(
            means_by_day.selectExpr("device_id AS peer", "day", "means AS theirs"),
            "peer",
        )
        .join(
            means_by_day.select("device_id", "day", "means"),
            ["device_id", "day"],
            "left",
        )
        .filter("means IS NULL OR size(array_compact(means)) < 24")
        .select("*", F.posexplode("theirs").alias("hour_of_day", "mean"))
        .withColumns(
            {
                "hour": F.expr("day * 24 + hour_of_day"),
                "proposal": F.expr("mean + shift"),
            }
        )
        .filter(
            "mean IS NOT NULL AND means[hour_of_day] IS NULL AND hour BETWEEN first AND last"
        )
        .groupBy("device_id", F.expr("timestamp_seconds(hour * 3600) AS hour_start"))
        .agg(
            F.expr("count(*) AS peers"),
            F.expr("avg(proposal) AS estimated_temperature"),
            F.expr("max(proposal) - min(proposal) AS spread"),
        )
    )


def _hourly_means_by_day(readings: DataFrame) -> DataFrame:
    """Return an array of 24 hourly `means` and the count of `hours` with data per device-day."""
    means_by_day = (
        compute_hourly_means(readings)
        .groupBy("device_id", F.expr("floor(hour / 24) AS day"))
        .agg(
            F.expr(
                "map_from_entries(collect_list((int(pmod(hour, 24)), mean))) AS means"
            ),
            F.count("*").alias("hours"),
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
        )
        .withColumn(
            "means", F.expr("transform(sequence(0, 23), h -> try_element_at(means, h))")
        )
    )
    return materialize(means_by_day, "daily-means")


def _device_active_spans(means_by_day: DataFrame) -> DataFrame:
    return means_by_day.groupBy("device_id").agg(
        F.sum("hours").alias("hours"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _aggregate_peer_pairs(
    readings: DataFrame,
    means_by_day: DataFrame,
    radius_m: float,
    min_hours: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Return one row per peer pair, applying `agg_exprs` to means `a` and `b` in shared hours."""
    points = positions(readings).join(
        _device_active_spans(means_by_day).filter(F.col("hours") >= min_hours),
        "device_id",
    )
    points = materialize(points.withColumns(cartesian()), "positions")
    distance = distance_m(
        "here.latitude", "here.longitude", "there.latitude", "there.longitude"
    )
    overlap_hours = F.expr(
        "least(here.last, there.last) - greatest(here.first, there.first) + 1"
    )
    pairs = (
        proximity.find_pairs_within(points, "device_id", chord_m(radius_m))
        .filter((distance <= radius_m) & (overlap_hours >= min_hours))
        .selectExpr("here.device_id AS device_a", "there.device_id AS device_b")
    )
    means = means_by_day.select("device_id", "day", "means")
    return (
        pairs.join(means.toDF("device_a", "day", "a"), "device_a")
        .join(means.toDF("device_b", "day", "b"), ["device_b", "day"])
        .select("device_a", "device_b", F.inline(F.arrays_zip("a", "b")))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("device_a", "device_b")
        .agg(F.count("*").alias("shared_hours"), *agg_exprs)
        .filter(F.col("shared_hours") >= min_hours)
    )
