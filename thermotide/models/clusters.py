"""Cluster devices by daily temperature profile so similar devices can share alert thresholds."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.functions.time import hour_of_day
from thermotide.operators.layout import repartition_deterministically
from thermotide.operators.readings import select_nominal_readings
from thermotide.scratch import materialize, write_table

PARTS_OF_DAY = 6
_MAX_SEEDS = 20
_ITERATIONS_BEFORE_CHECK = 100
_CONVERGENCE_TOLERANCE = 1e-9


def build_device_profiles(readings: DataFrame) -> DataFrame:
    """Build a `profile` of six four-hour UTC means for each device with data in all six buckets."""
    bucket = F.floor(hour_of_day("reading_time") * PARTS_OF_DAY / 24)
    means = [
        F.expr(f"avg(IF(part = {index}, temperature, NULL))")
        for index in range(PARTS_OF_DAY)
    ]
    return (
        select_nominal_readings(readings)
        .withColumn("part", bucket)
        .groupBy("device_id")
        .agg(F.array_compact(F.array(*means)).alias("profile"))
        .filter(F.size("profile") == PARTS_OF_DAY)
    )


def cluster_devices(
    readings: DataFrame, centres_path: str, clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Fit k-means, write the centres to `centres_path`, and assign each device to a cluster."""
    profiles = materialize(build_device_profiles(readings), "profiles")
    centres_array = F.lit(_fit_centres(profiles, clusters, seed)).cast(
        "array<array<double>>"
    )
    centres = readings.sparkSession.range(1).select(
        F.posexplode(centres_array).alias("cluster", "centre")
    )
    return assign_clusters(profiles, write_table(centres, centres_path))


def assign_clusters(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign new or existing profiles to the nearest saved centre. `centres` must be small."""
    nearest = _nearest_centre({row.cluster: row.centre for row in centres.collect()})
    return profiles.withColumn("nearest", nearest).selectExpr(
        "device_id",
        "nearest.cluster",
        "nearest.distance",
        "aggregate(profile, 0D, (total, mean) -> total + mean) / size(profile) AS profile_mean",
    )


def _nearest_centre(centres: Mapping[int, Sequence[float]]) -> Column:
    candidates = [
        F.struct(
            _euclidean_distance(centre).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centre in centres.items()
    ]
    return F.array_min(
        F.array(*candidates).cast("array<struct<distance: double, cluster: int>>")
    )


def _euclidean_distance(centre: Sequence[float]) -> Column:
    squared_diffs = (
        f"pow(profile[{index}] - {value!r}D, 2)" for index, value in enumerate(centre)
    )
    return F.sqrt(F.expr(" + ".join(squared_diffs)))


def _fit_centres(profiles: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    """Fit `clusters` centres, coolest first. Return fewer only if distinct profiles are too few."""
    sample = [
        row.profile for row in profiles.select("profile").distinct().take(clusters + 1)
    ]
    if len(sample) <= clusters:
        return sorted(sample, key=lambda centre: (sum(centre), centre))
    training = repartition_deterministically(profiles, "device_id", profiles.count())
    training = training.select(array_to_vector("profile").alias("features"))
    for attempt in range(_MAX_SEEDS):
        kmeans = KMeans(
            k=clusters, seed=seed + attempt, tol=1e-7, maxIter=_ITERATIONS_BEFORE_CHECK
        )
        model = kmeans.fit(training)
        sizes = model.summary.clusterSizes
        if len(sizes) == clusters and all(sizes):
            centres = _refine_centres(
                profiles, [centre.tolist() for centre in model.clusterCenters()]
            )
            if len(centres) == clusters:
                return sorted(centres, key=sum)
    raise RuntimeError(f"k-means left a cluster empty for {_MAX_SEEDS} seeds in a row")


def _refine_centres(
    profiles: DataFrame, centres: list[list[float]]
) -> list[list[float]]:
    """Run Lloyd's algorithm until the centres converge or a cluster becomes empty.

    Each iteration reduces the sum of squared distances, so the loop terminates. Centres that have
    already converged are returned on the first iteration.
    """
    mean_profile = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(PARTS_OF_DAY))
    )
    while True:
        by_cluster = profiles.groupBy(
            _nearest_centre(dict(enumerate(centres)))["cluster"]
        )
        new_centres = [
            centre for _, centre in sorted(by_cluster.agg(mean_profile).collect())
        ]
        if len(new_centres) < len(centres):
            return new_centres
        if max(map(math.dist, new_centres, centres)) <= _CONVERGENCE_TOLERANCE:
            return centres
        centres = new_centres
