"""Geospatial analytics: device locations, movement, nearest neighbours and spatial clusters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.functions.geo import (
    AXES,
    CELLS_PER_DEGREE,
    cartesian,
    chord_m,
    distance_m,
    has_usable_coordinates,
    map_cell,
)
from thermotide.functions.temperature import extremes, is_nominal, merged_extremes
from thermotide.functions.time import HOUR, period_index, seconds_between, utc_day
from thermotide.operators import proximity
from thermotide.operators.graph import connected_components, find_roots
from thermotide.operators.joins import (
    hashed_chunk,
    join_lookup,
    join_as_of,
    never_broadcast,
)
from thermotide.operators.readings import device_series, positions
from thermotide.scratch import materialize

COORDINATES = ["latitude", "longitude"]
_CENTIMETRE = 0.01


def _distance_between_points() -> Column:
    return distance_m(
        "here.latitude", "here.longitude", "there.latitude", "there.longitude"
    )


def grid_temperature_map(readings: DataFrame) -> DataFrame:
    """Aggregate nominal temperatures per UTC day and grid cell, weighting devices equally."""
    per_device = (
        readings.filter(is_nominal() & has_usable_coordinates())
        .groupBy(utc_day("reading_time").alias("day"), *map_cell(), "device_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("mean"),
            *extremes(),
        )
    )
    return per_device.groupBy("day", "cell_y", "cell_x").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("devices"),
        *reversed(merged_extremes()),
        F.avg("mean").alias("mean_temperature"),
    )


def device_travel(readings: DataFrame, max_speed: float = 100) -> DataFrame:
    """Sum the distance moved per device and UTC day. Legs above `max_speed` m/s count as jumps."""
    track_cols = ["reading_time", *COORDINATES]
    track_points = readings.filter(has_usable_coordinates()).select(
        "device_id", *track_cols
    )
    leg_distance = distance_m(
        "previous_latitude", "previous_longitude", "latitude", "longitude"
    )
    elapsed = seconds_between("previous_reading_time", "reading_time")
    is_valid_speed = F.col("speed") <= max_speed
    return (
        device_series()
        .with_neighbours(track_points, track_cols)
        .filter("latitude != previous_latitude OR longitude != previous_longitude")
        .withColumn("length", leg_distance)
        .withColumn("speed", F.col("length") / elapsed)
        .groupBy("device_id", utc_day("reading_time").alias("day"))
        .agg(
            F.count("*").alias("legs"),
            F.count_if(~is_valid_speed).alias("jumps"),
            F.sum(F.when(is_valid_speed, F.col("length")).otherwise(0.0)).alias(
                "distance_m"
            ),
            F.max(F.when(is_valid_speed, F.col("speed"))).alias("max_speed"),
        )
    )


def nearest_devices(
    readings: DataFrame, k: int = 3, radius_m: float = 2000
) -> DataFrame:
    """Find each device's `k` nearest neighbours within `radius_m`.

    Distances are compared to the nearest centimetre, and ties are broken by device id.

    The search runs once per distinct position. Since a device is not its own neighbour, each
    position needs `k + 1` candidates, and only that many of its ids can ever be selected. In a
    cluster so dense that enough distances round to zero, neighbours are chosen by id alone.
    """
    num_candidates = k + 1
    devices = materialize(positions(readings), "positions")
    id_window = Window.partitionBy(*COORDINATES).orderBy("device_id")
    points = (
        devices.withColumn("rank", F.row_number().over(id_window))
        .filter(F.col("rank") <= num_candidates)
        .groupBy(*COORDINATES)
        .agg(
            F.sort_array(F.collect_list("device_id")).alias("ids"),
            F.count("*").alias("weight"),
        )
        .withColumns({"first_id": F.col("ids")[0], **cartesian()})
    )
    points = materialize(points, "points")
    zero_tolerance_m = min(_CENTIMETRE / 2, radius_m)
    dense_points, dense_pairs = proximity.find_dense_cluster_candidates(
        points, "first_id", num_candidates, zero_tolerance_m
    )
    sparse_points = points.join(dense_points, "first_id", "anti")
    distance_window = Window.partitionBy(*COORDINATES).orderBy(
        F.round(F.col("distance_m") / _CENTIMETRE), "neighbour_id"
    )
    candidates = (
        proximity.find_nearest_candidates(
            points, num_candidates, chord_m(radius_m), _CENTIMETRE, sparse_points
        )
        .union(dense_pairs)
        .select(
            "here.latitude",
            "here.longitude",
            _distance_between_points().alias("distance_m"),
            F.explode("there.ids").alias("neighbour_id"),
        )
        .filter(F.col("distance_m") <= radius_m)
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= num_candidates)
        .groupBy(*COORDINATES)
        .agg(
            F.expr(
                "sort_array(collect_list((rank, neighbour_id, distance_m))) AS shortlist"
            )
        )
    )
    neighbours_expr = (
        f"slice(filter(shortlist, n -> n.neighbour_id != device_id), 1, {k})"
    )
    return (
        join_lookup(devices, candidates, COORDINATES, hashed_chunk("device_id"))
        .selectExpr("device_id", f"posexplode({neighbours_expr}) AS (index, other)")
        .selectExpr(
            "device_id", "index + 1 AS place", "other.neighbour_id", "other.distance_m"
        )
    )


def device_sites(readings: DataFrame, radius_m: float = 500) -> DataFrame:
    """Cluster devices into sites and compute each site's minimum and maximum temperature.

    A site is a connected component of devices linked by distances of at most `radius_m`.
    """
    position_time = F.when(has_usable_coordinates(), F.col("reading_time"))
    devices = (
        readings.groupBy("device_id")
        .agg(
            *(F.max_by(name, position_time).alias(name) for name in COORDINATES),
            *extremes(),
        )
        .filter("latitude IS NOT NULL")
        .withColumns(cartesian())
    )
    devices = materialize(devices, "positions")
    chord_radius = chord_m(radius_m)
    edges = proximity.find_cube_edges(devices.select(*AXES).distinct(), chord_radius)

    # All devices in a cube are already connected, so use cubes as the graph nodes.
    devices = devices.withColumn(
        "node", proximity.containing_cube(proximity.clique_side(chord_radius))
    )
    cubes = devices.groupBy("node").agg(
        F.min("device_id").alias("first_id"),
        F.count("*").alias("devices"),
        *merged_extremes(),
    )
    cubes = materialize(connected_components(cubes, edges), "site-cubes")
    sites = cubes.groupBy("component").agg(
        F.min("first_id").alias("site_id"),
        F.sum("devices").alias("site_devices"),
        F.max("max_temperature").alias("site_max_temperature"),
        F.min("min_temperature").alias("site_min_temperature"),
    )
    cubes = cubes.select("node", "component")
    cube_sites = join_lookup(cubes, sites, ["component"], hashed_chunk("node")).drop(
        "component"
    )
    device_cubes = devices.select("device_id", "node")
    return join_lookup(
        device_cubes, cube_sites, ["node"], hashed_chunk("device_id")
    ).drop("node")


def restart_chains(readings: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Link the successive device ids that a physical sensor is assigned across restarts.

    An id's predecessor is the id that most recently stopped reporting at its starting position,
    up to `max_gap_seconds` earlier.
    """
    first_last_aggs = [
        agg_func(name, "reading_time").alias(f"{prefix}_{name}")
        for prefix, agg_func in (("first", F.min_by), ("last", F.max_by))
        for name in ("reading_time", *COORDINATES)
    ]
    active_spans = readings.filter(has_usable_coordinates()).groupBy("device_id")
    active_spans = materialize(
        active_spans.agg(F.count("*").alias("readings"), *first_last_aggs), "lives"
    )

    starts = active_spans.selectExpr(
        "device_id AS node",
        "readings",
        "first_latitude AS latitude",
        "first_longitude AS longitude",
        "unix_seconds(first_reading_time) - 1 AS second",
    )
    stops = active_spans.groupBy(
        F.col("last_latitude").alias("latitude"),
        F.col("last_longitude").alias("longitude"),
        F.unix_seconds("last_reading_time").alias("second"),
    ).agg(F.min("device_id").alias("match"))
    matched = join_as_of(starts, stops, COORDINATES, max_gap_seconds - 1)
    predecessors = materialize(
        matched.selectExpr("node", "match AS parent", "readings"), "predecessors"
    )

    chains = predecessors.join(find_roots(predecessors), "node").selectExpr(
        "node AS device_id",
        "parent AS predecessor_id",
        "root AS sensor_id",
        "depth AS restarts",
        "readings",
    )
    sensors = chains.groupBy("sensor_id").agg(
        F.count("*").alias("sensor_devices"), F.sum("readings").alias("sensor_readings")
    )
    return join_lookup(
        chains, sensors, ["sensor_id"], hashed_chunk("device_id")
    ).select(
        "device_id",
        "predecessor_id",
        "sensor_id",
        "restarts",
        "sensor_devices",
        "sensor_readings",
    )


def heat_events(readings: DataFrame, threshold: float = 90) -> DataFrame:
    """Group cell-hours averaging above `threshold` into events by adjacency in space and time."""
    cell_key = ["cell_y", "cell_x"]
    hot_cells = (
        readings.filter(is_nominal() & has_usable_coordinates())
        .groupBy(period_index("reading_time", HOUR).alias("hour"), *map_cell())
        .agg(F.avg("temperature").alias("mean"), F.max("temperature").alias("peak"))
        .filter(F.col("mean") > threshold)
    )
    # Collapse a cell's consecutive hot hours into one node to avoid long chains in the graph.
    run_id = F.col("hour") - F.row_number().over(
        Window.partitionBy(*cell_key).orderBy("hour")
    )
    hot_cells = materialize(
        hot_cells.withColumn("node", F.struct(*cell_key, run_id.alias("spell"))),
        "hot-cells",
    )

    # Adjacency is symmetric, so each cell checks its neighbours to the west but not the east.
    date_line_x = 180 * CELLS_PER_DEGREE
    wraparound_expr = f"CASE WHEN cell_x = -{date_line_x} THEN {date_line_x - 1} END"
    neighbour_cells = (
        hot_cells.selectExpr(
            "node AS a", *cell_key, "explode(sequence(hour - 1, hour + 1)) AS hour"
        )
        .withColumn("cell_y", F.expr("explode(sequence(cell_y - 1, cell_y + 1))"))
        .withColumn(
            "cell_x", F.expr(f"explode(array(cell_x - 1, cell_x, {wraparound_expr}))")
        )
        .transform(never_broadcast)
    )
    edges = neighbour_cells.join(
        hot_cells.selectExpr("node AS b", "hour", *cell_key), ["hour", *cell_key]
    )
    return (
        connected_components(hot_cells, edges.select("a", "b"))
        .groupBy("component")
        .agg(
            F.min(F.struct("hour", *cell_key)).alias("origin"),
            F.timestamp_seconds(F.max("hour") * HOUR).alias("last_hour"),
            F.count("*").alias("cell_hours"),
            F.count_distinct(*cell_key).alias("cells"),
            F.max("peak").alias("peak_temperature"),
        )
        .select(
            F.timestamp_seconds(F.col("origin.hour") * HOUR).alias("first_hour"),
            "origin.cell_y",
            "origin.cell_x",
            "last_hour",
            "cell_hours",
            "cells",
            "peak_temperature",
        )
    )
