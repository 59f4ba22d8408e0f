"""Spatial proximity searches that avoid all-pairs comparisons in dense areas.

Points have the columns `x`, `y` and `z` in metres, and distances are Euclidean. Space is divided
into a grid of cubes, so that a proximity search becomes an equi-join on the cube.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.functions.geo import AXES
from thermotide.operators.joins import (
    join_lookup,
    join_materialized_lookup,
    never_broadcast,
)
from thermotide.scratch import materialize

# Covers the rounding error of Cartesian coordinates, which is about a nanometre.
ROUNDING_TOLERANCE_M = 1e-6

_COLOCATION_TOLERANCE_M = 1e-9
_MIN_CUBE_SIDE_M = 0.02
_LEVEL_RATIO = 4


def _expand_per_axis(template: str, separator: str = ", ") -> str:
    """Repeat a SQL `template` for each axis, substituting the axis name for `{0}`."""
    return separator.join(template.format(axis) for axis in AXES)


def _vector_norm(template: str) -> Column:
    """Return the Euclidean norm of the vector whose components are given by `template`."""
    return F.expr(f"sqrt({_expand_per_axis(f'pow({template}, 2)', ' + ')})")


def _cube_at(index_template: str) -> Column:
    """Return the cube whose grid index along each axis is given by `index_template`."""
    return F.expr(f"struct({_expand_per_axis(index_template + ' AS {0}')})")


def containing_cube(side: float | str) -> Column:
    """Return the cube containing the row's point. `side` is a number or a column name."""
    return _cube_at(f"floor({{0}} / double({side}))")


def _explode_nearby_cubes(
    points: DataFrame, radius: float | str, side: float | str
) -> DataFrame:
    """Explode each point into one row per `cube` that may contain a point within `radius`."""
    cubes_sql = f"array(struct({_expand_per_axis('i{0} AS {0}')}))"
    for axis in AXES:
        low, high = (
            f"floor(({axis} {sign} {radius}) / double({side}))" for sign in "-+"
        )
        cubes_sql = (
            f"flatten(transform(sequence({low}, {high}), i{axis} -> {cubes_sql}))"
        )
    return points.withColumn("cube", F.explode(F.expr(cubes_sql)))


def _bounding_box() -> list[Column]:
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]


def _position_chunk(point_col: str) -> Column:
    """Hash a point's position into a salt that spreads a dense cube across tasks."""
    return F.expr(f"pmod(xxhash64({_expand_per_axis(point_col + '.{0}')}), 1024)")


def find_nearest_candidates(
    points: DataFrame,
    wanted: int,
    limit: float,
    slack: float,
    query_points: DataFrame | None = None,
) -> DataFrame:
    """Return candidate pairs (`here`, `there`) covering each point's `wanted` nearest members.

    A point represents `weight` members and is its own candidate. Candidates up to `slack` farther
    than the last wanted member are included, so that the caller can break near ties. None lies
    beyond `limit`. If `query_points` is given, only that subset of the points gets candidates.

    Members are counted at several grid resolutions. The smallest cube around a point with enough
    members bounds its search radius, and only cubes of that size are searched. Few points search
    any one cube, since each of them is almost alone in the next smaller cube, so the candidate
    count is linear in the number of points regardless of density. For clusters tighter than
    `slack`, use `find_dense_cluster_candidates`.
    """
    sides = [limit + ROUNDING_TOLERANCE_M]
    while sides[-1] / _LEVEL_RATIO > _MIN_CUBE_SIDE_M:
        sides.append(sides[-1] / _LEVEL_RATIO)
    all_sides = F.lit(sides)

    def assign_cubes(df: DataFrame) -> DataFrame:
        side = F.explode(all_sides).alias("side")
        exploded = df.select(
            F.struct(*points.columns).alias("point"), *AXES, "weight", side
        )
        return exploded.withColumn("cube", containing_cube("side"))

    dense_cubes = (
        assign_cubes(points)
        .groupBy("side", "cube")
        .agg(F.sum("weight").alias("members"), *_bounding_box())
        .filter(F.col("members") >= wanted)
    )
    query_points = assign_cubes(points if query_points is None else query_points)
    max_distance = _vector_norm("greatest({0} - min_{0}, max_{0} - {0})")
    searches = (
        join_lookup(
            query_points,
            dense_cubes,
            ["side", "cube"],
            _position_chunk("point"),
            "left",
        )
        .groupBy("point")
        .agg(
            F.least(
                F.min(max_distance) + slack + ROUNDING_TOLERANCE_M, F.lit(sides[0])
            ).alias("reach")
        )
        .select(
            F.col("point").alias("here"),
            *(f"point.{axis}" for axis in AXES),
            "reach",
            F.array_min(F.filter(all_sides, lambda side: side >= F.col("reach"))).alias(
                "side"
            ),
        )
    )
    probes = _explode_nearby_cubes(searches, "reach", "side").drop(*AXES)
    indexed_points = assign_cubes(points).selectExpr("side", "cube", "point AS there")
    return (
        join_lookup(indexed_points, probes, ["side", "cube"], _position_chunk("there"))
        .filter(_vector_norm("here.{0} - there.{0}") <= F.col("reach"))
        .select("here", "there")
    )


def find_dense_cluster_candidates(
    points: DataFrame, id_col: str, wanted: int, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Return the IDs of points in dense clusters, and their candidate pairs (`here`, `there`).

    Each such point has more than `wanted` points within `radius`, and its pairs include the
    `wanted` of these with the lowest IDs. A bounding box entirely within the radius contributes
    its lowest-ID points without being subdivided. A box whose IDs are all too high is pruned.
    Only the remaining boxes are subdivided.
    """
    side = max(clique_side(radius - ROUNDING_TOLERANCE_M), _COLOCATION_TOLERANCE_M)
    point_struct = F.struct(*points.columns)
    boxes = _summarize_cubes(points, id_col, wanted, side)
    dense_cubes = boxes.filter(F.col("size") > wanted).select("cube")
    query_points = points.select(
        point_struct.alias("here"), *AXES, containing_cube(side).alias("cube")
    )
    query_points = join_materialized_lookup(
        query_points, dense_cubes, ["cube"], _position_chunk("here"), "semi"
    )
    query_points = materialize(query_points, "crowds")
    probes = _explode_nearby_cubes(
        query_points, radius + ROUNDING_TOLERANCE_M, side
    ).select(
        "here", "cube", F.lit(None).cast(points.schema[id_col].dataType).alias("bound")
    )

    min_distance = _vector_norm("greatest(min_{0} - here.{0}, here.{0} - max_{0}, 0)")
    is_contained = (
        _vector_norm("greatest(here.{0} - min_{0}, max_{0} - here.{0})")
        <= radius - ROUNDING_TOLERANCE_M
    )
    id_bound = F.when(is_contained, F.get("first", wanted - 1)[id_col])
    pair_dfs = [query_points.select("here", F.col("here").alias("there")).limit(0)]
    while not probes.isEmpty():
        matched_boxes = (
            join_materialized_lookup(probes, boxes, ["cube"], _position_chunk("here"))
            .filter(min_distance <= radius + ROUNDING_TOLERANCE_M)
            .withColumn(
                "bound",
                F.least("bound", F.min(id_bound).over(Window.partitionBy("here"))),
            )
            .filter(F.col("first")[0][id_col] <= F.col("bound"))
            .withColumn(
                "settled",
                is_contained
                | (F.col("size") <= wanted)
                | (side <= _COLOCATION_TOLERANCE_M),
            )
        )
        matched_boxes = materialize(
            matched_boxes.select("here", "cube", "bound", "first", "settled"),
            "met-boxes",
        )
        candidates = matched_boxes.filter("settled").select(
            "here", "bound", F.explode("first").alias("there")
        )
        pair_dfs.append(candidates.filter(f"there.{id_col} <= bound").drop("bound"))
        probes = matched_boxes.filter("NOT settled").select(
            "here", F.col("cube").alias("parent"), "bound"
        )
        side /= _LEVEL_RATIO
        boxes = _summarize_cubes(points, id_col, wanted, side)
        parent = _cube_at(f"shiftright(cube.{{0}}, {_LEVEL_RATIO.bit_length() - 1})")
        children = boxes.select(parent.alias("parent"), "cube")
        probes = join_materialized_lookup(
            probes, children, ["parent"], _position_chunk("here")
        ).drop("parent")
    return query_points.select(f"here.{id_col}"), reduce(DataFrame.union, pair_dfs)


def _summarize_cubes(
    points: DataFrame, id_col: str, wanted: int, side: float
) -> DataFrame:
    """Return each non-empty `cube` with its `size`, bounds and `first` `wanted` points by ID."""
    indexed_points = points.select(
        containing_cube(side).alias("cube"), F.struct("*").alias("point"), id_col, *AXES
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a whole dense cube.
    first_points = (
        indexed_points.withColumn(
            "rank", F.row_number().over(Window.partitionBy("cube").orderBy(id_col))
        )
        .filter(F.col("rank") <= wanted)
        .groupBy("cube")
        .agg(F.expr("sort_array(collect_list((rank, point))).point AS first"))
    )
    extents = indexed_points.groupBy("cube").agg(
        F.count("*").alias("size"), *_bounding_box()
    )
    return materialize(extents.join(first_points, "cube"), "boxes")


def find_pairs_within(
    points: DataFrame, id_col: str, radius: float, block: int = 1000
) -> DataFrame:
    """Return every pair of points (`here`, `there`) within `radius`, with the lower ID first.

    Intended for jobs that output the pairs themselves. A dense cube is salted into blocks of about
    `block` points, each of which can go to a different task.
    """
    search_radius = radius + ROUNDING_TOLERANCE_M
    indexed_points = points.select(
        F.struct("*").alias("point"),
        *AXES,
        containing_cube(search_radius).alias("cube"),
    )
    block_counts = indexed_points.groupBy("cube").agg(
        F.ceil(F.count("*") / block).alias("blocks")
    )
    salted_points = indexed_points.join(block_counts, "cube").selectExpr(
        "cube", f"pmod(xxhash64(point.{id_col}), blocks) AS block", "point AS there"
    )
    probes = (
        _explode_nearby_cubes(indexed_points, search_radius, search_radius)
        .transform(never_broadcast)
        .join(block_counts, "cube")
        .selectExpr(
            "cube", "explode(sequence(0L, blocks - 1)) AS block", "point AS here"
        )
    )
    return (
        never_broadcast(probes)
        .join(salted_points, ["cube", "block"])
        .filter(f"here.{id_col} < there.{id_col}")
        .filter(_vector_norm("here.{0} - there.{0}") <= search_radius)
        .select("here", "there")
    )


def clique_side(radius: float) -> float:
    """Return the side length of a cube whose points are all within `radius` of each other."""
    return (radius - ROUNDING_TOLERANCE_M) / math.sqrt(3)


def find_cube_edges(
    points: DataFrame, radius: float, max_comparisons: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) between `clique_side` cubes with a pair of points within `radius`.

    `points` must be distinct. Most cube pairs are resolved by their bounding boxes, or by one
    sample point from each. Those needing at most `max_comparisons` comparisons are checked by
    brute force. The few remaining pairs are subdivided into smaller cubes and checked again.
    """
    side = clique_side(radius)
    boxes = materialize(_compute_bounding_boxes(points, side), "boxes")
    # Points within the radius are at most two cubes apart. Half the offsets cover each pair once.
    offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    offsets_sql = ", ".join(f"({x} AS x, {y} AS y, {z} AS z)" for x, y, z in offsets)
    pairs = (
        boxes.selectExpr(
            "cube AS a", "box AS box_a", f"explode(array({offsets_sql})) AS step"
        )
        .select("a", "box_a", _cube_at("a.{0} + step.{0}").alias("b"))
        .transform(never_broadcast)
        .join(boxes.toDF("b", "box_b"), "b")
    )
    min_distance = _vector_norm(
        "greatest(box_a.min_{0} - box_b.max_{0}, box_b.min_{0} - box_a.max_{0}, 0)"
    )
    pair_status = (
        F.when(_vector_norm("box_a.sample.{0} - box_b.sample.{0}") <= radius, "linked")
        .when(F.expr("double(box_a.size) * box_b.size") <= max_comparisons, "compare")
        .otherwise("split")
    )
    edge_dfs = []
    while True:
        pairs = materialize(
            pairs.filter(min_distance <= radius).withColumn("verdict", pair_status),
            "cubes",
        )
        pairwise_edges = _find_edges_pairwise(
            pairs.filter("verdict = 'compare'"), points, side, radius
        )
        edge_dfs.append(
            pairs.filter("verdict = 'linked'")
            .select("a", "b")
            .unionByName(pairwise_edges)
        )
        unresolved = pairs.filter("verdict = 'split'")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        side /= 2
        pairs = _subdivide_box_pairs(
            unresolved.join(edge_dfs[-1], ["a", "b"], "anti"),
            _compute_bounding_boxes(points, side),
        )


def _compute_bounding_boxes(points: DataFrame, side: float) -> DataFrame:
    """Return a `box` per non-empty cube, with its point count, a sample point and its bounds."""
    sample = F.min(F.struct(*AXES)).alias("sample")
    boxes = points.groupBy(containing_cube(side).alias("cube")).agg(
        F.count("*").alias("size"), sample, *_bounding_box()
    )
    return boxes.select("cube", F.struct("*").alias("box"))


def _find_edges_pairwise(
    pairs: DataFrame, points: DataFrame, side: float, radius: float
) -> DataFrame:
    """Find edges by brute-force comparison of the points in each small pair of boxes."""
    indexed_points = points.select(containing_cube(side), F.struct(*AXES))
    pairs = pairs.selectExpr("a", "b", "box_a.cube AS cube_a", "box_b.cube AS cube_b")
    for suffix in "ab":
        pairs = pairs.join(
            indexed_points.toDF(f"cube_{suffix}", f"point_{suffix}"), f"cube_{suffix}"
        )
    return pairs.filter(_vector_norm("point_a.{0} - point_b.{0}") <= radius).select(
        "a", "b"
    )


def _subdivide_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each box pair into pairs of non-empty octants, keeping the original edge key."""
    children = child_boxes.select(_cube_at("shiftright(cube.{0}, 1)"), "box")
    pairs = pairs.selectExpr("a", "b", "box_a.cube AS cube_a", "box_b.cube AS cube_b")
    for suffix in "ab":
        pairs = pairs.join(
            children.toDF(f"cube_{suffix}", f"box_{suffix}"), f"cube_{suffix}"
        )
    return pairs.drop("cube_a", "cube_b")
