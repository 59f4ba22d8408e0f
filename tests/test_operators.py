"""Test operators against brute force, with thresholds low enough to exercise every code path."""

import math
from itertools import combinations
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import utc_datetime, create_df
from thermotide.functions.ranges import compute_covering_ranges
from thermotide.operators import proximity
from thermotide.operators.graph import connected_components, find_roots
from thermotide.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup, join_as_of
from thermotide.operators.keys import conform_to_schema, get_latest_per_key
from thermotide.operators.medians import middle_values
from thermotide.operators.series import RANGE_COLUMN, Series
from thermotide.schemas import READING_SCHEMA

POINT_SCHEMA = "name int, x double, y double, z double, weight bigint"


@pytest.fixture
def series_rows(spark):
    rng = Random(1)
    rows = [
        (key, step, rng.choice([None, None, rng.randint(-9, 9)]))
        for key, length in (("hot", 150), ("sparse", 12), ("single", 1))
        for step in rng.sample(range(-100, 100), length)
    ]
    return create_df(spark, rows, "key string, step bigint, value int")


@pytest.mark.parametrize("skip_nulls", [False, True])
def test_chunked_lag_and_lead_match_native_window(series_rows, skip_nulls):
    series = Series(["key"], ["step"], F.shiftright("step", 1))
    over_clause = (
        f"{'IGNORE NULLS' if skip_nulls else ''} OVER (PARTITION BY key ORDER BY step)"
    )
    assert_rows_equal(
        series.with_neighbours(
            series_rows, ["value"], ["previous", "next"], skip_nulls
        ),
        collect_rows(
            series_rows.selectExpr(
                "*", f"lag(value) {over_clause}", f"lead(value) {over_clause}"
            )
        ),
    )


@pytest.mark.parametrize("backward", [False, True])
def test_chunked_running_aggregates_match_native_window(series_rows, backward):
    series = Series(["key"], ["step"], F.shiftright("step", 2))
    aggregates = {agg.__name__: (agg, F.col("value")) for agg in (F.sum, F.min, F.max)}
    window = Window.partitionBy("key").orderBy(F.desc("step") if backward else "step")
    assert_rows_equal(
        series.with_running(series_rows, aggregates, backward),
        collect_rows(
            series_rows.select(
                "*", *(agg(value).over(window) for agg, value in aggregates.values())
            )
        ),
    )


@pytest.mark.parametrize("chunk", ["0", "step"])
def test_series_rebalances_when_chunk_size_or_count_exceeds_limit(series_rows, chunk):
    series, balanced_df = Series(["key"], ["step"], F.expr(chunk)).balanced(
        series_rows, limit=40
    )
    chunk_sizes = balanced_df.groupBy("key", series.chunk).count()
    assert (
        max(size for *_, size in collect_rows(chunk_sizes)) <= 40
        and chunk_sizes.count() <= 40
    )
    assert_rows_equal(
        series.with_neighbours(balanced_df, ["value"]).drop(RANGE_COLUMN),
        collect_rows(
            series_rows.selectExpr(
                "*", "lag(value) OVER (PARTITION BY key ORDER BY step)"
            )
        ),
    )


def test_middle_values_are_exact_across_buckets(spark):
    rng = Random(2)
    histogram = [(0, -(2**40), 1), (0, 2**40, 1), (1, 5, 4)]
    for key in range(2, 12):
        histogram += [
            (key, v, rng.randint(1, 3)) for v in rng.sample(range(-(9**6), 9**6), key)
        ]
    expected = []
    for key in range(12):
        values = sorted(
            v for k, v, weight in histogram if k == key for _ in range(weight)
        )
        expected.append(
            (key, len(values), values[(len(values) - 1) // 2], values[len(values) // 2])
        )
    histogram_df = create_df(spark, histogram, "key int, value bigint, weight bigint")
    assert_rows_equal(middle_values(histogram_df, ["key"], "value"), expected)


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (10, False)])
def test_lookup_table_is_broadcast_only_within_limit(
    spark, configure, series_rows, limit, is_broadcast
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("single", 3), ("absent", 4)],
        "key string, n int",
    )
    joined = join_lookup(series_rows, lookup_df, ["key"], F.shiftright("step", 3))
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert_rows_equal(joined, collect_rows(series_rows.join(lookup_df, "key")))


@pytest.mark.parametrize("lookback", [0, 7])
def test_as_of_join_finds_latest_event_within_lookback(spark, lookback):
    rng = Random(3)
    events = [
        (key, second, second)
        for key in "ab"
        for second in rng.sample(range(-60, 60), 15)
    ]
    probes = [
        (n, rng.choice(["a", "b", "c", None]), rng.randint(-70, 70)) for n in range(200)
    ]
    expected = [
        (
            n,
            max(
                (
                    s
                    for k, s, _ in events
                    if k == key and 0 <= probe_time - s <= lookback
                ),
                default=None,
            ),
        )
        for n, key, probe_time in probes
    ]
    matches = join_as_of(
        create_df(spark, probes, "probe_id int, key string, second bigint"),
        create_df(spark, events, "key string, second bigint, match bigint"),
        ["key"],
        lookback,
    )
    assert_rows_equal(matches.select("probe_id", "match"), expected)


@pytest.mark.parametrize("edges_per_batch", [1, 20, 10_000])
def test_connected_components_of_path_star_and_isolated_nodes(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    path = [(n, n + 1) for n in range(299)]
    star = [(n, 300) for n in range(301, 400)]
    edges = create_df(spark, [*path, *path, *star, (400, 400)], "a bigint, b bigint")
    members = {}
    for node, component in collect_rows(
        connected_components(spark.range(402).toDF("node"), edges)
    ):
        members.setdefault(component, set()).add(node)
    expected = [set(range(300)), set(range(300, 400)), {400}, {401}]
    assert sorted(members.values(), key=min) == expected


def test_finds_roots_of_deep_and_wide_trees(spark):
    deep = [(n, n - 1 if n else None) for n in range(70)]
    wide = [(100, None), (200, None), *((n, 100) for n in range(101, 130))]
    expected = [(n, 0, n) for n in range(70)] + [
        (n, p or n, int(p is not None)) for n, p in wide
    ]
    assert_rows_equal(
        find_roots(create_df(spark, deep + wide, "node int, parent int")), expected
    )


def generate_clustered_points(seed: int) -> list[tuple]:
    """Generate weighted 3D points in clusters from millimetres to tens of metres across."""
    rng, points = Random(seed), []
    for stddev in (0.002, 0.3, 0.3, 4, 4, 4, 40):
        centre = [rng.uniform(-25, 25) for _ in range(3)]
        for _ in range(30):
            coords = [rng.gauss(mean, stddev) for mean in centre]
            points.append((len(points), *coords, rng.choice([1, 1, 1, 3])))
    return points


def euclidean_distance(a: tuple, b: tuple) -> float:
    return math.dist(a[1:4], b[1:4])


def test_candidates_include_nearest_neighbours(spark):
    points = generate_clustered_points(4)
    pairs = proximity.find_nearest_candidates(
        create_df(spark, points, POINT_SCHEMA), wanted=4, limit=30, slack=0.01
    )
    actual_pairs = collect_rows(pairs.select("here.name", "there.name"))
    required_pairs = set()
    for point in points:
        kth_distance = sorted(
            euclidean_distance(point, other)
            for other in points
            for _ in range(other[4])
        )[3]
        required_pairs |= {
            (point[0], o[0])
            for o in points
            if euclidean_distance(point, o) <= min(kth_distance + 0.01, 30)
        }
    assert required_pairs <= set(actual_pairs)
    assert len(actual_pairs) == len(set(actual_pairs))


def test_candidate_count_scales_linearly_for_dense_points(spark):
    rng = Random(5)
    points = [(n, rng.uniform(0, 50), rng.uniform(0, 50), 0.0, 1) for n in range(5000)]
    pairs = proximity.find_nearest_candidates(
        create_df(spark, points, POINT_SCHEMA), wanted=4, limit=2000, slack=0.01
    )
    assert pairs.count() < 60 * len(points)


@pytest.mark.parametrize("named_by_place", [False, True])
def test_dense_cluster_candidates_include_lowest_ids_and_scale_linearly(
    spark, named_by_place
):
    def check_and_count_pairs(size: int) -> int:
        rng = Random(size)
        positions = [(rng.uniform(0, 0.02), rng.uniform(0, 0.02)) for _ in range(size)]
        positions = sorted(positions) if named_by_place else positions
        points = [
            (point_id, *position, 0.0, 1) for point_id, position in enumerate(positions)
        ]
        dense_ids, pairs = proximity.find_dense_cluster_candidates(
            create_df(spark, points, POINT_SCHEMA), "name", 4, 0.005
        )
        dense_ids = collect_rows(dense_ids)
        actual_pairs = collect_rows(pairs.select("here.name", "there.name"))
        assert len(dense_ids) > 0.95 * size and len(actual_pairs) == len(
            set(actual_pairs)
        )
        for (point_id,) in dense_ids[::20]:
            lowest_ids = [
                other[0]
                for other in points
                if euclidean_distance(points[point_id], other) <= 0.005
            ][:4]
            assert {(point_id, other) for other in lowest_ids} <= set(actual_pairs)
        return len(actual_pairs)

    assert check_and_count_pairs(2000) < 2.5 * check_and_count_pairs(1000) < 100_000


def test_covering_ranges_split_at_the_widest_gaps():
    assert compute_covering_ranges([]) == []
    assert compute_covering_ranges([9, 1, 2, 2, 3, 50]) == [(1, 3), (9, 9), (50, 50)]
    assert compute_covering_ranges([9, 1, 2, 3, 50], most=2) == [(1, 9), (50, 50)]


def test_finds_pairs_within_radius_across_blocks(spark):
    points = generate_clustered_points(6)
    pairs = proximity.find_pairs_within(
        create_df(spark, points, POINT_SCHEMA), "name", radius=9, block=7
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if euclidean_distance(a, b) <= 9
    ]
    assert_rows_equal(pairs.select("here.name", "there.name"), expected)


@pytest.mark.parametrize("direct_limit", [2, 4096])
def test_cube_edges_match_point_pairs_within_radius(spark, direct_limit):
    points, radius = generate_clustered_points(7), 12
    side = proximity.clique_side(radius)
    expected = set()
    for pair in combinations(points, 2):
        a, b = sorted(
            tuple(math.floor(coord / side) for coord in point[1:4]) for point in pair
        )
        if a != b and euclidean_distance(*pair) <= radius:
            expected.add((*a, *b))
    edges = proximity.find_cube_edges(
        create_df(spark, points, POINT_SCHEMA), radius, direct_limit
    )
    assert set(collect_rows(edges.select("a.*", "b.*"))) == expected


def test_latest_per_key_returns_entire_row_with_highest_version(spark):
    rows = [
        ("k", 1, 10, 10),
        ("k", 2, None, 5),
        ("k", 2, None, 5),
        ("k", None, 99, 99),
        ("j", None, 1, 1),
    ]
    df = create_df(spark, rows, "key string, version int, a int, b int")
    assert_rows_equal(get_latest_per_key(df, ["key"], ["version"]), [rows[1], rows[4]])


def test_conform_to_schema_resolves_columns_by_name_and_fails_fast(spark):
    columns = "extra int, reading_time timestamp, longitude float, latitude float"
    row = (0, utc_datetime(), 2.5, 1.5, 7, "a")
    df = create_df(spark, [row], f"{columns}, temperature short, device_id string")
    assert_rows_equal(
        conform_to_schema(df, READING_SCHEMA), [("a", 7, 1.5, 2.5, utc_datetime())]
    )
    with pytest.raises(ValueError, match="latitude"):
        conform_to_schema(df.drop("latitude"), READING_SCHEMA)
    with pytest.raises(AnalysisException):
        conform_to_schema(df.withColumn("temperature", F.lit("warm")), READING_SCHEMA)
