"""Test fits against brute force, models on held-out data, and estimates against exact values."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, read_view_rows
from tests.rows import utc_datetime, create_df, to_epoch_millis, read_rows, make_reading
from thermotide.analytics import fleet, traffic
from thermotide.models import clusters, faults, forecast, operating_range, unusual_days
from thermotide.plans import audits, models, reports
from thermotide.schemas import INSPECTION_SCHEMA, READING_SCHEMA
from thermotide.sources.datasets import load, load_readings

DAY = date(2018, 6, 5)


def group_by_device(rows: list[dict]) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["device_id"]].append(row)
    return grouped


def read_nominal_rows(data_dir: str) -> list[dict]:
    return [
        r
        for r in read_rows(data_dir, "sensor_readings")
        if r["temperature"] in range(131)
    ]


def compute_hourly_means(data_dir: str) -> pd.DataFrame:
    rows = [
        (
            row["device_id"],
            to_epoch_millis(row["reading_time"]) // 3_600_000,
            row["temperature"],
        )
        for row in read_nominal_rows(data_dir)
    ]
    readings = pd.DataFrame(rows, columns=["device_id", "hour", "value"])
    return readings.groupby(["device_id", "hour"], as_index=False).mean()


def test_daily_cycle_matches_least_squares(spark, data_dir):
    expected = []
    recent = [
        row
        for row in read_nominal_rows(data_dir)
        if row["reading_time"].year in (2017, 2018)
    ]
    for device, rows in group_by_device(recent).items():
        times, values = [r["reading_time"] for r in rows], [
            r["temperature"] for r in rows
        ]
        if len({t.date() for t in times}) >= 3 and len({t.hour for t in times}) == 24:
            d = np.array(
                [(time - utc_datetime()) / timedelta(days=1) for time in times]
            )
            design = np.column_stack(
                [d**0, d, np.sin(2 * np.pi * d), np.cos(2 * np.pi * d)]
            )
            coeffs = np.linalg.lstsq(design, values)[0]
            rmse = math.sqrt(np.mean((design @ coeffs - values) ** 2))
            expected.append(
                (device, len(rows), coeffs[0], coeffs[1], math.hypot(*coeffs[2:]), rmse)
            )
    assert expected
    assert_rows_equal(models.daily_cycle_fit(spark, data_dir), expected, tolerance=1e-5)


def reference_sigma_clip(device: str, values: list[int]) -> tuple:
    retained, passes = values, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            outlier_count = len(values) - len(retained)
            return (
                device,
                len(retained),
                outlier_count,
                passes,
                min(retained),
                max(retained),
                float(mean),
            )
        retained, passes = inliers, passes + 1


def test_operating_range_matches_exact_sigma_clipping(spark, data_dir):
    non_null_rows = [
        r
        for r in read_rows(data_dir, "sensor_readings")
        if r["temperature"] is not None
    ]
    expected = [
        reference_sigma_clip(d, [r["temperature"] for r in rows])
        for d, rows in group_by_device(non_null_rows).items()
    ]
    assert_rows_equal(models.normal_operating_range(spark, data_dir), expected)


@pytest.mark.parametrize("max_values_in_task", [1, 100])
def test_value_at_exactly_three_sigma_is_not_clipped(spark, max_values_in_task):
    values = {
        "on the limit": [-(2**31)] * 9 + [2**31 - 1],
        "beyond it": [0] * 10 + [1],
        "layers": [50, 51] * 20 + [-900, 2**31 - 1, 70],
        "constant": [7, 7],
    }
    rows = [
        make_reading(d, v, utc_datetime(seconds=n))
        for d in values
        for n, v in enumerate([*values[d], None])
    ]
    result = operating_range.compute_operating_range(
        create_df(spark, rows, READING_SCHEMA), 3, max_values_in_task
    )
    assert_rows_equal(result, [reference_sigma_clip(*item) for item in values.items()])


def solve_exact_biases(data_dir: str) -> list[tuple]:
    """Solve jointly for all levels and biases, as one least-squares problem per grid cell."""
    cells = {
        row["device_id"]: (
            math.floor(10 * row["latitude"]),
            math.floor(10 * row["longitude"]),
        )
        for row in read_view_rows("device_positions", data_dir)
    }
    means = compute_hourly_means(data_dir)
    expected = []
    for _, cell in means.groupby(means["device_id"].map(cells)):
        cell = cell[cell.groupby("hour")["hour"].transform("size") > 1]
        devices, hours = (
            pd.get_dummies(cell[name], dtype=float) for name in ("device_id", "hour")
        )
        design = np.hstack([devices, hours])
        penalty = np.diag([0.1] * devices.shape[1] + [0.0] * hours.shape[1])
        solution = np.linalg.solve(
            design.T @ design + penalty, design.T @ cell["value"]
        )
        for device, bias in zip(devices.columns, solution):
            device_values = cell["value"][cell["device_id"] == device]
            expected.append(
                (device, len(device_values), bias, device_values.mean() - bias)
            )
    return expected


def test_forecast_beats_baseline_on_held_out_day(spark, medium_dir, tmp_path):
    result = forecast.run_forecast(load_readings(spark, medium_dir), DAY, str(tmp_path))
    first_hour = to_epoch_millis(utc_datetime()) // 3_600_000
    expected = []
    for device, hourly_pdf in compute_hourly_means(medium_dir).groupby("device_id"):
        means = hourly_pdf.set_index("hour")["value"]
        prior_week = means.loc[first_hour - 168 : first_hour - 1]
        if len(prior_week) >= 48:
            expected += [
                (
                    device,
                    utc_datetime(seconds=3600 * h),
                    means.get(first_hour + h),
                    prior_week.mean(),
                )
                for h in range(24)
            ]
    assert_rows_equal(result.hours.drop("forecast_temperature"), expected)

    hourly_pdf = result.hours.toPandas()
    assert hourly_pdf["forecast_temperature"].between(0, 130).all()
    forecast_mae, baseline_mae = (
        (hourly_pdf[f"{kind}_temperature"] - hourly_pdf["actual_temperature"])
        .abs()
        .mean()
        for kind in ("forecast", "baseline")
    )
    assert forecast_mae <= 0.85 * baseline_mae
    assert_rows_equal(
        result.errors.drop("scored_hours"), [(forecast_mae, baseline_mae)]
    )


def test_forecast_has_no_leakage_from_target_day(spark, awkward_dir):
    readings = load_readings(spark, awkward_dir)
    with_target_day, without_target_day = (
        collect_rows(forecast.forecast_day(df, DAY).drop("actual_temperature"))
        for df in (readings, readings.where(F.col("reading_time") < utc_datetime()))
    )
    assert with_target_day
    assert_rows_equal(with_target_day, without_target_day)


def test_clusters_are_compact_converged_and_deterministic(spark, medium_dir, tmp_path):
    profiles = {}
    for device, rows in group_by_device(read_nominal_rows(medium_dir)).items():
        buckets = [
            [r["temperature"] for r in rows if r["reading_time"].hour // 4 == p]
            for p in range(6)
        ]
        if all(buckets):
            profiles[device] = [np.mean(bucket) for bucket in buckets]
    result = collect_rows(models.cluster_device_profiles(spark, medium_dir))
    devices, labels, distances, means = map(np.array, zip(*result))
    assert sorted(devices) == sorted(profiles) and set(labels) == {0, 1, 2, 3}

    points = np.array([profiles[device] for device in devices])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(points)), labels], rtol=0, atol=1e-9
    )
    assert np.allclose(distances, centroid_distances.min(axis=1))
    assert np.allclose(means, points.mean(axis=1))
    assert (distances**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2

    repartitioned = load_readings(spark, medium_dir).repartition(5, "reading_time")
    assert_rows_equal(
        clusters.cluster_devices(repartitioned, f"{tmp_path}/centres"), result
    )
    saved_centroids = spark.read.parquet(f"{tmp_path}/centres")
    assert_rows_equal(
        clusters.assign_clusters(
            clusters.build_device_profiles(repartitioned), saved_centroids
        ),
        result,
    )


@pytest.mark.parametrize(
    "levels, count", [([], 0), ([5, 5, 9], 2), ([5] * 40 + [6, 7, 8, 130], 4)]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path, levels, count):
    rows = [
        make_reading(str(n), v, utc_datetime(seconds=14_400 * p))
        for n, v in enumerate(levels)
        for p in range(6)
    ]
    result = collect_rows(
        clusters.cluster_devices(
            create_df(spark, rows, READING_SCHEMA), f"{tmp_path}/centres"
        )
    )
    assert len(result) == len(levels) and {row[1] for row in result} == set(
        range(count)
    )


def test_fault_scores_meet_held_out_auc_without_label_leakage(
    spark, medium_dir, tmp_path
):
    cutoff = utc_datetime("2018-06-04")
    inspections = load(spark, medium_dir, "device_inspections")
    readings = load_readings(spark, medium_dir)
    result = faults.predict_faults(inspections, readings, cutoff, f"{tmp_path}/first")
    scores = collect_rows(result.scores)
    held_out = inspections.where(
        (F.col("inspected_at") >= cutoff) & F.col("device_id").isNotNull()
    )
    assert_rows_equal(
        held_out.select("inspection_id", "faulty"), [row[:2] for row in scores]
    )
    assert all(0 <= score <= 1 for *_, score in scores)

    positive_scores, negative_scores = (
        np.array([s for _, f, s in scores if f is label]) for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert_rows_equal(
        result.quality, [(len(positive_scores) + len(negative_scores), auc)]
    )

    flipped_label = F.when(F.col("inspected_at") >= cutoff, ~F.col("faulty")).otherwise(
        F.col("faulty")
    )
    perturbed = inspections.withColumns(
        {"faulty": flipped_label, "probe_temperature": F.lit(0)}
    )
    rerun = faults.predict_faults(
        perturbed.repartition(5), readings, cutoff, f"{tmp_path}/second"
    )
    assert_rows_equal(
        rerun.scores.drop("faulty"), [(n, score) for n, _, score in scores], tolerance=0
    )


def test_fault_features_exclude_future_readings(spark):
    rng = Random(1)
    inspected_at = utc_datetime(seconds=1800)
    rows = [
        make_reading("a", rng.randint(0, 140), utc_datetime(seconds=600 * n))
        for n in range(-500, 50)
    ]
    inspections = create_df(
        spark,
        [(1, "a", inspected_at, 0, None), (2, "unknown", inspected_at, 0, None)],
        INSPECTION_SCHEMA,
    )
    with_future, without_future = (
        collect_rows(
            faults.add_inspection_features(
                inspections, create_df(spark, input_rows, READING_SCHEMA)
            )
        )
        for input_rows in (rows, [row for row in rows if row[4] <= inspected_at])
    )
    assert len(with_future) == 2
    assert_rows_equal(with_future, without_future)


@pytest.mark.parametrize("verdict, score", [(None, 0.5), (False, 0.0), (True, 1.0)])
def test_fault_scores_with_minimal_training_data(spark, tmp_path, verdict, score):
    inspections = create_df(
        spark,
        [
            (1, "a", utc_datetime("2018-06-01"), 0, verdict),
            (2, "a", utc_datetime(), 0, True),
        ],
        INSPECTION_SCHEMA,
    )
    result = faults.predict_faults(
        inspections, create_df(spark, [], READING_SCHEMA), utc_datetime(), str(tmp_path)
    )
    assert_rows_equal(result.scores, [(2, True, score)])


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    rng, rows = Random(2), []
    for device in [*unusual_days.ANOMALY_METRICS, "steady"]:
        for step in range(14 * 96):
            wave = 12 * math.sin(2 * math.pi * step / 96)
            is_anomalous = step // 96 == 9
            value = 60 + wave + rng.gauss(0, 1)
            if is_anomalous:
                value += {
                    "level": 25,
                    "shape": -2 * wave,
                    "noise": 9 * (-1) ** step,
                }.get(device, 0)
            if not (is_anomalous and device == "gaps" and 20 < step % 96 < 70):
                missing = is_anomalous and device == "dropouts" and step % 2
                rows.append(
                    make_reading(
                        device,
                        None if missing else round(value),
                        utc_datetime("2018-05-27", 900 * step),
                    )
                )
    rows.append(make_reading("once", None, utc_datetime("1970-01-01")))
    scored = unusual_days.score_unusual_days(create_df(spark, rows, READING_SCHEMA))
    assert scored.count() == 6 * 14 + 1
    assert_rows_equal(
        scored.where("fleet_rank <= 5").select(
            "device_id", "reason", "day", "device_rank"
        ),
        [(metric, metric, DAY, 1) for metric in unusual_days.ANOMALY_METRICS],
    )


def test_outage_is_attributed_only_to_affected_days(spark):
    outages = {
        "until_midnight": range(9 * 96 + 24, 10 * 96),
        "all_day": range(9 * 96, 10 * 96),
    }
    rows = [
        make_reading(device, 60 + step % 2, utc_datetime("2018-05-27", 900 * step))
        for device, outage in outages.items()
        for step in range(14 * 96)
        if step not in outage
    ]
    rows.append(make_reading("all_day", 60, utc_datetime("1970-01-01")))
    scored = unusual_days.score_unusual_days(create_df(spark, rows, READING_SCHEMA))
    assert scored.count() == 2 * 14 + 1
    assert_rows_equal(
        scored.where("score > 1").select(
            "device_id", "day", "readings", "reason", "fleet_rank"
        ),
        [("all_day", DAY, 0, "gaps", 1), ("until_midnight", DAY, 24, "gaps", 2)],
    )


def test_long_outages_are_flagged_but_clock_errors_are_not(spark):
    def make_readings(device: str, start: str, steps: range) -> list:
        return [
            make_reading(device, 60 + step % 2, utc_datetime(start, 900 * step))
            for step in steps
        ]

    rows, expected = [], []
    for outage_days in (31, 32, 400):
        device, resume_day_start = f"silent_{outage_days}", (10 + outage_days) * 96
        rows += make_readings(device, "2018-05-27", range(9 * 96 + 24))
        rows += make_readings(
            device,
            "2018-05-27",
            range(resume_day_start + 48, resume_day_start + 2 * 96),
        )
        rows += make_readings(device, "1970-01-01", range(2 * 96)) + make_readings(
            device, "2035-11-01", range(3)
        )
        gaps = (
            [(n + 1, 1) for n in range(outage_days)]
            if outage_days == 31
            else [(1, outage_days)]
        )
        expected += [
            (device, DAY + timedelta(n), 0, count, "gaps") for n, count in gaps
        ]
        expected.append((device, DAY, 24, 0, "gaps"))
        expected.append((device, DAY + timedelta(outage_days + 1), 48, 0, "gaps"))
    scored = unusual_days.score_unusual_days(create_df(spark, rows, READING_SCHEMA))
    anomalies = scored.where("score > 1 OR readings = 0")
    assert_rows_equal(
        anomalies.select("device_id", "day", "readings", "silent_days", "reason"),
        expected,
    )
    assert_rows_equal(scored.where("fleet_rank = 1").select("silent_days"), [(400,)])


def test_clustering_iterates_until_centroids_converge(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(clusters, "_ITERATIONS_BEFORE_CHECK", 1)
    readings = load_readings(spark, medium_dir)
    assignments = clusters.cluster_devices(readings, f"{tmp_path}/centres")
    members = assignments.join(
        clusters.build_device_profiles(readings), "device_id"
    ).collect()
    for cluster, centroid in spark.read.parquet(f"{tmp_path}/centres").collect():
        profiles = [row.profile for row in members if row.cluster == cluster]
        assert np.allclose(np.mean(profiles, axis=0), centroid)


def test_sample_is_uniform_weighted_and_independent_of_partitioning(spark, medium_dir):
    sample = collect_rows(reports.sample_readings_per_device(spark, medium_dir))
    rows_by_device = group_by_device(read_rows(medium_dir, "sensor_readings"))
    rows_by_key = {
        (row["device_id"], row["reading_time"]): row
        for rows in rows_by_device.values()
        for row in rows
    }
    sampled_keys = {(row[0], row[4]) for row in sample}
    assert_rows_equal(
        sample,
        [
            (*rows_by_key[k].values(), max(len(rows_by_device[k[0]]) / 100, 1.0))
            for k in sampled_keys
        ],
    )
    assert Counter(row[0] for row in sample) == {
        d: min(len(rows), 100) for d, rows in rows_by_device.items()
    }

    median_times = {
        d: sorted(r["reading_time"] for r in rows)[len(rows) // 2]
        for d, rows in rows_by_device.items()
    }
    before_median = [
        time < median_times[device]
        for device, time in sampled_keys
        if len(rows_by_device[device]) > 100
    ]
    assert abs(np.mean(before_median) - 0.5) <= 0.01 + 2 / math.sqrt(len(before_median))

    repartitioned = load_readings(spark, medium_dir).repartition(7)
    assert_rows_equal(fleet.sample_per_device(repartitioned), sample)
    assert {
        (r[0], r[4])
        for r in collect_rows(fleet.sample_per_device(repartitioned, seed=8))
    } != sampled_keys


def group_by_topic_and_day(data_dir: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in read_view_rows("valid_messages", data_dir):
        groups[row["topic"], row["msg_time"].date()].append(row)
    return groups


def test_active_device_estimates_are_within_tolerance(spark, data_dir):
    groups = group_by_topic_and_day(data_dir)
    result = collect_rows(audits.approx_active_devices(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for topic, day, _, *estimates in result:
        for estimate, days in zip(estimates, (1, 7)):
            window = [
                groups.get((topic, day - timedelta(days_ago)), [])
                for days_ago in range(days)
            ]
            exact_count = len({row["device_id"] for rows in window for row in rows})
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    valid_df = spark.range(400_000).selectExpr(
        "'t' AS topic",
        "timestamp_seconds(id % 2 * 86400) AS msg_time",
        "string(id) AS device_id",
    )
    sketches = traffic.daily_device_sketches(valid_df)
    assert all(len(row.devices) < 17_000 for row in sketches.collect())
    estimates = traffic.active_devices(sketches).orderBy("day").collect()
    assert [row.week_devices for row in estimates] == pytest.approx(
        [200_000, 400_000], rel=0.05
    )


def test_delay_quantiles_have_bounded_rank_error(spark, data_dir):
    groups = group_by_topic_and_day(data_dir)
    result = collect_rows(audits.approx_delay_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for topic, day, count, max_delay, *estimates in result:
        delays = sorted(
            to_epoch_millis(row["msg_time"]) - row["time_ms"]
            for row in groups[topic, day]
        )
        assert (count, max_delay) == (len(delays), delays[-1])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )
