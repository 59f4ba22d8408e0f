"""Sensor fault classifier, trained on past inspections and the readings that preceded them."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.time import DAY, HOUR, timestamp_literal, period_index
from thermotide.models.health import COUNTERS, compute_hourly_health
from thermotide.operators.joins import join_lookup, never_broadcast
from thermotide.operators.layout import repartition_deterministically
from thermotide.operators.series import Series
from thermotide.scratch import materialize, write_table

# Inclusive (min_age, max_age) ranges, in whole hours before an inspection.
LOOKBACK_WINDOWS = {
    "now": (1, 4),
    "half": (1, 12),
    "day": (1, 24),
    "now_yesterday": (25, 28),
    "half_yesterday": (25, 36),
    "yesterday": (25, 48),
    "week": (49, 168),
}
_MAX_LOOKBACK_HOURS = max(max_age for _, max_age in LOOKBACK_WINDOWS.values())

# Sentinel for a feature with no readings to compute it from. Valid values are non-negative.
_MISSING_VALUE = -1.0


@dataclass(frozen=True)
class FaultScores:
    """Saved tables of fault scores and their ROC AUC against the inspection labels."""

    scores: DataFrame
    quality: DataFrame


def _build_feature_expressions() -> list[str]:
    """Build SQL features for dropouts, error codes, stuck values, spikes, noise and drift."""

    def mean(window: str) -> str:
        return f"try_divide({window}_total, {window}_good)"

    def stddev(window: str) -> str:
        return f"sqrt(abs(try_divide({window}_squares, {window}_good) - pow({mean(window)}, 2)))"

    def noise(window: str) -> str:
        return f"try_divide({window}_movement, {window}_steps)"

    features = []
    for window in ("now", "half", "day"):
        features += [
            f"try_divide({window}_nulls, {window}_readings)",
            f"try_divide({window}_readings - {window}_nulls - {window}_good, {window}_readings)",
            f"try_divide({window}_repeats, {window}_steps)",
            f"try_divide({window}_jumps, {window}_steps)",
            noise(window),
            stddev(window),
        ]
    for recent, baseline in (
        ("now", "now_yesterday"),
        ("half", "half_yesterday"),
        ("day", "yesterday"),
        ("day", "week"),
    ):
        features.append(f"abs({mean(recent)} - {mean(baseline)})")
        features.append(f"({noise(recent)} + 1) / ({noise(baseline)} + 1)")
    return features


def add_inspection_features(inspections: DataFrame, readings: DataFrame) -> DataFrame:
    """Add a `features` array computed from complete hours in the week before each inspection."""
    hour_key = ["device_id", "visit_hour"]
    day_key = ["device_id", "day"]
    keyed_inspections = inspections.withColumn(
        "visit_hour", period_index("inspected_at", HOUR)
    )
    days_expr = f"explode(sequence(floor((visit_hour - {_MAX_LOOKBACK_HOURS}) / 24), floor(visit_hour / 24))) AS day"
    lookback_days = (
        keyed_inspections.select(*hour_key).distinct().selectExpr("*", days_expr)
    )
    keyed_readings = readings.withColumn("day", period_index("reading_time", DAY))
    lookback_readings = join_lookup(
        keyed_readings, lookback_days.select(*day_key).distinct(), day_key, None, "semi"
    )
    history = compute_hourly_health(lookback_readings).withColumn(
        "day", F.floor(F.col("hour") / 24)
    )
    sum_exprs = [
        F.expr(
            f"sum(IF(age BETWEEN {min_age} AND {max_age}, {counter}, NULL)) AS {window}_{counter}"
        )
        for window, (min_age, max_age) in LOOKBACK_WINDOWS.items()
        for counter in COUNTERS
    ]
    window_totals = (
        never_broadcast(lookback_days)
        .join(history, day_key)
        .withColumn("age", F.col("visit_hour") - F.col("hour"))
        .groupBy(*hour_key)
        .agg(*sum_exprs)
    )
    features = ", ".join(
        f"coalesce({feature}, {_MISSING_VALUE}D)"
        for feature in _build_feature_expressions()
    )
    return keyed_inspections.join(window_totals, hour_key, "left").selectExpr(
        *inspections.columns, f"array({features}) AS features"
    )


def train_fault_model(examples: DataFrame, path: str, seed: int = 7) -> bool:
    """Train and save a random forest on `features` and `faulty`. Return False for empty input."""
    count = examples.count()
    if not count:
        return False
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    training = repartition_deterministically(examples, "inspection_id", count).select(
        array_to_vector("features").alias("features"),
        F.col("faulty").cast("double").alias("label", metadata=label_metadata),
    )
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=7, minInstancesPerNode=3, seed=seed
    )
    classifier.fit(training).save(path)
    return True


def score_faults(examples: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to `features` and add a `fault_score` between 0 and 1."""
    model = RandomForestClassificationModel.load(model_path)
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.withColumn(
        "fault_score", F.round(vector_to_array("probability")[1], 6)
    )


def compute_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC: the fraction of (faulty, healthy) pairs ranked correctly, ties as 0.5."""
    label_counts = scores.groupBy("fault_score").agg(
        F.expr("count_if(faulty) AS faulty"), F.expr("count_if(NOT faulty) AS sound")
    )
    series = Series([], ["fault_score"], F.floor(F.col("fault_score") * 1000))
    return series.with_running(
        label_counts, {"sound_so_far": (F.sum, F.col("sound"))}
    ).selectExpr(
        "coalesce(sum(faulty + sound), 0) AS verdicts",
        "try_divide(sum(faulty * (sound_so_far - sound / 2)), double(sum(faulty)) * sum(sound))"
        " AS area_under_roc",
    )


def predict_faults(
    inspections: DataFrame, readings: DataFrame, cutoff: datetime, output_dir: str
) -> FaultScores:
    """Train on labelled inspections before `cutoff` and score later ones with the saved model.

    If there are no labelled training examples, every score defaults to 0.5.
    """
    valid_inspections = inspections.dropna(subset=["device_id", "inspected_at"]).drop(
        "probe_temperature"
    )
    examples = materialize(
        add_inspection_features(valid_inspections, readings), "fault-features"
    )
    is_before_cutoff = F.col("inspected_at") < timestamp_literal(cutoff)
    if train_fault_model(
        examples.filter(is_before_cutoff & F.col("faulty").isNotNull()),
        f"{output_dir}/model",
    ):
        scored = score_faults(examples.filter(~is_before_cutoff), f"{output_dir}/model")
    else:
        scored = examples.filter(~is_before_cutoff).withColumn(
            "fault_score", F.lit(0.5)
        )
    scores = write_table(
        scored.select("inspection_id", "faulty", "fault_score"), f"{output_dir}/scores"
    )
    return FaultScores(
        scores, write_table(compute_auc(scores), f"{output_dir}/quality")
    )
