"""Daily anomaly scores, measured against each device's own history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.functions.time import DAY
from thermotide.models.health import compute_hourly_health
from thermotide.operators.joins import hashed_chunk, join_lookup
from thermotide.operators.series import Series
from thermotide.scratch import materialize

# Maps each daily metric to its aggregate expression and minimum standard deviation. The minimum
# keeps small fluctuations on very stable devices from causing false alarms.
ANOMALY_METRICS = {
    "level": ("avg(excess)", 1.5),
    "shape": ("stddev_samp(excess)", 1.0),
    "noise": ("log(0.1 + try_divide(sum(movement), sum(steps)))", 0.2),
    "gaps": ("max(longest_pause)", 0.35),
    "dropouts": ("1 - sum(good) / sum(readings)", 0.05),
}

# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Clock error heuristics: the year an unset clock starts from, and the maximum number of isolated
# readings as a fraction of the device's median daily count.
_UNSET_CLOCK_YEAR = 1970
_STRAY_SHARE = 0.1


def score_unusual_days(readings: DataFrame, longest_outage: int = 31) -> DataFrame:
    """Return an anomaly `score`, main `reason`, and device and fleet ranks per device and UTC day.

    A device's baseline is its median for each hour of the day. `level` is a day's mean residual
    from that baseline, and `shape` is the standard deviation of the residuals. `noise` measures the
    change between readings, `gaps` the longest gap and `dropouts` the fraction of invalid values.
    Each metric gets a robust z-score against the device's median, and `score` is their Euclidean
    norm. Medians keep outliers from skewing the baseline but need several days of history, so
    `days_observed` is also returned.

    Gaps are split at midnight and attributed to each day they cover, so days without readings also
    get a row. An outage longer than `longest_outage` days produces a single row on its first day,
    scored by its full duration. `silent_days` is the number of missing days a row represents.

    A gap that long counts as an outage only if the device reports regularly before and after it.
    Readings isolated by such gaps are treated as clock errors if they start in or before 1970, or
    amount to one reading or at most 10% of the median daily count. Their days are still scored.
    """
    device_window = Window.partitionBy("device_id")
    hourly_baseline = F.median("mean").over(
        Window.partitionBy("device_id", F.pmod("hour", 24))
    )
    days = (
        compute_hourly_health(readings)
        .withColumn("mean", F.try_divide("total", "good"))
        .withColumn("excess", F.col("mean") - hourly_baseline)
        .groupBy(
            "device_id", F.expr("date_from_unix_date(int(floor(hour / 24))) AS day")
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, (agg_expr, _) in ANOMALY_METRICS.items()
            ),
        )
        .transform(_add_outage_days, longest_outage)
    )

    def device_median(value: Column) -> Column:
        return F.median(F.when(F.col("readings") > 0, value)).over(device_window)

    deviations = {
        name: F.col(name) - device_median(F.col(name)) for name in ANOMALY_METRICS
    }
    z_scores = {}
    for name, (_, min_sigma) in ANOMALY_METRICS.items():
        sigma = F.greatest(_MAD_TO_SIGMA * device_median(F.abs(name)), F.lit(min_sigma))
        z_scores[f"{name}_score"] = F.coalesce(
            F.round(F.col(name) / sigma, 4), F.lit(0.0)
        )
    l2_norm = F.sqrt(sum(F.pow(name, 2) for name in z_scores))
    top_metric = F.greatest(
        *(
            F.struct(F.abs(f"{name}_score"), F.lit(name).alias("aspect"))
            for name in ANOMALY_METRICS
        )
    )
    scored = (
        days.withColumns(deviations)
        .withColumns(z_scores)
        .withColumn(
            "days_observed", F.count_if(F.col("readings") > 0).over(device_window)
        )
        .withColumn("score", F.round(l2_norm, 3))
        .withColumn("reason", F.when(F.col("score") > 0, top_metric["aspect"]))
        .withColumn(
            "device_rank", F.rank().over(device_window.orderBy(F.desc("score")))
        )
        .drop(*ANOMALY_METRICS)
    )
    return _add_fleet_rank(materialize(scored, "unusual-days"))


def _add_outage_days(days: DataFrame, longest_outage: int) -> DataFrame:
    """Add rows for missing days and set `gaps` to the log of the longest gap for each day."""
    day = F.col("day")
    gap_before = F.col("before")
    gap_after = F.col("after")
    is_active_before = (day > F.col("since")) & (day <= F.col("until"))
    is_active_after = (day >= F.col("since")) & (day < F.col("until"))
    longest_gap = F.greatest(
        "gaps",
        F.when((gap_before <= longest_outage) | is_active_before, F.col("first")),
        F.when((gap_after <= longest_outage) | is_active_after, DAY - F.col("last")),
    )
    num_outage_rows = (
        F.when(gap_after <= longest_outage, gap_after)
        .when(is_active_after, 1)
        .otherwise(0)
    )
    has_readings = F.col("step") == 0
    outage_days = (
        F.when(has_readings, 0)
        .when(gap_after <= longest_outage, 1)
        .otherwise(gap_after)
        .cast("long")
    )
    metrics = {name: F.when(has_readings, F.col(name)) for name in ANOMALY_METRICS}
    metrics["gaps"] = F.log(metrics["gaps"].otherwise(DAY * outage_days))
    metrics["readings"] = F.when(has_readings, F.col("readings")).otherwise(0)
    return (
        _add_gap_bounds(days, longest_outage)
        .withColumn("gaps", longest_gap)
        .withColumn("step", F.explode(F.sequence(F.lit(0), num_outage_rows)))
        .withColumns(
            {**metrics, "day": F.date_add("day", "step"), "silent_days": outage_days}
        )
        .drop("first", "last", "before", "after", "since", "until", "step")
    )


def _add_gap_bounds(days: DataFrame, longest_outage: int) -> DataFrame:
    """Add missing-day counts (`before`, `after`) and regular reporting dates (`since`, `until`)."""
    device_window = Window.partitionBy("device_id")
    ordered_window = device_window.orderBy("day")
    session_window = Window.partitionBy("device_id", "spell")
    max_isolated_readings = F.greatest(
        _STRAY_SHARE * F.median("readings").over(device_window), F.lit(1)
    )
    is_clock_set = F.year(F.min("day").over(session_window)) > _UNSET_CLOCK_YEAR
    regular_day = F.when(
        is_clock_set & (F.sum("readings").over(session_window) > max_isolated_readings),
        F.col("day"),
    )
    active_range = {
        "since": F.min("regular").over(device_window),
        "until": F.max("regular").over(device_window),
    }
    return (
        days.withColumn(
            "before", F.date_diff("day", F.lag("day").over(ordered_window)) - 1
        )
        .withColumn("after", F.date_diff(F.lead("day").over(ordered_window), "day") - 1)
        .withColumn(
            "spell", F.count_if(F.col("before") > longest_outage).over(ordered_window)
        )
        .withColumn("regular", regular_day)
        .withColumns(active_range)
        .drop("spell", "regular")
    )


def _add_fleet_rank(scored: DataFrame) -> DataFrame:
    """Rank all device-days using cumulative counts per score to avoid a global sort."""
    series = Series([], ["score"], F.floor("score"))
    ranks = series.with_running(
        scored.groupBy("score").count(),
        {"reached": (F.sum, F.col("count"))},
        backward=True,
    ).selectExpr("score", "reached - count + 1 AS fleet_rank")
    ranked = join_lookup(scored, ranks, ["score"], hashed_chunk("device_id"))
    return ranked.select(*scored.columns, "fleet_rank")
