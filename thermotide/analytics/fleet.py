"""Fleet-wide aggregates for dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.functions.geo import has_usable_coordinates
from thermotide.functions.temperature import (
    NOMINAL_MAX,
    NOMINAL_MIN,
    extremes,
    is_nominal,
    merged_extremes,
)
from thermotide.functions.time import (
    DAY,
    HOUR,
    day_start,
    period_index,
    period_start,
    utc_day,
)
from thermotide.operators.joins import hashed_chunk, join_lookup
from thermotide.operators.readings import (
    select_nominal_readings,
    compute_temperature_histogram,
)
from thermotide.schemas import READING_SCHEMA
from thermotide.scratch import materialize

PERCENTILES = (5, 50, 95, 99)


def temperature_rollup(readings: DataFrame) -> DataFrame:
    """Roll up nominal temperatures by hour, day, week and month, per device and fleet-wide.

    Only the hourly grain is computed from raw readings; each coarser grain aggregates a finer one.
    """
    rollup_aggs = [
        F.sum(name).alias(name) for name in ("readings", "total")
    ] + merged_extremes()

    def build_period(grain: str, start: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    def roll_up(df: DataFrame, *periods: Column) -> DataFrame:
        columns = [
            "device_id",
            "readings",
            "total",
            "max_temperature",
            "min_temperature",
        ]
        exploded_df = df.select(*columns, F.inline(F.array(*periods)))
        return exploded_df.groupBy("grain", "period_start", "device_id").agg(
            *rollup_aggs
        )

    hourly = (
        select_nominal_readings(readings)
        .groupBy("device_id", period_start("reading_time", HOUR).alias("period_start"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("total"),
            *extremes(),
        )
        .withColumn("grain", F.lit("hour"))
    )
    daily = roll_up(hourly, build_period("day", period_start("period_start", DAY)))
    day = utc_day("period_start")
    weekly_and_monthly = roll_up(
        daily, *(build_period(g, day_start(F.trunc(day, g))) for g in ("week", "month"))
    )
    device_rollup = hourly.unionByName(daily).unionByName(weekly_and_monthly)
    fleet_rollup = device_rollup.groupBy("grain", "period_start").agg(
        F.count("*").alias("devices"), *rollup_aggs
    )
    return (
        device_rollup.withColumns(
            {"scope": F.lit("device"), "devices": F.lit(1).cast("long")}
        )
        .unionByName(
            fleet_rollup.withColumns({"scope": F.lit("fleet"), "device_id": F.lit("")})
        )
        .selectExpr(
            "grain",
            "period_start",
            "scope",
            "device_id",
            "readings",
            "devices",
            "min_temperature",
            "max_temperature",
            "total / readings AS mean_temperature",
        )
    )


def hottest_devices_per_day(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` hottest devices, with their overall rank on the previous day.

    To avoid ranking every device, each task keeps only its local top N, and the previous day's
    rank is computed by counting the devices that ranked higher.
    """
    daily_max = (
        select_nominal_readings(readings)
        .groupBy(utc_day("reading_time").alias("day"), "device_id")
        .agg(F.max("temperature").alias("max_temperature"))
    )
    daily_max = materialize(daily_max, "daily-maximums")
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("max_temperature"), "device_id"
    )
    ranked = daily_max.withColumn("place", F.row_number().over(rank_window))
    top_devices = ranked.filter(F.col("place") <= top_n)
    previous_day = daily_max.selectExpr(
        "date_add(day, 1) AS day",
        "device_id",
        "struct(-max_temperature, device_id) AS standing",
    )
    top_sort_keys = previous_day.join(top_devices, ["day", "device_id"], "semi")
    all_sort_keys = previous_day.selectExpr("day", "standing AS rival")
    previous_ranks = (
        join_lookup(all_sort_keys, top_sort_keys, ["day"], hashed_chunk("rival"))
        .groupBy("day", "device_id")
        .agg(F.expr("int(count_if(rival <= standing)) AS previous_place"))
    )
    return top_devices.join(previous_ranks, ["day", "device_id"], "left").select(
        "day", "place", "device_id", "max_temperature", "previous_place"
    )


def temperature_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles, mode, mean and stddev of each device's nominal temperatures.

    The statistics are derived from a histogram, which has at most 131 rows per device.
    """
    device_window = Window.partitionBy("device_id")
    weighted_temp = F.col("temperature") * F.col("weight")
    cumulative_histogram = compute_temperature_histogram(
        select_nominal_readings(readings)
    ).withColumns(
        {
            "rank": F.sum("weight").over(device_window.orderBy("temperature")),
            "total": F.sum("weight").over(device_window),
            "mean": F.sum(weighted_temp).over(device_window)
            / F.sum("weight").over(device_window),
        }
    )
    agg_exprs = [
        "sum(weight) AS readings",
        *(
            f"min(temperature) FILTER (WHERE rank * 100 >= total * {p}) AS p{p:02}"
            for p in PERCENTILES
        ),
        "min_by(temperature, struct(-weight, temperature)) AS mode_temperature",
        "max(mean) AS mean_temperature",
        "sqrt(sum(weight * pow(temperature - mean, 2)) / sum(weight)) AS stddev_temperature",
    ]
    return cumulative_histogram.groupBy("device_id").agg(*map(F.expr, agg_exprs))


def fleet_daily_activity(readings: DataFrame) -> DataFrame:
    """Count active, new, continuing, returning and last-seen devices per UTC day."""
    active_days = readings.select(
        "device_id", utc_day("reading_time").alias("day")
    ).distinct()
    device_window = Window.partitionBy("device_id").orderBy("day")
    days_since_active = F.datediff("day", F.lag("day").over(device_window))
    return (
        active_days.withColumns(
            {"away": days_since_active, "next_day": F.lead("day").over(device_window)}
        )
        .groupBy("day")
        .agg(
            F.expr("count(*) AS active_devices"),
            F.expr("count_if(away IS NULL) AS new_devices"),
            F.expr("count_if(away = 1) AS continuing_devices"),
            F.expr("count_if(away > 1) AS returning_devices"),
            F.expr("count_if(next_day IS NULL) AS last_seen_devices"),
        )
    )


def store_quality_profile(readings: DataFrame) -> DataFrame:
    """Count readings with missing or invalid temperatures and coordinates per UTC day."""
    temperature = F.col("temperature")
    is_missing_position = F.expr("latitude IS NULL OR longitude IS NULL")
    checks = {
        "null_temperatures": temperature.isNull(),
        "below_range": temperature < NOMINAL_MIN,
        "above_range": temperature > NOMINAL_MAX,
        "missing_positions": is_missing_position,
        "bad_positions": ~is_missing_position & ~has_usable_coordinates(),
        "clean_readings": is_nominal() & has_usable_coordinates(),
    }
    per_device = readings.groupBy(
        utc_day("reading_time").alias("day"), "device_id"
    ).agg(
        F.count("*").alias("readings"),
        *(F.count_if(c).alias(name) for name, c in checks.items()),
    )
    return per_device.groupBy("day").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("devices"),
        *(F.sum(name).alias(name) for name in checks),
    )


def sample_per_device(
    readings: DataFrame, sample_size: int = 100, seed: int = 7
) -> DataFrame:
    """Sample up to `sample_size` readings per device, with an inverse-probability `weight`.

    The readings with the smallest seeded key hashes are selected, so the sample does not depend
    on the table's layout. Candidates are first selected per device and 14-day bucket, which
    spreads a skewed device across tasks, and Spark applies the limit before each shuffle.
    """

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        hash_rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("ticket", "reading_time")
        )
        return df.withColumn("draw", hash_rank).filter(F.col("draw") <= sample_size)

    key_hash = F.xxhash64(F.lit(seed).cast("long"), "device_id", "reading_time")
    time_bucket = period_index("reading_time", 14 * DAY)
    candidates = limit_per_group(
        readings.withColumn("ticket", key_hash), "device_id", time_bucket
    )
    weight = F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    weights = readings.groupBy("device_id").agg(weight)
    return (
        limit_per_group(candidates, "device_id")
        .join(weights, "device_id")
        .select(*READING_SCHEMA.names, "weight")
    )
