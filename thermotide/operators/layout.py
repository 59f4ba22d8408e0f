"""Partitioning helpers for the few cases where Spark's defaults are a poor fit."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotide.session import bind_to_session, get_working_session

ROWS_PER_PARTITION = 20_000
ROWS_PER_SORT = 250_000
MIN_ROWS_PER_FILE = 10_000
MAX_ROWS_PER_WRITER = 2_000_000


def repartition_for_parallelism(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition source data, by hash or else round-robin, if it would leave most cores idle.

    JSON is expensive to parse and write, so a few well-compressed files or a single-partition topic
    can take minutes to process. Large inputs already have enough splits and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() * 2 > cores else df.repartition(cores, *cols)


def repartition_for_sort(df: DataFrame, *cols: str) -> DataFrame:
    """Count the rows and hash them into enough partitions to keep each task's sort small.

    Spark sizes tasks by compressed bytes, which can put millions of narrow, repetitive rows in one.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(df.count() / ROWS_PER_SORT), cores), *cols)


def scale_shuffle_partitions(df: DataFrame, count: int) -> DataFrame:
    """Bind `df` to a working session with shuffle partitions sized for up to `count` rows.

    Unlike `repartition_for_sort`, this allows partial aggregation before the shuffle.
    """
    return bind_to_session(df, session_for_rows(df.sparkSession, count))


def session_for_rows(spark: SparkSession, count: int) -> SparkSession:
    """Return a working session with enough shuffle partitions for small sorts of `count` rows."""
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        math.ceil(count / ROWS_PER_SORT), int(spark.conf.get(conf_key))
    )
    return get_working_session(spark, {conf_key: str(num_partitions)})


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Prepare a cached DataFrame for a write partitioned by `column`, with minimal shuffling.

    A partition value's rows are not shuffled if they already produce reasonably sized files and
    none of their tasks is too large. Only the remaining rows are rebalanced.
    """
    partition_value = F.col(column).cast("string")
    task_counts = (
        df.select(partition_value.alias("name"), F.spark_partition_id().alias("task"))
        .groupBy("name", "task")
        .count()
        .withColumn("load", F.sum("count").over(Window.partitionBy("task")))
    )
    within_limits = (F.avg("count") >= MIN_ROWS_PER_FILE) & (
        F.max("load") <= MAX_ROWS_PER_WRITER
    )
    balanced_values = (
        task_counts.groupBy("name")
        .agg(within_limits.alias("fits"))
        .filter("fits")
        .dropna()
        .collect()
    )
    if not balanced_values:
        return df.hint("rebalance", column)
    is_balanced = partition_value.isin(
        [row.name for row in balanced_values]
    ).eqNullSafe(True)
    return df.filter(is_balanced).union(
        df.filter(~is_balanced).hint("rebalance", column)
    )


def repartition_deterministically(df: DataFrame, key: str, count: int) -> DataFrame:
    """Partition and sort `count` rows deterministically by a unique key.

    MLlib generates random numbers per partition, so a seed reproduces a model only if partitioning
    and row order are the same regardless of the source files or cluster.
    """
    num_partitions = max(math.ceil(count / ROWS_PER_PARTITION), 2)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
