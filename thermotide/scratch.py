"""Intermediate results, kept where they outlive any executor: under `spark.checkpoint.dir`."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/thermotide/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="thermotide-")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` to scratch storage and truncate its lineage.

    Writing a table is preferred to `checkpoint()` because the planner then sees its actual size. A
    checkpoint inherits size estimates, which multiply with every join in an iterative job.
    """
    return write_table(df, new_scratch_path(df.sparkSession, prefix))
