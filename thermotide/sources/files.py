"""File system helpers for the table classes, on any Hadoop-compatible file system.

Nothing here deletes or overwrites data. Like Structured Streaming checkpoints,
`write_atomic_if_absent` relies on atomic renames.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.session import bind_to_session, get_working_session

CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class HadoopFileSystem:
    """Wrapper around the Hadoop `FileSystem` for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        if self.is_pattern(location):
            raise ValueError(f"a table's path cannot hold glob characters: {location}")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @staticmethod
    def is_pattern(location: str) -> bool:
        """Check for glob characters, which Spark treats literally on write but expands on read."""
        return bool(set(location) & set("*?[]{}"))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def extent(self, path: str) -> tuple[int, int]:
        """Return the file count and total bytes under `path`, or zeros if it does not exist."""
        if not self.exists(path):
            return 0, 0
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def matching(self, pattern: str) -> Iterator[str]:
        """Return the paths that match a glob pattern at the time of the call."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return (status.getPath().toString() for status in statuses)

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def write_atomic_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write the directory `path` atomically, skipping the write if it is already populated.

    `write_fn` writes to a hidden sibling staging directory, which is then renamed. A job retried
    after a failure therefore neither repeats a completed write nor sees partial output.
    """
    fs = HadoopFileSystem(spark, path)
    path = path.rstrip("/")
    if not fs.exists(path):
        staging_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        write_fn(staging_path)
        fs.move(staging_path, path)
    elif not any(fs.matching(f"{path}/*")):
        raise FileExistsError(
            f"{path} is an empty folder; name one that does not exist yet"
        )


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write Parquet partitioned by a low-cardinality column in a single pass.

    Each task keeps one file open per partition value, which avoids Spark's sort before the write.
    """
    session = get_working_session(df.sparkSession, CONCURRENT_WRITERS_CONF)
    bind_to_session(df, session).write.partitionBy(partition_column).parquet(path)


def lookup(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return the `recursiveFileLookup` option, disabled if it would hide partition columns."""
    return {
        "recursiveFileLookup": not any(
            HadoopFileSystem(spark, path).matching(f"{path}/*=*")
        )
    }


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet from a single file or from a directory that may not exist yet."""
    fs = HadoopFileSystem(spark, path)
    reader = spark.readStream.schema(schema).options(
        **lookup(spark, path), **(options or {})
    )
    if fs.is_file(path):
        # The file stream source only accepts directories and glob patterns.
        parent_dir, filename = posixpath.split(path)
        return reader.parquet(posixpath.join(parent_dir, f"{{{filename}}}"))
    fs.make_folder(path)
    return reader.parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
