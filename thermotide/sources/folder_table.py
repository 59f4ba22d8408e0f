"""File-based tables whose partitions, such as days, can be read or overwritten independently."""

import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from thermotide.functions.time import utc_day
from thermotide.operators.layout import repartition_for_write
from thermotide.schemas import build_struct
from thermotide.session import bind_to_session, get_working_session
from thermotide.sources.files import (
    HadoopFileSystem,
    create_empty_df,
    write_atomic_if_absent,
)

DAY_COLUMN = "utc_day"
LAYER_COLUMN = "layer"

# A date, a number, or Spark's string representation of either.
PartitionValue = object


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table at `path`, partitioned as `<column>=<folder_of>`. Supports one writer at a time.

    Partitions may be subpartitioned into layers, in which case every write must specify a layer.
    Rows within each file are sorted by `order`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str
    folder_of: Column
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()

    @property
    def files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    def folder(
        self,
        partition: PartitionValue,
        layer: str | None = None,
        root: str | None = None,
    ) -> str:
        """Return the path of a partition or of one of its layers."""
        partition_path = f"{root or self.path}/{self.column}={partition}"
        return f"{partition_path}/{LAYER_COLUMN}={layer}" if layer else partition_path

    def names(self, layer: str | None = None) -> list[str]:
        """List the existing partition values, optionally only those that have `layer`."""
        paths = self.files.matching(self.folder("*", layer))
        return [
            path.rpartition(f"/{self.column}=")[2].partition("/")[0] for path in paths
        ]

    def names_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct non-null partition values of `df`, one per output directory."""
        partitions_df = df.select(self.folder_of.alias("name")).dropna().distinct()
        return [row[0] for row in partitions_df.selectExpr("string(name)").collect()]

    def scan(
        self,
        partitions: Iterable[PartitionValue] | None = None,
        layer: str | None = None,
    ) -> DataFrame:
        """Read rows with the partition column as a string, listing only the requested partitions."""
        fs = self.files
        paths = (
            [self.path]
            if partitions is None
            else [self.folder(p, layer) for p in partitions]
        )
        existing_paths = [path for path in paths if fs.exists(path)]
        schema = build_struct(self.schema, **{self.column: StringType()})
        if not existing_paths:
            return create_empty_df(self.spark, schema)
        read_schema = build_struct(schema, **{LAYER_COLUMN: StringType()})
        df = get_working_session(self.spark).read.load(
            existing_paths, self.format, read_schema, basePath=self.path, **self.options
        )
        df = df.filter(F.col(LAYER_COLUMN) == layer) if layer else df
        return bind_to_session(df.select(*schema.names), self.spark)

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions."""
        return self.scan(partitions).drop(self.column)

    def append(
        self, df: DataFrame, layer: str | None = None, is_cached: bool = False
    ) -> None:
        """Append rows to the table.

        Empty input adds no files. Cached input is counted first to reduce shuffling.
        """
        self.finish_replacing()
        self._write(df, self.path, layer, is_cached)

    def create(self, df: DataFrame, layer: str | None = None) -> None:
        """Create the table atomically if it does not exist."""
        write_atomic_if_absent(
            self.spark,
            self.path,
            lambda staging_path: self._write(df, staging_path, layer),
        )

    def replace(
        self,
        df: DataFrame,
        also: Iterable[PartitionValue] = (),
        layer: str | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, plus those in `also` even if they get no rows.

        All new partitions are staged before any is swapped in, so `df` may be derived from this
        table. The old files are kept under `_replaced` for rollback.
        """

        def stage_partitions(staging_path: str) -> None:
            self._write(df, staging_path, layer)
            fs = self.files
            for partition in also:
                fs.make_folder(self.folder(partition, root=staging_path))

        write_atomic_if_absent(
            self.spark, f"{self.path}/_changes/{uuid.uuid4().hex}/new", stage_partitions
        )
        self.finish_replacing()

    def finish_replacing(self) -> None:
        """Commit staged partitions. Writers call this first to recover from a crashed overwrite."""
        fs = self.files
        for staged_root in fs.matching(f"{self.path}/_changes/*/new"):
            change_dir = posixpath.dirname(staged_root)
            for staged_partition in fs.matching(f"{staged_root}/{self.column}=*"):
                dir_name = posixpath.basename(staged_partition)
                if fs.exists(f"{self.path}/{dir_name}"):
                    fs.move(f"{self.path}/{dir_name}", f"{change_dir}/old/{dir_name}")
                fs.move(staged_partition, f"{self.path}/{dir_name}")
            fs.move(
                change_dir, f"{self.path}/_replaced/{posixpath.basename(change_dir)}"
            )

    def _write(
        self, df: DataFrame, path: str, layer: str | None, is_cached: bool = False
    ) -> None:
        partition_columns = {
            self.column: self.folder_of,
            **({LAYER_COLUMN: F.lit(layer)} if layer else {}),
        }
        output_df = df.select(*self.schema.names).withColumns(partition_columns)
        output_df = bind_to_session(output_df, get_working_session(df.sparkSession))
        # Rebalancing coalesces a small partition into one file, but splitting a skewed one across
        # tasks requires adaptive query execution (AQE), which is disabled for stateful streams.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            if is_cached:
                output_df = repartition_for_write(output_df, self.column)
            else:
                output_df = output_df.hint("rebalance", self.column)
        if self.order:
            output_df = output_df.sortWithinPartitions(*partition_columns, *self.order)
        output_df.write.save(
            path, self.format, "append", list(partition_columns), **self.options
        )


def open_daily_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time_column: Column | str,
    **table_kwargs,
) -> PartitionedTable:
    """Open a table partitioned by the UTC day of `time_column`."""
    return PartitionedTable(
        spark, path, schema, DAY_COLUMN, utc_day(time_column), **table_kwargs
    )
