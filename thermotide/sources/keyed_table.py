"""Merge-on-read upserts on plain files: writers append versions, readers keep the latest per key.

The cost of an upsert depends only on its input size. Upserts are idempotent, whether repeated in
full or in part, so a stream can safely replay a batch after a crash.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.operators.keys import get_latest_per_key
from thermotide.sources.files import HadoopFileSystem, create_empty_df
from thermotide.sources.folder_table import PartitionedTable, PartitionValue

BASE, RECENT = "base", "recent"

_BROADCAST_KEYS = 250_000


@dataclass(frozen=True)
class KeyedTable:
    """A table that deduplicates on read, keeping the row with the highest `version` per `key`."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    version: Sequence[str]

    def upsert(self, df: DataFrame) -> None:
        df.select(*self.schema.names).write.parquet(self.path, "append")

    def read(self) -> DataFrame:
        if not HadoopFileSystem(self.spark, self.path).exists(self.path):
            return create_empty_df(self.spark, self.schema)
        versions_df = self.spark.read.schema(self.schema).parquet(self.path)
        return get_latest_per_key(versions_df, self.key, self.version)


@dataclass(frozen=True)
class KeyedPartitionedTable:
    """A keyed table, usually partitioned by day, in which the key determines the partition.

    Each partition has two layers. The base layer has one row per key and needs no deduplication.
    Upserts go to the recent layer, and only their keys are merged with the base. If those keys are
    few enough to broadcast, the base is not shuffled; otherwise it is shuffled once.
    """

    versions: PartitionedTable
    key: Sequence[str]
    version: Sequence[str]

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist. Keys must be unique."""
        self.versions.create(self._filled(df), BASE)

    def upsert(self, df: DataFrame, is_cached: bool = False) -> None:
        self.versions.append(self._filled(df), RECENT, is_cached)

    def replace(self, df: DataFrame, also: Iterable[PartitionValue] = ()) -> None:
        """Overwrite the partitions present in `df`, plus those in `also`. Keys must be unique."""
        self.versions.replace(self._filled(df), also, BASE)

    def read(self, names: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Return the latest row per key, from all partitions or only those in `names`."""
        return self.scan(names).drop(self.versions.column)

    def scan(self, names: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Like `read`, but include the partition column to allow partition pruning."""
        table, fs = self.versions, self.versions.files
        if names is None:
            changed_partitions = table.names(RECENT)
            all_changed = changed_partitions and set(table.names(BASE)) <= set(
                changed_partitions
            )
            scan_partitions = [] if all_changed else None
        else:
            scan_partitions = set(map(str, names))
            changed_partitions = [
                p for p in scan_partitions if fs.exists(table.folder(p, RECENT))
            ]
            scan_partitions -= set(changed_partitions)
        df = table.scan(scan_partitions, BASE)
        if not changed_partitions:
            return df

        join_keys = [*self.key, table.column]
        merge_partitions = [
            p for p in changed_partitions if fs.exists(table.folder(p, BASE))
        ]
        small_partitions, large_partitions = self._quiet_and_busy(merge_partitions)
        candidates_df = recent_df = table.scan(
            sorted(set(changed_partitions) - set(large_partitions)), RECENT
        )
        df = df.filter(~F.col(table.column).isin(changed_partitions))
        if small_partitions:
            base_df = table.scan(small_partitions, BASE)
            keys_df = F.broadcast(
                recent_df.filter(F.col(table.column).isin(small_partitions)).select(
                    *join_keys
                )
            )
            df = df.unionByName(base_df.join(keys_df, join_keys, "anti"))
            candidates_df = recent_df.unionByName(
                base_df.join(keys_df, join_keys, "semi")
            )
        if large_partitions:
            df = df.unionByName(self._merged(large_partitions, join_keys))
        return df.unionByName(
            get_latest_per_key(candidates_df, join_keys, self.version)
        )

    def compact(self, names: Iterable[PartitionValue] | None = None) -> None:
        """Merge recent rows into the base in all or the given partitions. Pause the writer first."""
        self.versions.finish_replacing()
        changed_partitions = set(self.versions.names(RECENT))
        if names is not None:
            changed_partitions &= set(map(str, names))
        if changed_partitions:
            self.replace(self.read(changed_partitions))

    def _quiet_and_busy(self, names: Sequence[str]) -> tuple[list[str], list[str]]:
        """Split partitions into those whose recent keys fit in a single broadcast, and the rest."""
        if not names:
            return [], []
        table = self.versions
        counts = Counter(
            dict(table.scan(names, RECENT).groupBy(table.column).count().collect())
        )
        names = sorted(names, key=lambda name: counts[name])
        split_index = sum(
            total <= _BROADCAST_KEYS
            for total in accumulate(counts[name] for name in names)
        )
        return names[:split_index], names[split_index:]

    def _merged(self, names: Sequence[str], key: Sequence[str]) -> DataFrame:
        """Return the latest rows of the given partitions, merging both layers in one shuffle."""
        base_df, recent_df = (
            self.versions.scan(names, layer) for layer in (BASE, RECENT)
        )
        value_columns = [
            name for name in base_df.columns if name not in (*key, *self.version)
        ]
        row_struct = F.struct(*self.version, *value_columns)
        combined_df = base_df.select(*key, row_struct.alias("stored")).unionByName(
            recent_df.select(*key, row_struct.alias("upserted")),
            allowMissingColumns=True,
        )
        grouped_df = combined_df.groupBy(*key).agg(
            F.collect_list("stored").alias("stored"),
            F.max("upserted").alias("upserted"),
        )
        latest_expr = (
            "IF(upserted IS NULL, stored, array(greatest(upserted, array_max(stored))))"
        )
        return grouped_df.select(*key, F.inline(F.expr(latest_expr))).select(
            *base_df.columns
        )

    def _filled(self, df: DataFrame) -> DataFrame:
        """Add any missing version columns as nulls, which sort as the oldest version."""
        schema = self.versions.schema
        missing_columns = set(self.version) - set(df.columns)
        return df.withColumns(
            {name: F.lit(None).cast(schema[name].dataType) for name in missing_columns}
        )
