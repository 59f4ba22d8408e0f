"""Table-backed streaming state, updated with regular joins and aggregations.

Per-key stateful functions would route all messages of a hot device through one Python call, and a
watermark would drop late data. Instead, each batch is pre-aggregated in parallel and merged with
only the state it affects, regardless of age. Rows are partitioned by `shard` and sorted within
files by `slot`, so a lookup reads few partitions and skips most Parquet pages within them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.functions.ranges import compute_covering_ranges, in_ranges
from thermotide.functions.time import DAY, period_index
from thermotide.operators.keys import get_latest_per_key
from thermotide.operators.layout import repartition_for_sort
from thermotide.sources.folder_table import PartitionedTable
from thermotide.sources.keyed_table import BASE, RECENT
from thermotide.streaming.runtime import with_batch_id

DEFAULT_BUCKET_SECONDS = 300

FILES_BEFORE_COMPACTION_SETTING = "spark.thermotide.filesBeforeCompaction"
DEFAULT_FILES_BEFORE_COMPACTION = 16

_NUM_HASH_SLOTS = 1 << 16
_OPEN_COST_BYTES = 256 << 10
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_BEFORE_FIRST_BATCH = -1

# Shards to search for a row: an array column, an explicit list, or None for the row's own shard.
Shards = Column | Sequence[int] | None


@dataclass(frozen=True, eq=False)
class ShardLayout:
    """Column expressions mapping a row to its shard and slot. `name` identifies the layout on disk."""

    name: str
    shard: Column
    slot: Column
    order: Sequence[str] = ("slot",)


def create_time_layout(time_column: str, bucket_seconds: int) -> ShardLayout:
    """Create a layout with shards spanning `bucket_seconds` each, sorted by time.

    Multi-day shards are meant for equally long batches, which gain little from page skipping.
    These shards are sorted by device instead, which makes them much smaller on disk.
    """
    slot = (
        F.pmod(F.unix_seconds(time_column), bucket_seconds)
        * min(_NUM_HASH_SLOTS, bucket_seconds)
        / bucket_seconds
    )
    sort_columns = ("device_id", "slot") if bucket_seconds > DAY else ("slot",)
    return ShardLayout(
        f"bucket_of_{bucket_seconds}s",
        period_index(time_column, bucket_seconds),
        F.floor(slot),
        sort_columns,
    )


class _ShardedTable:
    def __init__(
        self, spark: SparkSession, path: str, columns: str, layout: ShardLayout
    ):
        self._layout = layout
        schema = StructType.fromDDL(f"{columns}, batch_id bigint, slot int")
        self._table = PartitionedTable(
            spark,
            path,
            schema,
            layout.name,
            layout.shard,
            options=_SMALL_PAGE_OPTIONS,
            order=layout.order,
        )
        partition_path = next(
            self._table.files.matching(f"{path}/*=*"), f"/{layout.name}="
        )
        if f"/{layout.name}=" not in partition_path:
            raise ValueError(
                f"{partition_path} was begun with another length of bucket"
            )

    def _slotted(self, df: DataFrame) -> DataFrame:
        return df.withColumn("slot", self._layout.slot.cast("int"))

    def _places(
        self, probe_df: DataFrame, shards: Shards = None
    ) -> tuple[Sequence[int], Column]:
        """Return the shards to scan for the probe rows and a predicate covering their slots."""
        locations_df = self._slotted(probe_df)
        if isinstance(shards, Sequence):
            slots = locations_df.agg(F.collect_set("slot")).first()[0]
        else:
            shard = self._layout.shard if shards is None else F.explode(shards)
            locations_df = locations_df.select(shard.alias("shard"), "slot")
            shards, slots = locations_df.agg(
                F.collect_set("shard"), F.collect_set("slot")
            ).first()
        return shards, in_ranges("slot", compute_covering_ranges(slots))

    def _rows(
        self, spark: SparkSession, shards: Sequence[int], before_batch_id: int
    ) -> DataFrame:
        return (
            replace(self._table, spark=spark)
            .read(shards)
            .filter(F.col("batch_id") < before_batch_id)
        )


class HistoryTable(_ShardedTable):
    """An append-only table of micro-batch rows. Replaying a batch appends duplicates."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._table.append(self._slotted(with_batch_id(df, batch_id)))

    def read(self, shards: Sequence[int], batch_id: int) -> DataFrame:
        """Read the rows written to the given shards before `batch_id`."""
        return self._rows(self._table.spark, shards, batch_id)

    def near(self, probe_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a superset of the rows from earlier batches that share a probe's shard and slot.

        Callers group the result with the probe rows anyway, so a join here would shuffle both twice.
        """
        shards, slot_filter = self._places(probe_df)
        history_df = self._rows(probe_df.sparkSession, shards, batch_id).filter(
            slot_filter
        )
        return history_df.drop("batch_id", "slot")


class DeviceStateTable(_ShardedTable):
    """Per-device state, versioned by batch ID. `key` identifies a row within a shard.

    Slots are assigned by hashing the device ID. If `shard` is omitted, all rows go to shard 0.

    Each batch appends its changes. They are compacted into a shard's base files once they cost at
    least as much to read, so the amortized rewrite cost is bounded by the cost of the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: Sequence[str],
        shard: Column | None = None,
        shard_name: str = "shard",
    ):
        slot = F.pmod(F.xxhash64("device_id"), _NUM_HASH_SLOTS)
        layout = ShardLayout(shard_name, F.lit(0) if shard is None else shard, slot)
        super().__init__(spark, path, f"{columns}, present boolean", layout)
        self._key = key
        self.columns = StructType.fromDDL(columns).names
        self._files_before_compaction = int(
            spark.conf.get(
                FILES_BEFORE_COMPACTION_SETTING, str(DEFAULT_FILES_BEFORE_COMPACTION)
            )
        )

    def read(self) -> DataFrame:
        """Read all current rows."""
        return self._all_current(self._table.read()).select(*self.columns)

    def seed(self, df: DataFrame) -> None:
        """Write the initial state unless state already exists. Missing columns are set to null."""
        df = df.to(self._table.schema)
        self._table.create(self._versions(df, True, _BEFORE_FIRST_BATCH), BASE)

    def lookup(
        self, probe_df: DataFrame, batch_id: int, shards: Shards = None
    ) -> DataFrame:
        """Return the probed devices' state as of the start of `batch_id`, even on a replay."""
        shard_ids, slot_filter = self._places(probe_df, shards)
        self.tidy(shard_ids, batch_id)
        versions_df = self._rows(probe_df.sparkSession, shard_ids, batch_id).filter(
            slot_filter
        )
        devices_df = probe_df.select("device_id").distinct()
        return self._current(versions_df.join(devices_df, "device_id", "semi")).select(
            *self.columns
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update rows. An update must not change a row's shard."""
        self._table.append(self._versions(df, True, batch_id), RECENT)

    def changes(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Diff two snapshots. `present` is true for added rows and false for removed rows."""
        signed_dfs = [
            df.select(*self.columns, F.lit(sign).alias("sign"))
            for df, sign in ((after_df, 1), (before_df, -1))
        ]
        net_df = (
            signed_dfs[0]
            .union(signed_dfs[1])
            .groupBy(*self.columns)
            .agg(F.sum("sign").alias("sign"))
        )
        return net_df.filter("sign != 0").select(
            *self.columns, F.expr("sign > 0 AS present")
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch's diff, as returned by `changes`."""
        self._table.append(
            self._versions(changes_df, F.col("present"), batch_id), RECENT
        )

    def tidy(self, shards: Sequence[int], batch_id: int) -> None:
        """Compact shards that meet the compaction thresholds to their state before `batch_id`."""
        table, files = self._table, self._table.files
        table.finish_replacing()

        def needs_compaction(shard: int) -> bool:
            file_count, size_bytes = files.extent(table.folder(shard, RECENT))
            if file_count < self._files_before_compaction:
                return False
            return (
                size_bytes + file_count * _OPEN_COST_BYTES
                >= files.extent(table.folder(shard, BASE))[1]
            )

        if shards_to_compact := list(filter(needs_compaction, shards)):
            table.replace(
                self._all_current(self._rows(table.spark, shards_to_compact, batch_id)),
                shards_to_compact,
                BASE,
            )

    def _versions(
        self, df: DataFrame, present: Column | bool, batch_id: int
    ) -> DataFrame:
        return self._slotted(with_batch_id(df, batch_id)).withColumn(
            "present", F.lit(present)
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        sharded_df = versions_df.withColumn("shard", self._layout.shard)
        latest_df = get_latest_per_key(
            sharded_df, [*self._key, "shard"], ["batch_id", "present"]
        )
        return latest_df.filter("present")

    def _all_current(self, versions_df: DataFrame) -> DataFrame:
        """Apply `_current` to entire shards, repartitioning so the sort scales with device count."""
        return self._current(repartition_for_sort(versions_df, *self._key))
