"""Compute global sort positions without an unpartitioned window.

Rows are range-partitioned, sorted and counted within each partition. One summary per partition
then gives the offset to add. Sorting on all columns spreads a skewed key across many tasks.
"""

import json
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.scratch import materialize

# Takes a partition's batches and yields (batch, per-row local values, running partition summary).
_Scan = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray, Any]]
]


def rank_by_key(
    df: DataFrame, key_cols: Sequence[str], id_cols: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return each row's `id_cols` and `rank`, and whether all keys are distinct.

    `rank` is the number of rows with a smaller key. `id_cols` must uniquely identify a row, and no
    column may be null.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        first_key = None
        last_key = None
        last_rank = 0
        count = 0
        is_distinct = True
        for batch in batches:
            columns = batch.select(key_cols).columns
            head_key = [column[0].as_py() for column in columns]
            changed = [
                np.asarray(pc.not_equal(column[1:], column[:-1])) for column in columns
            ]
            is_new_key = np.append(head_key != last_key, np.any(changed, axis=0))
            ranks = np.maximum.accumulate(
                np.where(is_new_key, count + np.arange(len(batch)), last_rank)
            )
            first_key = first_key or head_key
            last_key = [column[-1].as_py() for column in columns]
            last_rank = int(ranks[-1])
            count = count + len(batch)
            is_distinct = is_distinct and is_new_key.all()
            yield batch, ranks, (first_key, last_key, last_rank, count, is_distinct)

    sorted_df, summaries = _scan_sorted_partitions(
        df, [*key_cols, *id_cols], id_cols, scan_partition
    )
    offsets = {}
    row_offset = 0
    prev_key = None
    prev_rank = 0
    all_distinct = True
    for partition_id, (first_key, last_key, last_rank, count, is_distinct) in summaries:
        # A partition's first run of equal keys may have started in an earlier partition.
        first_rank = prev_rank if first_key == prev_key else row_offset
        all_distinct &= is_distinct and first_key != prev_key
        offsets[partition_id] = [first_rank, row_offset]
        prev_key = last_key
        prev_rank = row_offset + last_rank if last_rank else first_rank
        row_offset = row_offset + count
    offset = _lookup_partition_offset(offsets, F.least("local", F.lit(1)))
    return sorted_df.select(*id_cols, (F.col("local") + offset).alias("rank")), bool(
        all_distinct
    )


def count_predecessors(
    df: DataFrame, order: Sequence[str], keep_cols: Sequence[str], kind_mask: np.ndarray
) -> DataFrame:
    """Return `keep_cols` and `before`, the number of preceding rows selected by `kind_mask`.

    Each row has a small integer `kind`, and counts rows of kind j if `kind_mask[kind, j]` is 1.
    `order` must have no ties.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        totals = np.zeros(len(kind_mask), np.int64)
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            one_hot = kinds[:, None] == np.arange(len(kind_mask))
            prefix_counts = totals + one_hot.cumsum(axis=0) - one_hot
            totals = prefix_counts[-1] + one_hot[-1]
            yield batch, (prefix_counts * kind_mask[kinds]).sum(axis=1), totals.tolist()

    sorted_df, summaries = _scan_sorted_partitions(
        df, order, [*keep_cols, "kind"], scan_partition
    )
    offsets, totals = {}, np.zeros(len(kind_mask), np.int64)
    for partition_id, partition_counts in summaries:
        offsets[partition_id] = (kind_mask @ totals).tolist()
        totals += partition_counts
    return sorted_df.select(
        *keep_cols,
        (F.col("local") + _lookup_partition_offset(offsets, F.col("kind"))).alias(
            "before"
        )
    )


def _scan_sorted_partitions(
    df: DataFrame, order: Sequence[str], keep_cols: Sequence[str], scan_func: _Scan
) -> tuple[DataFrame, list[tuple[int, Any]]]:
    """Return the materialized `keep_cols`, `local` and `part`, plus ordered partition summaries."""
    schema = (
        StructType([*df.select(*keep_cols).schema])
        .add("local", "long")
        .add("summary", "binary")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = scan_func(filter(len, batches))
        next_result = next(results, None)
        while next_result:
            (batch, local_values, summary), next_result = next_result, next(
                results, None
            )
            final_summary = pa.array(
                [None if next_result else pickle.dumps(summary)], pa.binary()
            )
            summaries = pa.concat_arrays(
                [pa.nulls(len(batch) - 1, pa.binary()), final_summary]
            )
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, local_values, summaries],
                schema.names,
            )

    scanned_df = df.orderBy(*order).mapInArrow(process_partition, schema)
    sorted_df = materialize(
        scanned_df.withColumn("part", F.spark_partition_id()), "sorted"
    )
    summaries = (
        sorted_df.filter("summary IS NOT NULL").select("part", "summary").collect()
    )
    return sorted_df, [
        (partition_id, pickle.loads(summary))
        for partition_id, summary in sorted(summaries)
    ]


def _lookup_partition_offset(
    offsets: dict[int, list[int]], offset_idx: Column
) -> Column:
    partition_offsets = [offsets.get(i, []) for i in range(max(offsets, default=0) + 1)]
    offsets_literal = F.from_json(
        F.lit(json.dumps(partition_offsets)), "array<array<long>>"
    )
    return F.get(F.get(offsets_literal, "part"), offset_idx.cast("int"))
