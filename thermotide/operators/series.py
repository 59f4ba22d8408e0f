"""Skew-resistant window functions for series that are too long for one task.

A plain window sorts all rows of a key in one task, and one device or partition may hold a third
of a table. A `Series` splits each key's rows into chunks and runs the window within each chunk.
Values needed from other chunks come from a summary of one row per chunk, and are added to the
chunk as a boundary row. The rows are thus read twice but shuffled once, and results are exact.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermotide.scratch import materialize

RANGE_COLUMN = "_range"
_CHUNK_COLUMN = "_chunk"
_EDGE_COLUMN = "_edge"


class _Direction(NamedTuple):
    """Settings for looking up the previous or the next row."""

    edge: int  # sort key of the boundary row; the chunk's own rows have 0
    look: str  # name of the offset window function for this direction
    facing: Callable[
        ..., Column
    ]  # aggregate that picks the value passed to the adjacent chunk


_DIRECTIONS = {
    "previous": _Direction(-1, "lag", F.max_by),
    "next": _Direction(1, "lead", F.min_by),
}

Total = tuple[Callable[[Column | str], Column], Column]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `key` and sorted by `order`, along which `chunk` must not decrease."""

    key: Sequence[str]
    order: Sequence[str]
    chunk: Column

    def balanced(
        self, df: DataFrame, limit: int = 250_000
    ) -> tuple["Series", DataFrame]:
        """Return a series and DataFrame that keep tasks small when chunk sizes are unbounded.

        Counts the rows per chunk. If a chunk has more than `limit` rows, or a key has more than
        `limit` chunks, the rows are repartitioned into equal ranges, numbered in `RANGE_COLUMN`.
        """
        max_load, total_rows = (
            df.groupBy(*self.key, self.chunk.alias(_CHUNK_COLUMN))
            .count()
            .groupBy(*self.key)
            .agg(
                F.expr("greatest(max(count), count(*)) AS load"),
                F.sum("count").alias("total"),
            )
            .agg(F.max("load"), F.sum("total"))
            .first()
        )
        if not total_rows or max_load <= limit:
            return self, df
        repartitioned = df.repartitionByRange(
            math.ceil(2 * total_rows / limit), *self.key, *self.order
        )
        with_range_ids = materialize(
            repartitioned.withColumn(RANGE_COLUMN, F.spark_partition_id()), "ranges"
        )
        return replace(self, chunk=F.col(RANGE_COLUMN)), with_range_ids

    def with_neighbours(
        self,
        df: DataFrame,
        columns: Sequence[str],
        directions: Sequence[str] = ("previous",),
        skip_nulls: bool = False,
    ) -> DataFrame:
        """Add `previous_<column>`, `next_<column>` or both, equivalent to `lag` and `lead`.

        With `skip_nulls`, use the nearest non-null value at any distance.
        """
        order = F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        key_window = Window.partitionBy(*self.key).orderBy(_CHUNK_COLUMN)
        chunk_window = Window.partitionBy(*self.key, _CHUNK_COLUMN).orderBy(
            _EDGE_COLUMN, *self.order
        )
        output_specs = {
            f"{direction}_{column}": (direction, column)
            for direction in directions
            for column in columns
        }

        def lag_or_lead(direction: str, column: str) -> Column:
            return F.expr(
                f"{_DIRECTIONS[direction].look}({column}) {'IGNORE NULLS' if skip_nulls else ''}"
            )

        def get_boundary_value(direction: str, column: str) -> Column:
            sort_key = F.when(F.col(column).isNotNull(), order) if skip_nulls else order
            return _DIRECTIONS[direction].facing(column, sort_key)

        def build_boundary_row(direction: str) -> Column:
            marker = F.when(
                lag_or_lead(direction, "true").over(key_window),
                _DIRECTIONS[direction].edge,
            )
            values = [
                lag_or_lead(direction, f"{direction}_{name}")
                .over(key_window)
                .alias(name)
                for name in columns
            ]
            return F.struct(marker.alias(_EDGE_COLUMN), *values)

        chunked = df.withColumn(_CHUNK_COLUMN, self.chunk)
        boundary_rows = (
            chunked.groupBy(*self.key, _CHUNK_COLUMN)
            .agg(
                *(
                    get_boundary_value(*spec).alias(name)
                    for name, spec in output_specs.items()
                )
            )
            .select(
                *self.key,
                _CHUNK_COLUMN,
                F.array(*map(build_boundary_row, directions)).alias("extra_rows"),
            )
            .select(*self.key, _CHUNK_COLUMN, F.inline("extra_rows"))
            .filter(F.col(_EDGE_COLUMN).isNotNull())
        )
        neighbours = {
            name: lag_or_lead(*spec).over(chunk_window)
            for name, spec in output_specs.items()
        }
        return _apply_chunked_windows(chunked, boundary_rows, neighbours)

    def with_running(
        self, df: DataFrame, aggregates: Mapping[str, Total], backward: bool = False
    ) -> DataFrame:
        """Add running aggregates, each given as `name: (F.sum | F.min | F.max, value)`.

        The frame covers the current row and all preceding rows or, if `backward`, following rows.
        """
        sort_fn = F.desc if backward else F.asc
        key_window = Window.partitionBy(*self.key).orderBy(sort_fn(_CHUNK_COLUMN))
        chunk_window = Window.partitionBy(*self.key, _CHUNK_COLUMN).orderBy(
            _EDGE_COLUMN, *map(sort_fn, self.order)
        )

        def build_running_exprs(
            window: WindowSpec, frame_end: int
        ) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_fn(name).over(frame)
                for name, (agg_fn, _) in aggregates.items()
            }

        values = {name: value for name, (_, value) in aggregates.items()}
        chunked = df.withColumns({_CHUNK_COLUMN: self.chunk, **values})
        boundary_rows = (
            chunked.groupBy(*self.key, _CHUNK_COLUMN)
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(
                {_EDGE_COLUMN: F.lit(-1), **build_running_exprs(key_window, -1)}
            )
        )
        return _apply_chunked_windows(
            chunked, boundary_rows, build_running_exprs(chunk_window, 0)
        )


def _apply_chunked_windows(
    df: DataFrame, boundary_rows: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    padded = df.withColumn(_EDGE_COLUMN, F.lit(0)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return (
        padded.withColumns(window_exprs)
        .filter(F.col(_EDGE_COLUMN) == 0)
        .drop(_CHUNK_COLUMN, _EDGE_COLUMN)
    )
