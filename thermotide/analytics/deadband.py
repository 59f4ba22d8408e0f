"""Deadband compression: drop readings within a tolerance of the last retained reading.

Each decision depends on the previous retained reading, back to the device's first. To parallelize
this sequential dependency, each chunk of a device's readings first maps every possible entry point
to its exit point. Applying these transitions in chunk order resolves the actual entry points, and
all chunks are then compressed in parallel.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.shipping import runs_in_tasks
from thermotide.functions.time import DAY, HOUR
from thermotide.operators.keys import conform_to_schema
from thermotide.schemas import READING_SCHEMA, READING_VALUE_COLUMNS
from thermotide.scratch import materialize

# Sentinel for null temperatures: compares equal to itself and is far outside the 32-bit range.
_NULL_SENTINEL = 2**40
_CHUNK_KEY = ["device_id", "chunk"]


class _Chunk(NamedTuple):
    """A chunk's sorted readings plus lookahead, with successor indices for non-lookahead rows."""

    table: pa.Table
    start: int
    seconds: np.ndarray
    values: np.ndarray
    following: np.ndarray


def deadband_compress(
    readings: DataFrame,
    max_error: int = 2,
    max_pause: int = 6 * HOUR,
    chunk_seconds: int = 4 * DAY,
) -> DataFrame:
    """Return retained readings with the count (`stands_for`) and `max_error` of those each covers.

    A device's first and last readings are always retained. Any other is retained if, compared with
    the last retained reading, it differs by more than `max_error`, exactly one of the two is null,
    or at least `max_pause` seconds have elapsed. `chunk_seconds` sets how much of one device's data
    a task holds in memory and does not affect the result.
    """
    if not 0 <= max_error < 2**31 or max_pause < 1:
        raise ValueError(
            "the error cannot be negative or beyond 32 bits, nor the pause under 1"
        )
    chunk_seconds = max(chunk_seconds, max_pause)
    # Each chunk includes the first `max_pause` seconds of the next chunk as lookahead.
    epoch_seconds = F.unix_seconds("reading_time")
    chunk_ids = F.sequence(
        F.floor((epoch_seconds - max_pause) / chunk_seconds),
        F.floor(epoch_seconds / chunk_seconds),
    )
    chunked_readings = conform_to_schema(readings, READING_SCHEMA).select(
        "device_id",
        *READING_VALUE_COLUMNS,
        epoch_seconds.alias("second"),
        F.coalesce(F.col("temperature").cast("long"), F.lit(_NULL_SENTINEL)).alias(
            "value"
        ),
        F.explode(chunk_ids).alias("chunk"),
    )
    entry_points = (
        chunked_readings.select(*_CHUNK_KEY, "second", "value")
        .groupBy(*_CHUNK_KEY)
        .applyInArrow(
            lambda table: _compute_chunk_transitions(
                _build_chunk(table, chunk_seconds, max_error, max_pause), max_pause
            ),
            "device_id string, chunk long, last long, entries array<long>, exits array<long>",
        )
        .repartition("device_id")
        .sortWithinPartitions(*_CHUNK_KEY)
        .mapInArrow(
            _resolve_chunk_entries,
            "device_id string, chunk long, last long, entry long",
        )
        .withColumn("last", F.expr("max(last) OVER (PARTITION BY device_id)"))
    )
    return (
        chunked_readings.groupBy(*_CHUNK_KEY)
        .cogroup(materialize(entry_points, "entries").groupBy(*_CHUNK_KEY))
        .applyInArrow(
            lambda table, entry_point: _select_retained_readings(
                _build_chunk(table, chunk_seconds, max_error, max_pause), entry_point
            ),
            "device_id string, temperature int, latitude double, longitude double, second long,"
            " stands_for long, max_error int",
        )
        .withColumn("reading_time", F.timestamp_seconds("second"))
        .select(*READING_SCHEMA.names, "stands_for", "max_error")
    )


def _build_chunk(
    table: pa.Table, length: int, max_error: int, max_pause: int
) -> _Chunk:
    table = table.sort_by("second")
    seconds = table["second"].to_numpy()
    values = table["value"].to_numpy()
    start = table["chunk"][0].as_py() * length
    num_chunk_rows = int(np.searchsorted(seconds, start + length))
    successors = _find_successors(seconds, values, max_error, max_pause)[
        :num_chunk_rows
    ]
    return _Chunk(table, start, seconds, values, successors)


@runs_in_tasks
def _find_successors(
    seconds: np.ndarray, values: np.ndarray, max_error: int, max_pause: int
) -> np.ndarray:
    """Use binary lifting to find each reading's next retained index, assuming it is retained."""
    pause_limits = np.searchsorted(seconds, seconds + max_pause)
    range_mins, range_maxes = [values], [values]
    while (width := 1 << len(range_mins) - 1) * 2 <= min(len(values), max_pause):
        range_mins.append(np.minimum(range_mins[-1][:-width], range_mins[-1][width:]))
        range_maxes.append(
            np.maximum(range_maxes[-1][:-width], range_maxes[-1][width:])
        )
    successors = np.arange(1, len(values) + 1)
    for level in reversed(range(len(range_mins))):
        low, high = (
            bounds[level].take(successors, mode="clip")
            for bounds in (range_mins, range_maxes)
        )
        within_deadband = (values - low <= max_error) & (high - values <= max_error)
        successors += (
            within_deadband & (successors + (1 << level) <= pause_limits)
        ) * (1 << level)
    return successors


def _compute_chunk_transitions(chunk: _Chunk, max_pause: int) -> pa.Table:
    """Build a step function mapping entry times up to and including `entries[i]` to `exits[i]`."""
    table, start, seconds, _, successors = chunk
    num_chunk_rows = len(successors)
    last_retained = np.where(
        successors < num_chunk_rows, successors, np.arange(num_chunk_rows)
    )
    while (last_retained != last_retained[last_retained]).any():
        last_retained = last_retained[last_retained]

    # The entry point is within `max_pause` of the chunk start, or is the first reading after that.
    last_retained = last_retained[: np.searchsorted(seconds, start + max_pause) + 1]
    successor_times = np.append(seconds, np.iinfo(np.int64).max)[
        successors[last_retained]
    ]
    exits = np.minimum(successor_times, seconds[last_retained] + max_pause)
    step_ends = np.flatnonzero(np.append(exits[1:] != exits[:-1], num_chunk_rows > 0))
    summary = {
        "last": [seconds[num_chunk_rows - 1]],
        "entries": [seconds[step_ends]],
        "exits": [exits[step_ends]],
    }
    return pa.table({name: table[name][:1] for name in _CHUNK_KEY} | summary)


def _resolve_chunk_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve chunk entry times in order. Compression resumes at the first reading from that time."""
    current_device_id, entry_time = None, 0
    for batch in batches:
        entry_times = []
        for device_id, entries, exits in zip(
            batch["device_id"], batch["entries"], batch["exits"]
        ):
            if device_id != current_device_id:
                current_device_id = device_id
                entry_time = np.iinfo(np.int64).min
            entry_times.append(entry_time)
            step = np.searchsorted(entries.values, entry_time)
            entry_time = exits[int(step)].as_py() if step < len(exits) else entry_time
        yield batch.select([*_CHUNK_KEY, "last"]).append_column(
            "entry", pa.array(entry_times, pa.int64())
        )


def _select_retained_readings(chunk: _Chunk, entry_point: pa.Table) -> pa.Table:
    """Return the chunk's retained readings. Each covers only readings within `max_pause` of it."""
    table, _, seconds, values, successors = chunk
    index, last_index = np.searchsorted(
        seconds, [entry_point[name][0].as_py() for name in ("entry", "last")]
    )
    boundaries = [index := min(index, last_index)]
    while index < len(successors):
        index = (
            min(successors[index], last_index) if index < last_index else last_index + 1
        )
        boundaries.append(index)
    retained_indices = np.array(boundaries[:-1], np.int64)
    counts = np.diff(boundaries)
    errors = np.abs(
        values[boundaries[0] : boundaries[-1]]
        - np.repeat(values[retained_indices], counts)
    )
    max_errors = np.maximum.reduceat(errors, retained_indices - boundaries[0]).astype(
        np.int32
    )
    readings = {
        name: table[name].take(retained_indices)
        for name in ("device_id", *READING_VALUE_COLUMNS, "second")
    }
    return pa.table(readings | {"stands_for": counts, "max_error": max_errors})
