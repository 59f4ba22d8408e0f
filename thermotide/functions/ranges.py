"""Range predicates that can be pushed down to skip data using file and page statistics."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RANGES = 16


def compute_covering_ranges(
    values: Iterable[int], most: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to `most` inclusive ranges covering all values, split at the widest gaps."""
    values = sorted(set(values))
    gaps = [(values[i] - values[i - 1], i) for i in range(1, len(values))]
    split_indices = sorted(
        i for width, i in sorted(gaps, reverse=True)[: most - 1] if width > 1
    )
    boundaries = [0, *split_indices, len(values)] if values else []
    return [
        (values[start], values[end - 1])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def in_ranges(
    column: str, ranges: Iterable[tuple[Column | int, Column | int]]
) -> Column:
    """Check whether a column's value is within any of the given inclusive ranges."""
    return reduce(
        operator.or_,
        (F.col(column).between(*bounds) for bounds in ranges),
        F.lit(False),
    )
