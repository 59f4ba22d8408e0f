"""Rolling hashes and winnowing over NumPy arrays, using arithmetic modulo 2**64."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_PRECOMPUTED_POWERS = np.full(1024, _BASE, np.uint64).cumprod()
_PRECOMPUTED_INVERSE_POWERS = np.full(
    1024, pow(_BASE, -1, 1 << 64), np.uint64
).cumprod()
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Keep batches small enough for the working arrays to fit in a CPU core's cache.
_WINDOWS_AT_ONCE = 1 << 15


class WinnowResult(NamedTuple):
    """Concatenated `winnow` output for several texts; `owners` holds each n-gram's text index."""

    owners: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray


class RollingHash:
    """Karp-Rabin hashes of arbitrary slices of an integer sequence, computed from prefix sums."""

    def __init__(self, values: np.ndarray):
        self._inverses = _extend_powers(_PRECOMPUTED_INVERSE_POWERS, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * _extend_powers(_PRECOMPUTED_POWERS, len(values)),
            out=self._sums[1:],
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each half-open range [start, end)."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        # Mix the bits so that hashes of hashes are not linear in the original values.
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_BASE)
        return hashes

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of `length` values, in order."""
        count = max(len(self._sums) - length, 0)
        return self.between(slice(0, count), slice(length, length + count))


def _extend_powers(powers: np.ndarray, count: int) -> np.ndarray:
    """Return base**1 through base**count, extending the precomputed `powers` if needed."""
    if count <= len(powers):
        return powers[:count]
    block_factors = np.full(count // len(powers) + 1, powers[-1])
    block_factors[0] = 1
    return np.multiply.outer(block_factors.cumprod(), powers).ravel()[:count]


def winnow(
    values: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the minimum hash of every `window_size` consecutive n-grams, the leftmost on ties.

    Returns each selected n-gram's position, its hash, and the first window that selected it. An
    n-gram stays selected until the next one's first window. The selection depends only on the
    window's content (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    span = ngram_size + window_size - 1
    parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    last_selected = -1
    for start in range(0, len(values) - span + 1, _WINDOWS_AT_ONCE):
        hashes = RollingHash(values[start : start + _WINDOWS_AT_ONCE + span - 1]).grams(
            ngram_size
        )
        window_mins = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            window_mins = np.minimum(window_mins[:-step], window_mins[step:])
            width += step
        selected = (window_mins & _LOW_32_BITS_MASK).view(np.int64)
        first_windows = np.flatnonzero(
            selected != np.concatenate(([last_selected - start], selected[:-1]))
        )
        parts.append(
            (
                selected[first_windows] + start,
                hashes[selected[first_windows]],
                first_windows + start,
            )
        )
        last_selected = selected[-1] + start
    return tuple(map(np.concatenate, zip(*parts)))


def winnow_texts(
    texts: Sequence[bytes], ngram_size: int, window_size: int
) -> WinnowResult:
    """Winnow multiple texts in one pass, excluding windows that cross a text boundary."""
    positions, hashes, first_windows = winnow(
        np.frombuffer(b"".join(texts), np.uint8), ngram_size, window_size
    )
    sizes = np.fromiter(map(len, texts), np.int64)
    starts = sizes.cumsum() - sizes
    num_windows = sizes - (ngram_size + window_size - 2)
    first_indices = np.searchsorted(first_windows, starts, "right") - 1
    counts = np.where(
        num_windows > 0,
        np.searchsorted(first_windows, starts + num_windows) - first_indices,
        0,
    )
    text_ids = np.repeat(np.arange(len(texts)), counts)
    selected = (
        np.arange(len(text_ids)) + (first_indices - counts.cumsum() + counts)[text_ids]
    )
    first_windows = np.maximum(first_windows[selected] - starts[text_ids], 0)
    return WinnowResult(
        text_ids,
        positions[selected] - starts[text_ids],
        hashes[selected],
        first_windows,
    )
