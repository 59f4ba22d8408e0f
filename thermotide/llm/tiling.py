"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from thermotide.llm.hashing import RollingHash


class Tile(NamedTuple):
    """A contiguous token match, given by its pattern offset, text offset and length."""

    in_pattern: int
    in_text: int
    length: int


class _MarkableSequence:
    """A token sequence that tracks which tokens already belong to a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all fully unmarked windows of `length` tokens."""
        marked_counts = np.append(0, self.marked.cumsum())
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._rolling.between(starts, starts + length)


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest unmarked match until none of at least `min_length` remains.

    Ties are broken by earliest offset in the pattern, then in the text. Each match length is found
    by binary search with rolling hashes, which stays fast even on highly repetitive sequences.
    """
    pattern_seq = _MarkableSequence(pattern)
    text_seq = _MarkableSequence(text)
    tiles: list[Tile] = []
    upper_bound = min(len(pattern), len(text)) + 1
    while (
        upper_bound > min_length
        and _find_common_hashes(pattern_seq, text_seq, min_length).size
    ):
        length = min_length
        while upper_bound - length > 1:
            middle = (length + upper_bound) // 2
            if _find_common_hashes(pattern_seq, text_seq, middle).size:
                length = middle
            else:
                upper_bound = middle
        tiles += _mark_tiles(pattern_seq, text_seq, length)
        upper_bound = length
    return tiles


def _find_common_hashes(
    pattern: _MarkableSequence, text: _MarkableSequence, length: int
) -> np.ndarray:
    """Return the hashes of unmarked text windows that also occur unmarked in the pattern."""
    pattern_hashes = np.sort(pattern.unmarked(length)[1])
    text_hashes = text.unmarked(length)[1]
    if not pattern_hashes.size:
        return pattern_hashes
    return text_hashes[
        pattern_hashes.take(np.searchsorted(pattern_hashes, text_hashes), mode="clip")
        == text_hashes
    ]


def _mark_tiles(
    pattern: _MarkableSequence, text: _MarkableSequence, length: int
) -> list[Tile]:
    """Mark all non-overlapping tiles of `length`, comparing tokens to rule out hash collisions."""
    starts, hashes = text.unmarked(length)
    is_common = np.isin(hashes, _find_common_hashes(pattern, text, length))
    text_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        starts[is_common].tolist(), hashes[is_common].tolist()
    ):
        text_starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(
        *(column.tolist() for column in pattern.unmarked(length))
    ):
        pattern_span = slice(start, start + length)
        while (
            text_starts_by_hash.get(window_hash)
            and not pattern.marked[pattern_span].any()
        ):
            text_start = text_starts_by_hash[window_hash].popleft()
            text_span = slice(text_start, text_start + length)
            if (
                not text.marked[text_span].any()
                and (pattern.tokens[pattern_span] == text.tokens[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
