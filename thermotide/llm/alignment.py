"""Banded local sequence alignment (Smith and Waterman, 1981; Chao et al., 1992)."""

from collections.abc import Sequence
from typing import NamedTuple

MATCH, MISMATCH, GAP = 3, -1, -1


class Alignment(NamedTuple):
    """An alignment score and the (pattern index, text index) pairs of matching tokens."""

    score: int
    pairs: list[tuple[int, int]]


def banded_alignment(
    pattern: Sequence, text: Sequence, diagonal: int, band: int
) -> Alignment:
    """Find the best local alignment with `pattern[i]` within `band` of `text[i + diagonal]`."""
    # Each cell stores its score and a linked list of matched pairs, avoiding a traceback matrix.
    empty_cell = (0, None)
    best_cell = empty_cell
    prev_row = [empty_cell] * (2 * band + 2)
    for i, token in enumerate(pattern):
        row = [empty_cell] * len(prev_row)
        band_start = i + diagonal - band
        for offset in range(
            max(-band_start, 0), min(2 * band + 1, len(text) - band_start)
        ):
            score, pairs = prev_row[offset]
            if token == text[band_start + offset]:
                score = score + MATCH
                pairs = (i, band_start + offset, pairs)
            else:
                score += MISMATCH
            for prev_score, prev_pairs in (prev_row[offset + 1], row[offset - 1]):
                if prev_score + GAP > score:
                    score, pairs = prev_score + GAP, prev_pairs
            if score > 0:
                row[offset] = (score, pairs)
                if score > best_cell[0]:
                    best_cell = row[offset]
        prev_row = row

    score, node = best_cell
    matched_pairs = []
    while node:
        i, j, node = node
        matched_pairs.append((i, j))
    return Alignment(score, matched_pairs[::-1])
