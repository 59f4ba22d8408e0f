"""Byte-level prediction by partial matching (PPM) with static counts.

Implements method C with exclusion (Cleary and Witten, 1984; Moffat, 1990). Each n-gram packs a
context of `order` bytes and the next byte into one integer, with the last byte least significant.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

MAX_ORDER = 6

_GRAMS_AT_ONCE = 1 << 20


class ContextTreeLevel(NamedTuple):
    """The context tree nodes at one depth. A node's parent is its context minus the oldest byte."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # The number of distinct bytes seen after each context, plus the counts of pruned n-grams.
    escapes: np.ndarray
    # Total count of the unpruned bytes in the parent context, which is excluded after an escape.
    excluded: np.ndarray


def iter_ngram_blocks(texts: Sequence[bytes], order: int) -> Iterator[np.ndarray]:
    """Yield blocks of n-grams, one n-gram per input byte. Each text is left-padded with spaces."""
    padding = b" " * order
    data = np.frombuffer(padding + padding.join(texts), np.uint8)
    padding_ends = np.cumsum([len(text) + order for text in texts[:-1]], dtype=np.int64)
    text_mask = np.ones(len(data) - order, bool)
    text_mask[padding_ends[:, None] - np.arange(1, order + 1)] = False
    for start in range(0, len(text_mask), _GRAMS_AT_ONCE):
        block_mask = text_mask[start : start + _GRAMS_AT_ONCE]
        ngrams = np.zeros(len(block_mask), np.int64)
        for offset in range(start, start + order + 1):
            ngrams <<= 8
            ngrams |= data[offset : offset + len(ngrams)]
        yield ngrams[block_mask]


def build_context_tree(
    orders: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray,
    pruned_counts: np.ndarray | None = None,
) -> list[ContextTreeLevel]:
    """Build the tree levels, root first, from n-gram counts. All n-gram suffixes must be present.

    For each n-gram, `pruned_counts` holds the total count pruned from its context, plus one per
    pruned n-gram. This is added to the escape count to preserve the context's original weight.
    """
    tree: list[ContextTreeLevel] = []
    for order in np.unique(orders).tolist():
        indices = np.flatnonzero(orders == order)
        indices = indices[np.argsort(ngrams[indices])]
        contexts, starts, escapes = np.unique(
            ngrams[indices] >> 8, return_index=True, return_counts=True
        )
        if pruned_counts is not None:
            escapes = escapes + pruned_counts[indices[starts]]
        if tree:
            parent_counts = tree[-1].counts[
                np.searchsorted(tree[-1].grams, _last_bytes(ngrams[indices], order))
            ]
        else:
            parent_counts = np.ones(len(indices), np.int64)
        totals = np.add.reduceat(counts[indices], starts)
        excluded = np.add.reduceat(parent_counts, starts)
        tree.append(
            ContextTreeLevel(
                ngrams[indices], counts[indices], contexts, totals, escapes, excluded
            )
        )
    return tree


def compute_code_lengths(
    tree: Sequence[ContextTreeLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Compute the code length in bits of each n-gram's last byte given its context.

    A byte is encoded in the longest context where it was observed, after an escape from each longer
    known context. Escaping the root falls back to a uniform distribution over non-excluded bytes.
    """
    bits = np.zeros(len(ngrams))
    excluded = np.zeros(len(ngrams), np.int64)
    pending_mask = np.ones(len(ngrams), bool)
    for order, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(pending_mask)
        context_idx, context_found = _search_sorted(
            level.contexts, _last_bytes(ngrams[rows] >> 8, order)
        )
        rows = rows[context_found]
        context_idx = context_idx[context_found]
        ngram_idx, ngram_found = _search_sorted(
            level.grams, _last_bytes(ngrams[rows], order + 1)
        )
        symbol_counts = np.where(
            ngram_found, level.counts[ngram_idx], level.escapes[context_idx]
        )
        bits[rows] += np.log2(
            (level.totals[context_idx] - excluded[rows] + level.escapes[context_idx])
            / symbol_counts
        )
        excluded[rows] = level.excluded[context_idx]
        pending_mask[rows[ngram_found]] = False
    bits[pending_mask] += np.log2(256 - excluded[pending_mask])
    return bits


def _last_bytes(packed: np.ndarray, length: int) -> np.ndarray:
    return packed & (1 << 8 * length) - 1


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions, sorted_values[positions] == targets
