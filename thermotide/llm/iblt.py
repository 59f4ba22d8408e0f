"""Invertible Bloom lookup tables (IBLTs) of 64-bit digests (Goodrich and Mitzenmacher, 2011).

Each digest is added to one cell in each of three subtables. A cell is a single 128-bit sum that
packs, from high to low bits, the digests (64 bits), their checksums (32) and their count (32).
"""

import base64
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import xxhash

_NUM_SUBTABLES = 3
_CELL_BYTES = 16
_CELL_MASK = (1 << 128) - 1
_WORD_MASK = (1 << 32) - 1


class SetDifference(NamedTuple):
    """Digests found only in the old table (`removed`) or only in the new table (`added`)."""

    removed: list[bytes]
    added: list[bytes]


def build_sketch(digests: Iterable[bytes], cells: int) -> list[int]:
    """Build an IBLT from distinct digests. It can decode about two differences per three cells."""
    if cells < _NUM_SUBTABLES or cells % _NUM_SUBTABLES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {_NUM_SUBTABLES}"
        )
    table = [0] * cells
    for digest in digests:
        entry, indices = _hash_to_cells(digest, cells // _NUM_SUBTABLES)
        for index in indices:
            table[index] += entry
    return table


def size(table: Sequence[int]) -> int:
    """Return the number of digests in the table."""
    return (sum(table) & _WORD_MASK) // _NUM_SUBTABLES


def decode_difference(old: Sequence[int], new: Sequence[int]) -> SetDifference | None:
    """Decode the difference between two equal-sized tables, or return None if they are too small.

    Subtracting the tables cancels common digests. The rest are recovered by peeling: a pure cell
    holds a single digest, and removing that digest from its other cells may make those pure too.
    """
    cells = [
        (old_cell - new_cell) & _CELL_MASK
        for old_cell, new_cell in zip(old, new, strict=True)
    ]
    diff = SetDifference([], [])
    pending = [index for index, cell in enumerate(cells) if cell]
    while pending and len(diff.removed) + len(diff.added) <= len(cells):
        cell = cells[pending.pop()]
        if cell & _WORD_MASK == 1:
            candidate, side = cell, diff.removed
        elif cell & _WORD_MASK == _WORD_MASK:
            candidate, side = -cell & _CELL_MASK, diff.added
        else:
            continue
        digest = (candidate >> 64).to_bytes(8, "big")
        entry, indices = _hash_to_cells(digest, len(cells) // _NUM_SUBTABLES)
        if entry == candidate:
            side.append(digest)
            for index in indices:
                cells[index] = (cells[index] - cell) & _CELL_MASK
            pending += indices
    return None if any(cells) else diff


def to_base64(table: Sequence[int]) -> str:
    """Serialize a table to a Base64 string."""
    cells = [(cell & _CELL_MASK).to_bytes(_CELL_BYTES, "big") for cell in table]
    return base64.b64encode(b"".join(cells)).decode()


def from_base64(encoded: str) -> list[int]:
    """Deserialize a table encoded by `to_base64`."""
    data = base64.b64decode(encoded)
    starts = range(0, len(data), _CELL_BYTES)
    return [
        int.from_bytes(data[start : start + _CELL_BYTES], "big") for start in starts
    ]


def _hash_to_cells(digest: bytes, width: int) -> tuple[int, tuple[int, int, int]]:
    """Return a digest's packed entry and cell indices. Each table size uses its own hash seed."""
    bits = xxhash.xxh3_128_intdigest(digest, width)
    entry = int.from_bytes(digest, "big") << 64 | (bits & _WORD_MASK) << 32 | 1
    first = (bits >> 32) % width
    second = (bits >> 64) % width
    third = (bits >> 96) % width
    return entry, (first, width + second, 2 * width + third)
