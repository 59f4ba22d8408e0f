"""Fixed-size document fingerprints for identifying which paragraphs changed between versions."""

import re
from collections import Counter
from functools import partial
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame

from thermotide.llm import iblt
from thermotide.llm.rows import Columns, map_rows, as_text

DEFAULT_IBLT_CELLS = 48

# A paragraph is one line. Long lines are split at the first sentence boundary after 160 characters,
# so that a single edit does not mark an entire text without line breaks as changed.
_PARAGRAPH_PATTERN = re.compile(r".{160}.*?(?:[.!?](?=\s)|[。！？])|.+")

_DIFF_SCHEMA = "removed array<string>, added array<string>, likeness double, cells int"


class ParagraphDiff(NamedTuple):
    """Hex digests of removed and added paragraphs, Jaccard similarity, and the IBLT size used."""

    removed: list[str]
    added: list[str]
    likeness: float
    cells: int


def paragraph_digests(text: str) -> dict[bytes, str]:
    """Return the trimmed, non-blank paragraphs keyed by digest. Duplicates get distinct digests."""
    occurrences: Counter[str] = Counter()
    digests = {}
    for paragraph in filter(None, map(str.strip, _PARAGRAPH_PATTERN.findall(text))):
        digests[xxhash.xxh3_64_digest(paragraph.encode(), occurrences[paragraph])] = (
            paragraph
        )
        occurrences[paragraph] += 1
    return digests


def fingerprint_documents(
    docs: DataFrame, cells: int = DEFAULT_IBLT_CELLS
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, a Base64-encoded IBLT of its paragraph digests.

    Paragraph order is ignored. Null, empty and blank texts all produce the empty table.
    """

    def compute_fingerprint(text: str) -> tuple[str]:
        return (iblt.to_base64(iblt.build_sketch(paragraph_digests(text), cells)),)

    return map_rows(
        docs, ["doc_id"], [as_text("text")], "fingerprint string", compute_fingerprint
    )


def compare_fingerprints(
    pairs: DataFrame, old_col: str, new_col: str, keep: Columns = ("doc_id",)
) -> DataFrame:
    """Diff two fingerprint columns into `removed` and `added` digests, without needing the texts.

    `likeness` is the Jaccard similarity of the paragraphs, or 1 if neither side has any. The
    results are null if either fingerprint is null, their sizes differ or the difference is too
    large to decode at that size. Use `compare_versions` for those cases.
    """

    def compare(before: str | None, after: str | None) -> tuple:
        comparable = before and after and len(before) == len(after)
        diff = comparable and _diff_sketches(
            iblt.from_base64(before), iblt.from_base64(after)
        )
        return diff or (None,) * len(ParagraphDiff._fields)

    return map_rows(pairs, keep, [old_col, new_col], _DIFF_SCHEMA, compare)


def compare_versions(
    docs: DataFrame,
    versions: str = "versions",
    cells: int = DEFAULT_IBLT_CELLS,
    keep: Columns = ("doc_id",),
) -> DataFrame:
    """Compute the `fingerprint` of each `text` and diff it against each element of `versions`.

    Each entry in `changes` has that version's `fingerprint` and the `compare_fingerprints` fields.
    If decoding fails, both tables are rebuilt at twice the size until it succeeds, so a diff is
    always returned. A null version is treated as empty text, and a null array as an empty array.
    """
    output_schema = (
        f"fingerprint string, changes array<struct<fingerprint string, {_DIFF_SCHEMA}>>"
    )
    compare = partial(_diff_versions, cells=cells)
    return map_rows(docs, keep, [as_text("text"), versions], output_schema, compare)


def _diff_versions(
    text: str, versions: list[str | None] | None, cells: int
) -> tuple[str, list[tuple]]:
    old_digests = paragraph_digests(text)
    old_sketch = iblt.build_sketch(old_digests, cells)
    changes = []
    for version in versions or ():
        new_digests = paragraph_digests(version or "")
        new_sketch = iblt.build_sketch(new_digests, cells)
        diff = _diff_sketches(old_sketch, new_sketch)
        num_cells = cells
        while diff is None:
            num_cells *= 2
            diff = _diff_sketches(
                iblt.build_sketch(old_digests, num_cells),
                iblt.build_sketch(new_digests, num_cells),
            )
        changes.append((iblt.to_base64(new_sketch), *diff))
    return iblt.to_base64(old_sketch), changes


def _diff_sketches(
    old_sketch: list[int], new_sketch: list[int]
) -> ParagraphDiff | None:
    difference = iblt.decode_difference(old_sketch, new_sketch)
    if difference is None:
        return None
    removed, added = (sorted(map(bytes.hex, digests)) for digests in difference)
    union_size = iblt.size(old_sketch) + len(added)
    similarity = (
        (union_size - len(removed) - len(added)) / union_size if union_size else 1.0
    )
    return ParagraphDiff(removed, added, similarity, len(old_sketch))
