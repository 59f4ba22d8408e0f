"""Remove long repeated substrings using a suffix array (based on Lee et al., 2022).

A window is `min_length` bytes of a text, and is removed if an identical one starts anywhere else.
Sorting a suffix for every byte would shuffle hundreds of times the corpus size. Two exact
reductions avoid that:

1. Every window has a seed, a long content-defined substring. A window whose seed occurs once is
   unique. The others are merged into candidate *passages*, and only those are processed further.
   Duplicate texts, and the repeated segments of a periodic text, are processed only once.
2. Every window has a content-defined *anchor* within its first `spacing` bytes. Identical windows
   share a *core* of `min_length - spacing + 1` bytes starting at their anchors, so only the
   suffixes at anchors are sorted. With a spacing of 1, every suffix is sorted.

Adjacent suffix array entries are then compared by core and, where the cores match, by the 128-bit
digests of the surrounding windows. Whole texts are identified by SHA-256.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.hashing import WinnowResult, winnow_texts
from thermotide.llm.rows import (
    SPANS_DDL,
    as_utf8_bytes,
    flat_map_slices,
    map_rows,
    map_slices,
)
from thermotide.llm.suffix_array import rank_suffixes
from thermotide.operators.joins import hashed_chunk, join_lookup, never_broadcast
from thermotide.scratch import materialize

MIN_LENGTH = 400
ANCHOR_SPACING = 96

_ANCHOR_NGRAM_SIZE = 8
_SUFFIX_BATCH_SIZE = 4096

Span = tuple[int, int]


class _Suffix(NamedTuple):
    """The bytes covered by one anchor's windows, beginning at offset `start` in a passage."""

    sequence: int
    start: int
    data: bytes


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, spacing: int = ANCHOR_SPACING
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed byte `spans` and remaining `kept` bytes.

    A byte is removed if it lies in a window of `min_length` UTF-8 bytes that also occurs elsewhere,
    in any row, including overlapping matches in the same row. All occurrences are removed, so
    duplicate rows remove each other. Spans are maximal and may split a multi-byte character.
    Nothing is removed from null, empty or shorter texts. `spacing` trades sort cost against
    comparison cost and never changes the result.
    """
    if min_length < 1 or spacing < 1:
        raise ValueError("the length and the spacing must be positive")
    spacing = min(spacing, max(min_length // 4, 1))
    texts = docs.select("doc_id", as_utf8_bytes("text").alias("data"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("data", 256)))

    seeded_texts = _deduplicate_texts(texts, min_length)
    passages = _find_candidate_passages(texts, seeded_texts, min_length, spacing)
    passage_spans = map_rows(
        passages.join(
            _find_unique_windows(passages, min_length, spacing), "sequence", "left"
        ),
        ["digest"],
        ["offset", F.length("data"), "unique"],
        f"spans {SPANS_DDL}",
        partial(_find_duplicate_spans, length=min_length),
    )
    exact_copy_spans = seeded_texts.selectExpr(
        "digest",
        "IF(copies > 1, array((0L AS start, bigint(size) AS end)), loops) AS spans",
    )
    removals = (
        passage_spans.unionByName(exact_copy_spans)
        .filter("size(spans) > 0")
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("spans")).alias("removals"))
    )
    return map_rows(
        join_lookup(texts, removals, ["digest"], hashed_chunk("doc_id"), "left"),
        ["doc_id", F.length("data").cast("long").alias("n_bytes")],
        ["data", "removals"],
        f"spans {SPANS_DDL}, kept binary",
        _remove_spans,
    )


def _deduplicate_texts(texts: DataFrame, length: int) -> DataFrame:
    """Return one row per distinct text of at least `length` bytes, with its `copies` and seeds."""
    seeded_texts = map_slices(
        texts.filter(F.length("data") >= length),
        ["digest", F.length("data").alias("size")],
        ["data"],
        f"seed array<long>, start array<int>, end array<int>, loops {SPANS_DDL}",
        lambda: partial(_extract_seeds, length=length),
    )
    first_aggs = [F.first(column).alias(column) for column in seeded_texts.columns[1:]]
    distinct_texts = seeded_texts.groupBy("digest").agg(
        F.count("*").alias("copies"), *first_aggs
    )
    return materialize(distinct_texts, "seeded-texts")


def _extract_seeds(data: pa.Array, length: int) -> tuple:
    """Return each text's seeds, the byte range of each seed's windows, and its internal repeats.

    Identical segments within a text are listed once, so a line repeated a million times costs no
    more than a single occurrence.
    """
    texts = _to_list(data)
    ngram_size = (length + 1) // 2
    seeds = winnow_texts(texts, ngram_size, length - ngram_size + 1)
    segments = np.column_stack(
        [seeds.owners, seeds.firsts, _ends(texts, seeds, length)]
    )

    # Identical segments share a seed, so only seeds that repeat within a text need checking.
    seed_keys = seeds.hashes.view(np.int64) ^ seeds.owners
    _, inverse, counts = np.unique(seed_keys, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[inverse] > 1)
    first_spans: dict[tuple[int, bytes], Span] = {}
    repeat_spans: list[list[Span]] = [[] for _ in texts]
    keep_mask = np.ones(len(segments), bool)
    for i, (text_idx, start, end) in zip(
        repeated, map(np.ndarray.tolist, segments[repeated])
    ):
        first_span = first_spans.setdefault(
            (text_idx, texts[text_idx][start:end]), (start, end)
        )
        if first_span != (start, end):
            repeat_spans[text_idx] += first_span, (start, end)
            keep_mask[i] = False

    text_indices, starts, ends = segments[keep_mask].T.astype(np.int32)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    columns = seeds.hashes.view(np.int64)[keep_mask], starts, ends
    return *(pa.ListArray.from_arrays(offsets, col) for col in columns), list(
        map(_merged, repeat_spans)
    )


def _ends(texts: list[bytes], ngrams: WinnowResult, length: int) -> np.ndarray:
    """Return the end offset of each selected n-gram's last window, capped at the text length."""
    ends = np.fromiter(map(len, texts), np.int64)[ngrams.owners]
    non_last = np.flatnonzero(ngrams.owners[1:] == ngrams.owners[:-1])
    ends[non_last] = np.minimum(
        ends[non_last], ngrams.firsts[non_last + 1] + length - 1
    )
    return ends


def _find_candidate_passages(
    texts: DataFrame, seeded_texts: DataFrame, length: int, spacing: int
) -> DataFrame:
    """Return the passages whose windows have repeated seeds, each with a unique `sequence` ID."""
    seeds = seeded_texts.select(
        "digest", F.inline(F.arrays_zip("seed", "start", "end"))
    )
    repeated_seeds = seeds.groupBy("seed").count().filter("count > 1").select("seed")
    candidates = (
        join_lookup(seeds, repeated_seeds, ["seed"], hashed_chunk("digest"), "semi")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    candidates = map_rows(
        candidates,
        ["digest"],
        ["spans"],
        f"spans {SPANS_DDL}",
        lambda spans: (_merged(_spans_to_tuples(spans)),),
    )
    candidate_texts = join_lookup(texts, candidates, ["digest"], hashed_chunk("doc_id"))
    passages = map_slices(
        candidate_texts.dropDuplicates(["digest"]),
        ["digest"],
        ["data", "spans"],
        "passages array<struct<offset long, data binary>>, depth int",
        lambda: partial(_slice_passages, length=length, spacing=spacing),
    ).select("digest", "depth", F.inline("passages"))
    return materialize(
        passages.withColumn("sequence", F.monotonically_increasing_id()), "passages"
    )


def _slice_passages(
    data: pa.Array, spans: pa.Array, length: int, spacing: int
) -> tuple[list, list[int]]:
    """Return each text's passages with offsets, and a sort depth sufficient for the whole slice."""
    passages = [
        [(start, text[start:end]) for start, end in _spans_to_tuples(text_spans)]
        for text, text_spans in zip(_to_list(data), spans.to_pylist())
    ]
    depth = _compute_sort_depth(
        [passage for group in passages for _, passage in group], length, spacing
    )
    return passages, [depth] * len(passages)


def _find_unique_windows(passages: DataFrame, length: int, spacing: int) -> DataFrame:
    """Return, per `sequence`, the ranges of start offsets whose windows are `unique`."""
    symbols = flat_map_slices(
        passages.select("sequence", "data"),
        "sequence long, index int, symbol binary",
        partial(_emit_symbols, length=length, spacing=spacing),
    )
    depth = passages.agg(F.max("depth")).first()[0] or 1
    ranks = (
        rank_suffixes(symbols, depth)
        .groupBy("sequence")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "rank")))["rank"].alias(
                "ranks"
            )
        )
    )
    suffixes = flat_map_slices(
        passages.join(never_broadcast(ranks), "sequence").select(
            "sequence", "data", "ranks"
        ),
        "rank long, sequence long, start int, lead int, data binary",
        partial(_emit_suffixes, length=length, spacing=spacing),
    )
    window_results = flat_map_slices(
        suffixes.orderBy("rank", "sequence", "start").drop("rank"),
        "sequence long, start int, end int, window binary, count long",
        partial(_compare_neighbours, length=length, spacing=spacing),
    )
    window_results = materialize(window_results, "window-verdicts")
    position_cols = ("sequence", "start", "end")
    unique_boundary_windows = (
        window_results.filter("window IS NOT NULL")
        .groupBy("window")
        .agg(
            F.sum("count").alias("count"),
            *(F.min(col).alias(col) for col in position_cols),
        )
        .filter("count = 1")
    )
    unique_windows = window_results.filter("window IS NULL").unionByName(
        unique_boundary_windows
    )
    ranges = F.collect_list(F.struct("start", "end")).alias("unique")
    return never_broadcast(unique_windows.groupBy("sequence").agg(ranges))


def _select_anchors(
    passages: list[bytes], length: int, spacing: int
) -> tuple[WinnowResult, int]:
    """Return the passages' anchors and the symbol width in bytes.

    A symbol is wide enough to determine the distance to the next anchor, so symbol sequences sort
    in exactly the same order as the underlying bytes.
    """
    ngram_size = min(_ANCHOR_NGRAM_SIZE, length - spacing + 1)
    return winnow_texts(passages, ngram_size, spacing), spacing + ngram_size


def _compute_sort_depth(passages: list[bytes], length: int, spacing: int) -> int:
    """Return the maximum number of symbols needed to cover any core in the passages."""
    anchors, width = _select_anchors(passages, length, spacing)
    positions = anchors.owners << 32 | anchors.positions
    last_indices = np.searchsorted(
        positions, positions + max(length - spacing + 1 - width, 0)
    )
    return int((last_indices - np.arange(len(positions))).max()) + 1


def _emit_symbols(
    sequences: pa.Array, data: pa.Array, length: int, spacing: int
) -> Iterator[tuple]:
    """Emit batches with one (sequence, index, symbol) row per anchor."""
    passages = _to_list(data)
    (passage_indices, starts, _, _), width = _select_anchors(passages, length, spacing)
    indices = np.arange(len(passage_indices)) - np.searchsorted(
        passage_indices, passage_indices
    )
    columns = sequences.to_numpy()[passage_indices], indices
    return _batch_with_bytes(
        columns, passages, np.stack([passage_indices, starts, starts + width])
    )


def _emit_suffixes(
    sequences: pa.Array, data: pa.Array, ranks: pa.Array, length: int, spacing: int
) -> Iterator[tuple]:
    """Emit batches with one (rank, sequence, start, lead, data) row per anchor that has windows.

    `data` holds the bytes of those windows from `start`; `lead` is the anchor's offset within it.
    """
    passages = _to_list(data)
    anchors, _ = _select_anchors(passages, length, spacing)
    passage_indices = anchors.owners
    starts = anchors.firsts
    ends = _ends(passages, anchors, length)
    anchor_offsets = anchors.positions - starts
    has_window = ends - starts >= length
    columns = np.stack(
        [
            ranks.flatten().to_numpy(),
            sequences.to_numpy()[passage_indices],
            starts,
            anchor_offsets,
        ]
    )
    return _batch_with_bytes(
        columns[:, has_window],
        passages,
        np.stack([passage_indices, starts, ends])[:, has_window],
    )


def _batch_with_bytes(
    columns: Iterable[np.ndarray], passages: list[bytes], segments: np.ndarray
) -> Iterator[tuple]:
    """Yield batches of `columns` plus the bytes of each (passage index, start, end) segment."""
    for batch_start in range(0, segments.shape[1], _SUFFIX_BATCH_SIZE):
        rows = slice(batch_start, batch_start + _SUFFIX_BATCH_SIZE)
        substrings = [
            passages[i][start:end] for i, start, end in zip(*segments[:, rows].tolist())
        ]
        yield *(column[rows] for column in columns), substrings


def _compare_neighbours(
    *columns: pa.Array, length: int, spacing: int
) -> Iterator[Iterable]:
    """Scan a slice of the suffix array in runs of adjacent suffixes with equal cores.

    An interior run is complete, so its unique windows are final; it has none if all its suffixes
    are duplicated. The first and last runs may continue in other slices and be arbitrarily large,
    so they emit partial counts per window digest for Spark to sum.
    """
    sequences, starts, anchor_offsets, data = map(_to_list, columns)
    core_length = length - spacing + 1
    cores = [
        suffix[offset : offset + core_length]
        for suffix, offset in zip(data, anchor_offsets)
    ]
    boundaries = [
        0,
        *(i for i in range(1, len(cores)) if cores[i] != cores[i - 1]),
        len(cores),
    ]
    unique_suffixes = {suffix for suffix, count in Counter(data).items() if count == 1}
    results = []
    for start, end in pairwise(boundaries):
        is_complete = 0 < start and end < len(data)
        if not (is_complete and unique_suffixes.isdisjoint(data[start:end])):
            run = list(
                map(_Suffix, sequences[start:end], starts[start:end], data[start:end])
            )
            results += (_emit_unique_windows if is_complete else _emit_window_counts)(
                run, length
            )
    yield zip(*results)


def _count_windows(
    run: list[_Suffix], length: int
) -> tuple[Counter, list[tuple[_Suffix, list[bytes]]]]:
    """Return a run's window counts (exact up to two) and each distinct suffix's window digests."""
    suffix_counts = Counter(suffix.data for suffix in run)
    counts, suffix_digests = Counter(), []
    for data, suffix in {suffix.data: suffix for suffix in run}.items():
        starts = range(len(data) - length + 1)
        digests = [
            xxhash.xxh3_128_digest(data[start : start + length]) for start in starts
        ]
        counts.update(digests * min(suffix_counts[data], 2))
        suffix_digests.append((suffix, digests))
    return counts, suffix_digests


def _emit_unique_windows(run: list[_Suffix], length: int) -> Iterator[tuple]:
    if len(run) == 1:
        sequence, start, data = run[0]
        yield sequence, start, start + len(data) - length + 1, None, 1
    else:
        counts, suffix_digests = _count_windows(run, length)
        for suffix, digests in suffix_digests:
            starts = [
                i
                for i, digest in enumerate(digests, suffix.start)
                if counts[digest] == 1
            ]
            for start, end in _merged((start, start + 1) for start in starts):
                yield suffix.sequence, start, end, None, 1


def _emit_window_counts(run: list[_Suffix], length: int) -> Iterator[tuple]:
    counts, suffix_digests = _count_windows(run, length)
    for suffix, digests in suffix_digests:
        for start, digest in enumerate(digests, suffix.start):
            if digest in counts:
                yield suffix.sequence, start, start + 1, digest, counts.pop(digest)


def _find_duplicate_spans(
    offset: int, size: int, unique: list[dict] | None, length: int
) -> tuple[list[Span]]:
    """Return the byte spans covered by a passage's duplicate windows, relative to the full text."""
    spans, position = [], 0
    for start, end in [*sorted(_spans_to_tuples(unique)), (size - length + 1, size)]:
        if start > position:
            spans.append((offset + position, offset + start - 1 + length))
        position = end
    return (_merged(spans),)


def _remove_spans(data: bytes, removals: list[dict] | None) -> tuple[list[Span], bytes]:
    spans = _merged(_spans_to_tuples(removals))
    boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
    return spans, b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _to_list(values: pa.Array) -> list:
    """Convert a flat array without nulls to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _spans_to_tuples(spans: list[dict] | None) -> list[Span]:
    return [(span["start"], span["end"]) for span in spans or ()]


def _merged(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
