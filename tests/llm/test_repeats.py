"""Tests for the distributed suffix array and repeat removal against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from thermotide.llm import hashing, queries
from thermotide.llm.repeats import remove_repeats
from thermotide.llm.sorting import rank_by_key
from thermotide.llm.suffix_array import rank_suffixes


def reference_repeat_removal(rows, length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(data: bytes) -> list[int]:
        return [
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        ]

    counts = Counter(
        window_hash for _, data in encoded_docs for window_hash in hash_windows(data)
    )
    results = []
    for doc_id, data in encoded_docs:
        repeat_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for flag, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if flag
        ]
        retained_bytes = bytes(
            byte for byte, flag in zip(data, repeat_mask) if not flag
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return sort_rows(results)


def run_repeat_removal(spark, rows, *args) -> list[tuple]:
    results = remove_repeats(create_documents_df(spark, rows), *args).collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.spans)), row.kept) for row in results
    )


@pytest.fixture
def scattered(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 23)


def test_winnowing_selects_minimum_hash_per_window(monkeypatch):
    monkeypatch.setattr(hashing, "_WINDOWS_AT_ONCE", 37)
    values = np.array(random.Random(1).choices(range(2), k=500), np.uint8)
    hashes = hashing.RollingHash(values).grams(3) >> np.uint64(32)
    min_positions = [
        i + int(hashes[i : i + 11].argmin()) for i in range(len(hashes) - 10)
    ]
    positions, _, first_windows = hashing.winnow(values, 3, 11)
    assert positions.tolist() == sorted(set(min_positions))
    assert first_windows.tolist() == [
        min_positions.index(position) for position in positions
    ]


@pytest.mark.parametrize(
    "sizes", [[], [0, 12], [5, 13, 0, 14, 12, 3000, 40_000, 13, 2]]
)
def test_batch_winnowing_matches_per_text_winnowing(sizes):
    rng = random.Random(3)
    texts = [bytes(rng.choices(range(2), k=size)) for size in sizes]
    expected = [
        (text_index, *fingerprint)
        for text_index, text in enumerate(texts)
        for fingerprint in zip(*hashing.winnow(np.frombuffer(text, np.uint8), 3, 11))
    ]
    assert list(zip(*hashing.winnow_texts(texts, 3, 11))) == expected


def test_rolling_hash_is_position_independent():
    hashes = hashing.RollingHash(np.tile(np.arange(7, dtype=np.uint8), 1000)).grams(5)
    assert (hashes[7:] == hashes[:-7]).all() and len(set(hashes)) == 7


def test_key_spanning_range_partitions_gets_single_rank(spark, scattered, configure):
    configure("spark.sql.shuffle.partitions", 8)
    keys = [1, 2, *[5] * 200, 7, 7, 9]
    keys_df = spark.createDataFrame(list(enumerate(keys)), "place long, key long")
    ranks_df, all_distinct = rank_by_key(keys_df, ["key"], ["place"])
    assert sorted(ranks_df.collect()) == [
        (i, keys.index(key)) for i, key in enumerate(keys)
    ]
    assert not all_distinct


def test_suffix_ranks_match_sorted_order(spark, scattered):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=length)) for length in range(27)]
    texts += ["mississippi", "mississippi", "a" * 27, "ab" * 13]
    rows = [
        (seq_id, *indexed_char)
        for seq_id, text in enumerate(texts)
        for indexed_char in enumerate(text)
    ]
    symbols_df = spark.createDataFrame(rows, "sequence long, index int, symbol string")
    ranks = rank_suffixes(symbols_df, 27).collect()
    ranked_suffixes = sorted(
        (texts[seq_id][index:], rank) for seq_id, index, rank in ranks
    )
    suffixes = [suffix for suffix, _ in ranked_suffixes]
    assert len(ranked_suffixes) == len(rows)
    assert all(suffixes[rank] == suffix for suffix, rank in ranked_suffixes)


@pytest.mark.parametrize("length, spacing", [(9, 1), (24, 6)])
def test_overlapping_repeats_match_reference(spark, scattered, length, spacing):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("abé", k=rng.randint(2, 12))) for _ in range(8)]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 25))) for doc_id in range(70)
    ]
    assert run_repeat_removal(spark, rows, length, spacing) == reference_repeat_removal(
        rows, length
    )


def test_handles_length_threshold_overlaps_and_edge_case_rows(spark, either_join):
    shared = generate_text(1, 200)[:400]
    below_threshold = generate_text(2, 200)[:399]
    base = generate_text(3, 400)
    rows = [
        (doc_id, f"{generate_text(doc_id, doc_id % 9)}{shared}{doc_id}")
        for doc_id in range(10, 70)
    ]
    rows += [
        (1, f"<{below_threshold}>"),
        (2, f"[{below_threshold}]"),
        (3, shared),
        (4, "z" * 401),
    ]
    rows += [
        (5, "y" * 400),
        (6, "abc" * 400),
        (7, f"{base[:900]}é{base[900:]}"),
        (8, base),
    ]
    rows += [(70, base[1500:1750]), (71, base[1750:2000]), *make_edge_case_rows()]
    assert run_repeat_removal(spark, rows) == reference_repeat_removal(rows, 400)


def test_repeated_substrings_query_matches_reference(spark, small_dir, supplied):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_repeat_removal(
            supplied, 400
        )
    ]
    assert sort_rows(
        queries.repeated_substrings(spark, small_dir).collect()
    ) == sort_rows(expected)
