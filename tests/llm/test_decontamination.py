"""Test decontamination against brute-force greedy string tiling of every document-item pair."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from thermotide.llm import queries
from thermotide.llm.decontamination import drop_contaminated, find_contamination
from thermotide.llm.tiling import find_greedy_tiles
from thermotide.llm.words import WordSplitter


def reference_greedy_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(pattern)):
            for j in range(len(text)):
                length = 0
                while (
                    pattern[i + length] is not None
                    and pattern[i + length] == text[j + length]
                ):
                    length += 1
                if length > longest_match[2]:
                    longest_match = (i, j, length)
        i, j, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        pattern[i : i + length] = text[j : j + length] = [None] * length


def test_word_splitter_ignores_case_and_punctuation():
    splitter = WordSplitter()
    text = "Élan, ÉLAN—élan2 東京x 🙂"
    words = splitter(text)
    word_texts = [text[start:end] for start, end in zip(words.starts, words.ends)]
    assert word_texts == ["Élan", "ÉLAN", "élan2", "東", "京", "x"]
    assert words.hashes[0] == words.hashes[1] != words.hashes[2]


def test_word_splitter_is_consistent_across_chunks():
    splitter = WordSplitter()
    text = generate_text(1, 50) + "! "
    words = splitter(text)
    repeated_words = splitter(text * 3000)
    assert repeated_words.hashes.tolist() == words.hashes.tolist() * 3000
    assert (repeated_words.ends[-50:] == words.ends + 2999 * len(text)).all()


@pytest.mark.parametrize("least", [1, 2, 4])
def test_greedy_tiles_match_reference(least):
    rng = random.Random(least)
    for _ in range(150):
        pattern, text = (
            rng.choices(range(1, 4), k=rng.randint(0, 40)) for _ in range(2)
        )
        tiles = find_greedy_tiles(
            np.array(pattern, np.uint64), np.array(text, np.uint64), least
        )
        assert tiles == reference_greedy_tiling(pattern, text, least)


@pytest.mark.parametrize("min_words", [1, 8])
def test_seed_filtering_has_no_false_negatives(spark, either_join, min_words):
    rng = random.Random(5)

    def generate_random_words(num_words: int) -> str:
        return " ".join(rng.choices("abcd", k=num_words))

    items = [
        (item_id, f"a b c d a {generate_random_words(rng.randint(4, 14))}")
        for item_id in range(12)
    ]
    rows = [(doc_id, generate_random_words(rng.randint(0, 60))) for doc_id in range(60)]
    expected = []
    for doc_id, text in rows:
        matches = []
        for item_id, words in (
            (item_id, item_text.split()) for item_id, item_text in items
        ):
            covered_words = sum(
                tile[2] for tile in reference_greedy_tiling(words, text.split(), 4)
            )
            if covered_words >= max(len(words) / 2, min_words):
                matches.append((covered_words / len(words), -item_id))
        best_match = (-max(matches)[1], max(matches)[0]) if matches else (None, None)
        expected.append((doc_id, bool(matches), len(matches), *best_match))
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_documents_df(spark, items, "item_id")
    contamination_df = find_contamination(docs_df, benchmark_df, min_words=min_words)
    assert sort_rows(contamination_df.drop("tiles").collect()) == sort_rows(expected)
    assert 10 < sum(row[1] for row in expected) < 50


def test_drops_reordered_leaks_and_keeps_clean_rows(spark):
    first, second, third = (generate_text(seed, 7) for seed in (1, 2, 3))
    item_text = f"{first} {second} {third}"
    items = [
        (4, item_text),
        (2, item_text.upper()),
        (None, generate_text(4, 9)),
        (5, None),
        (6, ""),
        (7, "least"),
    ]
    contaminated_rows = [
        (
            1,
            f"{third.upper()}! {generate_text(9, 300)}\n{first.replace(' ', ', ')} and {second}",
        ),
        (2, generate_text(4, 9)),
        (2, generate_text(4, 9)),
        (None, f"{generate_text(10, 40_000)} {item_text}"),
    ]
    clean_rows = [
        (1, f"{first} {generate_text(11, 30)} {first}"),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, contaminated_rows + clean_rows)
    benchmark_df = create_documents_df(spark, items, "item_id")
    assert sort_rows(drop_contaminated(docs_df, benchmark_df).collect()) == sort_rows(
        clean_rows
    )

    row = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated AND doc_id = 1")
        .first()
    )
    assert (row.n_items, row.item_id, row.coverage) == (1, 2, 1.0)
    tile_texts = [contaminated_rows[0][1][start:end] for start, end in row.tiles]
    assert tile_texts == [third.upper(), first.replace(" ", ", "), second]


def test_common_phrase_from_short_item_is_not_flagged(spark):
    benchmark_df = create_documents_df(
        spark, [(1, "What is the capital of Velor?")], "item_id"
    )
    rows = [
        (1, "So what is the capital of a bank for?"),
        (2, "Q: what is the capital of Velor"),
    ]
    assert (
        sort_rows(
            drop_contaminated(create_documents_df(spark, rows), benchmark_df).collect()
        )
        == rows[:1]
    )


def test_document_containing_entire_benchmark_matches_all_items(spark):
    items = [(item_id, generate_text(item_id, 25)) for item_id in range(5000)]
    docs_df = create_documents_df(spark, [(1, "\n".join(text for _, text in items))])
    (row,) = find_contamination(
        docs_df, create_documents_df(spark, items, "item_id")
    ).collect()
    assert (row.n_items, row.item_id, row.coverage) == (5000, 0, 1.0)


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = drop_contaminated(
        create_documents_df(spark, make_edge_case_rows()),
        create_documents_df(spark, [], "item_id"),
    )
    assert clean_df.count() == len(make_edge_case_rows())


def test_benchmark_leaks_query_flags_contaminated_documents(spark, small_dir, supplied):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist()
    items = list(map(normalize_text, items))
    expected = {
        doc_id
        for doc_id, text in supplied
        if any(map(normalize_text(text).__contains__, items))
    }
    contaminated_rows = (
        queries.benchmark_leaks(spark, small_dir).filter("contaminated").collect()
    )
    assert {row.doc_id for row in contaminated_rows} == expected != set()
