"""Detect documents that contain benchmark test items, including partial and reordered matches."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.hashing import RollingHash
from thermotide.llm.rows import (
    SPANS_DDL,
    document_key,
    map_rows,
    map_slices,
    vectorize_row_function,
    as_text,
    pack_row,
)
from thermotide.llm.tiling import find_greedy_tiles
from thermotide.llm.words import WordSplitter
from thermotide.operators.joins import hashed_chunk, join_lookup
from thermotide.scratch import materialize

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5
MIN_WORDS = 8

_ITEMS_PER_BATCH = 4096
_BLOOM_BITS_PER_SEED = 512
_MAX_BLOOM_BITS = 1 << 28


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its matched item count (`n_items`).

    `benchmark` must have `item_id` and `text` columns. A document matches an item if greedy string
    tiling, with tiles of at least `min_tile_words` words, covers at least `min_coverage` of the
    item's words. Case and punctuation are ignored. The result also describes the item with the
    highest coverage: its `item_id` (the smallest on ties), its `coverage` and its `tiles` as code
    point spans in the document. All three are null for a clean document.

    Half of a short question may be just a common phrase, so the tiles must also cover at least
    `min_words` words, or the whole item if it is shorter.

    Items with the same word sequence are deduplicated, keeping the smallest id. Texts that are
    null, empty or shorter than a tile never match.
    """
    matches = _find_contamination(
        docs, benchmark, min_tile_words, min_coverage, min_words
    )
    best = F.min(
        F.struct(
            -F.col("coverage"), F.isnull("item_id"), "item_id", "coverage", "tiles"
        )
    )
    summary = matches.groupBy("key").agg(
        F.count("*").alias("n_items"), best.alias("best")
    )
    return join_lookup(
        docs.select(document_key()), summary, ["key"], None, "left"
    ).selectExpr(
        "key.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    matches = _find_contamination(
        docs, benchmark, min_tile_words, min_coverage, min_words
    )
    rows = docs.select(document_key(), pack_row())
    return join_lookup(
        rows, matches.select("key").distinct(), ["key"], None, "anti"
    ).select("row.*")


def _find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tile: int,
    min_coverage: float,
    min_words: int,
) -> DataFrame:
    """Return one row per matching pair of document `key` and benchmark item."""
    if tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile needs a word, and the coverage must be above 0 and at most 1"
        )
    items = _deduplicate_items(benchmark, tile)
    pairs = _candidates(
        docs, _build_seed_index(items, tile, min_coverage), tile, min_coverage
    )
    # A document may contain an entire benchmark, so process its candidate items in batches.
    batch_id = F.pmod(F.xxhash64("item"), items.count() // _ITEMS_PER_BATCH + 1)
    batches = (
        join_lookup(pairs, items.drop("seeds"), ["item"], hashed_chunk("key"))
        .groupBy("key", batch_id)
        .agg(F.collect_list(F.struct("item", "item_id", "words")).alias("items"))
        .select("key", "items")
    )
    texts = docs.select(document_key(), as_text("text").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    fields = (
        f"item long, item_id {id_type}, covered int, coverage double, tiles {SPANS_DDL}"
    )
    tiled = map_slices(
        join_lookup(texts, batches, ["key"], None),
        ["key"],
        ["items", "text"],
        f"tiled array<struct<{fields}>>",
        lambda: vectorize_row_function(
            partial(_compute_tile_coverage, split=WordSplitter(), tile=tile)
        ),
    ).select("key", F.inline("tiled"))
    has_enough_words = (F.col("covered") >= min_words) | (F.col("coverage") == 1)
    return tiled.filter(
        has_enough_words & (F.col("coverage") >= min_coverage)
    ).dropDuplicates(["key", "item"])


def _deduplicate_items(benchmark: DataFrame, tile: int) -> DataFrame:
    """Return each distinct `words` sequence with an `item` id and its `seeds` (n-gram hashes)."""

    def hash_item(text: str, split: WordSplitter) -> tuple[np.ndarray, np.ndarray]:
        word_hashes = split(text).hashes
        return word_hashes.view(np.int64), RollingHash(word_hashes).grams(tile).view(
            np.int64
        )

    items = map_slices(
        benchmark,
        ["item_id"],
        [as_text("text")],
        "words array<long>, seeds array<long>",
        lambda: vectorize_row_function(partial(hash_item, split=WordSplitter())),
    )
    items = items.groupBy("words", "seeds").agg(F.min("item_id").alias("item_id"))
    return materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )


def _build_seed_index(items: DataFrame, tile: int, min_coverage: float) -> DataFrame:
    """Build an inverted index from `seed` to `item` for candidate generation.

    A phrase shared by many items would join all of them to every document that uses it. To limit
    this fan-out, each item omits its most frequent seeds and assumes their words are covered, as
    long as that coverage stays below the threshold. Any matching document must therefore still
    contain one of the item's remaining seeds.

    `granted` is the number of words assumed covered, and `reach` is the number of additional words
    that the seed can cover.
    """
    occurrences = items.select("item", F.posexplode("seeds").alias("position", "seed"))
    shared_seeds = occurrences.groupBy("seed").count().filter("count > 1")
    by_count_desc = F.sort_array(
        F.collect_list(F.struct("count", "position")), asc=False
    )
    shared_seeds = (
        join_lookup(occurrences, shared_seeds, ["seed"], hashed_chunk("item"))
        .groupBy("item")
        .agg(by_count_desc["position"].alias("shared"))
    )

    def prune_seeds(
        seeds: list[int], shared_positions: list[int] | None
    ) -> tuple[int, list[tuple[int, int]]]:
        length = len(seeds) + tile - 1
        assumed_covered: set[int] = set()
        for start in shared_positions or ():
            new_positions = set(range(start, start + tile)) - assumed_covered
            if (len(assumed_covered) + len(new_positions)) / length < min_coverage:
                assumed_covered |= new_positions
        gains = (
            len(set(range(start, start + tile)) - assumed_covered)
            for start in range(len(seeds))
        )
        return len(assumed_covered), [
            (seed, gain) for seed, gain in zip(seeds, gains) if gain
        ]

    index = map_rows(
        items.join(shared_seeds, "item", "left"),
        ["item", F.size("words").alias("length")],
        ["seeds", "shared"],
        "granted int, entries array<struct<seed long, reach int>>",
        prune_seeds,
    )
    index = index.select("item", "length", "granted", F.inline("entries"))
    index = index.groupBy("seed", "item", "length", "granted").agg(
        F.sum("reach").alias("reach")
    )
    return materialize(index, "seed-index")


def _candidates(
    docs: DataFrame, index: DataFrame, tile: int, min_coverage: float
) -> DataFrame:
    """Return the document-item pairs that share enough seeds to possibly reach `min_coverage`."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))

    def make_seed_extractor() -> Callable:
        split, bits = WordSplitter(), bloom_filter.value

        def extract_candidate_seeds(text: str) -> tuple[np.ndarray]:
            seeds = RollingHash(split(text).hashes).grams(tile).view(np.int64)
            return (
                np.unique(
                    seeds[bits[seeds >> 6 & len(bits) - 1] >> (seeds & 63) & 1 == 1]
                ),
            )

        return vectorize_row_function(extract_candidate_seeds)

    seeds = map_slices(
        docs,
        [document_key()],
        [as_text("text")],
        "seeds array<long>",
        make_seed_extractor,
    )
    seeds = materialize(seeds.select("key", F.explode("seeds").alias("seed")), "seeds")
    return (
        join_lookup(seeds, index, ["seed"], hashed_chunk("key"))
        .groupBy("key", "item", "length", "granted")
        .agg(F.sum("reach").alias("reach"))
        .filter((F.col("granted") + F.col("reach")) / F.col("length") >= min_coverage)
        .select("key", "item")
    )


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a Bloom filter (at most 32 MB) to drop most unindexed seeds before the join."""
    target_bits = max(index.count(), 1) * _BLOOM_BITS_PER_SEED
    bits = np.zeros(min(1 << target_bits.bit_length(), _MAX_BLOOM_BITS) // 64, np.int64)
    bitmasks = (
        index.groupBy(F.shiftright("seed", 6).bitwiseAND(len(bits) - 1).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bits[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bits


def _compute_tile_coverage(
    items: list[dict], text: str, split: WordSplitter, tile: int
) -> tuple[list[tuple]]:
    """Compute each item's coverage and tiles, using only the text spans that match its seeds."""
    words = split(text)
    seeds = RollingHash(words.hashes).grams(tile)
    order = np.argsort(seeds)
    seeds = seeds[order]
    results = []
    for item in items:
        pattern = np.array(item["words"], np.int64).view(np.uint64)
        item_seeds = np.unique(RollingHash(pattern).grams(tile))
        hits = map(
            slice,
            np.searchsorted(seeds, item_seeds),
            np.searchsorted(seeds, item_seeds, "right"),
        )
        positions = np.unique(
            np.concatenate([order[hit] for hit in hits])[:, None] + np.arange(tile)
        )
        # Separate the spans with a sentinel that is not in the item, so no tile crosses a gap.
        positions = np.insert(positions, np.flatnonzero(np.diff(positions) > 1) + 1, -1)
        sentinel = np.setdiff1d(np.arange(len(pattern) + 1, dtype=np.uint64), pattern)[
            0
        ]
        tiles = find_greedy_tiles(
            pattern, np.where(positions < 0, sentinel, words.hashes[positions]), tile
        )
        spans = [
            (words.starts[positions[i]], words.ends[positions[i + n - 1]])
            for _, i, n in tiles
        ]
        covered = sum(match.length for match in tiles)
        coverage = covered / len(pattern)
        results.append(
            (item["item"], item["item_id"], covered, coverage, sorted(spans))
        )
    return (results,)
