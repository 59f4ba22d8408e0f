"""Language identification by selecting the PPM model that gives a text the shortest code length."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.llm import ppm
from thermotide.llm.rows import (
    Columns,
    limit_arrow_batch_size,
    map_slices,
    pack_row_without_text,
    split_batches,
    as_text,
    unpack_row_with_text,
)
from thermotide.operators.joins import hashed_chunk, join_lookup
from thermotide.scratch import materialize

UNDETERMINED = "und"
DEFAULT_ORDER = 4
MAX_GRAMS = 2_000_000
MIN_SCORE = 0.5

_MAX_BUFFERED_COUNTS = 1 << 20
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModels:
    """An immutable table of `lang`, `order`, `gram` and `count` that can be saved as Parquet.

    Pruned models also have a `pruned` column: the weight removed from each n-gram's context.
    """

    counts: pa.Table

    @property
    def languages(self) -> list[str]:
        return sorted(self.counts["lang"].unique().to_pylist())


def train_languages(
    labelled_docs: DataFrame, order: int = DEFAULT_ORDER, max_grams: int = MAX_GRAMS
) -> LanguageModels:
    """Train a PPM model per non-null `lang` on the full `text`, with contexts up to `order` bytes.

    Texts are lowercased, and each run of non-letter ASCII characters is replaced with one space.
    Rows are not deduplicated. The models must fit in each task's memory, so if there are more than
    `max_grams` n-grams, those least frequent within their language are pruned and encoded through
    escapes instead. Every context keeps its original total count and number of distinct bytes.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {ppm.MAX_ORDER}")
    limit_arrow_batch_size(labelled_docs.sparkSession)
    max_order_counts = (
        labelled_docs.filter(F.col("lang").isNotNull())
        .select(
            F.col("lang").cast("string").alias("lang"), as_text("text").alias("text")
        )
        .mapInArrow(
            partial(_count_grams, order=order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    counts = (
        max_order_counts.select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("order")
        )
        .groupBy(
            "lang",
            "order",
            F.expr("gram & (shiftleft(256L, 8 * order) - 1)").alias("gram"),
        )
        .agg(F.sum("count").alias("count"))
    )
    return LanguageModels(
        _prune_grams(materialize(counts, "gram-counts"), max_grams).toArrow()
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's `doc_id` with the best model's `lang_pred`, `score` and `bits_per_byte`.

    `score` is the predicted language's posterior probability among the trained languages. Ties are
    broken alphabetically. If a text is null or has no letters, or no languages were trained, the
    result is `und` with score 0 and null `bits_per_byte`.
    """
    return _predict_languages(
        docs.select("doc_id", as_text("text").alias("text")), ["doc_id"], models
    )


def keep_identified(
    docs: DataFrame, models: LanguageModels, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose best model scores at least `min_score` and uses under 8 bits per byte.

    With no trained languages, texts cannot be scored, so only those without letters are dropped.
    """
    if not models.languages:
        return docs.filter(as_text("text").rlike(r"\p{L}"))
    is_identified = (F.col("score") >= min_score) & (F.col("bits_per_byte") < 8)
    rows = docs.select(pack_row_without_text(), as_text("text").alias("text"))
    return unpack_row_with_text(
        _predict_languages(rows, rows.columns, models).filter(is_identified)
    )


def normalized(text: str) -> bytes:
    """Normalize a text into model input bytes. Return empty bytes if it has no letters."""
    if not any(map(str.isalpha, text)):
        return b""
    data = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTERS_ONLY), np.uint8
    )
    is_letter = data != ord(" ")
    return data[1:][is_letter[1:] | is_letter[:-1]].tobytes()


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's highest-order n-grams, pre-aggregating them in a bounded buffer."""
    buffer: list[pa.Table] = []
    for batch in split_batches(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            for grams in ppm.iter_ngram_blocks(list(map(normalized, texts)), order):
                counts = pc.value_counts(grams)
                columns = [pa.repeat(lang, len(counts)), *counts.flatten()]
                buffer.append(pa.table(columns, names=["lang", "gram", "count"]))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by(
        ["lang", "gram"], use_threads=False
    )
    return grouped.aggregate([("count", "sum")]).rename_columns(
        ["lang", "gram", "count"]
    )


def _prune_grams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep at most `max_grams` n-grams, ranked by relative frequency within their language.

    A suffix is at least as frequent as its n-gram, so the suffixes of retained n-grams are kept.
    """
    if counts.count() <= max_grams:
        return counts
    totals = (
        counts.filter("order = 0").groupBy("lang").agg(F.sum("count").alias("size"))
    )
    rarity = F.floor(16 * F.log2(F.col("size") / F.col("count")))
    binned = join_lookup(counts, totals, ["lang"], hashed_chunk("gram"))
    binned = binned.withColumn("rarity", rarity)
    # Safe to collect: 16 bins per doubling of a 64-bit count gives at most about 1,000 rows.
    bins, bin_counts = np.array(sorted(binned.groupBy("rarity").count().collect())).T
    rarity_cutoff = int(bins[bin_counts.cumsum() > max_grams][0])
    is_retained = F.col("rarity") < rarity_cutoff
    # Window partitions stay small: a context has at most 256 n-grams, however frequent it is.
    context_window = Window.partitionBy("lang", "order", F.shiftright("gram", 8))
    pruned_weight = F.sum(F.when(is_retained, 0).otherwise(F.col("count") + 1)).over(
        context_window
    )
    return (
        binned.withColumn("pruned", pruned_weight)
        .filter(is_retained)
        .select(*counts.columns, "pruned")
    )


def _predict_languages(
    docs: DataFrame, keep: Columns, models: LanguageModels
) -> DataFrame:
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(models.counts)
    languages = models.languages
    column_names = [
        c
        for c in ("order", "gram", "count", "pruned")
        if c in models.counts.column_names
    ]

    def make_classifier() -> Callable:
        trees = {}
        for lang in languages:
            lang_counts = broadcast_counts.value.filter(
                pc.equal(broadcast_counts.value["lang"], lang)
            )
            columns = lang_counts.select(column_names).columns
            trees[lang] = ppm.build_context_tree(
                *(column.to_numpy() for column in columns)
            )
        return partial(_classify_texts, trees)

    output_schema = "lang_pred string, score double, bits_per_byte double"
    return map_slices(docs, keep, ["text"], output_schema, make_classifier)


def _classify_texts(
    trees: dict[str, list[ppm.ContextTreeLevel]], texts: pa.Array
) -> Iterator[tuple]:
    data = list(map(normalized, texts.to_pylist()))
    languages = list(trees)
    results = [(UNDETERMINED, 0.0, None)] * len(data)
    for row, bits in enumerate(
        _compute_code_lengths(list(trees.values()), data) if trees else ()
    ):
        if data[row]:
            score = 1 / np.exp2(bits.min() - bits).sum()
            results[row] = (
                languages[bits.argmin()],
                score,
                bits.min() / len(data[row]),
            )
    return zip(*results)


def _compute_code_lengths(
    trees: list[list[ppm.ContextTreeLevel]], texts: list[bytes]
) -> np.ndarray:
    """Return a matrix of code lengths in bits, with one row per text and one column per tree."""
    bits = np.zeros((len(texts), len(trees)))
    ends = np.cumsum(list(map(len, texts)))
    for block in ppm.iter_ngram_blocks(texts, max(map(len, trees)) - 1):
        # N-grams repeat often, so compute the code length of each distinct one only once.
        grams = pa.array(block).dictionary_encode()
        distinct = grams.dictionary.to_numpy()
        indices = grams.indices.to_numpy().astype(np.intp)
        offsets = np.append(0, ends.clip(0, len(block)))
        rows = np.flatnonzero(np.diff(offsets))
        for column, tree in enumerate(trees):
            code_lengths = ppm.compute_code_lengths(tree, distinct).take(indices)
            bits[rows, column] += np.add.reduceat(code_lengths, offsets[rows])
        ends -= len(block)
    return bits
