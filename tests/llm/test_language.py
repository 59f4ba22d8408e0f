"""Test PPM code lengths against a reference coder, and language identification on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from thermotide.llm import ppm, queries
from thermotide.llm.language import (
    identify_languages,
    keep_identified,
    normalized,
    train_languages,
)

OTHER_SYLLABLES = "zü brö äck pf quy wy xö jä".split()
TRAINING_ROWS = [
    ("aa", generate_text(1, 400)),
    ("aa", generate_text(2, 300)),
    ("bb", generate_text(3, 500, OTHER_SYLLABLES)),
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def reference_code_length(
    training_samples: list[bytes], text: bytes, order: int
) -> float:
    counts = defaultdict(Counter)
    for sample in training_samples:
        padded = b" " * order + sample
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                counts[padded[pos - length : pos]][padded[pos]] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_probability, excluded = 1.0, set()
        for start in range(order + 1):
            if symbol_counts := counts.get(context[start:]):
                total = sum(
                    n for symbol, n in symbol_counts.items() if symbol not in excluded
                ) + len(symbol_counts)
                if byte in symbol_counts:
                    return escape_probability * symbol_counts[byte] / total
                escape_probability *= len(symbol_counts) / total
                excluded |= set(symbol_counts)
        return escape_probability / (256 - len(excluded))

    padded = b" " * order + text
    positions = range(order, len(padded))
    return -sum(
        math.log2(compute_probability(padded[pos - order : pos], padded[pos]))
        for pos in positions
    )


@pytest.fixture(scope="module")
def models(spark):
    ignored_rows = [
        (None, generate_text(4, 100, ["qq", "zz"])),
        ("aa", None),
        ("cc", "123"),
        ("bb", ""),
    ]
    return train_languages(create_labelled_df(spark, TRAINING_ROWS + ignored_rows))


@pytest.mark.parametrize("block", [101, 10**6])
def test_code_lengths_match_reference(spark, models, monkeypatch, block):
    monkeypatch.setattr(ppm, "_GRAMS_AT_ONCE", block)
    rows = [
        (0, generate_text(7, 50)),
        (1, generate_text(8, 9, OTHER_SYLLABLES)),
        (2, "Ka zü"),
        *make_edge_case_rows(2000),
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, enumerate(text for _, text in rows)), models
    )
    for (_, text), row in zip(
        rows, predictions_df.orderBy("doc_id").collect(), strict=True
    ):
        if not (text_bytes := normalized(text or "")):
            assert row[1:] == ("und", 0.0, None)
            continue
        bits_by_lang = {
            lang: reference_code_length(
                [
                    normalized(sample)
                    for label, sample in TRAINING_ROWS
                    if label == lang
                ],
                text_bytes,
                4,
            )
            for lang in ("aa", "bb")
        }
        best_lang = min(bits_by_lang, key=bits_by_lang.get)
        score = 1 / sum(
            2 ** (bits_by_lang[best_lang] - bits) for bits in bits_by_lang.values()
        )
        assert row[1:] == (
            best_lang,
            pytest.approx(score),
            pytest.approx(bits_by_lang[best_lang] / len(text_bytes)),
        )


@pytest.mark.parametrize("max_grams", [300, 10**6])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_grams):
    counts = train_languages(
        create_labelled_df(spark, TRAINING_ROWS[:2]), max_grams=max_grams
    ).counts
    assert 100 < len(counts) <= max_grams
    tree = ppm.build_context_tree(
        *(counts[name].to_numpy() for name in ("order", "gram", "count"))
    )
    for context in (b"kalo", b" ren", b"xxka", b"????"):
        ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert np.exp2(-ppm.compute_code_lengths(tree, ngrams)).sum() == pytest.approx(
            1
        )


def test_pruning_reassigns_dropped_counts_to_escape_symbol(spark):
    training_df = create_labelled_df(spark, [("aa", "a" * 20 + "b" * 10 + "ccd")])
    models = train_languages(training_df, order=0, max_grams=2)
    # Of the 34 bytes (5 distinct), "ccd" and the trailing space are pruned into the escape count.
    expected_bits = -math.log2(20 / 39 * 10 / 39 * (4 + 5) / 39 / 254)
    prediction = identify_languages(
        create_documents_df(spark, [(1, "ab")]), models
    ).first()
    assert prediction.bits_per_byte == pytest.approx(expected_bits / 3)


def test_pruning_preserves_code_lengths_of_retained_ngrams(spark):
    def build_tree(max_grams: int) -> list[ppm.ContextTreeLevel]:
        counts = train_languages(
            create_labelled_df(spark, TRAINING_ROWS[:2]), max_grams=max_grams
        ).counts
        return ppm.build_context_tree(
            *(column.to_numpy() for column in counts.drop_columns("lang").columns)
        )

    full_tree = build_tree(10**6)
    pruned_tree = build_tree(600)
    retained_ngrams = pruned_tree[4].grams
    assert 0 < len(retained_ngrams) < len(full_tree[4].grams)
    assert ppm.compute_code_lengths(pruned_tree, retained_ngrams) == pytest.approx(
        ppm.compute_code_lengths(full_tree, retained_ngrams)
    )
    for context in full_tree[4].contexts:
        ngrams = (context << 8) + np.arange(256)
        assert np.exp2(
            -ppm.compute_code_lengths(pruned_tree, ngrams)
        ).sum() == pytest.approx(1)


def test_breaks_language_ties_alphabetically(spark):
    identical_models = train_languages(
        create_labelled_df(spark, [("zz", "same text"), ("yy", "same text")])
    )
    assert identify_languages(
        create_documents_df(spark, [(1, "text")]), identical_models
    ).first()[1:3] == ("yy", 0.5)


def test_drops_texts_without_letters_or_in_unknown_languages(spark, models):
    known_rows = [
        (1, generate_text(5, 30)),
        (1, generate_text(5, 30)),
        (None, generate_text(6, 3, OTHER_SYLLABLES)),
    ]
    unknown_rows = [(2, None), (3, ""), (4, "12 34"), (5, "東京都に行く")]
    identified_df = keep_identified(
        create_documents_df(spark, known_rows + unknown_rows), models
    )
    assert sort_rows(identified_df.collect()) == sort_rows(known_rows)


def test_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_models = train_languages(create_labelled_df(spark, [(None, "text")]))
    docs_df = create_documents_df(spark, [(1, "text"), (2, "42")])
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_models).collect()
    } == {"und"}
    assert sort_rows(keep_identified(docs_df, empty_models).collect()) == [(1, "text")]


def test_held_out_accuracy(spark, medium_dir):
    labels_df = queries.load(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        queries.predicted_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.97


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(40)]
    )
    docs_df = docs_df.withColumn("lang", queries.is_held_out().cast("string"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert {(row.held_out, row.lang_pred) for row in predictions} == {
        (True, "false"),
        (False, "false"),
    }
