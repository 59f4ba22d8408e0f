"""Test invertible Bloom lookup table (IBLT) fingerprints against exact set differences."""

import random

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_paragraphs,
    generate_text,
)
from thermotide.llm import iblt
from thermotide.llm.fingerprints import (
    DEFAULT_IBLT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
    paragraph_digests,
)


def reference_paragraph_diff(old_text: str | None, new_text: str | None) -> tuple:
    old_digests, new_digests = (
        {digest.hex() for digest in paragraph_digests(text or "")}
        for text in (old_text, new_text)
    )
    jaccard_similarity = (
        len(old_digests & new_digests) / len(old_digests | new_digests)
        if old_digests | new_digests
        else 1.0
    )
    return (
        sorted(old_digests - new_digests),
        sorted(new_digests - old_digests),
        jaccard_similarity,
    )


def test_iblt_decoding_returns_exact_difference_or_none():
    rng, decode_succeeded = random.Random(1), []
    for num_removed in range(60):
        common, removed, added = (
            [rng.randbytes(8) for _ in range(n)] for n in (500, num_removed, 3)
        )
        old_sketch = iblt.from_base64(
            iblt.to_base64(iblt.build_sketch(common + removed, DEFAULT_IBLT_CELLS))
        )
        difference = iblt.decode_difference(
            old_sketch, iblt.build_sketch(added + common, DEFAULT_IBLT_CELLS)
        )
        assert iblt.size(old_sketch) == 500 + num_removed
        assert difference is None or list(map(sorted, difference)) == [
            sorted(removed),
            sorted(added),
        ]
        decode_succeeded.append(difference is not None)
    assert sum(decode_succeeded[:20]) >= 18 and not any(decode_succeeded[50:])


def test_keeps_duplicate_paragraphs_and_splits_long_ones_into_sentences():
    assert list(paragraph_digests(" a \n\nb\r\na").values()) == ["a", "b", "a"]
    sentences = [f"{generate_text(seed, 30)}." for seed in range(4)]
    assert list(paragraph_digests(" ".join(sentences)).values()) == sentences


def test_compare_versions_retries_with_larger_sketches_until_decoded(spark):
    paragraphs = generate_paragraphs(1, 3000)
    texts = [
        "\n".join(paragraphs),
        "a\na\na",
        *(text for _, text in make_edge_case_rows()),
    ]
    versions = [
        "\n".join([*paragraphs[2:], "new"]),
        "\n".join(generate_paragraphs(2, 400)),
        "a",
        "",
        None,
    ]
    rows = [(doc_id, text, versions) for doc_id, text in enumerate(texts)] + [
        (None, "a", None)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, versions array<string>"
    )
    changes_by_id = {
        row.doc_id: row.changes for row in compare_versions(docs_df).collect()
    }
    assert changes_by_id.pop(None) == []
    for doc_id, text in enumerate(texts):
        assert [change[1:4] for change in changes_by_id[doc_id]] == [
            reference_paragraph_diff(text, version) for version in versions
        ]
    assert (
        changes_by_id[0][0].cells == DEFAULT_IBLT_CELLS
        and changes_by_id[0][1].cells > 3400
    )


def test_recovers_small_diffs_from_stored_fingerprints(spark):
    paragraphs = generate_paragraphs(3, 500)
    texts = [
        "\n".join(paragraphs),
        "\n".join(["new", *reversed(paragraphs[1:])]),
        "other",
        None,
        "",
    ]
    fingerprints = (
        fingerprint_documents(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    fingerprints = [row.fingerprint for row in fingerprints]
    assert len(set(map(len, fingerprints))) == 1 and fingerprints[3] == fingerprints[4]

    pairs = [
        (0, fingerprints[0], fingerprints[1]),
        (1, fingerprints[0], fingerprints[2]),
        (2, fingerprints[0], None),
    ]
    pairs = spark.createDataFrame(pairs, "doc_id long, old string, new string")
    small_diff, large_diff, null_diff = (
        compare_fingerprints(pairs, "old", "new").orderBy("doc_id").collect()
    )
    assert small_diff[1:4] == reference_paragraph_diff(*texts[:2])
    assert large_diff.likeness is None and null_diff.likeness is None
