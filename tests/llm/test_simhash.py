"""Tests for SimHash near-duplicate grouping against an all-pairs reference implementation."""

import random
import re

import pytest
import xxhash

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from thermotide.llm import bk_tree
from thermotide.llm.simhash import (
    _build_bucket_masks,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicate_groups(nodes) -> dict[int, frozenset]:
    return reference_connected_components(
        nodes, [(a, b) for a in nodes for b in nodes if hamming_distance(a, b) <= 4]
    )


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate clusters of signed 64-bit fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return [value - 2**63 for value in dict.fromkeys(fingerprints)]


def test_bk_tree_returns_exactly_the_values_within_radius():
    fingerprints = generate_clustered_fingerprints(1, 500)
    indexed = fingerprints[::2]
    probes = fingerprints[::3]
    hits = bk_tree.search(indexed, *bk_tree.build(indexed), probes, 4)
    actual = {
        (indexed[node], probes[i])
        for node, probe_indices in hits
        for i in probe_indices
    }
    assert actual == {
        (a, b) for a in indexed for b in probes if hamming_distance(a, b) <= 4
    }


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_fingerprints_four_bits_apart_share_a_bucket(fingerprints):
    masks = _build_bucket_masks(fingerprints, 4)
    rng = random.Random(2)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_sharded_edges_produce_same_components_as_all_pairs(spark, either_join):
    fingerprints = generate_clustered_fingerprints(3, 400)
    nodes_df = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = find_hamming_edges(nodes_df, 4, shard_size=8).collect()
    assert all(0 < hamming_distance(*edge) <= 4 for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_near_duplicate_groups(fingerprints)


def test_edge_count_is_linear_for_dense_fingerprint_cluster(spark):
    cluster = [1 << a | 1 << b for a in range(63) for b in range(a)]
    nodes_df = spark.createDataFrame([(value,) for value in cluster], "node long")
    edges = find_hamming_edges(nodes_df, 4, shard_size=32).collect()
    assert len(edges) < 15 * len(cluster)
    assert set(reference_connected_components(cluster, edges).values()) == {
        frozenset(cluster)
    }


def test_near_duplicate_groups_match_reference(spark, supplied):
    base = generate_text(1, 900)
    variant_rows = [
        (800 + i, f"{base} {generate_text(i, i)}".upper()) for i in range(30)
    ]
    rows = [*supplied, *variant_rows, *make_edge_case_rows()]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_near_duplicate_groups(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        member_ids = [
            doc_id for doc_id, other in doc_fingerprints if other in groups[fingerprint]
        ]
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert sort_rows(
        near_duplicate_groups(create_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)
    assert any(len(group) > 2 for group in groups.values())


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_join):
    text_a = generate_text(1, 800)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (3, text_a + " end"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    rows += [(9, None), (8, ""), (None, None), (None, "alone"), (None, "alone")]
    actual = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    expected = [
        (3, text_a + " end"),
        (7, text_b),
        (7, text_c),
        (8, ""),
        (None, "alone"),
    ]
    assert sort_rows(actual) == sort_rows(expected)
