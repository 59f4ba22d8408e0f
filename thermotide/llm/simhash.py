"""Near-duplicate detection using SimHash (Charikar, 2002) and sharded BK-trees."""

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm import bk_tree
from thermotide.llm.rows import as_utf8_bytes, document_key, map_rows, pack_row
from thermotide.operators.graph import connected_components
from thermotide.operators.joins import (
    hashed_chunk,
    join_lookup,
    join_materialized_lookup,
)
from thermotide.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 2048

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_COLLISIONS_PER_BUCKET = 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text with too few words forms a single shingle,
    and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and near-duplicate group's `component_id`.

    Fingerprints within Hamming distance `max_distance` share an edge, and each group is a connected
    component. Null, empty and blank texts have fingerprint zero and are matched like any other.
    `component_id` is the group's smallest ID, and is null only if all its IDs are null.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance, shard_size).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest ID, deduplicated if repeated."""
    groups = _group_near_duplicates(docs, shingle_words, max_distance, SHARD_SIZE)
    duplicate_keys = (
        groups.groupBy("key", (F.col("key") == F.col("keeper")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    duplicate_keys = materialize(duplicate_keys, "duplicates")
    keyed_docs = docs.select(document_key(), pack_row())
    deduplicated = join_materialized_lookup(
        keyed_docs, duplicate_keys, ["key"], None, "anti"
    )
    if not (canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        exact_copies = join_materialized_lookup(
            keyed_docs, canonical_keys, ["key"], None, "semi"
        )
        deduplicated = deduplicated.union(exact_copies.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper`, its group's canonical document key."""
    fingerprints = map_rows(
        docs,
        [document_key()],
        [as_utf8_bytes("text")],
        "fingerprint long",
        lambda text: (simhash(text, shingle_words),),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nulls_last = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min(nulls_last).alias("first"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-fingerprints")

    edges = find_hamming_edges(nodes.select("node"), max_distance, shard_size)
    components = materialize(connected_components(nodes, edges), "components")
    canonical_keys = (
        components.groupBy("component")
        .agg(F.min("first")["key"].alias("keeper"), F.sum("copies").alias("members"))
        .filter("members > 1")
        .select("component", "keeper")
    )
    key_lookup = join_lookup(
        components, canonical_keys, ["component"], hashed_chunk("node")
    )
    key_lookup = key_lookup.selectExpr("node AS fingerprint", "keeper")
    joined = join_lookup(
        fingerprints, key_lookup, ["fingerprint"], hashed_chunk("key"), "left"
    )
    return joined.withColumn("keeper", F.coalesce("keeper", "key"))


def find_hamming_edges(
    nodes: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same components as all pairs within `radius` bits.

    The `node` column holds distinct fingerprints. A single BK-tree prunes random fingerprints
    poorly, so they are first bucketed such that every pair within `radius` shares a bucket. Buckets
    with multiple members are split into shards of about `shard_size`, each with its own tree. The
    trees are broadcast if their measured size allows, and otherwise shuffle-joined to their probes.

    Each shard first searches its own tree, which resolves all but the oversized buckets. By then an
    oversized bucket is mostly one component, so only its other members must search all its trees.
    """
    masks = enumerate(_build_bucket_masks(nodes.count(), radius))
    buckets = [
        F.xxhash64(F.lit(table), F.col("node").bitwiseAND(mask))
        for table, mask in masks
    ]
    bucketed = nodes.select("node", F.explode(F.array(*buckets)).alias("bucket"))
    shards = _shard_buckets(
        bucketed, bucketed.groupBy("bucket").count().filter("count > 1"), shard_size
    )
    trees = map_rows(
        shards,
        ["bucket", "shard", "crowded", F.col("members").alias("values")],
        ["members"],
        "parents array<int>, edges array<tinyint>",
        bk_tree.build,
    )
    trees = materialize(trees, "trees")
    edges = _probe_trees(shards, trees, ["bucket", "shard"], radius)
    if shards.filter("crowded").isEmpty():
        return edges
    edges = materialize(edges, "links")
    remaining = _shard_outside_largest_component(
        shards.filter("crowded"), edges, shard_size
    )
    return edges.union(
        _probe_trees(
            remaining, trees.filter("crowded").drop("shard"), ["bucket"], radius
        )
    )


def _shard_buckets(
    bucketed: DataFrame, bucket_sizes: DataFrame, shard_size: int
) -> DataFrame:
    """Shard the buckets that have a `count` in `bucket_sizes`, collecting `members` per `shard`."""
    shard = F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col("count") / shard_size))
    shards = (
        join_lookup(bucketed, bucket_sizes, ["bucket"], hashed_chunk("node"))
        .groupBy(
            "bucket",
            shard.alias("shard"),
            (F.col("count") > shard_size).alias("crowded"),
        )
        .agg(F.sort_array(F.collect_list("node")).alias("members"))
    )
    return materialize(shards, "shards")


def _shard_outside_largest_component(
    shards: DataFrame, edges: DataFrame, shard_size: int
) -> DataFrame:
    """Reshard the members that are not in their bucket's largest connected component."""
    members = shards.select("bucket", F.explode("members").alias("node"))
    members = materialize(connected_components(members, edges), "crowds")
    largest = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "component"))["component"].alias("component"))
    )
    remaining = join_lookup(
        members, largest, ["bucket", "component"], hashed_chunk("node"), "anti"
    )
    return _shard_buckets(remaining, remaining.groupBy("bucket").count(), shard_size)


def _probe_trees(
    probes: DataFrame, trees: DataFrame, join_keys: list[str], radius: int
) -> DataFrame:
    """Join probe shards to trees on `join_keys` and return the edges found by searching them."""
    # Searches are expensive relative to row size, so the planner would choose too few partitions.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searches = join_materialized_lookup(
        probes.drop("crowded"), trees, join_keys, F.col("shard")
    )
    edges = map_rows(
        searches.repartition(num_partitions, "bucket", "shard", F.col("values")[0]),
        [],
        ["values", "parents", "edges", "members"],
        "links array<struct<a long, b long>>",
        partial(_find_spanning_edges, radius=radius),
    )
    return edges.select(F.inline("links"))


def _build_bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bitmasks such that any pair within `radius` bits is equal under at least one.

    With the bits split into `radius + num_key_blocks` blocks, such a pair matches on at least
    `num_key_blocks` of them (Manku, Jain and Das Sarma, 2007). Larger corpora use more key blocks
    to limit collisions between unrelated fingerprints.
    """
    if not 0 <= radius <= 16:
        raise ValueError("the distance must be from 0 to 16 bits")
    required_bits = math.log2(max(num_fingerprints / _COLLISIONS_PER_BUCKET, 1))
    num_key_blocks = 2
    while 64 * num_key_blocks / (radius + num_key_blocks) < required_bits:
        num_key_blocks += 1
    num_blocks = radius + num_key_blocks
    bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    blocks = [sum(bits[block::num_blocks]) for block in range(num_blocks)]
    return [sum(key_blocks) for key_blocks in combinations(blocks, num_key_blocks)]


def _find_spanning_edges(
    values: list[int],
    parents: list[int],
    edges: list[int],
    probes: list[int],
    radius: int,
) -> tuple[list[tuple[int, int]]]:
    """Search one BK-tree, keeping only the matches that connect two separate components."""
    spanning_edges = []
    labels = np.arange(len(probes))
    probe_indices = {value: i for i, value in enumerate(probes)}
    for node, matches in bk_tree.search(values, parents, edges, probes, radius):
        probe_idx = probe_indices.get(values[node])
        node_label = len(probes) + node if probe_idx is None else labels[probe_idx]
        while (matches := matches[labels[matches] != node_label]).size:
            spanning_edges.append((values[node], probes[matches[0]]))
            labels[labels == labels[matches[0]]] = node_label
    return (spanning_edges,)
