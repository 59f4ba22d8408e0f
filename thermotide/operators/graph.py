"""Graph algorithms whose iteration count is logarithmic in the longest path length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from thermotide.functions.shipping import runs_in_tasks
from thermotide.operators.joins import (
    hashed_chunk,
    join_lookup,
    join_materialized_lookup,
)
from thermotide.schemas import build_struct
from thermotide.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column holding a representative `node` of each connected component.

    `edges` has columns `a` and `b`. Each iteration merges every node into the connected node with
    the lowest hash, contracting the graph by a constant factor regardless of topology (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The merges are then
    applied in reverse order to propagate labels back to the original nodes.
    """
    merges = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_compute_merges(edges, seed=len(merges)), "merges")
        merges.append(mapping)
        for endpoint, other in ("ab", "ba"):
            edges = join_materialized_lookup(
                edges,
                mapping.toDF(endpoint, "component"),
                [endpoint],
                hashed_chunk(other),
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _deduplicate_edges(edges)

    labels = nodes.withColumn("component", F.col("node"))
    if not merges:
        return labels
    combined_mapping = merges.pop()
    while merges:
        combined_mapping = _relabel_components(merges.pop(), combined_mapping)
    return _relabel_components(labels, combined_mapping)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "edges")


def _compute_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single Arrow batch of edges.

    Direct neighbours are always considered. Sorting colocates adjacent edges in the same batch, so
    an iteration usually covers many hops.
    """
    node_type = edges.schema["a"].dataType
    root_schema = build_struct(node=node_type, rank=LongType(), leader=node_type)
    endpoint_exprs = [
        f"({endpoint} AS node, to_json(array({endpoint})) AS name, xxhash64({seed}, {endpoint}) AS rank)"
        for endpoint in "ab"
    ]
    return (
        edges.orderBy("a", "b")
        .selectExpr(f"array({', '.join(endpoint_exprs)}) AS ends")
        .mapInArrow(lambda batches: map(_find_local_roots, batches), root_schema)
        .groupBy("node")
        .agg(F.min(F.struct("rank", "leader"))["leader"].alias("component"))
    )


@runs_in_tasks
def _find_local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find on a batch of edges, rooting each component at its lowest-hash node."""
    nodes, names, ranks = edges["ends"].flatten().flatten()
    node_ids = names.dictionary_encode().indices.to_numpy()
    first_indices = np.unique(node_ids, return_index=True)[1]
    rank_order = np.argsort(ranks.to_numpy()[first_indices])
    a, b = np.argsort(rank_order)[node_ids].reshape(-1, 2).T

    parent = np.arange(len(first_indices))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]

    node_indices = first_indices[rank_order]
    return pa.record_batch(
        {
            "node": nodes.take(node_indices),
            "rank": ranks.take(node_indices[parent]),
            "leader": nodes.take(node_indices[parent]),
        }
    )


def _relabel_components(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    lookup = mapping.selectExpr("node AS component", "component AS merged")
    return (
        join_lookup(labels, lookup, ["component"], hashed_chunk("node"), "left")
        .withColumn("component", F.coalesce("merged", "component"))
        .select(*labels.columns)
    )


def find_roots(forest: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest, using pointer jumping.

    `forest` holds each node's `parent`, which is null for roots. Each iteration points every
    unresolved node at its ancestor's ancestor, doubling the distance covered.
    """
    paths = forest.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "IF(parent IS NULL, 0, 1) AS depth",
        "parent IS NULL AS finished",
    )
    paths = materialize(paths, "paths")
    while not paths.filter("NOT finished").isEmpty():
        ancestors = paths.selectExpr(
            "node AS root", "struct(root, depth, finished) AS onward"
        )
        extended_paths = join_materialized_lookup(
            paths.filter("NOT finished"), ancestors, ["root"], hashed_chunk("node")
        ).selectExpr(
            "node", "onward.root", "depth + onward.depth AS depth", "onward.finished"
        )
        paths = materialize(
            paths.filter("finished").unionByName(extended_paths), "paths"
        )
    return paths.drop("finished")
