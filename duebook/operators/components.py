"""Connected components of a graph given as a table of edges."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.sources.scratch import RollingTable, materialize

# Maximum Arrow batches of edges a task holds in memory at once, regardless of partition size.
_BATCHES_PER_BLOCK = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``src``, ``dst``) to its ``component``, ignoring self-loops.

    Node ids are strings, binary or integers, and a component's id is that of an arbitrary member.
    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): nodes merge into connected nodes
    with a lower hash, and the edges are relabelled. Each iteration removes a constant fraction of
    the nodes on average, so even long chains take a logarithmic number of iterations. Each step is
    materialized, so Spark can broadcast it if small and otherwise split skewed join partitions.
    """
    mappings: list[DataFrame] = []
    with RollingTable() as table:
        remaining = table.replace(_deduplicate_edges(edges))
        while not remaining.isEmpty():
            mapping = materialize(_find_merge_targets(remaining, seed=len(mappings)))
            relabelled = _relabel_nodes(
                _relabel_nodes(remaining, "src", mapping), "dst", mapping
            )
            remaining = table.replace(_deduplicate_edges(relabelled))
            mappings.append(mapping)

    if not mappings:
        return edges.select("src", "dst").limit(0).toDF("node", "component")
    # Later iterations produce smaller mappings, so compose them in reverse order.
    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = _relabel_nodes(previous_mapping, "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single block of edges.

    The target's hash is no higher than that of any direct neighbour, and a high-degree node emits
    only one candidate row per block.
    """

    # Nested so that it is serialized with the task and executors need not import this package.
    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
            endpoints = block["ends"].flatten().dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = block["hashes"].flatten()
            hash_order = np.argsort(hashes)
            pairs = np.argsort(hash_order)[endpoints.indices].reshape(-1, 2)

            # Nodes are now numbered in hash order. Run union-find, attaching higher roots to lower
            # ones until both endpoints of every edge share a root.
            parent = np.arange(len(hash_order))
            while np.diff(roots := parent[pairs]).any():
                np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
                while (parent != parent[parent]).any():
                    parent = parent[parent]

            nodes = endpoints.dictionary.take(hash_order)
            candidates = {
                "node": nodes,
                "target": nodes.take(parent),
                "hash": hashes[hash_order][parent],
            }
            yield pa.record_batch(candidates)

    hashes = F.array(
        *(F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("src", "dst"))
    )
    hashed = edges.select(F.array("src", "dst").alias("ends"), hashes.alias("hashes"))
    node_type = dict(edges.dtypes)["src"]
    candidates = hashed.mapInArrow(
        find_candidates, f"node {node_type}, target {node_type}, hash bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("target", "hash").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their component ids, keeping unmapped ids as is."""
    joined = df.join(mapping.toDF(column, "_renamed"), column, "left")
    return joined.withColumn(column, F.coalesce("_renamed", column)).select(*df.columns)
