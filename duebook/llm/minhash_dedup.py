"""Cluster near-duplicate texts using banded DartMinHash signatures and exact weighted Jaccard.

Identical texts collapse into one node. Nodes that match in a band share a bucket, and the node with
the most collisions is the bucket's pivot. All buckets of a pivot form one candidate group, so a
text is shuffled about once rather than once per band. Every pair in a group is either compared
exactly or already known to be connected, and tasks return spanning trees, never pairs.

A large group is split into blocks. First each block is compared with itself and the pivot, which
resolves a cluster of true duplicates in linear time. Only the unmatched nodes left outside that
cluster are then compared with the other blocks. If there are many, as when unrelated texts share
long boilerplate, an exact prefix filter first separates those that can't be linked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.dart_minhash import Regions, compute_signatures
from duebook.llm.support.arrays import (
    mark_duplicates,
    lengths_to_bounds,
    find_component_roots,
    mix64,
    lengths_to_parent_indices,
    get_run_bounds,
    mark_run_starts,
)
from duebook.llm.support.fetching import fetch_documents
from duebook.llm.support.rows import unwrap_columns, wrap_columns
from duebook.llm.support.skew import SaltedGroups, replicate_to_tiles
from duebook.llm.support.tasks import (
    make_arrow_udf,
    map_batches,
    map_groups,
    shuffles_released,
)
from duebook.llm.support.texts import (
    DOCUMENT_KEY,
    as_bytes,
    as_text,
    iter_block_slices,
    content_digest,
    document_key,
    to_flat_bytes,
)
from duebook.operators.components import connected_components
from duebook.sources.scratch import materialize, temporary_table

_SHINGLE_BLOCK_BYTES = 1 << 20
_MAX_TEXTS_PER_BLOCK = 512
_COLUMNS_PER_PRODUCT = 2048
# Each block of unmatched nodes costs one more copy of its group; the prefix filter costs about ten.
_MAX_UNMATCHED_BLOCKS = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    A shingle's weight is its count raised to ``weight_exponent``: 1 compares multisets and 0 sets.
    With the default bands, the false negative rate is 2 in 10,000 at a similarity of 0.8 and one
    in a million at 0.85. ``block_bytes`` limits how much text a task compares at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weight_exponent: float = 1.0
    bands: int = 36
    rows_per_band: int = 7
    block_bytes: int = 2 << 20
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.weight_exponent <= 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the exponent in [0, 1]"
            )
        if (
            min(self.shingle_words, self.bands, self.rows_per_band, self.block_bytes)
            < 1
        ):
            raise ValueError("shingles, bands and blocks can't be empty")

    def regions(self, texts: pa.Array) -> Regions:
        """Return the weighted shingles of the texts."""
        return Regions.of(texts, self.shingle_words, self.weight_exponent)


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each document.

    A cluster is a set of documents connected by near-duplicate links. Its ``class_id`` is its
    lowest doc_id, and that document is kept; null ids sort last, and the text digest breaks ties.
    Case and ASCII punctuation are ignored. Texts without words, such as null and empty ones, are
    linked only to identical texts. Duplicate rows get the same result. Other columns are dropped.
    """
    return _assign_duplicate_clusters(docs, similarity).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return exactly one row per cluster from :func:`cluster_near_duplicates`, with all columns."""
    representatives = _assign_duplicate_clusters(docs, similarity).filter("kept")
    keys_to_keep = representatives.select(*document_key(F.col("doc_id"), F.col("node")))
    keyed_docs = wrap_columns(
        docs, *document_key(F.col("doc_id"), content_digest(as_bytes()))
    )
    row_num = F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("id"))
    ranked_docs = keyed_docs.join(keys_to_keep, DOCUMENT_KEY, "left_semi").withColumn(
        "copy", row_num
    )
    return unwrap_columns(ranked_docs.filter(F.col("copy") == 1))


def _assign_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", content_digest(as_bytes()).alias("node"), as_text().alias("text")
    )
    band_keys_fn = partial(_compute_band_keys, similarity=similarity)
    buckets = make_arrow_udf(
        spark, band_keys_fn, "array<bigint>", _SHINGLE_BLOCK_BYTES
    )("text")
    load = F.greatest(
        F.octet_length("text") / similarity.block_bytes, F.lit(1 / _MAX_TEXTS_PER_BLOCK)
    )
    with shuffles_released(spark):
        sketched_texts = texts.withColumns(
            {"load": F.least(load, F.lit(0.5)), "buckets": buckets}
        )
        sketches = materialize(sketched_texts.drop("text"))
        components = materialize(_find_components(sketches, texts, similarity))

    # This struct's sort order determines which document represents a cluster.
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    by_node = SaltedGroups(
        sketches.select("doc_id", "node"), ["node"], spread_by=["doc_id"]
    )
    nodes = by_node.agg(F.min(rank).alias("rank"), F.count("*").alias("copies"))
    nodes = nodes.join(components, "node", "left").withColumnRenamed(
        "salts", "copy_salts"
    )
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    clusters = SaltedGroups(nodes, ["component"], spread_by=["node"])
    representatives = clusters.agg(
        F.min("rank").alias("leader"), F.sum("copies").alias("class_size")
    )
    return by_node.join(
        clusters.join(representatives).withColumnRenamed("copy_salts", "salts")
    ).withColumns({"class_id": F.col("leader.doc_id"), "kept": rank == F.col("leader")})


def _compute_band_keys(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return one bucket key per band for each text that has words."""
    regions = similarity.regions(texts)
    has_words = np.diff(regions.bounds) > 0
    signatures = compute_signatures(
        regions, similarity.bands * similarity.rows_per_band, similarity.seed
    )
    keys = (
        mix64(signatures[has_words]).reshape(-1, similarity.rows_per_band).sum(axis=1)
    )
    return pa.ListArray.from_arrays(
        lengths_to_bounds(has_words * similarity.bands), keys.view(np.int64)
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is linked to another."""
    members = _build_candidate_groups(sketches)
    key = document_key(F.col("doc_id"), F.col("node"))
    member_docs = fetch_documents(texts.select(*key, "text"), members.select(*key))

    with temporary_table(
        member_docs.selectExpr("fingerprint AS node", "text")
    ) as candidates:
        groups = SaltedGroups(members, ["pivot"], spread_by=["node"])
        block_assignments = groups.join(
            groups.agg(F.ceil(F.sum("load")).alias("blocks"))
        )
        block_assignments = materialize(
            block_assignments.withColumn("block", _assign_block(F.col("blocks")))
        )
        with_pivot = F.explode(F.array("node", "pivot")).alias("node")
        tile_assignments = block_assignments.select(
            "pivot", "block", with_pivot
        ).distinct()
        components = connected_components(
            _find_links(tile_assignments, candidates, similarity)
        )

        split_groups = block_assignments.filter(F.col("blocks") > 1).selectExpr(
            "pivot AS circle", "node", "load"
        )
        if split_groups.isEmpty():
            return components
        components = materialize(components)
        unresolved = _find_unresolved_groups(split_groups, components)
        is_oversized = F.col("strays") > _MAX_UNMATCHED_BLOCKS
        if not (oversized := unresolved.filter(is_oversized)).isEmpty():
            prefix_groups = _regroup_by_prefix(oversized, candidates, similarity)
            unresolved = unresolved.filter(~is_oversized).unionByName(
                _find_unresolved_groups(prefix_groups, components)
            )
        extra_links = _find_links(_stray_seats(unresolved), candidates, similarity)
        return connected_components(extra_links.union(components))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return a row for each ``pivot`` and each ``node`` in its buckets, including the pivot."""
    by_node = sketches.groupBy("node")
    bucket = F.explode("buckets").alias("bucket")
    assignments = by_node.agg(F.first("buckets").alias("buckets")).select(
        "node", bucket
    )
    buckets = SaltedGroups(assignments, ["bucket"], spread_by=["node"])
    collisions = buckets.join(
        buckets.agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    collision_aggs = F.sum("size").alias("meetings"), F.collect_list("bucket").alias(
        "buckets"
    )
    node_stats = by_node.agg(
        F.min("doc_id").alias("doc_id"), F.min("load").alias("load")
    )

    with temporary_table(
        collisions.groupBy("node").agg(*collision_aggs).join(node_stats, "node")
    ) as candidates:
        bucket_members = candidates.select("node", "doc_id", "load", "meetings", bucket)
        buckets = SaltedGroups(bucket_members, ["bucket"], spread_by=["node"])
        pivots = buckets.agg(F.max(F.struct("meetings", "node"))["node"].alias("pivot"))
        # Decimal sums are order-independent, so a retried task produces the same blocks.
        load = F.col("load").cast("decimal(7, 6)")
        return materialize(
            buckets.join(pivots).select("pivot", "node", "doc_id", load).distinct()
        )


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of each candidate group (``circle``) that spans multiple components.

    ``stray`` flags unmatched nodes, those outside the group's largest component. ``strays`` and
    ``settled`` are the block counts for unmatched and matched nodes respectively.
    """
    labeled = members.join(components, "node", "left")
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    with temporary_table(labeled) as labeled:
        component_loads = labeled.groupBy("circle", "component").agg(
            F.sum("load").alias("load")
        )
        group_stats = component_loads.groupBy("circle").agg(
            F.max(F.struct("load", "component"))["component"].alias("home"),
            F.ceil(F.max("load")).cast("bigint").alias("settled"),
            F.ceil(F.sum("load") - F.max("load")).cast("bigint").alias("strays"),
        )
        groups = SaltedGroups(labeled, ["circle"], spread_by=["node"])
        unresolved = groups.join(
            groups.agg().join(group_stats.filter("strays > 0"), "circle")
        )
        return materialize(
            unresolved.withColumn("stray", F.col("component") != F.col("home"))
        )


def _stray_seats(unresolved: DataFrame) -> DataFrame:
    """Assign tiles so each unmatched node is compared with all other members of its group."""
    is_unmatched = F.col("stray")
    unmatched_blocks = F.col("strays")
    matched_blocks = F.col("settled")
    block = F.when(is_unmatched, _assign_block(unmatched_blocks)).otherwise(
        unmatched_blocks + _assign_block(matched_blocks)
    )
    blocks_to_compare = F.when(
        is_unmatched, unmatched_blocks + matched_blocks
    ).otherwise(unmatched_blocks)
    return replicate_to_tiles(unresolved.withColumn("block", block), blocks_to_compare)[
        "circle", "low", "high", "node"
    ]


def _regroup_by_prefix(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup nodes with a prefix filter so that any pair meeting the threshold shares a group.

    With shingles ordered from rare to common, such a pair shares a shingle within the first
    ``1 - threshold`` of each text's weight (Chaudhuri, Ganti and Kaushik, 2006). The groups are the
    connected components over these prefixes, and a text with enough unique shingles is in none.
    """
    nodes = members.select("node", "load").distinct()
    exploded = map_batches(
        texts.join(nodes, "node", "left_semi"),
        partial(_explode_regions, similarity=similarity),
        "node binary, region bigint, share double",
    )
    with temporary_table(exploded) as regions:
        by_region = SaltedGroups(regions, ["region"], spread_by=["node"])
        shared_regions = by_region.join(
            by_region.agg(F.count("*").alias("texts")).filter("texts > 1")
        )
        suffix_window = Window.partitionBy("node").orderBy(F.desc("texts"), "region")
        suffix_weights = shared_regions.withColumn(
            "rest", F.sum("share").over(suffix_window)
        )
        prefixes = suffix_weights.filter(F.col("rest") >= similarity.threshold - 1e-9)
        edges = prefixes.selectExpr("node AS src", "unhex(hex(region)) AS dst")
        prefix_groups = connected_components(edges)
    # The extra byte avoids a key collision with a pivot group identified by the same node.
    return nodes.join(prefix_groups, "node").selectExpr(
        "component || X'00' AS circle", "node", "load"
    )


def _explode_regions(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[dict]:
    for block_slice in iter_block_slices(batch["text"], _SHINGLE_BLOCK_BYTES):
        regions = similarity.regions(batch["text"][block_slice])
        text_indices = regions.owners
        normalized_weights = (
            regions.heights / np.bincount(text_indices, regions.heights)[text_indices]
        )
        nodes = batch["node"][block_slice].take(text_indices)
        yield {
            "node": nodes,
            "region": regions.keys.view(np.int64),
            "share": normalized_weights,
        }


def _find_links(
    tile_assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each tile's spanning forest edges. Tiles are keyed by all columns except ``node``."""
    tile = F.xxhash64(
        *(name for name in tile_assignments.columns if name != "node")
    ).alias("tile")
    tiled_texts = tile_assignments.select(tile, "node").join(texts, "node")
    compare = partial(_find_links_in_tiles, similarity=similarity)
    return map_groups(
        tiled_texts, ["tile"], compare, "src binary, dst binary", balanced=True
    )


def _find_links_in_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, similarity: SimilarityConfig
) -> Iterator[dict]:
    roots = np.arange(len(batch))
    chunk_bounds = get_run_bounds(
        mark_run_starts(
            to_flat_bytes(batch["text"])[1][tiles[:-1]] // _SHINGLE_BLOCK_BYTES
        )
    )
    for first, last in pairwise(chunk_bounds):
        regions = similarity.regions(batch["text"][tiles[first] : tiles[last]])
        for start, end in pairwise(tiles[first : last + 1]):
            bounds = regions.bounds[start - tiles[first] : end - tiles[first] + 1]
            adjacency = (
                _compute_pairwise_jaccard(regions, bounds)
                >= similarity.threshold - 1e-12
            )
            roots[start:end] = start + find_component_roots(
                end - start, *np.nonzero(adjacency)
            )
    non_roots = np.flatnonzero(roots != np.arange(len(batch)))
    yield {
        "src": batch["node"].take(non_roots),
        "dst": batch["node"].take(roots[non_roots]),
    }


def _compute_pairwise_jaccard(regions: Regions, bounds: np.ndarray) -> np.ndarray:
    """Return the weighted Jaccard similarity of each pair of distinct texts within the bounds."""
    num_texts = len(bounds) - 1
    region_slice = slice(bounds[0], bounds[-1])
    text_indices = lengths_to_parent_indices(np.diff(bounds))
    weights = regions.heights[region_slice]
    totals = np.bincount(text_indices, weights, num_texts)

    order = np.argsort(regions.keys[region_slice])
    is_run_start = mark_run_starts(regions.keys[region_slice][order])
    is_shared = mark_duplicates(is_run_start)
    order = order[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((num_texts, num_texts))
    for start, end in pairwise(
        get_run_bounds(mark_run_starts(columns // _COLUMNS_PER_PRODUCT))
    ):
        entries = order[start:end]
        local_columns = columns[start:end] - columns[start]
        matrix = np.zeros((num_texts, local_columns[-1] + 1))
        matrix[text_indices[entries], local_columns] = np.sqrt(weights[entries])
        intersection += matrix @ matrix.T
    return intersection / (totals[:, None] + totals - intersection)
