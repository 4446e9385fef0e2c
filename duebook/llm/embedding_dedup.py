"""Link near-duplicate embeddings using LSH, exact cosine similarity and connected components.

Each table hashes a vector to the signs of a few random projections (Charikar, 2002). Vectors that
share a bucket are compared exactly, tile by tile, and a pair is counted only in the first table
where it collides. Tasks return counts and spanning trees, never pairs, and identical vectors are
deduplicated before comparison. A cluster of near duplicates would fill a bucket in every table, so
such buckets are merged and the cluster is compared only once. Its core vectors, those within half
the threshold angle of its centre, are all linked by the triangle inequality and are never compared
with each other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.support.arrays import find_component_roots
from duebook.llm.support.skew import SaltedGroups, replicate_to_tiles
from duebook.llm.support.tasks import make_arrow_udf, map_groups, shuffles_released
from duebook.llm.support.texts import as_bytes, content_digest
from duebook.operators.components import connected_components
from duebook.sources.scratch import materialize

THRESHOLD = 0.98

_HASH_BATCH_SIZE = 2048
_LARGE_BUCKET_THRESHOLD = 32
_LINKS_SCHEMA = "node binary, root binary, links bigint"


@dataclass(frozen=True)
class SignTables:
    """LSH tables that bucket vectors by the signs of their random projections."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, vectors: int, threshold: float, miss_rate: float
    ) -> "SignTables":
        """Choose enough bits to make false positives rare and enough tables for the miss rate."""
        bit_match_prob = 1 - math.acos(threshold) / math.pi
        # Each bit requires more tables at a low threshold, so larger buckets are allowed there.
        bits = min(
            62, max(4, round((vectors.bit_length() + 6) * (2 * bit_match_prob - 1)))
        )
        collision_prob = min(bit_match_prob**bits, 1 - miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), bits)

    def codes(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket code in each table."""
        codes = np.empty((len(vectors), self.tables), np.int64)
        for indices in _group_by_dimension(vectors):
            shape = len(vectors[indices[0]]), self.tables * self.bits
            planes = np.random.default_rng(self.seed).normal(size=shape)
            for rows in np.array_split(
                indices, math.ceil(len(indices) / _HASH_BATCH_SIZE)
            ):
                signs = _normalize_vectors(vectors.take(rows)) @ planes > 0
                codes[rows] = signs.reshape(len(rows), -1, self.bits) @ (
                    1 << np.arange(self.bits)
                )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), self.tables)


def link_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    within: str | None = None,
    miss_rate: float = 1e-6,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` per (``vec_id``, ``embedding``) row.

    Two rows are linked if their cosine similarity, in double precision, is at least the threshold
    and they have the same value in the ``within`` column, if given. A pair exactly at the threshold
    is missed with probability ``miss_rate``, regardless of table size; more similar pairs are
    missed less often. A component's id is its lowest vec_id, and that row is kept.

    A vector that is null, empty or zero, has a null or non-finite element, or is null in ``within``
    is never linked, nor are vectors of different dimensions. Duplicate rows are linked to each
    other. A row with a null id is never kept. Other columns are not returned.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and block_rows > 0):
        raise ValueError(
            "threshold and miss rate must lie between 0 and 1, and blocks hold rows"
        )
    spark = vectors.sparkSession
    vector = F.col("embedding")
    scope = F.col(within) if within else F.lit(0)
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda x: x != 0) & scope.isNotNull()
    rows = vectors.select(
        "vec_id",
        vector.alias("vector"),
        content_digest(
            as_bytes(F.concat_ws(":", F.size(vector), scope.cast("string")))
        ).alias("scope"),
        F.coalesce(is_valid, F.lit(False)).alias("usable"),
    )
    node = make_arrow_udf(spark, _hash_vectors, "binary")("vector", "scope")

    with shuffles_released(spark):
        hashed_rows = materialize(rows.filter("usable").withColumn("node", node))
        by_node = SaltedGroups(hashed_rows, ["node"], spread_by=["vec_id"])
        value_aggs = (F.first(name).alias(name) for name in ("vector", "scope"))
        stat_aggs = F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        nodes = materialize(by_node.agg(*value_aggs, *stat_aggs))
        tables = SignTables.sized_for(nodes.count(), threshold, miss_rate)
        links = materialize(_find_links(nodes, tables, threshold, block_rows))
        components = connected_components(
            links.select("node", "root").toDF("src", "dst")
        )
        members = materialize(nodes.select("node", "least_id").join(components, "node"))

    groups = SaltedGroups(members, ["component"], spread_by=["node"])
    component_ids = groups.join(groups.agg(F.min("least_id").alias("reached"))).select(
        "node", "reached"
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = (
        nodes.drop("vector", "scope")
        .join(degrees, "node", "left")
        .join(component_ids, "node", "left")
    )
    valid_rows = by_node.join(node_stats).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("reached", "least_id").cast("bigint").alias("component_id"),
    )
    invalid_rows = rows.filter(~F.col("usable")).select("vec_id", F.lit(0), "vec_id")
    is_representative = F.coalesce(
        F.col("vec_id") == F.col("component_id"), F.lit(False)
    )
    return valid_rows.union(invalid_rows).withColumn("kept", is_representative)


def _hash_vectors(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
    pairs = zip(vectors.to_numpy(zero_copy_only=False), scopes.to_pylist(), strict=True)
    return pa.array(
        [xxhash.xxh3_128_digest(scope + vector.tobytes()) for vector, scope in pairs]
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    return (np.flatnonzero(dims == dim) for dim in np.unique(dims))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return vectors of equal dimension as the L2-normalized rows of a matrix."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_links(
    nodes: DataFrame, tables: SignTables, threshold: float, block_rows: int
) -> DataFrame:
    """Return the ``links`` count and a connected ``root`` for each linked ``node`` in each tile."""
    codes = make_arrow_udf(nodes.sparkSession, tables.codes, "array<bigint>")("vector")
    hashed_nodes = materialize(
        nodes.select("node", "scope", "vector", "copies", codes.alias("codes"))
    )

    # Filter out singleton buckets before joining the vectors, to reduce the shuffle size.
    assignments = hashed_nodes.select(
        "node", "scope", F.posexplode("codes").alias("table", "code")
    )
    buckets = SaltedGroups(assignments, ["scope", "table", "code"], spread_by=["node"])
    collisions = materialize(
        buckets.join(buckets.agg(F.count("*").alias("size")).filter("size > 1"))
    )

    # Treat clusters as the buckets of an extra table 0, where every other vector is a singleton.
    clusters = materialize(
        _merge_overlapping_buckets(
            collisions.filter(F.col("size") > _LARGE_BUCKET_THRESHOLD),
            hashed_nodes,
            threshold,
        )
    )
    cluster_ids = clusters.selectExpr("node", "code AS cluster")
    unmerged = collisions.join(cluster_ids, "node", "left").filter(
        f"cluster IS NULL OR size <= {_LARGE_BUCKET_THRESHOLD}"
    )
    bucket_cols = {
        "table": F.col("table") + 1,
        "in_core": F.lit(False),
        "core_size": F.lit(0),
    }
    bucket_members = unmerged.drop("cluster").withColumns(bucket_cols)
    all_codes = F.array_prepend(
        "codes", F.coalesce("cluster", F.xxhash64("node", F.lit("alone")))
    )
    vectors = hashed_nodes.join(cluster_ids, "node", "left").withColumn(
        "codes", all_codes
    )
    members = bucket_members.union(clusters[bucket_members.columns]).join(
        vectors.drop("scope", "cluster"), "node"
    )

    tile_keys = ["code", "table", "low", "high", "scope"]
    compare = partial(_find_links_in_tiles, threshold=threshold)
    verified_links = map_groups(
        _seats(members, block_rows), tile_keys, compare, _LINKS_SCHEMA, balanced=True
    )
    implied_links = clusters.filter("in_core").selectExpr(
        "node", "centre", "core_rows - copies"
    )
    return verified_links.union(implied_links)


def _merge_overlapping_buckets(
    large_buckets: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Merge overlapping buckets where that reduces the candidate pairs, and flag core vectors."""
    bucket = F.concat("scope", as_bytes(F.concat_ws(":", "table", "code")))
    components = connected_components(
        large_buckets.select("node", bucket).toDF("src", "dst")
    )
    nodes = (
        large_buckets.groupBy("node")
        .agg(F.sum("size").alias("meetings"))
        .join(components, "node")
    )
    members = materialize(nodes.join(vectors.drop("codes"), "node"))

    groups = SaltedGroups(members, ["component"], spread_by=["node"])
    component_stats = groups.agg(
        F.count("*").alias("size"),
        F.avg("meetings").alias("usual_meetings"),
        F.max(F.struct("meetings", "node", "vector")).alias("most_met"),
    )
    cosine = make_arrow_udf(
        large_buckets.sparkSession, _compute_cosine_similarities, "double"
    )("vector", "most_met.vector")
    in_core = cosine >= math.cos(math.acos(threshold) / 2) + 1e-9
    merged = groups.join(component_stats.filter("size <= usual_meetings")).withColumn(
        "in_core", in_core
    )
    cluster_exprs = (
        "0 AS `table`",
        "xxhash64(component) AS code",
        "most_met.node AS centre",
    )
    clusters = materialize(
        merged.selectExpr("scope", *cluster_exprs, "node", "copies", "size", "in_core")
    )

    groups = SaltedGroups(clusters, ["centre"], spread_by=["node"])
    core_aggs = (
        "count_if(in_core) AS core_size",
        "sum(if(in_core, copies, 0)) AS core_rows",
    )
    return groups.join(groups.agg(*map(F.expr, core_aggs)))


def _seats(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign tiles so each pair in a bucket is compared once, unless both are in its core."""

    def count_blocks(size: Column) -> Column:
        # Small blocks increase parallelism, while large ones reduce vector replication.
        return F.ceil(
            F.greatest(F.sqrt(size / _LARGE_BUCKET_THRESHOLD), size / block_rows)
        )

    non_core_blocks = count_blocks(F.col("size") - F.col("core_size"))
    core_blocks = count_blocks(F.col("core_size"))
    node_hash = F.xxhash64("node")
    in_core = F.col("in_core")
    block = F.when(in_core, non_core_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, non_core_blocks)
    )
    assignments = members.filter(non_core_blocks > 0).withColumn("block", block)
    return replicate_to_tiles(
        assignments,
        F.when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks),
    )


def _compute_cosine_similarities(
    vectors: pa.Array, other_vectors: pa.Array
) -> pa.Array:
    cosines = np.empty(len(vectors))
    for rows in _group_by_dimension(vectors):
        cosines[rows] = np.vecdot(
            _normalize_vectors(vectors.take(rows)),
            _normalize_vectors(other_vectors.take(rows)),
        )
    return pa.array(cosines)


def _find_links_in_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, threshold: float
) -> Iterator[dict]:
    table, low, high, block, copies = (
        batch[name].to_numpy() for name in ("table", "low", "high", "block", "copies")
    )
    vectors = batch["vector"]
    codes = batch["codes"].flatten().to_numpy().reshape(len(batch), -1)
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for start, end in pairwise(tiles.tolist()):
        unit_vectors = _normalize_vectors(vectors[start:end])
        low_rows, high_rows = (
            np.flatnonzero(block[start:end] == side[start]) for side in (low, high)
        )
        left, right = np.nonzero(
            unit_vectors[low_rows] @ unit_vectors[high_rows].T >= threshold
        )
        left = start + low_rows[left]
        right = start + high_rows[right]
        if low[start] == high[start]:
            left, right = left[left < right], right[left < right]
        for earlier_codes in codes.T[: table[start]]:
            if not len(left):
                break
            is_new_pair = earlier_codes[left] != earlier_codes[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        if len(left):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots[start:end] = start + find_component_roots(
                end - start, left - start, right - start
            )
    linked_rows = np.flatnonzero(link_counts)
    nodes = batch["node"]
    yield {
        "node": nodes.take(linked_rows),
        "root": nodes.take(roots[linked_rows]),
        "links": link_counts[linked_rows],
    }
