"""Tests that embedding links and connected components match an all-pairs comparison."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.llm import embedding_dedup, plans
from duebook.llm.embedding_dedup import SignTables, link_embeddings
from duebook.sources.local import create_local_df
from tests.llm.corpora import with_clashing_columns
from tests.support.checks import assert_same_table, collect_sorted

COLUMNS = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


@pytest.fixture(scope="module")
def embeddings():
    """Unrelated vectors, a near-threshold cluster with many duplicates, a chain and invalid rows."""
    rng = np.random.default_rng(1)
    centre = rng.normal(size=24)
    cluster = centre + rng.normal(size=(150, 24)) * rng.uniform(0.05, 0.25, (150, 1))
    chain = np.cumsum([rng.normal(size=24), *rng.normal(size=(40, 24)) * 0.15], axis=0)
    vectors = np.vstack(
        [rng.normal(size=(200, 24)), cluster, [cluster[0]] * 90, chain]
    ).tolist()
    invalid_vectors = [[value, *centre[1:]] for value in (None, math.nan, math.inf)]
    vectors += [None, [], [0.0] * 24, *invalid_vectors] * 2
    labels = [None if i % 17 == 0 else i % 5 // 4 for i in range(len(vectors))]
    ids = rng.permutation(len(vectors))
    return pa.table(
        [ids, pa.array(vectors, pa.list_(pa.float32())), labels], list(COLUMNS)
    )


@pytest.fixture(scope="module")
def expected(embeddings):
    with duckdb.connect() as conn:
        conn.register("embeddings", embeddings)
        return conn.sql(plans.EMBEDDING_DUPLICATES_SQL).to_arrow_table()


def test_embedding_duplicates_match_reference_sql(
    spark, tmp_path, embeddings, expected
):
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    assert len(set(expected["n_links"].to_pylist())) > 30
    assert_same_table(
        plans.embedding_duplicates(spark, str(tmp_path)).toArrow(), expected
    )


def test_tiled_buckets_count_each_pair_once(spark, embeddings, expected):
    linked_df = link_embeddings(
        spark.createDataFrame(embeddings), within="label", block_rows=9
    )
    assert_same_table(linked_df.toArrow(), expected)


def test_dense_cluster_core_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centre = np.eye(24)[0]
    # The last vector is linked to the whole cluster but lies outside its core.
    vectors = [
        *(centre + rng.normal(size=(5_000, 24)) * 1e-3),
        centre + 0.15 * np.eye(24)[1],
    ]
    assignment_counts = []
    assign_tiles = embedding_dedup._seats

    def assign_tiles_spy(*args):
        assignment_counts.append(assign_tiles(*args).count())
        return assign_tiles(*args)

    monkeypatch.setattr(embedding_dedup, "_seats", assign_tiles_spy)
    linked_df = link_embeddings(
        create_local_df(spark, ((*row, 0) for row in enumerate(vectors)), COLUMNS)
    )
    assert collect_sorted(linked_df) == [(i, 5_000, 0, i == 0) for i in range(5_001)]
    assert assignment_counts[0] < 6_000


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (None, [1e300, 2e300], 1),
        (2, [1e-320, 2e-320], None),
        (3, [1.0, 2.0, 0.0], 0),
        (4, [-1.0, -2.0], 0),
        (None, None, 0),
    ]
    assert collect_sorted(
        link_embeddings(with_clashing_columns(create_local_df(spark, rows, COLUMNS)))
    ) == [
        (None, 0, None, False),
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_handles_empty_input(spark):
    assert link_embeddings(create_local_df(spark, [], COLUMNS)).collect() == []


@pytest.mark.parametrize("vectors", [0, 1_000, 10**10])
def test_lsh_false_negative_rate_is_bounded_for_any_input_size(vectors):
    lsh = SignTables.sized_for(vectors, 0.98, 1e-6)
    collision_probability = (1 - math.acos(0.98) / math.pi) ** lsh.bits
    assert (1 - collision_probability) ** lsh.tables <= 1e-6
    assert 2**lsh.bits > vectors
