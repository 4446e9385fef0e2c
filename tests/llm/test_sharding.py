"""Tests that shard assignment is balanced, complete and deterministic."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from duebook.llm import plans
from duebook.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import sort_rows, collect_sorted


def shard_sizes(sharded):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    row_counts, sizes = Counter(), Counter()
    for shard, slot, size in collect_sorted(sharded, "shard", "slot", "size"):
        assert slot == row_counts[shard]
        row_counts[shard] += 1
        sizes[shard] += size
    return sizes


def test_sample_corpus_shards_are_complete_and_balanced(spark, sample_dir):
    rows = collect_sorted(plans.read(spark, sample_dir, "documents"), "doc_id", "text")
    manifest = plans.shard_manifest(spark, sample_dir).toArrow()
    assert collect_sorted(
        manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for i, text in rows
    ]
    sizes = shard_sizes(manifest)
    max_doc_size = max(manifest["size"].to_pylist())
    assert list(sizes) == list(range(16))
    assert all(
        abs(size - sizes.total() / 16) <= max_doc_size for size in sizes.values()
    )


def test_skewed_input_is_balanced_by_splitting_only_the_hot_key(spark):
    texts = [generate_text(i % 3000, 3 + i % 3000 % 20) for i in range(6000)] + [
        generate_text("hot", 12)
    ] * 3000
    docs = create_documents_df(spark, enumerate(texts))
    sharded = assign_shards(docs, 8, tolerance=0.01).toArrow()
    sizes = shard_sizes(sharded)
    assert all(abs(size / sizes.total() * 8 - 1) <= 0.01 for size in sizes.values())

    shards_by_text = defaultdict(set)
    for text, shard in collect_sorted(sharded, "text", "shard"):
        shards_by_text[text].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]
    assert collect_sorted(
        assign_shards(docs.repartition(7), 8, tolerance=0.01)
    ) == collect_sorted(sharded)


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    rows = edge_case_documents()
    sharded_df = assign_shards(
        with_clashing_columns(create_documents_df(spark, rows)), 40
    )
    assert_columns_preserved(sharded_df, replaced=["size", "shard", "slot"])
    assert set(shard_sizes(sharded_df)) <= set(range(40))

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        tables = map(pq.read_table, sorted(shard_dir.glob("part-*")))
        shard_rows = [row for table in tables for row in table.to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert sort_rows(written_rows) == sort_rows(rows)


def test_handles_empty_input_and_identical_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
    assert list(
        shard_sizes(
            assign_shards(create_documents_df(spark, [(1, "a")] * 5), 4)
        ).values()
    ) == [10]
