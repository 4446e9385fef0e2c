"""Tests that MinHash estimates weighted Jaccard and clusters match an all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from duebook.llm import minhash_dedup, plans
from duebook.llm.dart_minhash import EMPTY_HASH, Regions, compute_signatures
from duebook.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    replace_words,
    reference_component_ids,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import sort_rows, collect_sorted


def weighted_shingles(text, exponent=1.0):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: count**exponent for shingle, count in counts.items()}


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def brute_force_clusters(texts, exponent=1.0):
    shingle_weights = [
        {hash(s): w for s, w in weighted_shingles(t, exponent).items()} for t in texts
    ]
    edges = (
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if texts[i] == texts[j]
        or jaccard(shingle_weights[i], shingle_weights[j]) >= 0.8
    )
    component_ids = reference_component_ids(len(texts), edges)
    return [
        (i, root, component_ids.count(root), i == root)
        for i, root in enumerate(component_ids)
    ]


@pytest.mark.parametrize("exponent", [0.0, 0.5, 1.0])
def test_signatures_estimate_weighted_jaccard(exponent):
    verse = generate_text("verse", 200)
    chorus = generate_text("chorus", 40) + " "
    texts = [
        chorus * 9 + verse,
        chorus * 2 + verse,
        chorus * 9,
        replace_words(verse, 0, 9),
        "so short",
    ]
    signatures = compute_signatures(Regions.of(pa.array(texts), 5, exponent), 4096)
    shingle_weights = [weighted_shingles(text, exponent) for text in texts]
    assert (signatures != EMPTY_HASH).all()
    for i, j in combinations(range(len(texts)), 2):
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            jaccard(shingle_weights[i], shingle_weights[j]), abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["a b", "", generate_text(1, 3000), generate_text(2, 7)]
    batch_signatures = compute_signatures(Regions.of(pa.array(texts), 5, 1.0), 64)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            compute_signatures(Regions.of(pa.array([text]), 5, 1.0), 64) == signature
        ).all()


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = [
        row.text for row in sorted(plans.read(spark, sample_dir, "documents").collect())
    ]
    assert collect_sorted(
        plans.near_duplicates(spark, sample_dir)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(weight_exponent=0.5),
        *(SimilarityConfig(block_bytes=n) for n in (16_000, 3_000)),
    ],
    ids=["one block", "tiles", "prefix filter"],
)
def test_near_threshold_clusters_match_brute_force(spark, similarity):
    original = generate_text("original", 150)
    texts = [replace_words(original, i, 1 + i % 6) for i in range(90)]
    texts += [replace_words(text, -i, 2) for i, text in enumerate(texts[:40])]
    texts += [original, original.upper(), original * 2, *[texts[5]] * 60]
    for step in range(12):
        texts.append(replace_words(texts[-1], ("chain", step), 2))
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate(texts)), similarity
    )
    expected = brute_force_clusters(texts, similarity.weight_exponent)
    assert 10 < sum(is_representative for *_, is_representative in expected) < 80
    assert collect_sorted(clusters_df) == expected


def test_texts_sharing_only_boilerplate_are_separated_before_tiling(spark, monkeypatch):
    boilerplate = generate_text("notice", 150)
    texts = [f"{boilerplate} {generate_text(i, 50)}" for i in range(200)]
    texts += [replace_words(text, i, 2 + i % 4) for i, text in enumerate(texts[:30])]
    assignment_counts = []
    assign_tiles = minhash_dedup._stray_seats

    def assign_tiles_spy(unresolved_df):
        assignment_counts.append(assign_tiles(unresolved_df).count())
        return assign_tiles(unresolved_df)

    monkeypatch.setattr(minhash_dedup, "_stray_seats", assign_tiles_spy)
    docs = create_documents_df(spark, enumerate(texts))
    clusters_df = cluster_near_duplicates(docs, SimilarityConfig(block_bytes=3_000))
    assert collect_sorted(clusters_df) == brute_force_clusters(texts)
    assert assignment_counts and sum(assignment_counts) < 10 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text("edge", 104).split()
    other_words = generate_text("beyond", 104).split()
    texts = [words, words[:84], other_words, other_words[:83]]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted(clusters_df, "doc_id", "class_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_edge_case_rows(spark):
    rows = edge_case_documents()
    docs = with_clashing_columns(create_documents_df(spark, rows))
    duplicate_rows = collect_sorted(
        cluster_near_duplicates(docs).filter("class_size > 1 or not kept")
    )
    assert duplicate_rows == [
        (None, 9001, 3, False),
        (9001, 9001, 3, True),
        (9002, 9001, 3, False),
        (9007, 9007, 2, True),
        (9007, 9007, 2, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        set(rows) - {(None, None), (9002, "")}
    )
    assert_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
