"""Tests for suffix-array benchmark decontamination against a brute-force reference."""

import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import plans
from duebook.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    summarize_leaked_items,
)
from duebook.llm.suffix_array import SuffixArray
from duebook.llm.suffix_automaton import SuffixAutomaton
from duebook.sources.local import create_local_df
from duebook.sources.tables import table_path
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import assert_same_table, sort_rows, collect_sorted


def benchmark(spark, rows, id_type="bigint"):
    return create_local_df(spark, rows, {"item_id": id_type, "text": "string"})


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def reference_contamination(text, items, window):
    words, matches = words_of(text), []
    for item_id, item in enumerate(map(words_of, items)):
        last_match_end = 0
        for start in range(len(words)):
            lengths = [
                max(
                    n
                    for n in range(len(item) - i + 1)
                    if item[i : i + n] == words[start:][:n]
                )
                for i in range(len(item))
            ]
            length = max(lengths, default=0)
            if (
                item
                and length >= min(window, len(item))
                and start + length > last_match_end
            ):
                matches.append((start, length, item_id, lengths.index(length)))
                last_match_end = start + length
    matched_positions = {
        pos for start, length, *_ in matches for pos in range(start, start + length)
    }
    return len(words), sorted(matches), len(matched_positions)


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 2**30]), max_size=80))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, *tokens, 0]
    order = SuffixArray(np.array(tokens), depth=len(tokens)).order
    assert list(order) == sorted(range(len(tokens)), key=lambda start: tokens[start:])


@settings(deadline=None)
@given(st.text("ab", max_size=40), st.text("abc", max_size=40))
def test_suffix_automaton_finds_maximal_matches(indexed_text, query):
    expected = [
        (start, end - start, indexed_text.index(query[start:end]))
        for start in range(len(query))
        for end in range(start + 1, len(query) + 1)
        if query[start:end] in indexed_text
        and (start == 0 or query[start - 1 : end] not in indexed_text)
        and (end == len(query) or query[start : end + 1] not in indexed_text)
    ]
    assert (
        list(SuffixAutomaton(indexed_text.encode()).maximal_matches(query.encode()))
        == expected
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = conn.sql(plans.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(plans.benchmark_overlap(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("piece_words", [1, 3, 5, 64])
@pytest.mark.parametrize(("window", "block_bytes"), [(1, 10**6), (4, 10**6), (6, 150)])
def test_matches_brute_force_on_small_vocabulary(
    spark, window, block_bytes, piece_words
):
    rng = random.Random(window)

    def generate_random_text(word_limit):
        return "".join(
            rng.choices(["a ", "A, ", "b\n", "é_"], k=rng.randrange(word_limit))
        )

    texts = [generate_random_text(60) for _ in range(40)] + ["a " * 50, "É É É"]
    items = [generate_random_text(16) for _ in range(12)] + ["a " * 12, "...", "b é"]
    docs = create_documents_df(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    result = sorted(
        find_benchmark_matches(
            docs, benchmark_df, window, block_bytes, piece_words
        ).collect()
    )
    assert [
        (row.n_words, list(map(tuple, row.matches)), row.n_hit) for row in result
    ] == [reference_contamination(text, items, window) for text in texts]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item_words = generate_text("quoted", 30).split()
    clean = [(1, " ".join(item_words[:9])), (2, " ".join(item_words[9:18]))]
    contaminated = [
        (3, " ".join(item_words[5:15])),
        (4, "So: " + "-".join(item_words[2:])),
    ]
    rows = clean + contaminated + edge_case_documents()
    items = [("q", " ".join(item_words))] * 2 + [
        ("empty", ""),
        ("null", None),
        (None, "ONE"),
    ]
    items += [
        ("end", generate_text("long", 60_000)[-200:]),
        ("twice", generate_text("twice", 10)),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    benchmark_df = with_clashing_columns(benchmark(spark, items, "string"))

    matches_df = find_benchmark_matches(docs, benchmark_df)
    assert_columns_preserved(matches_df, replaced=["matches", "n_words"])
    assert collect_sorted(
        summarize_leaked_items(matches_df).filter("item_id IS DISTINCT FROM 'end'")
    ) == [
        (None, 1, 9005, 0, 1, 0),
        ("q", 2, 4, 1, 28, 2),
        ("twice", 2, 9007, 0, 10, 0),
    ]
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert_columns_preserved(filtered_df)
    expected = sort_rows(row for row in rows if row[0] not in (3, 4, 9005, 9006, 9007))
    assert collect_sorted(filtered_df, "doc_id", "text") == expected


def test_long_items_are_matched_in_full(spark):
    book_words = generate_text("book", 60_000).split()
    verse = generate_text("verse", 100)
    repetitive_text = f"{verse} first {verse} second {verse} third"
    items = [" ".join(book_words), "la " * 30_000, repetitive_text]
    texts = [
        f"see {items[0]}",
        " ".join(book_words[70:5_000] + book_words[9_000:]),
        "la " * 30_002,
    ]
    texts += [repetitive_text, f"{verse} second {verse} first"]
    matches_df = find_benchmark_matches(
        create_documents_df(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert [list(map(tuple, row.matches)) for row in sorted(matches_df.collect())] == [
        [(1, 60_000, 0, 0)],
        [(0, 4_930, 0, 70), (4_930, 51_000, 0, 9_000)],
        [(start, 30_000, 1, 0) for start in range(3)],
        [(0, 303, 2, 0)],
        [(0, 201, 2, 101), (101, 101, 2, 0)],
    ]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a")]), benchmark(spark, [])
        ).count()
        == 1
    )
