"""Test the radix-sort substring deduplication against a brute-force count of every window."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duebook.llm import plans
from duebook.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    replace_words,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import sort_rows, collect_sorted
from tests.support.session import with_settings


def reference_repeated_spans(rows, window):
    """Yield (doc_id, text bytes, repeated spans, bytes outside those spans) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        yield doc_id, text, [
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ], kept_bytes


def assert_matches_reference(spark, rows, window, **options):
    result = find_repeats(create_documents_df(spark, rows), window, **options).collect()
    actual = [
        (r.doc_id, list(map(tuple, r.repeated_spans)), bytes(r.kept_bytes))
        for r in result
    ]
    expected = [
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in reference_repeated_spans(rows, window)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = collect_sorted(plans.read(spark, sample_dir, "documents"), "doc_id", "text")
    assert collect_sorted(plans.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in reference_repeated_spans(rows, 200)
    ]


def test_edge_cases_boundaries_and_periodic_text_match_reference(spark):
    passage = generate_text("passage", 100).encode("ascii", "ignore").decode()
    texts = [
        *(f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{passage[300:500]}{delimiter}" for delimiter in "<>"),
        # These two concatenate to the third; matches must not cross document boundaries.
        passage[::-1][:150],
        passage[::-1][150:300],
        passage[::-1][:300],
        "a" * 200,
        "b" * 201,
        "cd" * 100 + "c",
        "ef" * 101,
        "g" * 150_000,
        generate_text("own", 50) + " and again " + generate_text("own", 50),
    ]
    assert_matches_reference(spark, [*enumerate(texts), *edge_case_documents()], 200)


@pytest.mark.parametrize("window", [1, 3, 11, 17])
def test_random_binary_alphabet_texts_match_reference(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(30)]
    assert_matches_reference(spark, list(enumerate([*texts, "xyz"])), window)


def test_oversized_buckets_are_split_without_losing_matches(spark):
    passage = generate_text("common", 50)
    texts = [
        f"{generate_text(i // 2, 9)} {replace_words(passage, i, i % 2)} {generate_text(-i, 9)}"
        for i in range(60)
    ]
    small_batch_session = with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    )
    rows = list(enumerate(texts + [passage] * 30))
    assert_matches_reference(
        small_batch_session, rows + [rows[0]] * 20, 200, most_runs_per_bucket=6
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text("shared", 50)
    # The characters before the passage share their last UTF-8 byte; those after share their first.
    rows = [
        (1, f"one é{passage}ä!"),
        (2, f"two ĩ{passage}ö?"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("n_chars", F.lit(-1))
    assert collect_sorted(
        remove_repeats(docs_df, derived={"n_chars": F.char_length})
    ) == [
        (1, "one !", 5),
        (2, "two ?", 5),
        (4, None, -1),
        (5, "", -1),
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(1, generate_text(1, 60) * 2 + ".")])
    )
    assert_columns_preserved(find_repeats(docs_df))
    assert_columns_preserved(remove_repeats(docs_df))
    assert find_repeats(create_documents_df(spark, [])).collect() == []
