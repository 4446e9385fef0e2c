"""Test that token IDs and counts match the tokenizer libraries and that cached counts are reused."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.llm import plans
from duebook.llm.support.texts import content_digest
from duebook.llm.token_counts import TokenCountCache, count_tokens
from duebook.llm.tokenizer import DEFAULT_VOCAB_FILE, Tokenizer
from tests.llm.corpora import (
    create_documents_df,
    library_ids,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support.checks import get_file_mtimes, sort_rows, collect_sorted

FRAGMENTS = [
    *" \n\t\x85\xa0 　\x1cé©ß日🙂.'7",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_encoding_distinct_words_matches_full_text_encoding(texts):
    encoded = Tokenizer.load().encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == list(map(library_ids, texts))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(TEXTS | st.sampled_from([*"aя한ア語,!|，。", "'re", "'ll", "\n\n"])).map(
        "".join
    )
)
def test_splitting_at_every_boundary_matches_full_text_encoding(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("duebook.llm.tokenizer._PIECE_CHARACTERS", 1)
        assert Tokenizer.load().encode(pa.array([text])).to_pylist() == [
            library_ids(text)
        ]


def test_very_long_texts_without_spaces():
    patterns = [
        "日本語の文章。",
        "한국어 문장 ",
        "4711\n",
        "a+Z/9",
        "<|endoftext|>",
        "x",
    ]
    texts = [pattern * (100_000 // len(pattern)) for pattern in patterns]
    assert Tokenizer.load().encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_huggingface_and_sentencepiece_tokenizers_match_libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    texts = ["Two  Words <|endoftext|> é", ""]
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "word_bpe_49k.json")
    )
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    expected_hf_ids = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        Tokenizer.load("word_bpe_49k.json").encode(pa.array(texts)).to_pylist()
        == expected_hf_ids
    )
    actual_sp_ids = Tokenizer.load("piece_bpe_32k.model").encode(pa.array(texts))
    assert actual_sp_ids.to_pylist() == sp_tokenizer.encode(texts)


def reference_token_counts(rows):
    return sort_rows((i, len((t or "").encode()), len(library_ids(t))) for i, t in rows)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = collect_sorted(plans.read(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(*row, row[2] > 512) for row in reference_token_counts(rows)]
    assert collect_sorted(plans.token_counts(spark, sample_dir)) == expected


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCountCache(spark, str(tmp_path / "counts"))


def test_edge_case_texts_are_cached_once_and_rerun_writes_nothing(spark, cache):
    rows = edge_case_documents()
    tokenizer = Tokenizer.load()
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    assert collect_sorted(
        count_tokens(docs_df, tokenizer, cache)
    ) == reference_token_counts(rows)
    assert cache.read(tokenizer).count() == len({text or "" for _, text in rows})

    mtimes = get_file_mtimes(cache.root)
    assert collect_sorted(
        count_tokens(docs_df, tokenizer, cache)
    ) == reference_token_counts(rows)
    assert get_file_mtimes(cache.root) == mtimes


def test_cache_hits_skip_encoding_and_tokenizer_versions_are_isolated(spark, cache):
    default_tokenizer = Tokenizer.load(DEFAULT_VOCAB_FILE)
    sp_tokenizer = Tokenizer.load("piece_bpe_32k.model")
    # Seed a count that no tokenizer would produce, duplicated as if two jobs had written it.
    sentinel_df = spark.range(2).select(
        content_digest(F.lit("known")), F.lit(99).cast("bigint")
    )
    cache.append(default_tokenizer, sentinel_df.toDF("digest", "n_tokens"))
    docs_df = create_documents_df(spark, [(1, "known"), (2, " known "), (3, "new")])
    counts_df = count_tokens(docs_df, default_tokenizer, cache, F.trim)
    assert collect_sorted(counts_df) == [(1, 5, 99), (2, 7, 99), (3, 3, 1)]
    assert cache.read(default_tokenizer).count() == 3
    assert (
        collect_sorted(count_tokens(docs_df, sp_tokenizer, cache, F.trim), "n_tokens")
        == [(1,)] * 3
    )


def test_handles_invalid_utf8_and_empty_input(spark, cache):
    assert (
        count_tokens(create_documents_df(spark, []), Tokenizer.load(), cache).collect()
        == []
    )
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    counts_df = count_tokens(invalid_df, Tokenizer.load(), cache)
    assert collect_sorted(counts_df) == [(1, 3, len(library_ids("a�b")))]
