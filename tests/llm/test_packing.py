"""Tests that packing preserves tokens, respects capacity and matches a sequential reference."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import plans
from duebook.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_packing,
)
from duebook.llm.tokenizer import Tokenizer
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    library_ids,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support.checks import sort_rows, collect_sorted


def reference_packing(lengths, capacity):
    large = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large:
        sequences.append([large.pop()])
        if fitting_lengths := [
            length for length in large if length + sequences[-1][0] <= capacity
        ]:
            sequences[-1].append(large.pop(len(fitting_lengths) - 1))
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def sequence_lengths(placements):
    """Return sorted sequence lengths, asserting that chunks are contiguous from offset 0."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            yield doc_id, chunk_index, start, ids[start:end]


@settings(max_examples=500, deadline=None)
@given(st.data(), st.integers(1, 40))
def test_packing_plan_matches_sequential_reference(data, capacity):
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 12)))
    placements = [
        (
            p.first_sequence + i // p.per_sequence,
            p.offset + i % p.per_sequence * p.length,
            p.length,
        )
        for p in plan_packing(histogram, capacity)
        for i in range(p.pieces)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert sequence_lengths(placements) == reference_packing(
        list(Counter(histogram).elements()), capacity
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    plan = plan_packing(
        {length: 10**10 // (length + 7) for length in range(1, 2049)}, 2048
    )
    assert len(plan) < 20_000


def test_sample_corpus_packing_matches_reference(spark, sample_dir):
    rows = collect_sorted(plans.read(spark, sample_dir, "documents"), "doc_id", "text")
    packed = plans.packed_pieces(spark, sample_dir).toArrow()
    assert collect_sorted(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (*chunk_key, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *chunk_key, ids in expected_chunks(rows, 2048)
    ]
    lengths = sequence_lengths(
        collect_sorted(packed, "sequence_id", "offset", "length")
    )
    assert lengths == reference_packing(packed["length"].to_pylist(), 2048)
    assert max(lengths) <= 2048 < 1.01 * sum(lengths) / len(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [*edge_case_documents(), *((n, " a" * n) for n in (126, 127, 128, 255, 256))]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    packed_df = pack_chunks(
        with_clashing_columns(chunk_documents(docs, Tokenizer.load(), 128)), 128
    )
    assert_columns_preserved(packed_df, replaced=["start", "piece", "length"])

    unpacked = []
    for _, ids, doc_ids, offsets in assemble_sequences(packed_df).collect():
        chunks = [ids[start:end] for start, end in pairwise([*offsets, None])]
        assert len(ids) <= 128 and offsets == [0, *accumulate(map(len, chunks[:-1]))]
        unpacked += zip(doc_ids, chunks, strict=True)
    assert sort_rows(unpacked) == sort_rows(
        (i, ids) for i, *_, ids in expected_chunks(rows, 128)
    )


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        pack_chunks(
            chunk_documents(create_documents_df(spark, []), Tokenizer.load())
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            chunk_documents(
                create_documents_df(spark, [(1, "a b c")]), Tokenizer.load()
            ),
            capacity=3,
        )
