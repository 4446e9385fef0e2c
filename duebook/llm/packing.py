"""Pack tokenised documents into fixed-capacity sequences with little padding.

Chunks longer than a third of the capacity fit at most two per sequence and are paired by greedy
matching. The remaining chunks are then placed using best-fit decreasing.

Both steps depend only on chunk lengths, so the plan is computed from a length histogram, whose size
is bounded by the capacity rather than the corpus. Each chunk then looks up its placement by its
length and its row number among chunks of that length. The result matches a single pass over all
chunks in sorted order, with no loss of packing efficiency at partition boundaries.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.support.arrays import (
    lengths_to_bounds,
    lengths_to_parent_indices,
    concat_ranges,
)
from duebook.llm.support.rows import unwrap_columns, wrap_columns
from duebook.llm.support.skew import add_salted_row_number
from duebook.llm.support.tasks import make_arrow_udf, map_batches
from duebook.llm.support.texts import (
    as_text,
    iter_block_slices,
    to_flat_bytes,
    from_flat_bytes,
)
from duebook.llm.tokenizer import BLOCK_BYTES, Tokenizer
from duebook.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_MIN_SALT_BUCKETS = 64
_CHUNKS_PER_SALT_BUCKET = 100_000


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per token chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so a null or empty text is one token long. Only
    documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest
    are full. ``ids`` holds little-endian unsigned 32-bit integers. Input rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    chunk_fn = partial(
        _chunk_batch, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    return map_batches(
        docs.select("doc_id", as_text().alias("text")), chunk_fn, _CHUNKS_SCHEMA
    )


def _chunk_batch(
    batch: pa.RecordBatch, tokenizer: Tokenizer, capacity: int, end_id: int
) -> Iterator[dict]:
    for block in iter_block_slices(batch["text"], BLOCK_BYTES):
        encoded = tokenizer.encode(batch["text"][block])
        token_counts = encoded.value_lengths().to_numpy()
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id)
        num_full_chunks = token_counts // capacity
        first_lengths = token_counts % capacity + 1
        doc_indices = lengths_to_parent_indices(num_full_chunks + 1)
        chunk_indices = concat_ranges(0, num_full_chunks + 1)
        lengths = np.where(chunk_indices == 0, first_lengths[doc_indices], capacity)
        yield {
            "doc_id": batch["doc_id"][block].take(doc_indices),
            "piece": chunk_indices,
            "start": first_lengths[doc_indices] + chunk_indices * capacity - lengths,
            "length": lengths,
            "ids": from_flat_bytes(
                ids.astype("<i4", copy=False).view(np.uint8),
                4 * lengths_to_bounds(lengths),
            ),
        }


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add each chunk's ``sequence_id`` (contiguous from 0) and ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length
    raises ``ValueError``. Chunks of equal length are placed in an order that depends only on
    ``doc_id`` and ``piece``. Duplicate rows are placed separately.
    """
    spark = chunks.sparkSession
    wrapped = wrap_columns(materialize(chunks), "doc_id", "piece", "length")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(wrapped.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    num_salt_buckets = max(
        _MIN_SALT_BUCKETS,
        math.ceil(max(histogram.values(), default=0) / _CHUNKS_PER_SALT_BUCKET),
    )
    locate_fn = partial(
        _locate_chunks, np.array(sorted(plan_packing(histogram, capacity)), np.int64)
    )
    location = make_arrow_udf(
        spark, locate_fn, "struct<sequence_id: bigint, offset: bigint>"
    )("length", "number")
    numbered = add_salted_row_number(
        wrapped, "length", ["doc_id", "piece"], num_salt_buckets
    )
    return unwrap_columns(
        numbered, sequence_id=location["sequence_id"], offset=location["offset"]
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with ``input_ids`` and per-chunk ``doc_ids`` and ``offsets``."""

    def concat_token_ids(chunk_lists: pa.Array) -> pa.Array:
        data, bounds = to_flat_bytes(chunk_lists.flatten())
        starts = bounds[lengths_to_bounds(chunk_lists.value_lengths().to_numpy())] // 4
        return pa.ListArray.from_arrays(starts, data.view("<i4"))

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = make_arrow_udf(packed_chunks.sparkSession, concat_token_ids, "array<int>")(
        "pieces.ids"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            ids.alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class Placement(NamedTuple):
    """A run of equal-length chunks assigned to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_number: int
    pieces: int
    per_sequence: int
    first_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    sequences: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of chunk lengths, batching identical placements."""
    remaining = Counter(histogram)
    plan: list[Placement] = []
    seq_ranges: list[_SequenceRange] = []
    num_allocated = 0

    def allocate_sequences(count: int) -> _SequenceRange:
        nonlocal num_allocated
        num_allocated += count
        return _SequenceRange(capacity, num_allocated - count, count)

    def place_chunks(
        seq_range: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        num_chunks = per_sequence * seq_range.sequences
        first_number = histogram[length] - remaining[length]
        plan.append(
            Placement(
                length,
                first_number,
                num_chunks,
                per_sequence,
                seq_range.first,
                capacity - seq_range.gap,
            )
        )
        remaining[length] -= num_chunks
        return seq_range._replace(gap=seq_range.gap - per_sequence * length)

    # Greedy matching: pair the longest chunk with the longest large chunk that still fits.
    large_lengths = sorted(length for length in +remaining if 3 * length > capacity)
    while large_lengths:
        length = large_lengths[-1]
        num_candidates = bisect_left(large_lengths, capacity - length + 1)
        if num_candidates == len(large_lengths) and remaining[length] == 1:
            num_candidates -= 1
        paired_length = large_lengths[num_candidates - 1] if num_candidates else None
        if paired_length is None:
            matched = place_chunks(allocate_sequences(remaining[length]), length, 1)
        elif paired_length == length:
            matched = place_chunks(
                allocate_sequences(remaining[length] // 2), length, 2
            )
        else:
            pair_range = allocate_sequences(
                min(remaining[length], remaining[paired_length])
            )
            matched = place_chunks(
                place_chunks(pair_range, length, 1), paired_length, 1
            )
        insort(seq_ranges, matched)
        for placed_length in {length, paired_length} - {None}:
            if not remaining[placed_length]:
                large_lengths.pop(bisect_left(large_lengths, placed_length))

    # Best-fit decreasing: a sequence stays the best fit as it fills, so add all chunks that fit.
    for length in sorted(+remaining, reverse=True):
        while remaining[length]:
            best_fit_index = bisect_left(seq_ranges, (length,))
            if best_fit_index < len(seq_ranges):
                gap, first, num_sequences = seq_ranges.pop(best_fit_index)
            else:
                gap, first, num_sequences = allocate_sequences(
                    -(-remaining[length] // (capacity // length))
                )
            per_sequence = min(gap // length, remaining[length])
            num_used = min(num_sequences, remaining[length] // per_sequence)
            insort(
                seq_ranges,
                place_chunks(
                    _SequenceRange(gap, first, num_used), length, per_sequence
                ),
            )
            if num_used < num_sequences:
                insort(
                    seq_ranges,
                    _SequenceRange(gap, first + num_used, num_sequences - num_used),
                )
    return plan


def _locate_chunks(
    plan: np.ndarray, lengths: pa.Array, row_numbers: pa.Array
) -> pa.Array:
    """Look up each chunk's sequence id and offset in the sorted plan by length and row number."""
    columns = Placement(*plan.T)
    first_ranks = lengths_to_bounds(columns.pieces)
    ranks = (
        first_ranks[np.searchsorted(columns.length, lengths.to_numpy())]
        + row_numbers.to_numpy()
    )
    plan_rows = np.searchsorted(first_ranks, ranks, "right") - 1
    sequence_delta, slot = np.divmod(
        ranks - first_ranks[plan_rows], columns.per_sequence[plan_rows]
    )
    locations = (
        columns.first_sequence[plan_rows] + sequence_delta,
        columns.offset[plan_rows] + slot * columns.length[plan_rows],
    )
    return pa.StructArray.from_arrays(locations, ["sequence_id", "offset"])
