"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes are sorted most significant digit first, on their first ``window`` bytes only. Singleton
groups are pruned as the sort proceeds; the groups that remain at full depth are exactly the
repeated windows.

The leading digit, which partitions suffixes across tasks, is their minimizer rather than their
first bytes: the minimum hash of the shorter substrings (anchors) in the window. Equal windows
still share it, and so do about seventy adjacent suffixes, which are shuffled as a single run. Most
runs have a unique digit and are pruned before any text is shuffled. All remaining digits are the
raw bytes, so a hash collision costs time but never changes the result.

An oversized bucket is split into partial buckets. Each forwards one suffix per group to the next
level, whose leading digit is the hash of the whole window, until no bucket is oversized.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.support.arrays import (
    GOLDEN_GAMMA,
    mark_duplicates,
    lengths_to_bounds,
    merge_spans,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    get_run_bounds,
    mark_run_starts,
)
from duebook.llm.support.rows import unwrap_columns, wrap_columns
from duebook.llm.support.skew import SaltedGroups
from duebook.llm.support.tasks import (
    make_arrow_udf,
    map_batches,
    map_groups,
    shuffles_released,
)
from duebook.llm.support.texts import (
    DOCUMENT_KEY,
    as_bytes,
    document_key,
    to_flat_bytes,
    from_flat_bytes,
)
from duebook.sources.scratch import RollingTable, materialize

WINDOW = 200
MAX_RUNS_PER_BUCKET = 512

# Compute leading digits for 2**16 suffixes at a time so that the arrays fit in the CPU cache.
_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_MERGED_RUN_LENGTH = 256
_RUNS_PER_BATCH = 10_000
_BLOCK_BYTES = 4 << 20

_RUNS_SCHEMA = (
    "id bigint, piece bigint, skip int, suffixes int, digit bigint, anchors int"
)
_SEGMENTS_SCHEMA = "id bigint, fingerprint bigint, start int, data binary, bucket bigint, partial boolean"
_SORT_RESULT_SCHEMA = "id bigint, fingerprint bigint, start int, end int, data binary"
_SPAN_REMOVAL_SCHEMA = (
    "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>"
)


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    most_runs_per_bucket: int = MAX_RUNS_PER_BUCKET,
) -> DataFrame:
    """Add ``repeated_spans`` and ``kept_bytes``, the UTF-8 bytes outside those spans.

    A byte is repeated if it lies in a substring of ``window`` bytes that also occurs elsewhere in
    the input, including in the same text or overlapping itself. All occurrences are marked, so no
    tie-breaking is needed. Spans are maximal, sorted, half-open intervals ``[start, end)``.

    Texts that are null, empty or shorter than the window have no spans. Duplicate rows count as
    repeats too. The bucket size bounds memory per task and does not affect the result.
    """
    docs_with_spans = _with_repeated_spans(docs, window, most_runs_per_bucket)
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, _remove_spans, _SPAN_REMOVAL_SCHEMA, _BLOCK_BYTES
    )
    result = remove_spans_udf(as_bytes("given.text"), "spans")
    return unwrap_columns(
        docs_with_spans, repeated_spans=result["spans"], kept_bytes=result["kept"]
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``.

    A character split by a span boundary is removed entirely, and documents with no text left are
    dropped. ``derived`` specifies columns to recompute when a text changes, such as its length.
    Documents without repeats are returned unchanged, including those with a null text.
    """
    docs_with_spans = _with_repeated_spans(docs, window, MAX_RUNS_PER_BUCKET)
    remove_aligned_spans = partial(_remove_spans, whole_characters=True)
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, remove_aligned_spans, _SPAN_REMOVAL_SCHEMA, _BLOCK_BYTES
    )
    has_repeats = F.col("spans").isNotNull()
    deduped_text = remove_spans_udf(
        as_bytes(F.when(has_repeats, F.col("given.text"))), "spans"
    )["kept"].cast("string")
    # Drop emptied rows with explode, because a filter would evaluate the UDF a second time.
    non_empty_text = F.explode(
        F.array_remove(F.array(F.when(has_repeats, deduped_text)), "")
    )
    remaining_docs = docs_with_spans.select("given", non_empty_text.alias("text"))
    text = F.col("text")

    updated_doc = F.col("given").withField("text", text)
    for name, compute in (derived or {}).items():
        updated_doc = updated_doc.withField(
            name, compute(text).try_cast(docs.schema[name].dataType)
        )
    document = F.when(text.isNull(), F.col("given")).otherwise(updated_doc)
    return unwrap_columns(remaining_docs.select(document.alias("given")))


def _with_repeated_spans(docs: DataFrame, window: int, max_runs: int) -> DataFrame:
    """Wrap the documents and add their unmerged repeated ``spans``, or null if there are none."""
    if window < 1 or max_runs < 2:
        raise ValueError(
            "a window needs at least one byte, and a bucket at least two runs"
        )
    keyed_docs = wrap_columns(
        docs, *document_key(F.col("doc_id"), F.xxhash64(as_bytes()))
    )
    full_text_cols = F.lit(0).alias("start"), as_bytes("given.text").alias("data")

    levels = []
    chunks = keyed_docs.select(*DOCUMENT_KEY, *full_text_cols)
    with shuffles_released(docs.sparkSession):
        while not levels or not chunks.isEmpty():
            levels.append(_sort_level(chunks, window, len(levels), max_runs))
            chunks = levels[-1].filter(F.col("data").isNotNull()).drop("end")

    repeats = reduce(DataFrame.union, levels).filter(F.col("data").isNull())
    spans = repeats.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return keyed_docs.join(spans, DOCUMENT_KEY, "left")


def _sort_level(chunks: DataFrame, window: int, level: int, max_runs: int) -> DataFrame:
    """Sort the suffixes of text chunks, returning repeated spans and chunks for the next level."""
    chunks = chunks.filter(F.length("data") >= window)
    chunks = chunks.withColumn(
        "piece", F.xxhash64("fingerprint", "start", F.length("data"))
    )
    anchor = window if level else max(1, window // 3)
    find_runs = partial(_split_into_runs, window=window, anchor=anchor, seed=level)

    with RollingTable() as table:
        runs = table.replace(
            map_batches(chunks.select("id", "piece", "data"), find_runs, _RUNS_SCHEMA)
        )
        buckets = SaltedGroups(runs, ["digit"], spread_by=["id", "piece", "skip"])
        bucket_sizes = buckets.agg(
            F.count("*").alias("runs"), F.max("anchors").alias("most_anchors")
        )
        candidate_runs = buckets.join(
            bucket_sizes.filter(F.greatest("runs", "most_anchors") > 1)
        )

        num_splits = F.ceil(F.col("runs") / max_runs)
        split_id = F.pmod(F.xxhash64("id", "piece", "skip", F.lit(level)), num_splits)
        bucket = F.xxhash64("digit", split_id).alias("bucket")
        is_partial = (num_splits > 1).alias("partial")
        runs_agg = F.collect_set(
            F.struct("skip", "suffixes", bucket, is_partial)
        ).alias("runs")
        runs_by_chunk = table.replace(
            candidate_runs.groupBy("id", "piece").agg(runs_agg)
        )

        chunks_with_runs = chunks.join(runs_by_chunk, ["id", "piece"])
        segments = map_batches(
            chunks_with_runs,
            partial(_extract_segments, window=window),
            _SEGMENTS_SCHEMA,
        )
        sort = partial(_sort_buckets, window=window)
        return materialize(map_groups(segments, ["bucket"], sort, _SORT_RESULT_SCHEMA))


@cache
def _compute_hash_powers(length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of an odd rolling-hash base and of its inverse, modulo 2**64."""
    base = int(GOLDEN_GAMMA) + 8 * seed
    factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
    return tuple(np.cumprod(np.repeat(factors, length, axis=1), axis=1))


def _compute_minimizers(
    data: np.ndarray, window: int, anchor: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``anchor``-byte substring and each window's minimizer position."""
    powers, inverses = _compute_hash_powers(_STEP + window, seed)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = mix64(
        (prefix_sums[anchor:] - prefix_sums[:-anchor])
        * inverses[: len(data) + 1 - anchor]
    )

    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width, anchors_per_window = 1, window - anchor + 1
    while step := min(width, anchors_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return hashes, minima & _POSITION_MASK


def _split_into_runs(
    batch: pa.RecordBatch, window: int, anchor: int, seed: int
) -> Iterator[dict]:
    """Split the suffixes of at least ``window`` bytes into runs that share a leading digit."""
    data, bounds = to_flat_bytes(batch["data"])
    split_points = np.sort(np.concatenate((bounds, bounds - window + 1)))
    for base in range(0, len(data) - window + 1, _STEP):
        hashes, minimizer_pos = _compute_minimizers(
            data[base : base + _STEP + window - 1], window, anchor, seed
        )
        is_run_start = mark_run_starts(minimizer_pos)
        is_run_start[
            split_points[
                slice(*np.searchsorted(split_points, [base, base + len(minimizer_pos)]))
            ]
            - base
        ] = True
        run_bounds = base + get_run_bounds(is_run_start)
        rows = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
        window_fits = run_bounds[:-1] + window <= bounds[rows + 1]
        rows = rows[window_fits]
        digits = hashes[minimizer_pos[is_run_start][window_fits]].view(np.int64)
        starts = run_bounds[:-1][window_fits] - bounds[rows]
        ends = run_bounds[1:][window_fits] - bounds[rows]

        # Periodic text produces one run per period. Merge them; a merged run may match itself.
        merged_bounds = get_run_bounds(
            mark_run_starts(rows, digits, starts // _MAX_MERGED_RUN_LENGTH)
        )
        first = merged_bounds[:-1]
        last = merged_bounds[1:] - 1
        yield {
            "id": batch["id"].take(rows[first]),
            "piece": batch["piece"].take(rows[first]),
            "skip": starts[first],
            "suffixes": ends[last] - starts[first],
            "digit": digits[first],
            "anchors": np.diff(merged_bounds),
        }


def _extract_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = memoryview(data)
    slices = (
        view[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return from_flat_bytes(
        np.frombuffer(b"".join(slices), np.uint8), lengths_to_bounds(ends - starts)
    )


def _extract_segments(batch: pa.RecordBatch, window: int) -> Iterator[dict]:
    """Extract the bytes needed to sort the suffixes of each candidate run."""
    data, bounds = to_flat_bytes(batch["data"])
    all_runs = batch["runs"].flatten()
    all_rows = lengths_to_parent_indices(batch["runs"].value_lengths().to_numpy())
    for batch_start in range(0, len(all_runs), _RUNS_PER_BATCH):
        runs, rows = (
            array[batch_start : batch_start + _RUNS_PER_BATCH]
            for array in (all_runs, all_rows)
        )
        offsets = runs.field("skip").to_numpy()
        suffix_counts = runs.field("suffixes").to_numpy()
        starts = bounds[rows] + offsets
        yield {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "start": batch["start"].to_numpy()[rows] + offsets,
            "data": _extract_slices(data, starts, starts + suffix_counts + window - 1),
            "bucket": runs.field("bucket"),
            "partial": runs.field("partial"),
        }


def _group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine suffix groups on their first ``window`` bytes, one digit of up to eight bytes per pass.

    Returns the suffixes that have a duplicate, in group order, and a mask of the group starts.
    """
    width = min(8, 1 << (window.bit_length() - 1))
    digit_view = np.ndarray(len(data) - width + 1, f"u{width}", data, strides=(1,))
    is_duplicate = mark_duplicates(is_group_start)
    suffixes = suffixes[is_duplicate]
    is_group_start = is_group_start[is_duplicate]
    for depth in range(0, window, width):
        digits = digit_view[min(depth, window - width) :][suffixes]
        mismatches = np.flatnonzero(mark_run_starts(digits) & ~is_group_start)
        if len(mismatches):
            bounds = get_run_bounds(is_group_start)
            groups_to_split = np.unique(
                np.searchsorted(bounds, mismatches, "right") - 1
            )
            sizes = bounds[groups_to_split + 1] - bounds[groups_to_split]
            indices = concat_ranges(bounds[groups_to_split], sizes)
            order = indices[
                np.lexsort(
                    (digits[indices].byteswap(), lengths_to_parent_indices(sizes))
                )
            ]
            suffixes[indices] = suffixes[order]
            is_group_start[indices] |= mark_run_starts(digits[order])
            is_duplicate = mark_duplicates(is_group_start)
            suffixes = suffixes[is_duplicate]
            is_group_start = is_group_start[is_duplicate]
    return suffixes, is_group_start


def _sort_buckets(
    batch: pa.RecordBatch, buckets: np.ndarray, window: int
) -> Iterator[dict]:
    """Yield the repeated spans in each bucket and the unresolved chunks of partial buckets."""
    # Identical segments are repeated in full, so only one copy needs to be sorted.
    bucket_ids = lengths_to_parent_indices(np.diff(buckets))
    segment_keys = (
        bucket_ids * len(batch) + batch["data"].dictionary_encode().indices.to_numpy()
    )
    _, distinct_rows, inverse, segment_counts = np.unique_all(segment_keys)
    data, bounds = to_flat_bytes(batch["data"].take(distinct_rows))
    suffix_counts = np.diff(bounds) - window + 1
    is_group_start = np.zeros(suffix_counts.sum(), bool)
    is_group_start[lengths_to_bounds(suffix_counts)[:-1]] = mark_run_starts(
        bucket_ids[distinct_rows]
    )
    repeated, is_group_start = _group_equal_suffixes(
        data, concat_ranges(bounds[:-1], suffix_counts), is_group_start, window
    )

    def build_span_batch(
        rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> dict:
        starts = batch["start"].to_numpy()[rows] + offsets
        keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
        return {
            **keys,
            "start": starts,
            "end": starts + lengths,
            "data": pa.nulls(len(rows)),
        }

    def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_run_start = mark_run_starts(mask)
        is_run_start[bounds[:-1]] = True
        run_bounds = get_run_bounds(is_run_start)
        starts = run_bounds[:-1][mask[run_bounds[:-1]]]
        ends = run_bounds[1:][mask[run_bounds[:-1]]]
        return np.searchsorted(bounds, starts, "right") - 1, starts, ends + window - 1

    duplicate_rows = np.flatnonzero(segment_counts[inverse] > 1)
    yield build_span_batch(
        duplicate_rows,
        np.zeros_like(duplicate_rows),
        np.diff(bounds)[inverse[duplicate_rows]],
    )

    suffix_mask = np.zeros(len(data), bool)
    suffix_mask[repeated] = True
    segments, starts, ends = mask_to_spans(suffix_mask)
    yield build_span_batch(
        distinct_rows[segments], starts - bounds[segments], ends - starts
    )

    is_partial = batch["partial"].to_numpy(zero_copy_only=False)[distinct_rows]
    if is_partial.any():
        suffix_mask[:] = False
        suffix_mask[
            concat_ranges(bounds[:-1][is_partial], suffix_counts[is_partial])
        ] = True
        suffix_mask[repeated[~is_group_start]] = False
        segments, starts, ends = mask_to_spans(suffix_mask)
        unresolved_spans = build_span_batch(
            distinct_rows[segments], starts - bounds[segments], ends - starts
        )
        yield unresolved_spans | {"data": _extract_slices(data, starts, ends)}


def _remove_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool = False
) -> pa.Array:
    """Return each text's merged spans and the bytes that remain after removing them."""
    data, bounds = to_flat_bytes(texts)
    rows = lengths_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        bounds[rows] + offsets.to_numpy() for offsets in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[bounds] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    rows, starts, ends = merge_spans(rows, starts, ends)

    split_points = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(data)])
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    first_span = np.searchsorted(rows, np.arange(len(bounds)))
    kept_bytes = from_flat_bytes(
        data[keep_mask], bounds - lengths_to_bounds(ends - starts)[first_span]
    )
    merged_spans = pa.StructArray.from_arrays(
        [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
    )
    spans_by_text = pa.ListArray.from_arrays(first_span, merged_spans)
    return pa.StructArray.from_arrays([spans_by_text, kept_bytes], ["spans", "kept"])
