"""Range-partition a corpus into equal-sized shards using sampled split points.

Each document's sort key, ``position``, is its text hash followed by its id hash. This randomises
the corpus order while keeping identical texts adjacent. Positions are sampled in proportion to
size, and their quantiles split the key space into many more ranges than shards. Exact range sizes
are then computed, and oversized ranges are resampled and split again. Each shard is a contiguous
run of ranges.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.support.arrays import lengths_to_bounds, concat_ranges
from duebook.llm.support.rows import unwrap_columns, wrap_columns
from duebook.llm.support.tasks import make_arrow_udf
from duebook.llm.support.texts import as_bytes
from duebook.sources.scratch import temporary_table

_ID_BITS = 22
_SAMPLES_PER_RANGE = 8
_MIN_RANGES_PER_SHARD = 64


class _RangeStats(NamedTuple):
    """Min and max position, row count and byte size of each non-empty range, in key order."""

    least: np.ndarray
    greatest: np.ndarray
    rows: np.ndarray
    size: np.ndarray


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.005,
    range_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``size`` (text length in bytes plus 1) and zero-based ``shard`` and ``slot`` columns.

    Each shard boundary is within half the ``tolerance`` (a fraction of the shard size) or half a
    document of its ideal offset. Identical texts share a shard unless their total size exceeds the
    tolerance and they span a boundary. Rows with the same id and text always share a shard and get
    their slots in arbitrary order. With fewer documents than shards, some shards stay empty.

    The result is independent of input partitioning. Each task sorts one range at a time, of about
    ``range_bytes`` or less, and about a dozen numbers per range are collected to the driver.
    """
    if num_shards < 1 or range_bytes < 1 or tolerance <= 0:
        raise ValueError("shards, ranges and the tolerance must be positive")
    text_hash = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(as_bytes()), _ID_BITS + 1), _ID_BITS
    )
    position = text_hash + F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS))
    size = F.length(as_bytes()).cast("bigint") + 1
    wrapped = wrap_columns(docs, position.alias("position"), size.alias("size"))
    with temporary_table(wrapped.select("position", "size")) as keys:
        ranges = _build_balanced_ranges(keys, num_shards, tolerance, range_bytes)

    byte_offsets = lengths_to_bounds(ranges.size)
    shard_ids = (
        (byte_offsets[:-1] + ranges.size / 2) * num_shards // max(byte_offsets[-1], 1)
    ).astype(np.int64)
    row_offsets = lengths_to_bounds(ranges.rows)[:-1]
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    with_range = wrapped.withColumn(
        "range", _lookup_range(wrapped, ranges.least, shard=shard_ids, slot=first_slot)
    )
    range_window = Window.partitionBy("range.number").orderBy(
        "position", "given.doc_id"
    )
    slot = F.col("range.slot") + F.row_number().over(range_window) - 1
    return unwrap_columns(
        with_range,
        size=F.col("size"),
        shard=F.col("range.shard").cast("int"),
        slot=slot,
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _lookup_range(
    df: DataFrame, split_points: np.ndarray, **attributes: np.ndarray
) -> Column:
    """Look up ``number`` and attributes of the last range starting at or before each position."""
    attributes = {"number": np.arange(len(split_points)), **attributes}

    def lookup_batch(positions: pa.Array) -> pa.Array:
        range_indices = np.searchsorted(split_points, positions.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [values[range_indices] for values in attributes.values()], list(attributes)
        )

    fields = ", ".join(f"{name}: bigint" for name in attributes)
    return make_arrow_udf(df.sparkSession, lookup_batch, f"struct<{fields}>")(
        "position"
    )


def _compute_range_stats(keys: DataFrame, split_points: np.ndarray) -> _RangeStats:
    aggregates = F.min("position"), F.max("position"), F.count("*"), F.sum("size")
    grouped = keys.withColumn(
        "range", _lookup_range(keys, split_points)["number"]
    ).groupBy("range")
    table = grouped.agg(*aggregates).toArrow().sort_by("range")
    return _RangeStats(*(column.to_numpy() for column in table.columns[1:]))


def _build_balanced_ranges(
    keys: DataFrame, num_shards: int, tolerance: float, range_bytes: int
) -> _RangeStats:
    ranges = _compute_range_stats(keys, np.zeros(1, np.int64))
    shard_size = max(ranges.size.sum(), 1) / num_shards
    base_size = min(shard_size / _MIN_RANGES_PER_SHARD, range_bytes)
    while True:
        shard_offsets = lengths_to_bounds(ranges.size) / shard_size
        spans_boundary = np.floor(shard_offsets[:-1]) + 1 < shard_offsets[1:]
        max_size = np.where(
            spans_boundary, min(tolerance * shard_size, 4 * base_size), 4 * base_size
        )
        is_oversized = (ranges.size > max_size) & (ranges.least < ranges.greatest)
        if not is_oversized.any():
            return ranges
        # Split very large ranges to the base size first, then refine only at shard boundaries.
        target_size = np.where(ranges.size > 4 * base_size, base_size, max_size / 4)
        stride = np.where(
            is_oversized, np.ceil(target_size / _SAMPLES_PER_RANGE), 0
        ).astype(np.int64)
        ranges = _compute_range_stats(
            keys, np.union1d(ranges.least, _sample_split_points(keys, ranges, stride))
        )


def _sample_split_points(
    keys: DataFrame, ranges: _RangeStats, stride: np.ndarray
) -> np.ndarray:
    """Return quantiles from one sample per ``stride`` bytes, skipping ranges with a zero stride."""
    with_stride = keys.withColumn(
        "stride", _lookup_range(keys, ranges.least, stride=stride)["stride"]
    )
    jitter = F.pmod(F.xxhash64("position", "stride"), F.lit(1 << 32)) / (1 << 32)
    num_samples = F.floor(F.try_divide("size", "stride") + jitter).alias("draws")
    sampled_keys = with_stride.select("position", num_samples).filter(
        F.col("draws") > 0
    )
    sample = sampled_keys.groupBy("position").sum("draws").toArrow().sort_by("position")
    positions, weights = (column.to_numpy() for column in sample.columns)
    quantiles = positions[np.diff(lengths_to_bounds(weights) // _SAMPLES_PER_RANGE) > 0]

    # Always split off the last position, so a range shrinks even if the sample missed it.
    split_points = np.append(quantiles, ranges.greatest[stride > 0])
    has_single_text = ranges.least >> _ID_BITS == ranges.greatest >> _ID_BITS
    in_single_text_range = has_single_text[
        np.searchsorted(ranges.least, split_points, "right") - 1
    ]
    text_hashes, counts = np.unique_counts(
        split_points[~in_single_text_range] >> _ID_BITS
    )
    # Isolate a text that spans several quantiles in its own range, to be split by id if needed.
    text_bounds = concat_ranges(text_hashes, np.minimum(counts, 2)) << _ID_BITS
    return np.append(split_points[in_single_text_range], text_bounds[text_bounds >= 0])
