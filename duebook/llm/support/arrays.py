"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np

# The multipliers and the increment of the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values to decorrelate similar inputs."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element of each run in which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def get_run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def mark_duplicates(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of all elements in runs of length two or more."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def merge_spans(
    parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per sequence. Offsets must refer to the flat array."""
    order = np.argsort(starts)
    parent_indices = parent_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = mark_run_starts(parent_indices)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        parent_indices[is_run_start],
        starts[is_run_start],
        max_ends[get_run_bounds(is_run_start)[1:] - 1],
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
