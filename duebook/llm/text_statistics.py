"""Language-independent character, word and line statistics for texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from duebook.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_parent_indices,
    get_run_bounds,
    mark_run_starts,
)
from duebook.llm.support.tasks import make_arrow_udf
from duebook.llm.support.texts import Words, as_bytes, to_flat_bytes

# Bytes in each character class. A non-ASCII character counts as lowercase via its leading byte.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".,;:",
    "emphasis": b"!?",
    "bracket": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "continuation": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CHAR_CLASS = np.full(256, list(_CHAR_CLASSES).index("symbol"), np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES.values()):
    _BYTE_TO_CHAR_CLASS[list(_members)] = _number

STATISTICS = (
    *(f"{name}_share" for name in _CHAR_CLASSES if name != "continuation"),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "lines",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)

_BLOCK_BYTES = 1 << 20


def text_statistics(spark: SparkSession, text: Column | str = "text") -> Column:
    """Return a struct of ``STATISTICS`` for the full text. All are 0 for a null or empty text."""
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return make_arrow_udf(
        spark, _compute_statistics, f"struct<{fields}>", _BLOCK_BYTES
    )(as_bytes(text))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    stats = (
        _compute_character_stats(texts)
        | _compute_word_stats(texts)
        | _compute_line_stats(texts)
    )
    stats["words_per_line"] = _safe_divide(stats["words"], stats["lines"])
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_distinct_and_mode(
    text_indices: np.ndarray, values: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct value count and mode frequency. Values must fit in 40 bits."""
    keys = np.sort(text_indices << 40 | values)
    bounds = get_run_bounds(mark_run_starts(keys))
    text_indices = keys[bounds[:-1]] >> 40
    mode_counts = np.zeros(texts, np.int64)
    np.maximum.at(mode_counts, text_indices, np.diff(bounds))
    return np.bincount(text_indices, minlength=texts), mode_counts


def _compute_character_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = to_flat_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * len(_CHAR_CLASSES), np.diff(bounds))
    bin_indices += _BYTE_TO_CHAR_CLASS[data]
    histogram = np.bincount(
        bin_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(len(texts), -1)
    class_counts = dict(zip(_CHAR_CLASSES, histogram.T, strict=True))
    char_counts = np.diff(bounds) - class_counts.pop("continuation")
    return {
        f"{name}_share": _safe_divide(count, char_counts)
        for name, count in class_counts.items()
    }


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words, num_texts = Words.of(texts), len(texts)
    text_indices = lengths_to_parent_indices(words.counts)
    lengths = np.diff(to_flat_bytes(words.vocabulary)[1])[words.ids]
    distinct_counts, mode_counts = _count_distinct_and_mode(
        text_indices, words.ids, num_texts
    )

    hashes = mix64(words.ids.astype(np.uint64) + 1)
    trigrams = (
        (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:]
    ) >> 24
    in_same_text = text_indices[:-2] == text_indices[2:]
    total_trigrams = np.maximum(words.counts - 2, 0)
    distinct_trigrams, _ = _count_distinct_and_mode(
        text_indices[2:][in_same_text], trigrams[in_same_text].view(np.int64), num_texts
    )
    return {
        "words": words.counts,
        "mean_word_bytes": _safe_divide(
            np.bincount(text_indices, lengths, num_texts), words.counts
        ),
        "short_word_share": _safe_divide(
            np.bincount(text_indices, lengths <= 3, num_texts), words.counts
        ),
        "distinct_word_share": _safe_divide(distinct_counts, words.counts),
        "top_word_share": _safe_divide(mode_counts, words.counts),
        "repeated_trigram_share": _safe_divide(
            total_trigrams - distinct_trigrams, total_trigrams
        ),
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    num_texts = len(texts)
    lines = lines_by_text.flatten()
    data, bounds = to_flat_bytes(lines)
    ends = bounds[1:].copy()
    ends[ends > bounds[:-1]] -= data[ends[ends > bounds[:-1]] - 1] == ord("\r")
    is_non_empty = ends > bounds[:-1]
    text_indices = lengths_to_parent_indices(lines_by_text.value_lengths().to_numpy())[
        is_non_empty
    ]
    line_counts = np.bincount(text_indices, minlength=num_texts)
    distinct_counts, _ = _count_distinct_and_mode(
        text_indices,
        lines.dictionary_encode().indices.to_numpy()[is_non_empty],
        num_texts,
    )
    has_end_punctuation = np.isin(data[ends[is_non_empty] - 1], list(b'.!?"'))
    return {
        "lines": line_counts,
        "repeated_line_share": _safe_divide(line_counts - distinct_counts, line_counts),
        "finished_line_share": _safe_divide(
            np.bincount(text_indices, has_end_punctuation, num_texts), line_counts
        ),
    }
