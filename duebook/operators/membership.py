"""Bloom filter for dropping most non-matching rows at scan time, before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES_PER_WORD = 4
_BITS_PER_HASH = 3

# Caps the filter at 32 MB. The false positive rate rises beyond 16 million hashes.
MOST_WORDS = 1 << 22


def bloom_might_contain(value: Column, hashes_df: DataFrame) -> Column:
    """Test whether a 64-bit hash might be in ``hashes_df``, using a Bloom filter.

    ``hashes_df`` has one column and is scanned twice. There are no false negatives, but callers
    must handle occasional false positives.
    """
    size = min(hashes_df.count() // _HASHES_PER_WORD + 1, MOST_WORDS)
    word_index, mask = _get_word_and_mask(hashes_df[0], size)
    nonzero_words = hashes_df.groupBy(word_index).agg(F.bit_or(mask)).toArrow()
    words = np.zeros(size, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    words_table = pa.table({"words": pa.ListArray.from_arrays([0, size], words)})
    bloom_filter = hashes_df.sparkSession.createDataFrame(
        words_table, "words array<bigint>"
    ).scalar()

    word_index, mask = _get_word_and_mask(value, size)
    return F.get(bloom_filter, word_index).bitwiseAND(mask) == mask


def _get_word_and_mask(value: Column, size: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a hash."""
    mask = F.lit(0).cast("bigint")
    for seed in range(_BITS_PER_HASH):
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.hash(value, F.lit(seed))
        )
        mask = mask.bitwiseOR(bit)
    return F.pmod(value, F.lit(size)).cast("int"), mask
