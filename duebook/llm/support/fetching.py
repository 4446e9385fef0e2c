"""Fetch the texts of a small subset of documents without shuffling the whole corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.support.tasks import make_arrow_udf
from duebook.llm.support.texts import DOCUMENT_KEY

_BLOOM_KEYS_PER_WORD = 4
# 32 MB, which still filters out half of the non-matching texts at 100 million keys.
_MOST_WORDS = 1 << 22
_BLOOM_MAX_OVERFILL = 8


def fetch_documents(rows: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row for each requested document key. ``doc_keys`` is read three times.

    A size-limited Bloom filter drops most non-matching rows at the scan, and a semi join does the
    exact match. If there are too many keys for the filter, all texts are shuffled once and the
    result is the same.
    """
    words = doc_keys.count() // _BLOOM_KEYS_PER_WORD + 1
    if words <= _BLOOM_MAX_OVERFILL * _MOST_WORDS:
        rows = rows.filter(_bloom_might_contain(doc_keys, min(words, _MOST_WORDS)))
    return rows.join(doc_keys, DOCUMENT_KEY, "left_semi").dropDuplicates(DOCUMENT_KEY)


def _bloom_might_contain(doc_keys: DataFrame, words: int) -> Column:
    word_index = F.pmod(F.xxhash64("id"), F.lit(words))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(id, {probe}))" for probe in range(3))
    )
    nonzero_words = doc_keys.groupBy(word_index).agg(F.bit_or(bitmask)).toArrow()
    bloom = np.zeros(words, np.int64)
    bloom[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()

    def look_up_words(indices: pa.Array) -> pa.Array:
        return pa.array(bloom[indices.to_numpy()])

    return (
        make_arrow_udf(doc_keys.sparkSession, look_up_words, "bigint")(
            word_index
        ).bitwiseAND(bitmask)
        == bitmask
    )
