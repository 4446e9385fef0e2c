"""Text helpers: Spark column expressions, plus flat byte buffers and tokenization within tasks."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.llm.support.arrays import lengths_to_bounds

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def as_bytes(text: Column | str = "text") -> Column:
    """Return the text's raw UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def as_text(text: Column | str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def content_digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of text or bytes, for use as a content identifier."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def document_key(doc_id: Column, fingerprint: Column) -> list[Column]:
    """Build a non-null (``id``, ``fingerprint``) join key that avoids skew from duplicate texts.

    Rows share a key only if they have the same id and the same text.
    """
    non_null_id = F.coalesce(doc_id.cast("bigint"), F.xxhash64(fingerprint))
    return [non_null_id.alias("id"), fingerprint.alias("fingerprint")]


DOCUMENT_KEY = ["id", "fingerprint"]


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and each text's bounds. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_flat_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds. The inverse of :func:`to_flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_block_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield array slices of at most ``max_bytes`` bytes. A longer text gets its own slice."""
    bounds, start = to_flat_bytes(texts)[1], 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, stop_within_limit)
        yield slice(start, stop)
        start = stop


def pieces(text: str, separator: re.Pattern, min_chars: int) -> Iterator[str]:
    """Split a text at the first separator after every ``min_chars`` characters, omitting that separator."""
    start = 0
    while match := separator.search(text, start + min_chars):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Words are runs of ASCII letters, digits and non-ASCII characters."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts into words, lowercasing ASCII letters only."""
        data, bounds = to_flat_bytes(texts)
        in_word = _IS_WORD_BYTE[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        words = from_flat_bytes(
            _LOWERCASE_TABLE[data[in_word]], lengths_to_bounds(ends + 1 - starts)
        ).dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)
