"""Pretrained tokenizers that are serialised with Spark tasks and applied to Arrow arrays."""

import hashlib
import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from duebook.llm.support.arrays import lengths_to_bounds, get_run_bounds
from duebook.llm.support.texts import (
    iter_block_slices,
    to_flat_bytes,
    from_flat_bytes,
    pieces,
)

DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"

# Encoding uses about 15 times as much memory as the input text.
BLOCK_BYTES = 4 << 20

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_BYTES_PER_CALL = 256 << 10
_WORDS_PER_STRING = 256
_WORD_CACHE_BYTES = 6 << 20

# The library needs 150 times a string's size in memory, so long strings are encoded in chunks.
_PIECE_CHARACTERS = 1 << 15
# Digits with Latin, Cyrillic and East Asian letters, and ASCII and East Asian punctuation.
_LETTERS_AND_DIGITS = "0-9A-Za-zА-яぁ-ゖァ-ヺ一-龥가-힣"
_PUNCTUATION = r"!-/:-@\[-`{-~、。！，：；？"


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that holds its vocabulary in memory, so executors need no access to the file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(
        cls, file: str = DEFAULT_VOCAB_FILE, folder: str | None = None
    ) -> "Tokenizer":
        """Read a ``.json`` or ``.model`` file, by default from the folder in ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{file} is neither a .json nor a .model vocabulary")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of the vocabulary, library name and library version, which determine token ids."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()[:32]

    @property
    def vocabulary_size(self) -> int:
        """The vocabulary size, which is also the first unused token id."""
        return _load_encoder(self, False)[1]

    def encode(self, texts: pa.Array, specials_as_text: bool = False) -> pa.ListArray:
        """Encode each text as token ids, without adding special tokens, truncating or padding.

        Special token strings in the input get the library's default handling, unless
        ``specials_as_text`` is set, in which case they are encoded as ordinary text.
        """
        return _load_encoder(self, specials_as_text)[0](texts)


def _to_list_array(rows: Sequence[Sequence[int]]) -> pa.ListArray:
    offsets = lengths_to_bounds(np.fromiter(map(len, rows), np.int64, len(rows)))
    ids = np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(offsets, ids)


def _make_batched_encoder(
    encode: Callable[[list[str]], Sequence[Sequence[int]]],
) -> Callable[[pa.Array], pa.ListArray]:
    def encode_in_batches(texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.large_string())
        batches = [
            _to_list_array(encode(strings[b].to_pylist()))
            for b in iter_block_slices(texts, _BYTES_PER_CALL)
        ]
        return pa.concat_arrays(batches or [_to_list_array([])])

    return encode_in_batches


@lru_cache(maxsize=4)
def _load_encoder(
    tokenizer: Tokenizer, specials_as_text: bool
) -> tuple[Callable[[pa.Array], pa.ListArray], int]:
    if tokenizer.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return _make_batched_encoder(
            lambda texts: processor.encode(texts, num_threads=1)
        ), len(processor)

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_padding()
    model.no_truncation()
    model.encode_special_tokens = specials_as_text
    encode = _make_batched_encoder(
        lambda texts: [
            row.ids for row in model.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )
    config = json.loads(tokenizer.content)
    if (token_bytes := _get_token_byte_lengths(config)) is not None:
        encode = _CachingWordEncoder(
            encode, token_bytes, _compile_token_boundary_pattern(config)
        )
    return encode, model.get_vocab_size()


def _compile_token_boundary_pattern(config: dict) -> re.Pattern:
    """Compile a regex of safe split points for plain byte-level BPE, even in unspaced text."""
    added_tokens = (token["content"] for token in config.get("added_tokens") or [])
    char_pairs = {
        pair for content in added_tokens for pair in pairwise(map(re.escape, content))
    }
    not_in_added_token = "".join(
        f"(?!(?<={left}){right})" for left, right in char_pairs
    )
    word_end = rf"(?<=\S)(?=[ \n])|(?<=[{_LETTERS_AND_DIGITS}])(?=[{_PUNCTUATION}])"
    return re.compile(f"(?:{word_end}){not_in_added_token}")


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return byte lengths indexed by token id, or None if this is not a plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    is_plain_bpe = (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token[flag]
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(" " in token["content"] for token in added)
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


class _CachingWordEncoder:
    """An encoder that deduplicates words before encoding and caches the first few megabytes.

    The ids match those from encoding the whole text. A byte-level BPE never merges a non-whitespace
    character with a following space, so texts can be split there and the results concatenated.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        token_bytes: np.ndarray,
        boundary_pattern: re.Pattern,
    ):
        self.encode = encode
        self.token_bytes = token_bytes
        self.borders = boundary_pattern
        self._memory = pa.array([], pa.large_binary()), _to_list_array([])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = self._free_gaps(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._memory
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([cached_ids, self._encode_words(new_words)])
        if (
            len(to_flat_bytes(cached_words)[0]) + len(to_flat_bytes(new_words)[0])
            <= _WORD_CACHE_BYTES
        ):
            self._memory = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, word_offsets = to_flat_bytes(words)
        is_run_start = ~self._free_gaps(data)[word_offsets[:-1]]
        is_run_start[::_WORDS_PER_STRING] = True
        strings = (
            from_flat_bytes(data, word_offsets[get_run_bounds(is_run_start)])
            .cast(pa.large_string())
            .to_pylist()
        )
        chunks = [
            chunk
            for text in strings
            for chunk in pieces(text, self.borders, _PIECE_CHARACTERS)
        ]
        ids = self.encode(pa.array(chunks, pa.large_string())).flatten()
        token_offsets = lengths_to_bounds(self.token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    @staticmethod
    def _free_gaps(data: np.ndarray) -> np.ndarray:
        """Mark safe splits: spaces after visible ASCII or U+00C0 to U+07FF (never whitespace)."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:] = (data > 0x20) & (data < 0x7F)
        is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary[:-1] &= data == 0x20
        return is_boundary
