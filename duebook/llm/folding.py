"""Normalize obfuscated spellings that abusive text uses to evade a blocklist."""

import re
import sys
import unicodedata
from functools import cache

import numpy as np

from duebook.llm.support.texts import pieces

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols, mapped to the letters they replace. A 1 may also be an l.
LEET_SUBSTITUTIONS = dict(zip("01345789@$!", "oieastbgasi", strict=True))

_SPACE, _DROPPED = ord(" "), 0
_GAP, _LETTER, _DIGIT, _SIGN = range(4)
# Higher code points are only ideographs, tags and private-use characters.
_CODE_POINT_LIMIT = 0x20000

# Normalization uses 30 bytes per character, so long texts are processed in chunks. Splitting on
# whitespace is safe because no character affects how another is normalized across it.
_PIECE_CHARACTERS = 1 << 16
_WHITE_SPACE = re.compile(r"\s")


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build tables mapping code points to normalized form, character class and leetspeak letter."""
    fold_table = np.arange(sys.maxunicode + 1, dtype="<u4")
    class_table = np.full(len(fold_table), _LETTER, np.uint8)
    for code_point, character in enumerate(map(chr, range(_CODE_POINT_LIMIT))):
        category = unicodedata.category(character)
        if category == "Cf" or 0x300 <= code_point < 0x370:
            fold_table[code_point] = _DROPPED
        elif category[0] in "LM":
            fold_table[code_point] = ord(character.lower()[0])
        elif category[0] == "N":
            class_table[code_point] = _DIGIT
        else:
            fold_table[code_point], class_table[code_point] = _SPACE, (
                _SIGN if character in LEET_SUBSTITUTIONS else _GAP
            )
    for letter, homoglyphs in HOMOGLYPHS.items():
        fold_table[list(map(ord, homoglyphs))] = ord(letter)
    leet_table = fold_table.copy()
    leet_table[list(map(ord, LEET_SUBSTITUTIONS))] = list(
        map(ord, LEET_SUBSTITUTIONS.values())
    )
    return fold_table, class_table, leet_table


def get_normalized_variants(text: str) -> list[str]:
    """Return variants of the text as lower-case words, separated and padded by single spaces.

    Styled letters and homoglyphs become plain letters, and invisible characters are removed.
    Accented letters are preserved, since they distinguish words. In a word containing a letter,
    digits, interior symbols and a leading $ are decoded as leetspeak. If these include a 1, two
    variants of equal length are returned, one with i and one with l.
    """
    chunk_variants = [
        _normalize_chunk(chunk)
        for chunk in pieces(text, _WHITE_SPACE, _PIECE_CHARACTERS)
    ]
    variant_indices = (0, -1)[: max(map(len, chunk_variants))]
    return [
        " " + "".join(variants[i][1:] for variants in chunk_variants)
        for i in variant_indices
    ]


@cache
def _compile_combining_marks_pattern() -> re.Pattern:
    characters = map(chr, range(_CODE_POINT_LIMIT))
    marks = (
        c
        for c in characters
        if unicodedata.combining(unicodedata.normalize("NFKD", c)[0])
    )
    return re.compile(f"[{''.join(marks)}]{{30}}")


def _normalize_nfkc(text: str) -> str:
    """Return the text in NFKC form.

    Reordering the combining marks on a letter takes quadratic time, so long sequences are split
    with combining grapheme joiners, as in Unicode's stream-safe text format.
    """
    if unicodedata.is_normalized("NFKC", text):
        return text
    stream_safe_text = _compile_combining_marks_pattern().sub(
        "\\g<0>\N{COMBINING GRAPHEME JOINER}", text
    )
    return unicodedata.normalize("NFKC", stream_safe_text)


def _normalize_chunk(text: str) -> list[str]:
    fold_table, class_table, leet_table = _build_lookup_tables()
    code_points = np.frombuffer(_normalize_nfkc(f" {text} ").encode("utf-32-le"), "<u4")
    folded = fold_table[code_points]
    if not folded.all():
        code_points = code_points[folded != _DROPPED]
        folded = folded[folded != _DROPPED]

    char_classes = class_table[code_points]
    leet_indices = np.flatnonzero(char_classes >= _DIGIT)
    if len(leet_indices):
        has_next = folded[leet_indices + 1] != _SPACE
        has_prev = folded[leet_indices - 1] != _SPACE
        is_embedded = has_next & (has_prev | (code_points[leet_indices] == ord("$")))
        leet_indices = leet_indices[
            (char_classes[leet_indices] == _DIGIT) | is_embedded
        ]
        in_word = folded != _SPACE
        in_word[leet_indices] = True
        word_ids = np.cumsum(~in_word)
        leet_indices = leet_indices[
            np.isin(
                word_ids[leet_indices], word_ids[char_classes == _LETTER], kind="table"
            )
        ]
        folded[leet_indices] = leet_table[code_points[leet_indices]]

    variants = [folded]
    if len(ambiguous_indices := leet_indices[code_points[leet_indices] == ord("1")]):
        variants.append(folded.copy())
        variants[1][ambiguous_indices] = ord("l")
    is_non_space = folded != _SPACE
    keep_mask = np.append(True, is_non_space[1:] | is_non_space[:-1])
    return [variant[keep_mask].tobytes().decode("utf-32-le") for variant in variants]


def fold(text: str) -> str:
    """Return the first variant from :func:`get_normalized_variants`."""
    return get_normalized_variants(text)[0]
