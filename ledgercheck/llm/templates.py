"""Normalize texts into templates with typed placeholders (slots) for numbers, names and units.

"Anna walks 5 km" and "Omar walks twelve miles" both become "<name> walks <number> <unit>".
Punctuation and whitespace are ignored. Each token is encoded in 64 bits: a hash of its
case-folded text, with the two lowest bits reserved for the slot type.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from enum import IntEnum
from functools import cache

import numpy as np

SLOT_BITS = 0b11


class Slot(IntEnum):
    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


# A token is a run of letters, a number including its separators, or a standalone character.
_GAP, _NUMBER_MARK, _LETTER, _DIGIT, _ALONE = range(5)
# Kana and Han are written without spaces, so each character is a separate token.
_UNSPACED_SCRIPT_RANGES = (slice(0x3040, 0x3100), slice(0x3400, 0xA000))

_NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    """.split())
# Units of length, mass, volume, time, currency and proportion: symbols, then pluralizable words.
_UNIT_SYMBOLS = (
    "mm cm km ft feet inches mph mg kg lb lbs oz ml sec min hr % $ € £ ¥ ° percent yen"
)
_UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
"""
_UNITS = frozenset(_UNIT_SYMBOLS.split()) | {
    word + suffix for word in _UNIT_WORDS.split() for suffix in ("", "s")
}
# Words that are often capitalised at the start of a sentence and must not be treated as names.
_SENTENCE_STARTERS = frozenset("""
    a an the this that these those each every all some there it its we you they their i
    if when while after before then so but and or in on at of to for from with by as
    what which who whom whose where why how is are was were do does did can could would should
    find compute calculate solve let suppose given
    """.split())
# Normalize gendered pronouns, since they change when a name is substituted.
_PRONOUNS = {
    "she": "he",
    "her": "his",
    "hers": "his",
    "him": "his",
    "herself": "himself",
}

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_FIXED_RATIO = 1 / 3


def encode_tokens(text: str) -> np.ndarray:
    """Encode a text as 64-bit token codes.

    A word is treated as a name if it is capitalised, not all uppercase, and not a known word.
    """
    codes = _infer_token_codes(text)
    known_hashes, known_codes = _build_known_word_table()
    token_hashes = codes - (codes & SLOT_BITS)
    indices = np.searchsorted(known_hashes[:-1], token_hashes)
    return np.where(known_hashes[indices] == token_hashes, known_codes[indices], codes)


def iter_window_hashes(
    codes: np.ndarray, widths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(width, starts, hashes)`` for the sliding token windows of each width.

    Each window is hashed by its case-folded text, which matches copies that differ only in case.
    A window with slots is also hashed as a template, unless too few fixed words remain for a
    meaningful match.
    """
    slots = codes & SLOT_BITS
    code_variants = np.stack([codes ^ slots, np.where(slots, slots, codes)])
    slot_prefix_sums = np.concatenate([[0], np.cumsum(slots != 0)])
    for width in widths:
        n_windows = len(codes) - width + 1
        if n_windows < 1:
            continue
        hashes = np.zeros((2, n_windows), np.uint64)
        for offset in range(width):
            hashes += code_variants[:, offset : offset + n_windows]
            hashes *= _HASH_MULTIPLIER
        n_slots = slot_prefix_sums[width:] - slot_prefix_sums[:n_windows]
        template_starts = np.flatnonzero(
            (n_slots > 0) & (n_slots <= width * (1 - _MIN_FIXED_RATIO))
        )
        starts = np.concatenate([np.arange(n_windows), template_starts])
        yield width, starts, np.concatenate([hashes[0], hashes[1, template_starts]])


def _infer_token_codes(text: str) -> np.ndarray:
    """Return a text's token codes, inferring slot types from character classes alone."""
    class_table, casefold_table, is_upper = _build_char_tables()
    code_points = np.frombuffer(
        f" {text} ".replace("ß", "ss").encode("utf-32-le"), "<u4"
    )
    classes = class_table.take(code_points)
    is_digit = classes == _DIGIT
    classes[1:-1][
        (classes[1:-1] == _NUMBER_MARK) & is_digit[:-2] & is_digit[2:]
    ] = _DIGIT

    starts = np.flatnonzero(
        np.append(True, (classes[1:] != classes[:-1]) | (classes[1:] == _ALONE))
    )
    lengths = np.diff(starts, append=len(code_points))
    char_offsets = np.arange(len(code_points)) - np.repeat(starts, lengths)
    char_hashes = (char_offsets << 21 | casefold_table.take(code_points)).view(
        np.uint64
    ) * _HASH_MULTIPLIER
    hashes = np.add.reduceat(
        (char_hashes ^ char_hashes >> 32) * _HASH_MULTIPLIER, starts
    )

    token_indices = np.flatnonzero(classes[starts] >= _LETTER)
    first_pos = starts[token_indices]
    last_pos = starts[token_indices + 1] - 1
    is_name = is_upper[code_points[first_pos]] & ~is_upper[code_points[last_pos]]
    slots = is_digit[first_pos] * Slot.NUMBER.value + is_name * Slot.NAME.value
    return hashes[token_indices] << 2 | slots.astype(np.uint64)


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables for character class, case-folded form and uppercase flag."""
    casefold_table = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = casefold_table.copy().view("<U1")
    is_letter = np.strings.isalpha(characters)
    class_table = np.full(len(casefold_table), _GAP, np.uint8)
    class_table[is_letter] = _LETTER
    class_table[np.strings.isdecimal(characters)] = _DIGIT
    class_table[list(map(ord, ".,/"))] = _NUMBER_MARK
    for code_points in (*_UNSPACED_SCRIPT_RANGES, list(map(ord, "%$€£¥°"))):
        class_table[code_points] = _ALONE
    is_upper = is_letter & np.strings.isupper(characters)
    is_cased = is_upper | np.strings.islower(characters)
    casefold_table[is_cased] = [
        ord(letter.casefold()[0]) for letter in characters[is_cased]
    ]
    return class_table, casefold_table, is_upper


@cache
def _build_known_word_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of words with a known slot type, and their token codes."""
    word_slots = dict.fromkeys(
        [*_SENTENCE_STARTERS, *_PRONOUNS, *_PRONOUNS.values()], Slot.NONE
    )
    word_slots |= dict.fromkeys(_NUMBER_WORDS, Slot.NUMBER) | dict.fromkeys(
        _UNITS, Slot.UNIT
    )
    word_hashes = _infer_token_codes(" ".join(word_slots))
    normalized_hashes = _infer_token_codes(
        " ".join(_PRONOUNS.get(word, word) for word in word_slots)
    )
    order = np.argsort(word_hashes)
    return (
        word_hashes[order],
        (normalized_hashes | np.array(list(word_slots.values()), np.uint64))[order],
    )
