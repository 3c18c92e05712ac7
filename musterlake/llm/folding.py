"""Normalize obfuscated spellings, such as ``1d10t`` or a Cyrillic ``о``, to plain lowercase words."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

# Maps each Latin letter to its homoglyphs: digits, symbols, and lowercase Cyrillic, Greek and other letters. A 1 may
# mean i or l, so both letters are normalized to i.
HOMOGLYPHS = {
    "a": "4@аαɑ",
    "b": "8вьβ",
    "c": "сϲ¢",
    "d": "ԁđ",
    "e": "3еєε",
    "g": "69ɡ",
    "h": "нһ",
    "i": "1lіӏιıł",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "0оοσø",
    "p": "рρ",
    "r": "г",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "2ζ",
}

# Uppercase Greek letters that resemble a different Latin letter than their lowercase forms do.
UPPERCASE_HOMOGLYPHS = {"Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}

_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# Each pattern matches the rare character before its lookbehind, which lets the regex engine skip ahead.
_NUMBER_PATTERN = re.compile(r"[0-9](?<![\w@].)[0-9]*+(?![\w@$])")
_INNER_BAR_PATTERN = re.compile(r"[!|](?<=\w.)(?=\w)")
_DECORATIVE_SYMBOL_PATTERN = re.compile(r"[@$](?:[@$]{2,}+|(?<![\w@$].)[@$]*+(?!\w))")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each code point's replacement on first lookup."""

    def __init__(self, convert: Callable[[str], str | None]) -> None:
        super().__init__()
        self._convert = convert

    def __missing__(self, code_point: int) -> str | None:
        return self.setdefault(code_point, self._convert(chr(code_point)))


def _normalize_char(character: str) -> str | None:
    decomposed = "".join(
        UPPERCASE_HOMOGLYPHS.get(char, char)
        for char in unicodedata.normalize("NFKD", character)
    )
    normalized = unicodedata.normalize(
        "NFC",
        "".join(_HOMOGLYPH_TO_LETTER.get(char, char) for char in decomposed.casefold()),
    )
    visible_chars = [
        char
        for char in normalized
        if unicodedata.category(char) not in ("Mn", "Me", "Cf")
    ]
    return (
        "".join(
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in visible_chars
        )
        or None
    )


def _strip_accents(character: str) -> str:
    return (
        unicodedata.normalize("NFD", character)[0]
        if "LATIN" in unicodedata.name(character, "")
        else character
    )


class WordNormalizer:
    """Split text into normalized, case-folded words, dropping invisible characters, punctuation and plain numbers."""

    def __init__(self) -> None:
        self._folds = _LazyTranslationTable(_normalize_char)
        self._bases = _LazyTranslationTable(_strip_accents)

    def words(self, text: str | None) -> list[str]:
        text = _NUMBER_PATTERN.sub(" ", unicodedata.normalize("NFC", text or ""))
        if "!" in text or "|" in text:
            text = _INNER_BAR_PATTERN.sub("i", text)
        if "@" in text or "$" in text:
            text = _DECORATIVE_SYMBOL_PATTERN.sub(" ", text)
        return text.translate(self._folds).split()

    def without_accents(self, normalized_text: str) -> str:
        """Strip accents from Latin letters one character at a time, so that character offsets are preserved."""
        return (
            normalized_text
            if normalized_text.isascii()
            else normalized_text.translate(self._bases)
        )
