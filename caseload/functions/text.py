"""Substring, trimming and sanitization functions. All of them propagate nulls."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

KEYWORD_MAX_LENGTH = 256

# The characters with Unicode's White_Space property.
_WHITE_SPACE = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# ASCII replacements for characters that have no canonical decomposition.
_CHAR_REPLACEMENTS = {
    "œ": "oe",
    "Œ": "OE",
    "æ": "ae",
    "Æ": "AE",
    "ß": "ss",
    "’": "'",
    "\u00a0": " ",
}

_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x180)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)
_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))


def left(text: Column, length: int) -> Column:
    """Return the first ``length`` characters, or an empty string if ``length`` is 0 or less."""
    return F.left(text, F.lit(length))


def right(text: Column, length: int) -> Column:
    """Return the last ``length`` characters, or an empty string if ``length`` is 0 or less."""
    return F.right(text, F.lit(length))


def mid(text: Column, offset: int, length: int) -> Column:
    """Return up to ``length`` characters starting at the zero-based ``offset``."""
    return F.substring(text, offset + 1, length)


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace, including the tabs, line breaks and no-break spaces ``trim`` leaves."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def replace(text: Column, old: str, new: str, regex: bool = False) -> Column:
    """Replace all occurrences of a literal substring or Java regex, from left to right."""
    return (
        F.regexp_replace(text, old, new)
        if regex
        else F.replace(text, F.lit(old), F.lit(new))
    )


def digits_only(text: Column) -> Column:
    """Keep only ASCII digits, for example to normalise phone and company numbers."""
    return F.regexp_replace(text, "[^0-9]+", "")


def remove_accents(text: Column) -> Column:
    """Remove accents from Latin letters and expand ligatures. Other scripts are unchanged."""
    normalised = F.translate(text, _ACCENTED + _COMBINING_MARKS, _UNACCENTED)
    for character, replacement in _CHAR_REPLACEMENTS.items():
        normalised = replace(normalised, character, replacement)
    return normalised


def sanitize(text: Column, upper: bool = True) -> Column:
    """Free text as a plain code: ``Œuvre d’été (abc)`` gives ``OEUVRE_D_ETE``.

    Accents and innermost parentheses go, and each run of separators becomes one underscore.
    """
    cleaned = F.regexp_replace(strip(remove_accents(text)), r"\([^()]*\)", "")
    slug = F.btrim(F.regexp_replace(cleaned, "[' /,_-]+", "_"), F.lit("_"))
    return F.upper(slug) if upper else slug


def keyword(text: Column, max_length: int = KEYWORD_MAX_LENGTH) -> Column:
    """Return the string as an exact-match keyword, or null if it is longer than ``max_length``."""
    return F.when(F.length(text) <= max_length, text)


def keywords(texts: Column, max_length: int = KEYWORD_MAX_LENGTH) -> Column:
    """Filter an array to the exact-match keywords of at most ``max_length`` characters."""
    return F.filter(texts, lambda text: F.length(text) <= max_length)
