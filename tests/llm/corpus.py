"""Helpers for building a small synthetic test corpus that includes edge-case rows."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.support.rows import table

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su Ta ré ßo ña 字 😀".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc hits score size key draw row_id rank fingerprint content span start removed block label rare".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two\tthree",
    "É é\u00a0x\x00y \x1c z",
    "a" * 3000,
    "same " * 300,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random words with occasional punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(900, 30_000)], first_id))
    duplicate_row = (first_id - 1, generate_text(901, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_text(902, 60)),
        (None, generate_text(903, 60)),
        (None, None),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return table(spark, schema, *rows).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def make_ngrams(words: list[str], n: int) -> list[tuple]:
    """Return all word n-grams. A non-empty input with fewer than `n` words yields one shorter n-gram."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]
