"""Fuzz the parsers and sanitizer against Python reference implementations using randomly corrupted synthetic text."""

import random
import re
import unicodedata

from pyspark.sql import functions as F

from caseload.documents.downloads import audit_files
from caseload.functions.text import sanitize
from tests.support.documents import audit_file
from tests.support.rows import assert_rows, table


def generate_corrupted_texts(seed_texts, alphabet, count=5000):
    rng, texts = random.Random(0), set()
    for _ in range(count):
        chars = list(rng.choice(seed_texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        texts.add("".join(chars))
    return sorted(texts)


def assert_matches_python(spark, column_fn, reference_fn, texts):
    expected = [(text, reference_fn(text)) for text in texts]
    assert sum(value is not None for _, value in expected) > 20
    assert_rows(
        table(spark, "x string", *texts).select("x", column_fn(F.col("x"))), expected
    )


def test_json_validation_matches_python_parser(spark):
    seed_texts = [
        '[{"a":1,"b":[-0.5e1,null]},true]',
        '[" \\u00e9\\n"]',
        "[[],{}]",
        '{"a":0,"aa":[1]}',
        "[10]",
    ]
    texts = generate_corrupted_texts(seed_texts, '[]{}",:\\/*# \n\t\f\0-+.eE01a\u00a0')
    rows = [(i, "a.json", text) for i, text in enumerate(texts)]
    audit_df = audit_files(
        table(spark, "file_id long, file_name string, file_content string", *rows),
        ["a"],
    ).verdicts
    assert_rows(
        audit_df.select("file_id", "status"),
        [(i, audit_file(name, text, ["a"])[1]) for i, name, text in rows],
    )


def test_sanitize_matches_python_reference(spark):
    def reference_sanitize(text):
        decomposed = "".join(
            unicodedata.normalize("NFD", c) if "À" <= c <= "ſ" else c for c in text
        )
        replacements = {
            "œ": "oe",
            "Œ": "OE",
            "æ": "ae",
            "Æ": "AE",
            "ß": "ss",
            "’": "'",
            "\u00a0": " ",
        }
        normalized = (
            re.sub("[\u0300-\u036f]", "", decomposed)
            .translate(str.maketrans(replacements))
            .strip()
        )
        words = re.findall("[^-' /,_]+", "".join(re.split(r"\([^()]*\)", normalized)))
        return "_".join(words).upper()

    alphabet = (
        "".join(map(chr, range(0xA0, 0x190))) + "()' /,-_’\t\n\u2003\u0301йΐ😀" * 15
    )
    assert_matches_python(
        spark,
        sanitize,
        reference_sanitize,
        generate_corrupted_texts(["a (b (c) d)", " x-y ", ""], alphabet),
    )
