"""Test JSON array splitting against Python's parser on synthetic, mostly malformed input, including deep nesting."""

import json
import random

from caseload.documents.json_arrays import element_bounds

_JSON_TOKENS = [
    "[",
    "[",
    "]",
    "]",
    "{",
    "}",
    ",",
    ":",
    " ",
    '"a"',
    '"]\\""',
    "1",
    "-0.5e1",
    "null",
    '{"k":',
    "[]",
]


def try_parse(parser, text):
    try:
        return parser(text)
    except ValueError:
        return "malformed"


def by_bounds(text):
    bounds = element_bounds(text)
    return (
        None
        if bounds is None
        else [
            json.loads(text[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
        ]
    )


def by_parser(text):
    value = json.loads(text)
    return value if isinstance(value, list) else None


def test_element_bounds_match_python_parser_on_random_input():
    rng = random.Random(1)
    for text in (
        "".join(rng.choices(_JSON_TOKENS, k=rng.randint(0, 6))) for _ in range(40_000)
    ):
        assert try_parse(by_bounds, text) == try_parse(by_parser, text), text


def test_nesting_depth_does_not_affect_validation():
    for text in (
        '{"a": [1, {}], "b": null }',
        "1 , 2",
        "",
        '{"a"}',
        "{1: 2}",
        '{"a": 1,}',
        "[1}",
        "1 2",
        "1,",
    ):
        deep_json = "[" * 30_000 + text + "]" * 30_000
        assert (try_parse(element_bounds, deep_json) == "malformed") == (
            try_parse(by_parser, f"[{text}]") == "malformed"
        ), text
