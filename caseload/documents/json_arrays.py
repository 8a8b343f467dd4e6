"""Validate that a string is a single JSON value and locate array elements, at any size and nesting depth."""

import json
import re
from array import array

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def element_bounds(text: str) -> array | None:
    """Return the alternating start and end offsets of the top-level elements, or None if the value is not an array.

    Only one element is decoded at a time. Raises ValueError unless the text is exactly one well-formed value.
    """
    pos, bounds = _skip_whitespace(text, 0), None
    if text.startswith("[", pos):
        pos = _skip_whitespace(text, pos + 1)
        bounds = array("q")
        while not text.startswith("]", pos):
            start = _consume_token(",", text, pos) if bounds else pos
            bounds.extend((start, _find_value_end(text, start)))
            pos = _skip_whitespace(text, bounds[-1])
        end = pos + 1
    else:
        end = _find_value_end(text, pos)
    if _skip_whitespace(text, end) < len(text):
        raise ValueError(f"More text follows the value that ends at {end}.")
    return bounds


def _find_value_end(text: str, pos: int) -> int:
    try:
        return _find_value_end_with_decoder(text, pos)
    except RecursionError:
        return _find_value_end_iteratively(text, pos)


def _find_value_end_with_decoder(text: str, pos: int) -> int:
    """Return the value's end offset. The value is discarded, so numbers are not converted and may have any length."""
    return json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=_reject_constant
    ).raw_decode(text, pos)[1]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _find_value_end_iteratively(text: str, pos: int) -> int:
    """Handle nesting past the recursion limit by tracking brackets on a stack and decoding only keys and scalars."""
    bracket_stack = []
    while True:
        if bracket_stack[-1:] == ["}"]:
            _consume_token('"', text, pos)
            pos = _consume_token(
                ":",
                text,
                _skip_whitespace(text, _find_value_end_with_decoder(text, pos)),
            )
        if closing_bracket := _CLOSING_BRACKETS.get(text[pos : pos + 1]):
            bracket_stack.append(closing_bracket)
            pos = _skip_whitespace(text, pos + 1)
            if not text.startswith(closing_bracket, pos):
                continue
        else:
            pos = _skip_whitespace(text, _find_value_end_with_decoder(text, pos))
        while text.startswith(bracket_stack[-1], pos):
            bracket_stack.pop()
            if not bracket_stack:
                return pos + 1
            pos = _skip_whitespace(text, pos + 1)
        pos = _consume_token(",", text, pos)


def _consume_token(token: str, text: str, pos: int) -> int:
    if not text.startswith(token, pos):
        raise ValueError(f"Expected {token} at {pos}.")
    return _skip_whitespace(text, pos + 1)


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE_PATTERN.match(text, pos).end()
