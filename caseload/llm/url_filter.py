"""URL allowlist and blocklist filtering that evaluates all glob rules in a single pass.

The rules are compiled into a Shift-And automaton (Baeza-Yates and Gonnet, 1992): each pattern character is a bit
in a vector of 64-bit words, and a wildcard is a self-loop that keeps its bit set. One shift and a few masks per
byte advance every rule, vectorized with numpy over a batch of URLs. No shuffle is required.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import named
from caseload.llm.canonical_urls import canonical
from caseload.llm.tasks import WorkerSingleton, make_text_udf
from caseload.llm.words import lengths_to_offsets

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN_PATTERN = re.compile(r"\*+|\\?.", re.DOTALL)
_ALL_BYTES = np.arange(256)
_NOT_SLASH = _ALL_BYTES != ord("/")
_IS_UTF8_CONTINUATION = _ALL_BYTES & 0xC0 == 0x80
_STATE_WORDS = 2**16
_LONG_URL_THRESHOLD = 1024


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns a verdict to URLs whose concatenated host and path fully match one of its globs.

    ``*`` matches any characters except a slash, ``**`` any characters, and ``?`` a single non-slash character.
    A backslash escapes the next character. URLs are matched in ``canonical`` form unless ``as_written`` is set.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]
    as_written: bool = False


def glob_rule(verdict: str, glob: str) -> UrlRule:
    """Create a rule for a single glob, using the glob as the rule name."""
    return UrlRule(glob, verdict, (glob,))


def site_rules(*sites: tuple[str, str, str], as_written: bool = True) -> list[UrlRule]:
    """Create rules from ``(verdict, host, path prefix)`` tuples, including subdomains and sorted longest first."""
    rules = []
    for verdict, host, path in sites:
        prefix_glob = re.sub(r"[*?\\]", r"\\\g<0>", host + path) + "**"
        rules.append(
            UrlRule(host + path, verdict, (prefix_glob, "*." + prefix_glob), as_written)
        )
    return sorted(rules, key=lambda rule: -len(rule.name))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    id_column: str = "page_id",
) -> DataFrame:
    """Return each row's id, the ``host`` and ``path`` of its ``url``, the first matching ``rule`` and a ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Rows are classified independently, so duplicates get the same verdict. Long URLs are never truncated.
    """
    globs = [
        (glob, rule.as_written, rule.name, rule.verdict)
        for rule in rules
        for glob in rule.globs
    ]
    matcher = WorkerSingleton(
        pages.sparkSession, (globs, default), lambda args: _RuleMatcher(*args)
    )
    classify_udf = make_text_udf(
        lambda urls: matcher.get().decide(urls), "struct<rule: string, verdict: string>"
    )
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.select(
        named(id_column).alias("id"), host.alias("host"), path.alias("path")
    )
    classified_df = parsed_df.withColumn(
        "decision", classify_udf(F.concat("host", "path"))
    )
    return classified_df.select(
        F.col("id").alias(id_column), "host", "path", "decision.*"
    )


class WildcardAutomaton:
    """Shift-And automaton for a list of globs. Each glob has a start bit plus one bit per byte it consumes."""

    def __init__(self, globs: Sequence[str]):
        states = [list(_states(glob)) for glob in globs]
        state_offsets = lengths_to_offsets([len(glob_states) for glob_states in states])
        n_words = state_offsets[-1] // 64 + 1
        self._enter, self._stay = self._masks = np.zeros((2, 256, n_words), "<u8")
        for bit, (enter_mask, stay_mask) in enumerate(
            state for glob_states in states for state in glob_states
        ):
            self._enter[enter_mask, bit // 64] |= np.uint64(1 << bit % 64)
            self._stay[stay_mask, bit // 64] |= np.uint64(1 << bit % 64)
        self._final_bits = state_offsets[1:] - 1
        self._initial, self._final = _build_bitmask(
            state_offsets[:-1], n_words
        ), _build_bitmask(self._final_bits, n_words)

    def first_match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        lengths = np.array([len(text) for text in texts], np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = lengths_to_offsets(lengths)
        matches = np.empty(len(texts), np.int64)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _STATE_WORDS // len(self._initial))
        n_long = np.count_nonzero(lengths > _LONG_URL_THRESHOLD)
        for text_idx in longest_first[:n_long]:
            matches[[text_idx]] = self._first_accepted(
                self._run_alone(texts[text_idx]) & self._final
            )
        for offset in range(n_long, len(texts), batch_size):
            batch = longest_first[offset : offset + batch_size]
            matches[batch] = self._first_accepted(
                self._run(data, starts[batch], lengths[batch]) & self._final
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths_desc: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self._initial, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths_desc, -np.arange(lengths_desc[0]))
        ):
            active = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._enter[byte] | active & self._stay[byte]
        return states

    def _run_alone(self, text: bytes) -> np.ndarray:
        """Run the automaton using Python integers, which are much faster than arrays for a single text."""
        enter, stay = (
            {byte: int.from_bytes(masks[byte], "little") for byte in set(text)}
            for masks in self._masks
        )
        state = int.from_bytes(self._initial, "little")
        for byte in text:
            state = state << 1 & enter[byte] | state & stay[byte]
        return np.frombuffer(state.to_bytes(self._initial.nbytes, "little"), "<u8")[
            None
        ]

    def _first_accepted(self, accepted: np.ndarray) -> np.ndarray:
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_idx]
        lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0,
            np.searchsorted(self._final_bits, lowest_set_bit),
            len(self._final_bits),
        )


class _RuleMatcher:
    """Matches raw and canonical URLs with one automaton each. The first matching glob across both takes precedence."""

    def __init__(self, globs: Sequence[tuple[str, bool, str, str]], default: str):
        self._forms = []
        for as_written in (True, False):
            indices = [i for i, glob in enumerate(globs) if glob[1] == as_written]
            automaton = WildcardAutomaton([globs[i][0] for i in indices])
            self._forms.append(
                (
                    bytes if as_written else canonical,
                    automaton,
                    np.array([*indices, len(globs)]),
                )
            )
        decisions = [(name, verdict) for *_, name, verdict in globs] + [(None, default)]
        self._decisions = pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    def decide(self, urls: pa.Array) -> pa.Array:
        raw_urls = urls.cast(pa.large_binary()).to_pylist()
        matches = [
            indices[automaton.first_match(list(map(normalize, raw_urls)))]
            for normalize, automaton, indices in self._forms
        ]
        return self._decisions.take(np.minimum(*matches))


def _states(glob: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte masks of the incoming transition and the self-loop for each state of a glob."""
    empty_mask = np.zeros(256, bool)
    enter_mask, stay_mask = empty_mask, empty_mask
    for token in _GLOB_TOKEN_PATTERN.findall(glob):
        if token.startswith("*"):
            stay_mask = _NOT_SLASH if token == "*" else ~empty_mask
        elif token == "?":
            yield enter_mask, stay_mask
            enter_mask = _NOT_SLASH & ~_IS_UTF8_CONTINUATION
            stay_mask = _IS_UTF8_CONTINUATION
        else:
            for byte in token[-1].encode():
                yield enter_mask, stay_mask
                enter_mask = _ALL_BYTES == byte
                stay_mask = empty_mask
    yield enter_mask, stay_mask


def _build_bitmask(bits: np.ndarray, n_words: int) -> np.ndarray:
    return np.packbits(np.isin(np.arange(64 * n_words), bits), bitorder="little").view(
        "<u8"
    )
