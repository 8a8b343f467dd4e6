"""Test the bit-parallel automaton against regular expressions, and site rules against handwritten expected rows."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from caseload.llm.canonical_urls import canonical
from caseload.llm.url_filter import (
    ALLOW,
    BLOCK,
    WildcardAutomaton,
    glob_rule,
    classify_urls,
    site_rules,
)
from tests.support.rows import assert_rows, table

_GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    r"\*": r"\*",
    "*é": "[^/]*é",
}
_PAGE_SCHEMA = "page_id bigint, url string, host string, verdict int"


@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(list(_GLOB_TO_REGEX)), max_size=6), st.booleans()
        ),
        max_size=60,
    ),
    st.lists(st.text("aé/*", max_size=8), max_size=30),
)
@settings(deadline=None, database=None)
def test_first_match_agrees_with_regex(glob_specs, texts):
    globs = [
        "".join(parts) + "**" * has_trailing_wildcard
        for parts, has_trailing_wildcard in glob_specs
    ]
    regexes = [
        "".join(map(_GLOB_TO_REGEX.get, parts)) + ".*" * has_trailing_wildcard
        for parts, has_trailing_wildcard in glob_specs
    ] + [".*"]
    expected = [
        next(n for n, regex in enumerate(regexes) if re.fullmatch(regex, text))
        for text in texts
    ]
    assert (
        WildcardAutomaton(globs).first_match([text.encode() for text in texts]).tolist()
        == expected
    )


def test_thousands_of_globs_spanning_many_machine_words():
    automaton = WildcardAutomaton([f"*.site{n}.example/**" for n in range(2000)])
    site_ids = list(range(0, 2001, 8))
    assert (
        automaton.first_match([b"a.site%d.example/x" % n for n in site_ids]).tolist()
        == site_ids
    )


def test_longest_site_rule_takes_precedence(spark):
    rules = [
        *site_rules((BLOCK, "net", "/"), (ALLOW, "example.net", "/en/")),
        glob_rule(BLOCK, "*casino*/**"),
    ]
    long_path = "/en/" + "x" * 20_000
    cases = [
        (
            "HTTP://A.Example.NET/en/X?q=/#",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://É.org/a.net/\n", "É.org", "/a.net/\n", None, ALLOW),
        ("x://internet/http://net/", "internet", "/http://net/", None, ALLOW),
        ("http://mycasino.example/", "mycasino.example", "/", "*casino*/**", BLOCK),
        (
            "://example.net" + long_path,
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.net/")],
    ]
    pages_df = table(
        spark, _PAGE_SCHEMA, *[(None, url, "other", 1) for url, *_ in cases]
    )
    assert_rows(
        classify_urls(pages_df, rules), [(None, *expected) for _, *expected in cases]
    )
    assert {
        row.verdict for row in classify_urls(pages_df, [], default=BLOCK).collect()
    } == {BLOCK}
    assert classify_urls(table(spark, _PAGE_SCHEMA), rules).collect() == []


def test_url_canonicalization():
    # The credentials below are dummy test values.
    cases = {
        "me:pw@Shop.Example.ORG.:8080": "shop.example.org/",
        "%43asino.example/%77p%2dlogin.php": "casino.example/wp-login.php",
        "[::1]:80/a%2fb/%c3%a9/%zz/%25%34%31": "[::1]/a%2Fb/é/%zz/%2541",
        "a/b/./c/../../../%2E%2E/d//e/..": "a/d/",
        "a/.../..b/.": "a/.../..b/",
        "": "/",
    }
    assert {url: canonical(url.encode()).decode() for url in cases} == cases


def test_globs_match_obfuscated_and_very_long_urls(spark):
    rules = [
        glob_rule(BLOCK, glob)
        for glob in ("**/wp-login.php", "**/cgi-bin/**", "ads.*/**")
    ]
    cases = {
        "http://a.org/wp-login.php": BLOCK,
        "http://a.org/%77p-login.php": BLOCK,
        "http://a.org/cgi-bin/../en/story": ALLOW,
        "http://news.org@ads.example.:81": BLOCK,
        "http://ads.example@news.org/": ALLOW,
        f"http://a.org/{'x/' * 100_000}wp-login.php": BLOCK,
        f"http://a.org/{'x/' * 100_000}wp-login.php5": ALLOW,
    }
    classified_df = classify_urls(
        table(spark, "page_id bigint, url string", *enumerate(cases)), rules
    )
    assert_rows(classified_df.select("page_id", "verdict"), enumerate(cases.values()))
