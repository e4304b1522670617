from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clientmart.llm import queries
from clientmart.llm.urls import GlobAutomaton, canonical_url, filter_urls
from tests.llm.support import (
    collect_row_counts,
    make_df,
    read_parquet_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string"


def matches_glob(glob, text):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return re.fullmatch(
        "".join(
            wildcards.get(token, re.escape(token))
            for token in re.findall(r"\*\*|.", glob)
        ),
        text,
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab/é*?", max_size=9), max_size=40),
    st.lists(st.text("abc/é*?", max_size=9), max_size=12),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    expected = [
        next((i for i, glob in enumerate(globs) if matches_glob(glob, text)), -1)
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(texts) == expected


def test_glob_can_span_multiple_machine_words():
    automaton = GlobAutomaton(["x" * 60, "ab" * 50 + "*" + "c" * 70])
    assert automaton.first_match(
        ["ab" * 50 + "c" * 80, "ab" * 50 + "c" * 69, "x" * 60]
    ) == [1, -1, 0]


@pytest.mark.parametrize(
    ("host", "path", "expected"),
    [
        ("user:pw@a.example.:8080", "", "a.example/"),
        ("%61.example", "//A/./b/../%43/", "a.example/a/c/"),
        ("a.example", "/../..", "a.example/"),
    ],
)
def test_canonical_urls(host, path, expected):
    assert canonical_url(host, path) == expected


def test_assigns_allow_and_block_verdicts(spark):
    long_path = "/x" * 5000
    cases = {
        "https://WWW.Example.NET/en/1?q=/de/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#x": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://planet/?u=http://a.net/": ("planet", "/", None, "allow"),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://u@big-%63asino.com:81": ("u@big-%63asino.com:81", "", None, "block"),
        "http://roads.Éxample.com/casino.html": (
            "roads.Éxample.com",
            "/casino.html",
            None,
            "allow",
        ),
        f"http://a.com{long_path}.EXE": ("a.com", f"{long_path}.EXE", None, "block"),
        "example.net/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = with_conflicting_columns(
        make_df(
            spark, [(i or None, url) for i, url in enumerate(cases)] * 2, PAGES_SCHEMA
        )
    )
    result_df = filter_urls(pages_df, queries.SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert collect_row_counts(result_df) == {
        (i or None, *expected): 2 for i, expected in enumerate(cases.values())
    }
    assert filter_urls(pages_df.limit(0), (), ()).count() == 0


def test_query_applies_longest_matching_site_rule(spark, generated_dir):
    rows_by_id = {
        row.page_id: row
        for row in queries.url_verdicts(spark, str(generated_dir)).collect()
    }
    for page in read_parquet_rows(generated_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        host_rules = [
            rule
            for rule in queries.SITE_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule, row = (
            max(matching_rules, key=lambda r: len(r.name), default=None),
            rows_by_id[page["page_id"]],
        )
        assert (row.host, row.path, row.rule) == (
            host.lower(),
            path,
            rule and rule.name,
        )
        assert row.verdict == (
            rule.verdict if rule else "block" if row.glob else "allow"
        )
