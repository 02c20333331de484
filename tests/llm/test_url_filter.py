"""Tests for URL filtering, using brute-force rule matching as the reference. URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from airlake.llm import queries
from airlake.llm.url_filter import Rule, classify_urls
from tests.llm.support import corpus, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_sample_data_dir


def pages(spark, urls):
    return corpus(spark, enumerate(urls)).toDF("page_id", "url")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/1" + "/x" * 100_000
    cases = {
        "https://WWW.Example.ORG/en/15?x=/es/": (
            "www.example.org",
            "/en/15",
            "example.org/en/1",
        ),
        "http://example.org/es#/": ("example.org", "/es", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/"),
        "http://example.org?x=://com/de/": ("example.org", "", None),
        "://É.com/de/": ("É.com", "/de/", "com/de/"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/en/1",
        ),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls = [*cases, *cases]
    pages_df = with_conflicting_columns(
        pages(spark, urls), "host", "rule", "verdict", "other"
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES, default="unlisted")
    verdicts = {None: "unlisted", "org/": "allow"}
    expected = [
        (url, *cases[url], verdicts.get(cases[url][2], "block"), "extra")
        for url in urls
    ]
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "other"),
        expected,
    )


@pytest.mark.parametrize("max_trie_chars", [10_000, 150])
def test_trie_matches_brute_force(spark, max_trie_chars):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("ab/", k=4)))[: rng.randrange(6)]

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(80)
    ]
    url_parts = [generate_host_and_path() for _ in range(1_000)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.host + rule.path,
                rule.verdict,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])
        )
    pages_df = pages(spark, [f"http://{host}{path}" for host, path in url_parts])
    classified_df = classify_urls(pages_df, rules, max_trie_chars=max_trie_chars)
    assert_same_rows(classified_df.drop("page_id", "url"), expected)


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert classify_urls(pages(spark, []), queries.URL_RULES).collect() == []
    assert (
        classify_urls(pages(spark, ["http://a.com/de/"]), []).first().verdict == "allow"
    )
    with pytest.raises(ValueError, match="Not a rule"):
        classify_urls(pages(spark, []), [Rule("deny", "com")])


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.1")
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), data_dir, queries.URL_VERDICTS_SQL
    )
