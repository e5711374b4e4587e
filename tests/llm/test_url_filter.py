"""Tests for URL rule matching, validated against a brute-force search. All URLs are synthetic."""

import random

import pytest

from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import with_conflicting_columns
from tidemark.frames import create_small_df
from tidemark.llm.queries import URL_RULES
from tidemark.llm.url_filter import Rule, RuleTrie, apply_url_rules


def test_trie_returns_longest_matching_rule():
    rng = random.Random(1)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/a", "a", "b"], k=rng.randint(0, 4)))

    rules = [
        Rule(rng.choice(["allow", "block"]), *make_host_and_path()) for _ in range(300)
    ]
    trie = RuleTrie(rules)
    for host, path in (make_host_and_path() for _ in range(3000)):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_match = max(
            matches,
            key=lambda rule: (len(rule.host), len(rule.path), rule.verdict),
            default=None,
        )
        assert trie.match(host, path) == longest_match


def test_apply_url_rules_handles_edge_case_urls(spark):
    long_path = "/es/" + "x/" * 100_000
    expected = [
        (
            "HTTP://WWW.Example.COM/en/a?b=/c#d",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        *[
            (
                "https://blog.example.com/en/",
                "blog.example.com",
                "/en/",
                "example.com/en/",
                "block",
            )
        ]
        * 2,
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "block"),
        ("https://example.com:8080/", "example.com:8080", "/", None, "block"),
        (
            "a?b://É.net/fr/\nhttp://example.com/",
            "É.net",
            "/fr/\nhttp://example.com/",
            "net/fr/",
            "block",
        ),
        (f"://net{long_path}", "net", long_path, "net/es/", "block"),
        *((url, "", "", None, "block") for url in (None, "", "example.com/en/", "://")),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, (row[:1] for row in expected), "url string"),
        "host",
        "rule",
    )
    result_df = apply_url_rules(pages_df, RuleTrie(URL_RULES), default="block")
    assert_rows_equal(
        result_df.filter("size = 'extra'").select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert apply_url_rules(pages_df.limit(0), RuleTrie([])).isEmpty()


def test_trie_rejects_malformed_rules_and_lists_over_broadcast_limit():
    with pytest.raises(ValueError, match="Not a rule"):
        RuleTrie([Rule("deny", "com")])
    with pytest.raises(ValueError, match="too many to broadcast"):
        RuleTrie(URL_RULES, max_characters=20)
