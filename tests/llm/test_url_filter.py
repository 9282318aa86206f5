"""Tests for URL filtering. All hosts are synthetic."""

import random
from collections import Counter

import pytest

from starwake.llm.queries import URL_RULES
from starwake.llm.url_filter import judge_urls
from tests.support import get_physical_plan, collect_rows, table


def judged(spark, pages, rules, **options):
    pages = table(spark, "page_id long, url string", pages).selectExpr(
        "*", "1 host", "1 rule"
    )
    rules = table(spark, "host string, path string, verdict string", rules)
    return judge_urls(pages, rules, **options)


def test_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?x=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x?://É.net/fr/\n://com/": ("É.net", "/fr/\n://com/", "net/fr/"),
        "://net/es/" + "x" * 100_000: ("net", "/es/" + "x" * 100_000, "net/es/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES}
    result = judged(spark, enumerate(expected), URL_RULES)
    assert [row[1:] for row in sorted(collect_rows(result))] == [
        (*row, verdicts.get(row[2], "allow")) for row in expected.values()
    ]
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize("max_blocks", [1, 1_000])
def test_random_rules_match_brute_force_even_with_saturated_filter(spark, max_blocks):
    rng = random.Random(6)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(rng.choices("abcde", k=rng.randint(2, max_labels)))
        return host, "/" + "".join(
            rng.choices("xy/", k=rng.randrange(1, max_path_length))
        )

    rules = [
        (*generate_host_and_path(3, 5), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    pages = [
        (rng.choice([None, n]), *generate_host_and_path(4, 7)) for n in range(600)
    ] * 2

    def resolve_rule(host, path):
        matches = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        _, verdict, _, rule = max(matches, default=(0, "review", 0, None))
        return rule, verdict

    urls = [(page_id, f"http://{host}{path}") for page_id, host, path in pages]
    invalid_rules = [(None, "/", "block"), ("a", "/", None)]
    result = judged(
        spark, urls, rules + invalid_rules, default="review", max_blocks=max_blocks
    )
    assert Counter(collect_rows(result)) == Counter(
        (*page, *resolve_rule(*page[1:])) for page in pages
    )


def test_handles_empty_rules_or_pages(spark):
    assert collect_rows(judged(spark, [(1, "a://b/")], [])) == [
        (1, "b", "/", None, "allow")
    ]
    assert collect_rows(judged(spark, [], URL_RULES)) == []
