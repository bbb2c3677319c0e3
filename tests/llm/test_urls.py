import random

import pytest
from pyspark.sql.functions import col

from quaymart.llm.queries import URL_RULES
from quaymart.llm.urls import ALLOW, BLOCK, UrlFilter
from tests.llm.corpora import documents, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
EXPECTED_VERDICTS = {
    None: ("", "", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "http://example.org?next=/es/": ("example.org", "", None, ALLOW),
    "HTTP://WWW.Example.ORG/es/a?b#c": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
    "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", BLOCK),
    "http://É.com/de/http://x.org/": ("É.com", "/de/http://x.org/", "com/de/", BLOCK),
    "://com/fr/\n": ("com", "/fr/\n", "com/fr/", ALLOW),
    f"x://{'a.' * 50_000}org/{'b' * 50_000}": (
        "a." * 50_000 + "org",
        "/" + "b" * 50_000,
        "org/",
        ALLOW,
    ),
}


def evaluate_urls(spark, rules, urls, **options):
    evaluate_url = UrlFilter(documents(spark, rules, RULES_SCHEMA), **options).judge
    urls_df = with_conflicting_columns(
        documents(spark, [(url,) for url in urls], "url string")
    )
    return {
        url: tuple(result)
        for url, result in urls_df.select("url", evaluate_url(col("url"))).collect()
    }


def test_longest_matching_rule_takes_precedence(spark):
    assert (
        evaluate_urls(spark, URL_RULES, [*EXPECTED_VERDICTS] * 2) == EXPECTED_VERDICTS
    )


@pytest.mark.parametrize("key_bits", [64, 3])
def test_rule_lookup_matches_brute_force_despite_hash_collisions(spark, key_bits):
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randrange(max_parts)))

    rules = {generate_host_and_path(3): rng.choice([ALLOW, BLOCK]) for _ in range(150)}
    expected = {}
    for host, path in (generate_host_and_path(5) for _ in range(600)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule).encode()), len(rule[0])),
            default=None,
        )
        expected[f"https://{host}{path}"] = (
            host,
            path,
            best_match and "".join(best_match),
            rules.get(best_match, ALLOW),
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert evaluate_urls(spark, rule_rows, expected, key_bits=key_bits) == expected


def test_handles_edge_case_rules(spark):
    rules = [
        ("A.com", None, BLOCK),
        ("b.com", "/", ALLOW),
        ("b.com", "/", BLOCK),
        (None, "/", BLOCK),
        ("", "", BLOCK),
    ]
    actual = evaluate_urls(spark, rules, ["x://a.com", "x://b.com/", "x:///"])
    assert {url: result[2:] for url, result in actual.items()} == {
        "x://a.com": ("a.com", BLOCK),
        "x://b.com/": ("b.com/", BLOCK),
        "x:///": (None, ALLOW),
    }


def test_handles_empty_rules_or_urls(spark):
    assert evaluate_urls(spark, [], ["x://a.com/"], default=BLOCK) == {
        "x://a.com/": ("a.com", "/", None, BLOCK)
    }
    assert evaluate_urls(spark, URL_RULES, []) == {}


@pytest.mark.parametrize(
    ("rule", "max_bytes"),
    [(("a", "/", "maybe"), 99), (("a", "b", BLOCK), 99), (URL_RULES[0], 9)],
)
def test_rejects_invalid_or_oversized_rule_sets(spark, rule, max_bytes):
    with pytest.raises(ValueError):
        UrlFilter(documents(spark, [rule], RULES_SCHEMA), max_bytes=max_bytes)
