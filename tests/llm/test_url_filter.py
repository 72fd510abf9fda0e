"""Tests for the wildcard automaton against a regex reference, and for URL rules with hand-written cases."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from growthlens.llm import queries
from growthlens.llm.arrays import flatten_bytes
from growthlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from growthlens.llm.wildcards import NO_MATCH, WildcardAutomaton
from tests.comparison import assert_matches_sql
from tests.llm.corpora import sample_table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
GLOB_TO_REGEX = {
    "**": ".*",
    "*": "[^/]*",
    "?": "[^/]",
    "\\*": r"\*",
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
}


@pytest.mark.parametrize("seed", range(10))
def test_multi_pattern_automaton_matches_regex_reference(seed):
    rng = random.Random(seed)
    globs = [
        "".join(
            rng.choices(
                list(GLOB_TO_REGEX), [1, 1, 2, 1, 5, 5, 2, 2], k=rng.randint(3, 9)
            )
        )
        for _ in range(40)
    ]
    globs += ["", "ab" * 70 + "*", "**b"]
    texts = [
        "".join(rng.choices("aabbé/*東", k=rng.randint(0, 8))) for _ in range(400)
    ] + ["ab" * 90, "a/" * 40]
    regexes = [
        re.sub(r"\*\*|\\?.", lambda token: GLOB_TO_REGEX[token[0]], glob)
        for glob in globs
    ]
    expected = [
        next(
            (i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    assert (
        WildcardAutomaton(globs).first_match(*flatten_bytes(pa.array(texts))).tolist()
        == expected
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?y=/#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://a.net/x.com//de/": ("a.net", "/x.com//de/", None, ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "x://com/de/http://b.org/\n": ("com", "/de/http://b.org/\n", "com/de/", BLOCK),
        "http://É.com/de/"
        + "long" * 250_000: ("É.com", "/de/" + "long" * 250_000, "com/de/", BLOCK),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, ALLOW)),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, url) for url in [*cases] * 2], PAGES_SCHEMA),
        "host",
        "rule",
        "outcome",
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES).select(
        "host", "path", "rule", "verdict", "outcome"
    )
    assert (
        classified_df.collect()
        == [(*expected, "mine") for expected in cases.values()] * 2
    )


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        Rule(ALLOW, "ads1.test"),
        Rule(BLOCK, "ADS?.test"),
        Rule(ALLOW, "test", "/*/open"),
    ]
    urls = [
        "http://ads1.test",
        "http://ads12.test/a/open.html",
        "http://x.test/a/b/open",
        "http://ads1.tests/",
    ]
    actual = classify_urls(
        spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA), rules, default=BLOCK
    ).collect()
    assert [row[-2:] for row in actual] == [
        ("ADS?.test", BLOCK),
        ("test/*/open", ALLOW),
        (None, BLOCK),
        (None, BLOCK),
    ]


def test_handles_empty_rules_and_empty_input(spark):
    pages_df = spark.createDataFrame([(1, "http://a.test/")], PAGES_SCHEMA)
    assert classify_urls(pages_df, []).first()[-2:] == (None, ALLOW)
    assert classify_urls(pages_df.limit(0), queries.URL_RULES).collect() == []


def reference_filter_result(url: str | None, rules) -> tuple:
    """Return the expected host, path, rule and verdict for a URL, using one regex per rule."""

    def glob_to_regex(glob: str) -> str:
        return re.sub(
            r"\*\*|\\?.",
            lambda token: GLOB_TO_REGEX.get(token[0], re.escape(token[0][-1])),
            glob,
        )

    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in rules
        if re.fullmatch(glob_to_regex(rule.pattern), f".{host}/{path}", re.DOTALL)
    ]
    rule = max(
        matching_rules,
        key=lambda rule: (len(rule.name), rule.verdict == BLOCK),
        default=None,
    )
    return host, path, rule and rule.name, rule.verdict if rule else ALLOW


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1_000_000, 1_500], ids=["one pass", "several passes"]
)
def test_multi_domain_rules_match_brute_force_reference(spark, max_broadcast_bytes):
    rng = random.Random(0)

    def random_host(extra_labels: list[str]) -> str:
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "é", "c", "d", *extra_labels], k=rng.randint(1, 4)
            )
        )

    pattern_labels = ["*", "?", "a*", "", "\\a", "B", "**b", "a/"]
    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            random_host(pattern_labels),
            rng.choice(["/a", "/*/b", "/b."]),
        )
        for _ in range(300)
    ]
    urls = [
        f"x://{random_host(['', 'A'])}{rng.choice(['', '/a', '/a/b', '/b.a//a', '/b.b//a'])}"
        for _ in range(400)
    ]
    pages_df = spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA)
    actual = (
        classify_urls(pages_df, rules, max_broadcast_bytes=max_broadcast_bytes)
        .orderBy("page_id")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        reference_filter_result(url, rules) for url in urls
    ]
    assert len({row.rule for row in actual}) > 20


def test_scales_to_one_million_host_rules(spark):
    rules = [Rule(BLOCK, f"site{2 * i}.test") for i in range(1_000_000)]
    pages_df = spark.range(0, 2_000_000, 99).selectExpr(
        "id", "concat('http://www.site', id, '.test/a') AS url"
    )
    mismatches_df = classify_urls(pages_df, rules).filter(
        "NOT rule <=> if(id % 2 = 0, concat('site', id, '.test'), NULL)"
    )
    assert mismatches_df.count() == 0


def test_url_verdicts_query_on_sample_data(spark, large_source):
    verdicts_df = queries.url_verdicts(spark, large_source)
    assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, large_source)
    pages = sample_table(spark, "pages", "sf0.1").select("page_id", "url").collect()
    expected = [
        (page_id, *reference_filter_result(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert sorted(verdicts_df.collect()) == sorted(expected)
