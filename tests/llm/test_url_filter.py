"""Test URL filtering against allow and block rules. All hosts are fictitious."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fibregrade.llm.url_filter import classify_urls, create_rules_df
from tests.support import physical_plan, collect_sorted

RULES = [
    ("allow", "org/"),
    ("block", "Example.org/en/1"),
    ("allow", "www.example.org/"),
    ("block", "spam.test"),
    ("allow", "both.test/"),
    ("block", "both.test/"),
    (None, "net/"),
    ("block", None),
]


def pages(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(1)


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "https://A.EXAMPLE.org/en/19?x=/": (
            "a.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1#/en/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://www.example.org/en/1": (
            "www.example.org",
            "/en/1",
            "www.example.org/",
            "allow",
        ),
        "http://example.org?/en/1": ("example.org", "", None, "allow"),
        "http://É.spam.test": ("É.spam.test", "", "spam.test", "block"),
        "x://both.test/a://org/\nb": (
            "both.test",
            "/a://org/\nb",
            "both.test/",
            "block",
        ),
        "http://example.net/": ("example.net", "/", None, "allow"),
        "file:///org/": ("", "/org/", None, "block"),
        "example.org/en/1": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    classified_df = classify_urls(pages(spark, cases), create_rules_df(spark, RULES))
    assert {row.url: tuple(row)[2:] for row in classified_df.collect()} == cases
    assert not any(
        node in physical_plan(classified_df)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_matches_brute_force_with_hash_prefix_collisions(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(80)
    ]
    urls = [generate_host_and_path() for _ in range(300)]

    def brute_force_classify(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matching_rules)[2:] if matching_rules else ("block", None)

    rules_df = create_rules_df(
        spark, [(verdict, host + path) for verdict, host, path in rules]
    )
    pages_df = pages(spark, [f"http://{host}{path}" for host, path in urls])
    classified_df = classify_urls(pages_df, rules_df, default="block", prefix_bytes=1)
    expected = [(n, *brute_force_classify(*url)) for n, url in enumerate(urls)]
    assert collect_sorted(classified_df, "page_id", "verdict", "rule") == expected


def test_handles_duplicates_null_ids_column_name_collisions_and_long_url(spark):
    long_url = "http://" + "a." * 100_000 + "spam.test/" + "x/" * 100_000
    rows = [
        (1, "http://org/"),
        (1, "http://org/"),
        (None, "http://org/"),
        (None, long_url),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string").coalesce(1)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["found", "key", "verdict"], F.lit("mine"))
    )
    classified_df = classify_urls(pages_df, create_rules_df(spark, RULES))
    expected = [(1, "allow"), (1, "allow"), (None, "allow"), (None, "block")]
    assert collect_sorted(classified_df, "page_id", "verdict", "found") == [
        (*row, "mine") for row in expected
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(pages(spark, []), create_rules_df(spark, RULES)).collect() == []
    )
    classified_df = classify_urls(
        pages(spark, ["http://org/"]), create_rules_df(spark, [])
    )
    assert collect_sorted(classified_df, "rule", "verdict") == [(None, "allow")]


def test_rejects_invalid_rule_verdict(spark):
    with pytest.raises(Exception, match="allow or block, not deny"):
        classify_urls(
            pages(spark, ["http://org/"]), create_rules_df(spark, [("deny", "org/")])
        ).collect()
