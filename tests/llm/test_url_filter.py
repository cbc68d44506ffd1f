"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from floorsmith.llm.recipe import URL_RULES
from floorsmith.llm.url_filter import RULES_SCHEMA, canonical_url, classify_urls
from tests.llm.corpus import table
from tests.support import to_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string"


def brute_force_url_verdict(url, is_blocklisted):
    host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for domain, prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, rule, verdict = max(
        matching_rules, default=(0, None, "block" if is_blocklisted else "allow")
    )
    return url, host, path, rule, is_blocklisted, verdict


@pytest.mark.parametrize("bits_per_key, large", [(24, False), (0.1, True)])
def test_verdicts_are_exact_regardless_of_filter_saturation(
    spark, request, bits_per_key, large
):
    if large:
        request.getfixturevalue("everything_is_large")
    hosts = [
        "",
        *"example.org A.Example.ORG badexample.org org É.com x.com:80 x.test".split(),
    ]
    paths = ["", *"/ /es /es/1?a#b /ES/ /en/12 /en/2 /fr/ /de/é ?/de/ #/es/".split()]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.org/es/",
        "a://b://x.org/",
        "http://x.org/" + "y/" * 50_000,
    ]
    pages = [*enumerate(urls), (None, urls[3]), (3, urls[3]), (3, urls[5])]
    blocked_urls = ["https://x.test/fr/", "https://org/en/2"]
    blocklist = (
        [f"http://other.test/{i}" for i in range(500)] + blocked_urls * 2 + [None, "x"]
    )
    rules = [
        *URL_RULES,
        URL_RULES[0],
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "/", None),
    ]

    classified_df = classify_urls(
        table(spark, pages, PAGES_SCHEMA),
        table(spark, rules, RULES_SCHEMA),
        table(spark, zip(blocklist), "url string"),
        bits_per_key,
    )
    assert to_sorted_rows(classified_df) == to_sorted_rows(
        (n, *brute_force_url_verdict(url, url in blocked_urls)) for n, url in pages
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    expected_by_url = {
        "https://WWW.Shop.test:443/a/?b=2&utm_source=x&a=1#top": "shop.test/a?a=1&b=2",
        "http://me@shop.test./a?a=1&&b=2&ref=y": "shop.test/a?a=1&b=2",
        "http://shop.test:8080/A?referee=1": "shop.test:8080/A?referee=1",
        "http://shop.test/?utm_medium=z": "shop.test",
        "shop.test/a": None,
    }
    urls_df = table(spark, zip(expected_by_url), "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect())
        == expected_by_url
    )


def test_tied_rules_resolve_to_block_and_empty_tables_are_handled(spark):
    pages_df = table(spark, [(1, "http://a.test")], PAGES_SCHEMA)
    tied_rules_df = table(
        spark, [("A.test", None, "block"), ("a.test", "", "allow")], RULES_SCHEMA
    )
    assert to_sorted_rows(
        classify_urls(pages_df, tied_rules_df).select("rule", "verdict")
    ) == [("a.test", "block")]
    assert (
        classify_urls(pages_df, table(spark, [], RULES_SCHEMA)).first().verdict
        == "allow"
    )
    assert classify_urls(table(spark, [], PAGES_SCHEMA), tied_rules_df).count() == 0
