import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import bloom
from starloom.llm.url_filter import RULE_SCHEMA, canonical_url, classify_urls
from tests.llm.support import add_conflicting_columns
from tests.support import collect_multiset, make_df, listed, get_physical_plan

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("a.example.net", "/e", "block"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def reference_url_verdict(url, blocklist):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url)
    host, path = url_match.groups() if url_match else ("", "")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if url in blocklist else "allow", None)
    )
    return host, path, rule, verdict, url in blocklist


def test_url_variants_normalize_to_same_canonical_url(spark):
    urls = [
        "https://example.com/a?x=1&y=2",
        "http://me@WWW.Example.com.:80//a/?y=2&utm_source=feed&x=1&#top",
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, *enumerate(urls))
    assert collect_multiset(pages_df, canonical_url(F.col("url"))) == {
        ("example.com/a?x=1&y=2",): 2
    }


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(bloom, "BROADCAST_BYTES", broadcast_bytes)
    keys_df = spark.range(50_000).selectExpr("id", "string(id) AS key")
    candidates_df = bloom.BlockedBloomFilter.of(
        keys_df.filter("id < 5000"), "key"
    ).possible_hits(keys_df, "key")
    counts = collect_multiset(candidates_df, F.col("id") < 5000)
    assert counts[True,] == 5000 and 0 < counts[False,] < 135


def test_bloom_filter_false_positives_do_not_affect_verdicts(large_scale_spark):
    spark, rng = large_scale_spark, random.Random(3)
    hosts = (
        "net Example.NET a.example.net xexample.net É.example.com b.org c.de".split()
    )
    paths = ["", "/", "/en/", "/en", "/de/x", "/DE/", "/fr/"]
    urls = [
        f"http://{rng.choice(hosts)}{rng.choice(paths)}?n={n}#/en/" for n in range(600)
    ]
    blocklist = set(urls[::3])
    urls += ["no scheme.net/", "://", "x?y=://a.net/b"]
    verdicts_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, *enumerate(urls)),
        make_df(spark, RULE_SCHEMA, *RULES),
        make_df(spark, PAGE_SCHEMA, *enumerate(blocklist)),
        bits_per_key=1,
    )
    expected = [
        (page_id, *reference_url_verdict(url, blocklist))
        for page_id, url in enumerate(urls)
    ]
    assert sorted(listed(verdicts_df)) == expected
    assert "ShuffledHashJoin" in get_physical_plan(
        verdicts_df
    ) and "Python" not in get_physical_plan(verdicts_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "a://b.net/"),
        (1, "a://b.net/"),
        (None, "a://b.net"),
        (2, None),
        (3, ""),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, *rows, (4, "a://c.de/" + "x" * 200_000))
    )
    edge_case_rules = [
        *RULES,
        *RULES,
        (None, "/", "block"),
        ("de", None, "block"),
        ("b.net", "", None),
    ]
    rules_df = make_df(spark, RULE_SCHEMA, *edge_case_rules)
    verdicts_df = classify_urls(pages_df, rules_df, pages_df.filter("page_id > 1"))
    assert collect_multiset(verdicts_df, "page_id", "rule", "listed") == {
        (1, "net/", False): 2,
        (None, None, False): 1,
        (2, None, False): 1,
        (3, None, False): 1,
        (4, "de", True): 1,
    }
    assert collect_multiset(classify_urls(pages_df, rules_df.limit(0)), "verdict") == {
        ("allow",): 6
    }
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
