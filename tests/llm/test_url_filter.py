import random
import re

import pytest

from requestlake.llm.blocked_bloom import BlockedBloomFilter
from requestlake.llm.url_filter import filter_urls
from requestlake.llm.urls import canonical_url
from requestlake.session import create_literal_df
from tests.llm.support import pages, with_clashing_columns
from tests.support import get_executed_plan, rows


def run_url_filter(spark, urls, blocked_urls=(), rules=(), **options):
    pages_df = pages(spark, [(n, url, None) for n, url in enumerate(urls)])
    blocklist_df = create_literal_df(spark, zip(blocked_urls), "url string")
    rules_df = create_literal_df(
        spark, rules, "host string, path string, verdict string"
    )
    return filter_urls(
        with_clashing_columns(pages_df, "verdict"),
        with_clashing_columns(blocklist_df),
        rules_df,
        **options,
    )


def brute_force_url_verdict(
    url: str, blocked_urls: set[str], rules: list[tuple]
) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    host = host.lower()
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    in_blocklist = f"http://{host}{path}".rstrip("/") in blocked_urls
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if in_blocklist else "allow", None)
    )
    return host, path, rule, verdict, in_blocklist


@pytest.mark.parametrize(
    "max_blocks", [1, 1_000], ids=["saturated filter", "roomy filter"]
)
def test_random_urls_match_brute_force(spark, as_if_large, max_blocks):
    rng = random.Random(6)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(rng.choices(["/x", "/xy", "/", "/X"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(25)
    ]
    blocked_urls = {
        f"http://{generate_host()}{generate_path()}".rstrip("/") for _ in range(300)
    }
    urls = [
        f"https://{generate_host().title()}{generate_path()}#/x" for _ in range(600)
    ]
    actual = rows(
        run_url_filter(spark, urls, blocked_urls, rules, max_blocks=max_blocks)
    )
    assert [row[1:] for row in actual] == [
        brute_force_url_verdict(url, blocked_urls, rules) for url in urls
    ]
    assert {(row[3] is None, row[4]) for row in actual} >= {
        (True, "allow"),
        (True, "block"),
    }


def test_equivalent_urls_share_canonical_url(spark):
    # The username and password are dummy test credentials.
    urls = [
        "http://a.example/p?x=1&y=2",
        "HTTPS://user:secret@WWW.A.Example.:443/p/?y=2&utm_source=feed&x=1#top",
        "http://a.example:8080/P?referrer=1",
        "a.example/p",
    ]
    actual = (
        create_literal_df(spark, zip(urls), "url string")
        .select(canonical_url("url"))
        .collect()
    )
    assert [url for (url,) in actual] == [
        *["a.example/p?x=1&y=2"] * 2,
        "a.example:8080/P?referrer=1",
        None,
    ]


def test_bloom_filter_uses_broadcast_join_with_no_false_negatives_and_few_false_positives(
    spark,
):
    bloom = BlockedBloomFilter.of(spark.range(20_000), "id", count=20_000)
    assert bloom.possible_hits(spark.range(20_000), "id").count() == 20_000
    false_positives_df = bloom.possible_hits(spark.range(20_000, 220_000), "id")
    assert 0 < false_positives_df.count() < 200_000 / 400
    assert "BroadcastHashJoin" in get_executed_plan(false_positives_df)


def test_handles_edge_case_urls_rules_and_blocklist_entries(spark):
    long_url = "http://a.org/" + "x/" * 200_000
    urls = [
        None,
        "",
        "a.org/x",
        "file:///x",
        "http://a.org?u=http://b/",
        "x://É.ORG/\n",
    ]
    urls += [long_url, long_url]
    rules = [("ORG", "/", "allow"), ("org", "/", "block"), ("a.org", None, "allow")]
    rules += [(None, "/", "block"), ("", "", "block"), ("a.org", "/x", None)]
    result_df = run_url_filter(
        spark, urls, [None, "", "no url", long_url, long_url], rules
    )
    assert [row[1:] for row in rows(result_df)] == [
        *[("", "", None, "allow", False)] * 3,
        ("", "/x", None, "allow", False),
        ("a.org", "", "a.org", "allow", False),
        ("É.org", "/\n", "org/", "block", False),
        *[("a.org", long_url[12:], "a.org", "allow", True)] * 2,
    ]
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_allows_urls_by_default_and_handles_empty_input(spark):
    assert rows(run_url_filter(spark, ["http://a.org/"]), "verdict") == [("allow",)]
    assert rows(run_url_filter(spark, [], ["http://a.org/"])) == []
