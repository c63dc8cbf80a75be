"""URL classification tests. All URLs are synthetic."""

import random

import pytest
from pyspark.errors import PySparkException

from castlake.execution import create_small_df
from castlake.llm.urls import classify_urls
from tests.llm import corpus
from tests.support import get_executed_plan, collect_sorted_rows


def pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id bigint, url string")


def make_rules_df(spark, rules):
    return create_small_df(spark, rules, "host string, path string, verdict string")


@pytest.mark.parametrize("limit", [128 << 20, 3000], ids=["one broadcast", "several"])
def test_classify_urls_matches_brute_force(spark, limit):
    rng = random.Random(6)

    def make_host_and_path(max_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        path = "/" + "".join(rng.choices("/xy", k=rng.randrange(max_labels + 2)))
        return host, rng.choice([path, path, path, ""])

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = [
        f"http://{host.upper()}{path}?q=/x"
        for host, path in (make_host_and_path(4) for _ in range(600))
    ]
    pages_df = corpus.with_conflicting_columns(pages(spark, urls), "host", "Verdict")
    classified_df = classify_urls(
        pages_df, make_rules_df(spark, rules * 2), "block", max_broadcast_bytes=limit
    )
    actual = classified_df.collect()
    assert (
        len(actual) == len(urls)
        and len(classified_df.columns) == len(pages_df.columns) + 2
    )
    for row in actual:
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(matching_rules, default=("block", None))[
            -2:
        ]


def test_edge_case_urls_and_rules(spark):
    long_path = "/x" * 500_000
    urls = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.test/x": ("", "", None, "allow"),
        "x://É.TEST#/x": ("É.test", "", None, "allow"),
        "x://a.test/X\n?u=y://b/": ("a.test", "/X\n", "test/", "block"),
        "x://me@a.test.:80/": ("a.test", "/", "test/", "block"),
        "x://other/ads.js": ("other", "/ads.js", "/ads", "block"),
        f"x://test{long_path}": ("test", long_path, "test/", "block"),
    }
    rules = [
        ("TEST", "/", "block"),
        ("test", "/", "allow"),
        (None, "/ads", "block"),
        (None,) * 3,
    ]
    classified_df = classify_urls(pages(spark, urls), make_rules_df(spark, rules))
    assert [row[2:] for row in collect_sorted_rows(classified_df)] == list(
        urls.values()
    )
    assert "Exchange" not in get_executed_plan(classified_df)
    raw_hosts_df = classify_urls(
        pages(spark, urls), make_rules_df(spark, rules), bare_hosts=False
    )
    assert collect_sorted_rows(raw_hosts_df)[5][2:] == (
        "me@a.test.:80",
        "/",
        None,
        "allow",
    )


def test_empty_tables_and_unknown_verdicts(spark):
    single_page_df = pages(spark, ["x://a/"])
    assert (
        classify_urls(
            pages(spark, []), make_rules_df(spark, [("a", "/", "block")])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        classify_urls(single_page_df, make_rules_df(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(PySparkException, match="unknown verdict deny"):
        classify_urls(single_page_df, make_rules_df(spark, [("a", "/", "deny")]))
