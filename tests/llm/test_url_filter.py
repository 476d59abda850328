import random
import re

import numpy as np
import pytest

from tablelearn.llm.jobs import url_report
from tablelearn.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    Rule,
    host_links,
    host_reputation,
    classify_urls,
)
from tablelearn.runtime import small_table
from tests.llm.support import ASCII_LOWER, with_conflicting_columns
from tests.support import assert_same_rows


def pages_table(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "page_id bigint, url string, html string")
    )


def html_with_links(*hosts):
    return "".join(f'<a href="https://{host}/page">text</a>' for host in hosts)


def test_scores_match_forward_and_reverse_pagerank(spark, no_broadcast):
    rng, num_hosts = random.Random(1), 30
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(50)} | {
        (host, 0) for host in range(1, num_hosts)
    }
    links = small_table(
        spark, [map(str, edge) for edge in edges], "source string, target string"
    )
    seed_rows = [
        ("3", ALLOW, 0.5),
        ("3", ALLOW, 0.5),
        ("0", BLOCK, 1.0),
        (None, BLOCK, 1.0),
    ]
    seeds = small_table(spark, seed_rows, "host string, verdict string, weight double")
    scores = {
        int(row.host): row
        for row in host_reputation(
            links, seeds, PropagationSettings(0.5, 1e-3)
        ).collect()
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for score_col, matrix, seed in [
        ("trust", adjacency, 3),
        ("distrust", adjacency.T, 0),
    ]:
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition.T, np.eye(num_hosts)[seed]
        )
        assert [scores[host][score_col] for host in range(num_hosts)] == pytest.approx(
            expected, abs=2e-3
        )


def test_distrust_accumulates_at_hub_after_wide_fan_out(spark):
    intermediate_hosts = [f"host{i}" for i in range(5_000)]
    edges = [
        *((host, "seed") for host in intermediate_hosts),
        *(("hub", host) for host in intermediate_hosts),
    ]
    seeds = small_table(
        spark, [("seed", BLOCK, 1.0)], "host string, verdict string, weight double"
    )
    links = small_table(spark, edges, "source string, target string")
    hub = host_reputation(links, seeds).filter("host = 'hub'").first()
    assert hub.distrust == pytest.approx(0.85**2) and hub.blocked


def test_rule_ties_use_first_rule_and_score_ties_allow(spark):
    pages = pages_table(
        spark, [(1, "http://a.test/", None), (2, "http://b.test/", None)]
    )
    seed_rows = [("b.test", BLOCK, 1.0), ("b.test", ALLOW, 1.0)]
    seeds = small_table(spark, seed_rows, "host string, verdict string, weight double")
    classified = classify_urls(
        pages, [Rule(BLOCK, "a.test", "/"), Rule(ALLOW, "a.test", "/")], seeds
    )
    assert_same_rows(classified.select("page_id", "verdict"), [(1, BLOCK), (2, ALLOW)])


def test_hosts_linking_to_blocked_host_are_blocked_unless_trusted(spark):
    # All host names are fictional.
    links = {
        "bad": ["victim"],
        "feeder": ["bad"],
        "second": ["feeder"],
        "good": ["news"],
        "news": ["worse"],
    }
    hosts = [*links, "victim", "alone", "listed"]
    targets = {
        host: [f"{target}.test" for target in links.get(host, [])] for host in hosts
    }
    pages = pages_table(
        spark,
        [
            (1, f"http://{host}.test/", html_with_links(*targets[host]))
            for host in hosts
        ],
    )
    rules = [Rule(BLOCK, "bad.test", "/"), Rule(ALLOW, "good.test", "/")]
    seeds = [("listed.test", BLOCK, 1.0), ("worse.test", BLOCK, 0.9)]
    classified = classify_urls(
        pages,
        rules,
        small_table(spark, seeds, "host string, verdict string, weight double"),
    ).collect()
    blocked = {
        row.host.removesuffix(".test") for row in classified if row.verdict == BLOCK
    }
    assert len(classified) == len(hosts) and blocked == {
        "bad",
        "feeder",
        "second",
        "listed",
    }


def test_host_links_handles_anchor_syntax_variants(spark):
    html = "<A class=x HREF = 'HTTP://B.test?q'><a\nhref=//c.test><a href='/own'><img src='http://d.test'>"
    long_html = (
        "<a "
        + "x" * 500_000
        + "<p>" * 100_000
        + html_with_links("e.test", "e.test", "a.test")
    )
    rows = [
        (1, "http://a.test", html),
        (1, "http://a.test", html),
        (2, "http://A.test/", long_html),
        (3, None, html),
    ]
    links = host_links(pages_table(spark, [*rows, (None, "http://f.test", None)]))
    assert_same_rows(
        links, [("a.test", target) for target in ("b.test", "c.test", "e.test")]
    )
