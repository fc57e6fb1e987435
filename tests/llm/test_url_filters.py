from __future__ import annotations

import random

from deskflow.llm.components import connected_components
from deskflow.llm.url_filters import Rule, address, judge_pages, page_links

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x"), Rule("block", "com", "/ads/"), Rule("allow", "ok.com", "/ads/")]


def components_of(edges) -> dict:
    """Label every node with the smallest node that it reaches."""
    label = {n: n for e in edges for n in e if None not in e and e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in label and b in label and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 900)]
    loose = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(170)]
    edges = chain[::-1] + star + loose + loose[:20] + [(7, 7), (None, 3), (4, None)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == components_of(edges)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def judged(spark, urls, redirects=(), html=None):
    pages = spark.createDataFrame([(i, u, (html or {}).get(u), "x") for i, u in enumerate(urls)], "page_id int, url string, html string, rule string")
    rows = judge_pages(pages, spark.createDataFrame(list(redirects), "source string, target string"), RULES).orderBy("page_id").collect()
    assert len(rows) == len(urls)
    return rows


def test_hosts_paths_and_longest_rule(spark):
    rows = judged(spark, ["https://A.Bad.ORG/x1?q#f", "http://bad.org/y", "http://notbad.org/x", "http://sub.ok.com/ads/1", "http://k.com/ads/",
                          "http://com/ads/a", "http://k.com#/ads/", "no scheme.org/x", None, "", "//x.org/", "http://É.org:80/É?a://b", "http://bad.org"])
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.bad.org", "/x1", "bad.org/x", "block"), ("bad.org", "/y", "org/", "allow"), ("notbad.org", "/x", "org/", "allow"),
        ("sub.ok.com", "/ads/1", "ok.com/ads/", "allow"), ("k.com", "/ads/", "com/ads/", "block"), ("com", "/ads/a", "com/ads/", "block"),
        ("k.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("É.org:80", "/É", None, "allow"), ("bad.org", "", None, "allow")]


def test_blocks_reach_aliases_and_allows_come_first(spark):
    urls = ["http://a.net/1", "http://b.net/2/", "http://c.net/3", "http://d.org/4", "http://e.net/5", "http://f.net/6", "http://f.net/6"]
    redirects = [("https://a.net/1#top", "http://b.net/2"), ("http://b.net/2", "http://gone.com/ads/1"),  # a and b lead to a blocked address
                 ("http://c.net/3", "http://gone.com/ads/2"), ("http://d.org/4", "http://c.net/3"),  # c is also an alias of an allowed one
                 (None, "http://e.net/5"), ("http://e.net/5", None)]
    html = {"http://f.net/6": """<html><LINK href='http://k.com/ads/7' REL=canonical></html>"""}
    rows = judged(spark, urls, redirects, html)
    assert [r.verdict for r in rows] == ["block", "block", "allow", "allow", "allow", "block", "block"]
    assert [r.by_alias for r in rows] == [True, True, False, False, False, True, True]
    assert all(r.rule is None for r in rows if r.by_alias)


def test_rules_with_a_closing_slash_reach_aliases(spark):
    rows = judged(spark, ["http://a.net/1", "http://b.net/2"], [
        ("http://a.net/1", "http://k.com/ads/"),
        ("http://b.net/2", "http://k.com/ads/3"), ("http://b.net/2", "http://x.org/")])
    assert [(r.verdict, r.by_alias) for r in rows] == [("block", True), ("allow", False)]


def test_links_that_pages_declare(spark):
    pages = spark.createDataFrame([
        ("http://a.net/p", '<link rel="icon" href="/i.png"><link rel="canonical" href="/q">'),
        ("http://b.net/p", '<meta http-equiv="refresh" content="0; url=https://c.net/">'),
        ("http://d.net/p", '<link rel="canonical" href="other.html">'), ("http://e.net/p", None), (None, '<link rel=canonical href="//x.net">')],
        "url string, html string")
    assert {tuple(r) for r in page_links(pages).collect()} == {("http://a.net/p", "http://a.net/q"), ("http://b.net/p", "https://c.net/")}
    found = pages.limit(1).select(address(pages.url)).first()[0]
    assert found == "a.net/p"
    assert judge_pages(pages.selectExpr("1 as page_id", "*").filter("false"), spark.createDataFrame([], "source string, target string"), []).count() == 0
