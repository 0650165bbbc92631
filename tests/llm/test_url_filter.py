"""URL verdicts against a plain scan of all rules."""

from __future__ import annotations

import random
import re

from gridtrace.llm import url_filter

RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
    ("block", "com", "/de/"), ("block", "a.example.org", ""), ("allow", "a.example.org", "/en/12/x"), ("block", "", "/secret"),
]


def slow_verdict(url):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fits = [
        (len(h + p), h + p, v) for v, h, p in RULES
        if (not h or host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, key=lambda f: f[0], default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_verdicts_equal_a_scan_of_the_rules(spark):
    draw = random.Random(2)
    hosts = ["org", "example.org", "A.Example.ORG", "b.a.example.org", "notexample.org", "x.com", "com", "", "org:80", "ex.org."]
    paths = ["", "/", "/es/1", "/es", "/en/1", "/en/12/x", "/en/12/xy/", "/de/#a", "/fr/?u=http://q.org/", "//", "/secret-1", "?a=/de/", "#/es/"]
    urls = [draw.choice(["http://", "https://", "://", "", "a\nb://"]) + draw.choice(hosts) + draw.choice(paths) for _ in range(600)] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS rule")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(pages, RULES).collect()}
    for i, url in enumerate(urls):
        assert got[i] == slow_verdict(url), url
    assert url_filter.judged(pages.limit(0), RULES).count() == 0


def test_very_long_urls(spark):
    urls = ["http://" + "a." * 50_000 + "example.org/en/1" + "x/" * 100_000, "http://example.org/" + "es/" * 300_000, "x" * 500_000]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(rows, RULES).collect()}
    assert [got[i][2:] for i in range(3)] == [("example.org/en/1", "block"), ("example.org/es/", "block"), (None, "allow")]
    assert all(got[i] == slow_verdict(url) for i, url in enumerate(urls))
