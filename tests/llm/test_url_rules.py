"""Rules for web addresses against a plain reading of the same rules; all addresses are made up."""

import re

import pytest

from meteolake.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("example.com", "/en", "review"),
    ("net", "", "block"), ("net", "", "allow"), ("b.net", "/x y", "allow"), (None, "/", "block"), ("org", "/", None),
]
URLS = [
    "http://example.com/en/a", "https://WWW.EXAMPLE.com/en/b?c=/x", "https://www.example.com/en", "http://badexample.com/en/", "http://example.com",
    "http://example.com?/en/", "http://a.b.net/x y#z", "http://net", "http://b.net.", "ftp://é.com/EN/", "http://x.org/", "http://u@h:8/p://q",
    "example.com/en/", "http://", "", None, "://com/", "http://" + "a." * 5000 + "com/" + "en/" * 20_000, "http://x.com/\nen/",
]


def judged(url):
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)
    rest = (url or "").partition("://")[2]
    host = lower(re.split("[/?#]", rest)[0])
    path = re.split("[?#]", rest[len(host):])[0]
    fits = [(len(h + p), len(lower(h)), v == "block", v, lower(h) + p) for h, p, v in RULES if None not in (h, p, v)
            and (host == lower(h) or host.endswith("." + lower(h))) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, "allow", None))
    return host, path, best[4], best[3]


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_the_longest_rule_decides(spark, broadcast_rows):
    rows = [(i, u, "own", "own") for i, u in enumerate(URLS)] + [(0, URLS[0], None, None), (None, URLS[1], "own", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, Host string, `a.b` string")
    out = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), broadcast_rows=broadcast_rows)
    assert out.columns == ["page_id", "url", "a.b", "host", "path", "rule", "verdict"]
    got = sorted(((r[0], r[1], r[3:]) for r in out.collect()), key=str)
    assert got == sorted(((r[0], r[1], judged(r[1])) for r in rows), key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0), default="block").first()[2:] == ("a.com", "/", None, "block")
