"""Url rules against a direct reading of every rule for every url."""

from __future__ import annotations

import re

from tarmac.llm import url_rules

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
URLS = [
    None, "", "no scheme", "http://COM/", "http://net/es/1", "http://net2/es/", "ftp://a.WWW.example.com/en/x?y",
    "http://example.com?x/en/", "a\nb://xcom/", "http://-a.com/", "://www.example.com/en/://q", "http://com",
    "http://example.com./en/", "http://example-b.com/en/", "https://b.example.com/en/#t", "https://x.net/fr", "http://x.net/fr/",
]


def _verdict(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
    fits = [
        (len(h + p), h + p, verdict)
        for h, p, verdict in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_longest_rule_wins(spark):
    rows = [(i, u, "h", "r") for i, u in enumerate(URLS)] + [(3, URLS[3], "h", "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES + RULES[:1] + [(None, "/", "block")], "host string, path string, verdict string")
    found = sorted(tuple(r) for r in url_rules.judge_urls(pages, rules, lanes=3).collect())
    assert [r[0] for r in found] == sorted(r[0] for r in rows)
    assert all(r[1:] == _verdict(URLS[r[0]]) for r in found)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
