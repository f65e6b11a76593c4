"""Page addresses, made up for the tests, against rules and vocabulary."""

from __future__ import annotations

from urllib.parse import urlsplit

import pytest

from txrisk.llm import url_filter

CASES = [
    ("https://Shop.Example.NET/en/7?x=1", "shop.example.net", "/en/7", "example.net/en/", "allow"),
    ("https://example.net/EN/7", "example.net", "/EN/7", "net/", "block"),
    ("http://a.example.com/de/1#top", "a.example.com", "/de/1", "example.com/de/", "block"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
    ("http://any.org/fr/casino-xxx", "any.org", "/fr/casino-xxx", "org/fr/", "allow"),
    ("https://site.net", "site.net", "", None, "allow"),
    ("https://xxx.example.com/en/1", "xxx.example.com", "/en/1", None, "block"),
    ("https://essex-bet.example.com/", "essex-bet.example.com", "/", None, "allow"),
    ("https://free.example.com/free/free", "free.example.com", "/free/free", None, "allow"),
    ("https://free.example.com/a?q=Casino", "free.example.com", "/a", None, "block"),
    ("casino poker without an address", "", "", None, "block"),
    ("ÄÉ://ÄB.example/Ä\n/x", "Äb.example", "/Ä\n/x", None, "allow"),
    ("a://b://c/d", "b:", "//c/d", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_first_then_terms(spark):
    rows = [(i, c[0], "h", "r") for i, c in enumerate(CASES)] + [(None, None, None, None), (0, CASES[0][0], "h", "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    out = url_filter.judge_pages(pages).collect()
    assert len(out) == len(rows)
    assert {tuple(r)[:5] for r in out if r.page_id is not None} == {(i, *c[1:]) for i, c in enumerate(CASES)}
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_long_addresses(spark):
    url = "https://a.example.com/" + "free-" * 200_000 + "win"
    row = url_filter.judge_pages(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert (row.path, row.verdict, row.soft_terms) == (url[21:], "block", ["free", "win"])


@pytest.mark.parametrize("url", ["https://cheap.pills-x.example.com/bet", "http://win/winner/wins-win", "x-link-farm-x", "spam-farm2 farm spam"])
def test_terms_stand_as_whole_words(url):
    def stands(term: str) -> bool:
        places = [i for i in range(len(url)) if url.startswith(term, i)]
        return any(not f"{url[:i]} "[i - 1 if i else -1].isalnum() and not f"{url} "[i + len(term)].isalnum() for i in places)

    assert url_filter.terms_in(url) == ([t for t in sorted(url_filter.STRICT) if stands(t)], [t for t in sorted(url_filter.SOFT) if stands(t)])


def test_other_rules_and_terms(spark):
    pages = spark.createDataFrame([(1, "http://a.b.c/x/y"), (2, "http://z/ok"), (3, "http://q/bad")], "page_id long, url string")
    out = url_filter.judge_pages(pages, {"c/x/y": "allow", "b.c/x": "block"}, strict=["BAD"], soft=[]).collect()
    assert [(r.rule, r.verdict) for r in sorted(out)] == [("b.c/x", "block"), (None, "allow"), (None, "block")]


def test_hosts_equal_those_of_a_url_parser(spark, small_dir):
    pages = url_filter.table(spark, small_dir, "pages")
    hosts = {r.page_id: (r.host, r.path) for r in url_filter.judge_pages(pages).collect()}
    for row in pages.where("url IS NOT NULL").collect():
        parts = urlsplit(row.url)
        assert hosts[row.page_id] == (parts.netloc.lower(), parts.path)
