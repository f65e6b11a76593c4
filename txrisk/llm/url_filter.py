"""Allow or block web pages by their address: rules for sites first, then a weighted vocabulary.

A rule names a host and the start of a path; it holds for the host and all its
subdomains, and the longest rule that fits decides. Addresses without a rule are searched
for all terms of the vocabulary at once with an Aho-Corasick automaton. A term counts
only where no letter or digit goes on before or after it. One strict term blocks a page;
soft terms, harmless alone, block it once several different ones stand together.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import table

#: Host and path start of each rule, and its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Terms that block a page alone.
STRICT = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "viagra", "cialis", "warez", "link-farm", "spam-farm")
#: Terms that block a page together.
SOFT = ("adult", "bet", "bonus", "casino", "cheap", "crack", "free", "keygen", "loans", "nude", "pills", "poker", "replica", "sex", "slots", "spam", "torrent", "win")
#: Different soft terms that block a page.
SOFT_LIMIT = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
JUDGED = "rule string, verdict string, strict_terms array<string>, soft_terms array<string>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first :// and the query: host (A-Z in lower case) and path; empty without a ://."""

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


@cache
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds every term; a term in both lists is strict."""
    found = ahocorasick.Automaton()
    for term in {*soft, *strict} - {""}:
        found.add_word(term.lower(), (term, term in strict))
    found.make_automaton()
    return found


def terms_in(url: str, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> tuple[list[str], list[str]]:
    """The different strict and soft terms that stand in ``url`` as whole words, sorted."""
    words = automaton(strict, soft)
    hits: tuple[set[str], set[str]] = (set(), set())
    if len(words):
        text = url.lower()
        for end, (term, is_strict) in words.iter(text):
            before, after = end - len(term), end + 1
            if not (before >= 0 and text[before].isalnum()) and not (after < len(text) and text[after].isalnum()):
                hits[not is_strict].add(term)
    return sorted(hits[0]), sorted(hits[1])


def longest_rule(host: str, path: str, rules: Mapping[str, Iterable[str]]) -> str | None:
    """The longest of ``rules`` (path starts by host) that fits; of equally long ones that with the longer host."""
    best = None
    while host:
        for start in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > len(best)):
                best = host + start
        host = host.partition(".")[2]
    return best


def judge_pages(
    pages: DataFrame, rules: Mapping[str, str] = RULES, strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT, soft_limit: int = SOFT_LIMIT
) -> DataFrame:
    """``page_id``, host and path of every row, the rule that fits its url (or NULL), the verdict and the terms found.

    Terms are searched only where no rule fits. A NULL or empty url, and one without
    ://, has no host and fits no rule; a NULL one is allowed. Rows with equal urls, and
    repeated rows, all return and are judged alike. Rules and terms are lists that each
    worker holds in memory; the pages are read once, without a shuffle.
    """
    strict, soft, rules = tuple(strict), tuple(soft), dict(rules)
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        host, _, path = rule.partition("/")
        by_host.setdefault(host, []).append("/" + path)

    @F.pandas_udf(JUDGED)
    def judge(urls: pd.Series, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        rows = []
        for url, host, path in zip(urls, hosts, paths, strict=True):
            rule = longest_rule(host, path, by_host)
            hard, mild = ([], []) if rule else terms_in(url or "", strict, soft)
            blocked = rules[rule] == "block" if rule else bool(hard) or len(mild) >= soft_limit
            rows.append((rule, "block" if blocked else "allow", hard, mild))
        return pd.DataFrame(rows, columns=["rule", "verdict", "strict_terms", "soft_terms"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    return parts.select("page_id", "host", "path", judge("url", "host", "path").alias("judged")).select("page_id", "host", "path", "judged.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the table ``pages``, allowed or blocked by its address."""
    return judge_pages(table(spark, folder, "pages"))
