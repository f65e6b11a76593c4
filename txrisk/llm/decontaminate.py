"""Find training documents that contain items of a benchmark.

The benchmark is the index and every passage of every document a query: that way the
index is small, whatever the corpus. Items are scored by BM25 as a share of their own
highest score, so one threshold fits short and long items. Block-max WAND finds all items
above it: it skips items, and whole blocks of them, whose best possible score is too
low. An item found this way is confirmed if the document has enough of both its
question and its answer, word by word in order.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import stored, table

WORD = re.compile(r"\w+")
BLOCK = 16
K1, B = 1.2, 0.75
SCORE, OVERLAP = 0.5, 0.6
#: Characters of the benchmark that one index holds.
MAX_CHARS = 8_000_000
MATCHES = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def runs(words: list[str], n: int) -> set[tuple[str, ...]]:
    """All runs of ``n`` words."""
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def share_found(part: list[str], words: list[str]) -> float:
    """Share of a part's runs of three words (a shorter part is one run) that ``words`` has; 1 for no part."""
    n = min(3, len(part))
    wanted = runs(part, n) if part else set()
    return len(wanted & runs(words, n)) / len(wanted) if wanted else 1.0


class WordCounts(NamedTuple):
    """What the search needs to know of a whole benchmark: its items, their mean and greatest number of words, and how many have each word."""

    items: int
    mean: float
    longest: int
    found: dict[str, int]


class BenchmarkIndex:
    """Inverted index of benchmark items given as (item_id, question, answer).

    ``counts`` describes the whole benchmark where the items are only a part of it.
    """

    def __init__(self, items: list[tuple[int, str, str]], score: float = SCORE, overlap: float = OVERLAP, counts: WordCounts | None = None) -> None:
        self.least, self.overlap = score, overlap
        words = [WORD.findall(f"{q} {a}".lower()) for _, q, a in items]
        self.items = [(i, WORD.findall(q.lower()), WORD.findall(a.lower())) for i, q, a in items]
        sizes = [len(ws) for ws in words] or [0]
        n_items, mean, longest, found = counts or WordCounts(len(items), sum(sizes) / len(sizes), max(sizes), Counter(w for ws in words for w in set(ws)))
        self.postings: dict[str, tuple[list[int], list[float], list[float], float]] = {}
        lists: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.shares: list[dict[str, float]] = []
        for n, ws in enumerate(words):
            weight = {
                w: log(1 + (n_items - found[w] + 0.5) / (found[w] + 0.5)) * c * (K1 + 1) / (c + K1 * (1 - B + B * len(ws) / mean))
                for w, c in Counter(ws).items()
            }
            total = sum(weight.values())
            self.shares.append({w: x / total for w, x in weight.items()})
            for w, x in self.shares[n].items():
                lists[w].append((n, x))
        for w, entries in lists.items():
            at, share = map(list, zip(*entries, strict=True))
            blocks = [max(share[i : i + BLOCK]) for i in range(0, len(share), BLOCK)]
            self.postings[w] = at, share, blocks, max(share)
        self.telling = self._telling(found)
        #: Passages of twice the longest item, half overlapping: every item lies whole in one of them.
        self.step = max(32, longest)

    def _telling(self, found: dict[str, int]) -> set[str]:
        """Each item's rarest words, so many that the others give less than half the threshold."""
        out: set[str] = set()
        for share in self.shares:
            rest = 1.0 + 1e-9
            for w in sorted(share, key=lambda w: (found[w], w)):
                if rest < self.least / 2:
                    break
                out.add(w)
                rest -= share[w]
        return out

    def search(self, passage: set[str]) -> list[tuple[int, float]]:
        """All items (by number) whose score reaches the threshold, with it.

        Only the lists of telling words are walked: an item that reaches the threshold
        gets at least half of it from them. Its full score counts all its words.
        """
        lists, least = [self.postings[w] for w in passage & self.telling], self.least / 2
        place = [0] * len(lists)
        live = list(range(len(lists)))
        out = []
        while live:
            live.sort(key=lambda t: lists[t][0][place[t]])
            best, pivot = 0.0, -1
            for n, t in enumerate(live):
                best += lists[t][3]
                if best >= least:
                    pivot = n
                    break
            if pivot < 0:
                break
            item = lists[live[pivot]][0][place[live[pivot]]]
            while pivot + 1 < len(live) and lists[live[pivot + 1]][0][place[live[pivot + 1]]] == item:
                pivot += 1
            bound, skip_to = 0.0, len(self.items)
            for t in live[: pivot + 1]:
                at, _, blocks, _ = lists[t]
                k = bisect_left(at, item, place[t])
                if k < len(at):
                    bound += blocks[k // BLOCK]
                    skip_to = min(skip_to, at[min((k // BLOCK + 1) * BLOCK, len(at)) - 1] + 1)
            if bound < least:
                # No item up to the nearest end of these blocks, or the next word's item, can do.
                target = max(item + 1, min([skip_to, *(lists[t][0][place[t]] for t in live[pivot + 1 : pivot + 2])]))
            else:
                score = sum([x for w, x in self.shares[item].items() if w in passage])
                if score >= self.least:
                    out.append((item, score))
                target = item + 1
            for t in live[: pivot + 1]:
                place[t] = bisect_left(lists[t][0], target, place[t])
            live = [t for t in live if place[t] < len(lists[t][0])]
        return out

    def matches(self, text: str) -> list[dict]:
        """Confirmed items of a whole text, each with its best passage's score."""
        words = WORD.findall(text.lower())
        best: dict[int, float] = {}
        for start in range(0, max(len(words) - self.step, 1), self.step):
            for item, score in self.search(set(words[start : start + 2 * self.step])):
                best[item] = max(score, best.get(item, 0.0))
        out = []
        for item, score in sorted(best.items()):
            item_id, question, answer = self.items[item]
            shares = share_found(question, words), share_found(answer, words)
            if min(shares) >= self.overlap:
                out.append({"item_id": item_id, "score": min(1.0, score), "question_overlap": shares[0], "answer_overlap": shares[1]})
        return out


def indexes(benchmark: DataFrame, max_chars: int = MAX_CHARS) -> Iterator[tuple[BenchmarkIndex, bool]]:
    """Indexes of (item_id, question, answer) rows, each of about ``max_chars`` characters, and whether more follow.

    A larger benchmark makes more indexes, one after another, so what is held and
    broadcast at once keeps its bound. Words are counted over all items, so an item's
    scores don't depend on the split. Items without words are left out, and equal rows
    count once.
    """

    @F.pandas_udf("array<string>")
    def words(question: pd.Series, answer: pd.Series) -> pd.Series:
        return (question + " " + answer).str.lower().map(WORD.findall)

    rows = benchmark.select("item_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer"))).distinct()
    rows = stored(rows.withColumn("words", words("question", "answer")).where(F.size("words") > 0), "benchmark")
    n_items, mean, longest, size = rows.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words")), F.sum(F.length("question") + F.length("answer"))).first()
    n = -(-(size or 0) // max_chars)
    found = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    found = stored(found, "benchmark-words") if n > 1 else found
    for i in range(n):
        part = rows.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(n)) == i)
        items = [tuple(r) for r in part.select("item_id", "question", "answer").collect()]
        own = found.join(part.select(F.explode("words").alias("word")), "word", "left_semi") if n > 1 else found
        if items:
            yield BenchmarkIndex(sorted(items, key=str), counts=WordCounts(n_items, mean, longest, dict(map(tuple, own.collect())))), i < n - 1


def matched_items(spark: SparkSession, index: BenchmarkIndex, text: Column) -> Column:
    """The benchmark items found in a text column; none for NULL."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(MATCHES)
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(shared.value.matches)

    return find(F.coalesce(text, F.lit("")))


def question_and_answer(items: DataFrame) -> DataFrame:
    """Benchmark rows of one ``text``: its last sentence is taken as the answer, what comes before as the question."""
    parts = F.regexp_extract("text", r"(?s)^(.*[.?!:]\s+)?(.*\S.*)$", 1), F.regexp_extract("text", r"(?s)^(.*[.?!:]\s+)?(.*\S.*)$", 2)
    return items.select("item_id", parts[0].alias("question"), parts[1].alias("answer"))


def contaminated(docs: DataFrame, benchmark: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for every item in every document.

    ``benchmark`` has item_id, question and answer. Every passage of every whole text is
    searched. Texts that are NULL or have no words match nothing; an empty benchmark
    gives no rows; repeated documents give repeated rows. ``max_chars`` bounds the part of
    the benchmark that is searched at once and changes no result.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    for index, more in indexes(benchmark, max_chars):
        found = docs.select("doc_id", F.inline(matched_items(docs.sparkSession, index, F.col("text"))))
        out = out.union(stored(found, "leaks") if more else found)
    return out


def clean_documents(docs: DataFrame, benchmark: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    for index, more in indexes(benchmark, max_chars):
        kept = docs.where(F.size(matched_items(docs.sparkSession, index, F.col("text"))) == 0)
        docs = stored(kept, "clean") if more else kept
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the table ``benchmark`` in the table ``documents``."""
    return contaminated(table(spark, folder, "documents"), question_and_answer(table(spark, folder, "benchmark")))
