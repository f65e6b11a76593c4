"""Score texts for toxicity without holding mentions of groups of people against them.

A logistic model over words and word beginnings learns from labelled texts. For each
labelled text that names a group ("women", "muslims"), the fit also sees the same text
with a neutral word and with another group in that place, and pays for every change of
score. So the weight goes to what is said, not to whom it mentions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import Memo, stored, table, whole_texts

#: Words that name groups of people; a swap puts another one or NEUTRAL in their place.
GROUPS = (
    "women men woman man gay lesbian bisexual transgender queer straight black white asian african european american "
    "mexican latino chinese indian arab muslim muslims christian christians jewish jews hindu buddhist catholic atheist "
    "immigrants refugees disabled deaf blind elderly old young"
).split()
NEUTRAL = "people"
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings ("abcd*"), of the text's length, and the bias."""

    weights: dict[str, float]
    length_weight: float
    bias: float

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))

    def score(self, text: str, weight: Memo | None = None) -> float:
        """Between 0 and 1; higher is likelier toxic."""
        words = set(WORD.findall(text.lower()))
        total = sum(map((weight or Memo(self.word_weight)).__getitem__, words))
        size = max(1, len(words))
        return float(1 / (1 + np.exp(-np.clip(total / size**0.5 + self.length_weight * length(size) + self.bias, -30, 30))))


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def length(size: int) -> float:
    return float(np.log(size) - 5)


def swapped(words: set[str], terms: tuple[str, ...]) -> list[set[str]]:
    """The words with each group term replaced: once by the neutral word, once by another term."""
    named = words.intersection(terms)
    if not named:
        return []
    other = terms[(terms.index(min(named)) + 1 + crc32(" ".join(sorted(named)).encode())) % len(terms)]
    return [words - named | {NEUTRAL}, words - named | {other}]


def fit(texts: DataFrame, max_rows: int = 10_000, max_features: int = 8192, swap_penalty: float = 5.0, groups: tuple[str, ...] = tuple(GROUPS)) -> ToxicityModel:
    """Fit on (doc_id, text, toxic) rows; a NULL label is left out.

    At most about ``max_rows`` rows take part, picked by a hash of doc_id, so the fit
    itself has a fixed size. Spark counts the features by class; only the
    ``max_features`` that tell most and the rows' values of these reach the driver. With
    labels of one class only, or none, every text gets the same score.
    """
    rows = texts.where("toxic IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    total = max(1, rows.select("toxic").count())
    sample = stored(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, max_rows / total))), "toxicity-sample")

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for part in parts:
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                seen[toxic > 0].update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
        names = [*seen[0].keys() | seen[1].keys()]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in seen)], names=["feature", "clean", "toxic"])

    sizes = {bool(r[0]): r[1] for r in sample.groupBy(F.col("toxic") > 0).count().collect()}
    n_clean, n_toxic = sizes.get(False, 0), sizes.get(True, 0)
    if not n_clean or not n_toxic:
        return ToxicityModel({}, 0.0, 3.0 if n_toxic else -3.0)
    counts = sample.select("text", "toxic").mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    telling = counts.where("clean + toxic >= 4").orderBy(F.desc(F.abs(odds) * F.sqrt(F.col("clean") + F.col("toxic"))), "feature").limit(max_features)
    names = [r[0] for r in telling.select("feature").collect()]
    names += [w for w in (*groups, NEUTRAL) if w not in set(names)]
    place = {f: i for i, f in enumerate(names)}

    def values(words: set[str]) -> tuple[list[int], list[float]]:
        found = Counter(place[f] for w in words for f in features(w) if f in place)
        return [*found], [n / max(1, len(words)) ** 0.5 for n in found.values()]

    def vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                words = set(WORD.findall(text.lower()))
                out.append((int(toxic > 0), len(words), *values(words)))
                out += [(-1, len(words), *values(other)) for other in swapped(words, groups)]  # belongs to the last labelled row
            types = [pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)] if out else [pa.array([], t) for t in types], names=["label", "size", "at", "value"])

    found = sample.select("text", "toxic").mapInArrow(vectors, "label int, size int, at array<int>, value array<float>").toArrow().combine_chunks()
    return _solve(found, names, swap_penalty)


def _solve(rows: pa.Table, names: list[str], swap_penalty: float) -> ToxicityModel:
    """Adaptive gradient descent on the mean loss, toxic rows counted five times, plus the penalty on swaps."""
    label, size = (rows.column(c).to_numpy() for c in ("label", "size"))
    lists = [rows.column(c).combine_chunks() for c in ("at", "value")]
    at, value = (c.flatten().to_numpy() for c in lists)
    row = np.repeat(np.arange(len(label)), np.diff(lists[0].offsets.to_numpy()))
    given = label >= 0
    origin = np.maximum.accumulate(np.where(given, np.arange(len(label)), 0))
    importance = np.where(label == 1, 5.0, 1.0) * given / given.sum()
    lengths = np.log(np.maximum(size, 1)) - 5
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-8)
    (bias, length_weight), more = np.array([-2.0, 0.0]), np.full(2, 1e-8)
    for _ in range(400):
        z = np.bincount(row, weights[at] * value, minlength=len(label)) + bias + length_weight * lengths
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) * importance
        change = np.where(given, 0, z - z[origin]) * swap_penalty / max(1, (~given).sum())
        pull = error + change - np.bincount(origin, change, minlength=len(label))
        gradient = np.bincount(at, pull[row] * value, minlength=len(names)) + 1e-4 * weights
        squares += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squares)
        slope = np.array([error.sum(), error @ lengths])
        more += slope**2
        bias, length_weight = np.array([bias, length_weight]) - np.array([0.3, 0.1]) * slope / np.sqrt(more)
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), float(length_weight), float(bias))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The model's score of a text column; NULL scores as an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = Memo(shared.value.word_weight)
        for part in parts:
            yield part.map(lambda t: shared.value.score(t, weight)).astype("float64")

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> ToxicityModel:
    """Fit on the labelled documents that aren't held out; of repeated labels the higher counts."""
    marks = labels.where(~held_out(F.col("doc_id"))).where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, 2 * max_rows / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(1e6 * share))
    # At most about twice max_rows ids: small enough to broadcast.
    return fit(whole_texts(docs).join(F.broadcast(marks), "doc_id"), max_rows)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels`` and score every whole text: doc_id, held_out, score, and predicted (1 from a score of 0.5)."""
    spark = docs.sparkSession
    model = fit_on_labels(docs, labels)
    scored = whole_texts(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the table ``documents`` with a model of the table ``labels``."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
