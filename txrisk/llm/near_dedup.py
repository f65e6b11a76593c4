"""Find near-duplicate documents that agree in wording and in order.

Each text gets several sketches. A sketch takes the two runs of five words with the
least hashes, repeated runs told apart by their occurrence number, and keeps them in
text order, so it agrees for two texts as often as their content and its order do.
Texts that share a sketch are candidates: each is compared with the first text of its
bucket, which needs one comparison for each text and bucket, however large the bucket.
A bucket with texts unlike that first one is dealt anew by a further sketch and compared
again, the texts like it too, until no unlike ones are left or all sketches are used. So
a first text doesn't hide links between the others, and each unlike text also meets those
that the first is like.
Pairs that share 0.8 of their five-word runs are proposed almost always. Scattered edits
break more runs than words: of pairs with 0.8 of their words aligned 37% are proposed,
with 0.85 64% and with 0.9 90%.
Unlike texts that agree in every sketch, such as long repeats of one sentence between
different words, can't be dealt apart: each is compared with one text for each step, and
a link between two of them may be missed.
An alignment of the words within a band around the diagonal decides. Linked texts form
classes, found by passing on the least id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import batches, mixed, scratch, span_hashes, stored, table, whole_texts, word_hashes

SHINGLE_WORDS = 5
SKETCHES = 12
SIMILARITY = 0.8


def sketches(text: str) -> list[int]:
    """The order-keeping sketches of a text; none for a text without words."""
    words = word_hashes(text.lower())
    if not len(words):
        return []
    starts = np.arange(max(len(words) - SHINGLE_WORDS + 1, 1))
    runs = span_hashes(words, starts, np.minimum(starts + SHINGLE_WORDS, len(words)))
    order = np.argsort(runs, kind="stable")
    fresh = np.concatenate(([True], np.diff(runs[order]) != 0))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = starts - np.maximum.accumulate(np.where(fresh, starts, 0))
    runs = mixed(runs + occurrence * np.uint64(0xD6E8FEB86659FD93))
    first, second = np.zeros(SKETCHES, int), np.zeros(SKETCHES, int)
    for i in range(SKETCHES):
        rank = mixed(runs ^ np.uint64(i + 1))
        first[i] = rank.argmin()
        rank[first[i]] = ~np.uint64(0)
        second[i] = rank.argmin()
    kept = mixed(runs[np.minimum(first, second)]) + runs[np.maximum(first, second)] + np.arange(SKETCHES, dtype=np.uint64)
    return mixed(kept).view(np.int64).tolist()


def aligned_share(a: list[str], b: list[str], least: float = SIMILARITY) -> float:
    """Words in the best alignment of two texts, as a share of the longer one.

    Only places at most (1 - least) of the longer text apart may match, the band in
    which every alignment that reaches ``least`` lies. One bit for each word of ``a``
    carries a whole row of the alignment table.
    """
    longer = max(len(a), len(b))
    if a == b:
        return 1.0
    if min(len(a), len(b)) < least * longer:
        return 0.0
    width = int((1 - least) * longer) + 1
    where: dict[str, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, band = full, (1 << 2 * width + 1) - 1
    for j, word in enumerate(b):
        if word in where:
            match = row & where[word] & (band << j >> width)
            row = (row + match | row - match) & full
    return (len(a) - row.bit_count()) / longer


def links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts align well enough."""

    def align(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            both = zip(part.column("text_a"), part.column("text_b"), strict=True)
            good = [aligned_share(x.as_py().lower().split(), y.as_py().lower().split(), similarity) >= similarity for x, y in both]
            yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    sides = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(align, "a long, b long")


def all_links(sketched: DataFrame, docs: DataFrame, similarity: float, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links (a, b) between the texts of ``sketched`` (id, sketches) that share a bucket; ``store`` keeps the steps' tables."""
    members = sketched.select(F.col("id").alias("a"), F.posexplode("sketches").alias("at", "bucket"), F.lit(None).cast("long").alias("near"))
    found = texts = None
    for step in range(1, SKETCHES + 1):
        firsts = members.groupBy("bucket").agg(F.min("a").alias("b"), F.max("a").alias("last"), F.min_by("near", "a").alias("b_near")).where("b < last").drop("last")
        met = store(members.join(firsts, "bucket").where("a != b"), "met")
        # Texts linked with the same one before are in one class already.
        known = F.coalesce(F.col("near") == F.col("b_near"), F.lit(False))
        pairs = store(met.where(~known).select("a", "b").distinct(), "pairs")
        if texts is not None and pairs.isEmpty():
            break
        # Stored, so that their size is known: few ids are broadcast to the texts, and only texts that are compared are shuffled.
        ids = store(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "ids")
        compared = (whole_texts(docs) if texts is None else texts).join(ids, "doc_id", "left_semi")
        if texts is None:
            compared = texts = store(compared, "compared")
        linked = store(links(pairs, compared, similarity), "linked")
        found = linked if found is None else found.union(linked)
        judged = met.join(linked.withColumn("linked", F.lit(True)), ["a", "b"], "left")
        judged = store(judged.select("a", "at", "bucket", F.when(F.col("linked"), F.coalesce("b_near", "b")).otherwise(F.col("near")).alias("near"), (known | F.col("linked").isNotNull()).alias("like")), "judged")
        mixed_buckets = judged.where(~F.col("like")).select("bucket").distinct()
        further = F.get("sketches", (F.col("at") + step) % SKETCHES)
        again = judged.join(mixed_buckets, "bucket", "left_semi").join(sketched, F.col("a") == F.col("id"))
        members = store(again.select("a", "at", F.xxhash64("bucket", further).alias("bucket"), "near"), "again")
    return found


def components(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """(node, label) of every node of the links (a, b): the least id that it is linked with, directly or not.

    Each step takes the least label around and then the label's own label, so long
    chains need few steps. Labels only fall; the work ends when their sum stays.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")), "links")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    total = None
    while (now := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        around = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(around, "node").select("node", F.least("label", "near").alias("label"))
        roots = labels.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = store(lower.join(roots, "label").select("node", F.least("label", "root").alias("label")), "labels")
    return labels


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each row of ``docs``: doc_id, class_id (the least doc_id of its class) and copies, the class's rows.

    Equal texts are always in one class and are compared once. Texts without words, NULL
    among them, are copies only of texts equal to them. Rows that share a doc_id count
    as one document; a row without one joins the class of its text if another row has
    that text, else its class_id is NULL.
    """

    def columns(doc_id: list, text: list) -> dict:
        keys = [blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in text]
        return {"doc_id": doc_id, "text_key": keys, "sketches": [sketches(t) for t in text]}

    schema = "doc_id long, text_key binary, sketches array<long>"
    with scratch(docs.sparkSession) as store:
        rows = store(whole_texts(docs).mapInArrow(batches(columns, schema), schema), "sketches")
        distinct = store(rows.groupBy("text_key").agg(F.min("doc_id").alias("id"), F.min("sketches").alias("sketches")), "distinct")
        labels = components(all_links(distinct.where("id IS NOT NULL").select("id", "sketches"), docs, similarity, store), store)
        classes = distinct.join(labels, F.col("id") == F.col("node"), "left").select("text_key", F.coalesce("label", "id").alias("class_id"))
        found = stored(rows.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "class_id"), "classes")
    return found.join(found.groupBy("class_id").agg(F.count("*").alias("copies")), "class_id", "left").select("doc_id", "class_id", "copies")


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, the one with the least doc_id; rows in no class stay."""
    classes = near_duplicates(docs, similarity)
    gone = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicates in the table ``documents``."""
    return near_duplicates(table(spark, folder, "documents"))
