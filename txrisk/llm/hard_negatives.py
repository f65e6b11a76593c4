"""Mine hard negatives: for each anchor and positive, the nearest rows of other labels just below the positive.

The search is exact. Anchors are clustered by direction. In each task every cluster
sorts its candidates once, by an upper bound on the inner product with any member that
follows from the angle between candidate and cluster and from the cluster's width. All
members walk that one list and stop where the bound shows that nothing further can
enter their results. Tight clusters stop early; where directions are spread evenly the
bounds say little and members walk most of the list.

Anchors are a stated part of the rows, searched against all rows. They are taken a
bounded number at a time, so only that many are broadcast; each pass reads the rows once
and shuffles no more than each task's best few.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.corpus import stored
from txrisk.llm.vectors import matrix, products, whole_number_vectors
from txrisk.session import job_dir

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this many hundredths of its positive's score.
LEAST_SHARE = 80
#: Anchors searched at once; with 64 components they take 4 MB.
BATCH = 8192
#: Anchors in a cluster, on average.
MEMBERS = 64
#: Candidates compared at once on a walk.
STRIDE = 1024
#: Beyond all scores: nothing found yet, and no limit.
NOTHING, NO_LIMIT = -(1 << 62), 1 << 62

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows at length 1 (zeros stay), and their lengths."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    return vectors / np.maximum(lengths, 1e-9)[:, None], lengths


def cluster_directions(units: np.ndarray, members: int = MEMBERS, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: each row's cluster, and the clusters' mean directions."""
    k = ceil(len(units) / members)
    centres = units[np.linspace(0, len(units) - 1, k).astype(int)]
    for _ in range(rounds):
        cluster = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cluster, units)
        centres = np.where((sums != 0).any(1)[:, None], directions(sums)[0], centres)
    return (units @ centres.T).argmax(1), centres


class Search:
    """Finds, for each slot of each anchor, the best candidates with a score from ``floors`` to ``ceilings``.

    ``floors`` and ``ceilings`` have a row for each anchor and a column for each slot.
    With ``same_label`` candidates are the other rows of the anchor's label, else those
    of other labels. Higher scores are better; of equal ones the smaller id is.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, floors: np.ndarray, ceilings: np.ndarray, same_label: bool, keep: int) -> None:
        self.ids, self.labels, self.vectors, self.floors, self.ceilings = ids, labels, vectors, floors, ceilings
        self.same_label = same_label
        self.scores = np.full((*floors.shape, keep), NOTHING)
        self.found = np.zeros_like(self.scores)
        units, self.lengths = directions(vectors)
        cluster, self.centres = cluster_directions(units)
        self.members = [np.flatnonzero(cluster == c) for c in range(len(self.centres))]
        # The widest angle between a cluster's direction and a member; a little more, against rounding.
        cosines = [(units[m] @ c).min(initial=1) for m, c in zip(self.members, self.centres, strict=True)]
        self.widths = np.arccos(np.clip(cosines, -1, 1)) + 1e-6

    def least(self, members: np.ndarray) -> np.ndarray:
        """The score that a candidate needs to enter each slot of ``members``."""
        return np.maximum(self.floors[members], self.scores[members, :, -1])

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every anchor search these candidates."""
        units, lengths = directions(vectors)
        angles = np.arccos(np.clip(units @ self.centres.T, -1, 1))
        for c, members in enumerate(self.members):
            if len(members):
                bounds = lengths * np.cos(np.maximum(angles[:, c] - self.widths[c], 0))
                order = np.argsort(-bounds)
                self.walk(members, ids[order], labels[order], vectors[order], bounds[order])

    def walk(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> None:
        """Compare ``members`` with candidates in descending order of ``bounds`` until none can gain."""
        for start in range(0, len(ids), STRIDE):
            most = self.lengths[members] * bounds[start]
            members = members[most + 1e-6 * np.abs(most) + 1 >= self.least(members).min(1)]
            if not len(members):
                return
            part = slice(start, start + STRIDE)
            scores = products(self.vectors[members], vectors[part])
            least = self.least(members)
            wanted = (scores >= least.min(1)[:, None]) & (scores <= self.ceilings[members].max(1)[:, None])
            wanted &= (self.labels[members][:, None] == labels[part]) == self.same_label
            wanted &= self.ids[members][:, None] != ids[part]
            row, column = np.nonzero(wanted)
            score = scores[row, column]
            for slot in range(least.shape[1]):
                fits = (score >= least[row, slot]) & (score <= self.ceilings[members[row], slot])
                self.enter(members[row[fits]], slot, score[fits], ids[part][column[fits]])

    def enter(self, anchors: np.ndarray, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored candidates with the best ones so far of their anchors."""
        if not len(anchors):
            return
        touched, keep = np.unique(anchors), self.scores.shape[2]
        anchors = np.concatenate([np.repeat(touched, keep), anchors])
        scores = np.concatenate([self.scores[touched, slot].ravel(), scores])
        ids = np.concatenate([self.found[touched, slot].ravel(), ids])
        order = np.lexsort((ids, -scores, anchors))
        first = np.searchsorted(anchors[order], touched)
        best = order[first[:, None] + np.arange(keep)]
        self.scores[touched, slot], self.found[touched, slot] = scores[best], ids[best]

    def results(self) -> dict[str, np.ndarray]:
        """anchor, slot, id and score of everything found."""
        anchor, slot, rank = np.nonzero(self.scores > NOTHING)
        return {"anchor": self.ids[anchor], "slot": slot, "id": self.found[anchor, slot, rank], "score": self.scores[anchor, slot, rank]}


def search(rows: DataFrame, width: int, keep: int, **anchors: np.ndarray | bool) -> DataFrame:
    """The ``keep`` best rows for each slot of each anchor, with their rank; ``anchors`` are the arguments of ``Search``."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(keep=keep, **shared.value)
        for part in parts:
            state.see(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width))
        yield pa.RecordBatch.from_pydict(state.results())

    found = rows.select("vec_id", "label", "vector").mapInArrow(run, "anchor long, slot long, id long, score long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def mine(rows: DataFrame, anchors: list, width: int) -> DataFrame:
    """Positives, then negatives, of one batch of anchors (rows of vec_id, label and vector)."""
    ids, labels = (np.array([a[c] for a in anchors], np.int64) for c in ("vec_id", "label"))
    vectors = np.zeros((len(anchors), width), np.int64)
    for own, a in zip(vectors, anchors, strict=True):
        own[: len(a.vector)] = a.vector
    given = {"ids": ids, "labels": labels, "vectors": vectors}
    open_ended = np.full((len(ids), 1), NO_LIMIT)
    positives = stored(search(rows, width, POSITIVES, **given, floors=-open_ended, ceilings=open_ended, same_label=True), "positives")
    # Slots without a positive ask for scores that no row can have.
    floors, ceilings = np.full((len(ids), POSITIVES), NO_LIMIT), np.full((len(ids), POSITIVES), -NO_LIMIT)
    place = {a: i for i, a in enumerate(ids.tolist())}
    for p in positives.collect():
        floors[place[p.anchor], p["rank"] - 1], ceilings[place[p.anchor], p["rank"] - 1] = -(-LEAST_SHARE * p.score // 100), p.score
    negatives = search(rows, width, NEGATIVES, **given, floors=floors, ceilings=ceilings, same_label=False)
    names = positives.select("anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(names, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def hard_negatives(embeddings: DataFrame, anchor_every: int = ANCHOR_EVERY, scale: int = SCALE, batch: int = BATCH) -> DataFrame:
    """Hard negatives of the anchors, the rows whose ``vec_id`` is divisible by ``anchor_every``.

    Components are taken as floor(scale * x) and a row's score is its inner product with
    the anchor. An anchor's positives are its 5 best other rows of the same label; a
    positive's negatives are the 5 best rows of other labels that score 80 to 100% of
    it. Fewer are returned where there are fewer. Equal scores go by the smaller id.

    Rows without id, label or embedding, or with a component that is NULL, NaN or infinite,
    take no part. Rows with the same id count as one, the one least by label and
    vector. A shorter vector counts as if it ended in zeros. Further columns are ignored; an
    empty table, or one without anchors, gives an empty result.
    """
    spark = embeddings.sparkSession
    rows = whole_number_vectors(embeddings, scale).where("vec_id IS NOT NULL AND label IS NOT NULL")
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")
    rows = stored(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*"), "vectors")
    anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    n = anchors.count()
    width = rows.agg(F.greatest(F.max(F.size("vector")), F.lit(1))).first()[0]
    passes = ceil(1.1 * n / batch) if n > batch else 1
    path = job_dir(spark, "hard-negatives")
    spark.createDataFrame([], MINED).write.parquet(path)
    for i in range(passes):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).collect()
        if part:
            mine(rows, part, width).write.mode("append").parquet(path)
    return spark.read.schema(MINED).parquet(path)
