"""Cluster vectors around centroids, skipping centroids that whole blocks can't be near.

Vectors are ordered along a Hilbert curve through all their components, so neighbours
on the curve are near each other, and cut into small blocks that carry the least and
greatest value of each component. How much nearer one centroid is than another is a
linear function of the vector, so its bound over such a box is exact: a centroid that
another one beats throughout the box is no candidate for any vector of the block. The
vectors of a block are compared with its candidates only.

The blocks are written once. Each round reads them, and only the sums of each cluster
go through Spark's driver. All numbers are whole, so neither the order of work nor the
way rows are split can change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import stored, table
from txrisk.llm.vectors import matrix, products, whole_number_vectors

SCALE = 1024
WIDTH = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Vectors in a block: few enough for tight boxes, enough to compare at once.
BLOCK = 256
#: Bits of each component that the curve looks at.
CURVE_BITS = 4
#: Greatest size of a component for which every squared distance still fits a 64-bit number.
LARGEST = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """The place on a Hilbert curve of each row of ``cells`` (numbers under 2**bits), as bytes that sort like it.

    The transposed form of the curve's index by Skilling ("Programming the Hilbert
    curve", 2004): undo the excess work of each bit level, then take the Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for q in (1 << np.arange(bits - 1, 0, -1)).tolist():
        for i in range(len(x)):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(x[i] & q, q - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << np.arange(bits - 1, 0, -1)).tolist():
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    levels = (x[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    return [row.tobytes() for row in np.packbits(levels.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)]


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box whether each centroid can be the nearest one of a vector inside it."""
    k = len(centroids)
    norms = (centroids**2).sum(1)
    # |x - other|^2 - |x - own|^2 = 2x(own - other) + |other|^2 - |own|^2: greatest at a corner of the box.
    slope = (2 * (centroids[:, None] - centroids[None])).reshape(k * k, -1)
    most = products(high, np.maximum(slope, 0)) + products(low, np.minimum(slope, 0))
    most = most.reshape(-1, k, k) + norms[None, None] - norms[None, :, None]
    number = np.arange(k)
    beaten = (most < 0) | ((most == 0) & (number[None, :] < number[:, None]))
    return ~beaten.any(2)


def assign(vectors: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and its squared distance, block by block."""
    cluster, distance = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    start = 0
    for size, possible in zip(sizes.tolist(), candidates(low, high, centroids), strict=True):
        block, which = vectors[start : start + size], np.flatnonzero(possible)
        near = centroids[which]
        far = (block**2).sum(1)[:, None] - 2 * products(block, near) + (near**2).sum(1)
        best = far.argmin(1)
        cluster[start : start + size], distance[start : start + size] = which[best], far[np.arange(size), best]
        start += size
    return cluster, distance


def blocks_on_curve(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows of ``vec_id`` and ``vector`` in blocks along the curve: ids, vectors one after the other, low and high."""
    least, most = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if least is None:
        least = most = 0
    if max(-least, most) > LARGEST:
        raise OverflowError(f"squared distances between components of {least} to {most} don't fit a 64-bit number")

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            cells = (matrix(part["vector"], width) - least) * (1 << CURVE_BITS) // (most - least + 1)
            yield part.append_column("place", pa.array(hilbert_keys(cells), pa.binary()))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, len(part), BLOCK):
                block = part.slice(start, BLOCK)
                values = matrix(block["vector"], width)
                row = {"ids": [block["vec_id"].to_pylist()], "vectors": [values.ravel()], "low": [values.min(0)], "high": [values.max(0)]}
                yield pa.RecordBatch.from_pydict(row, pa.schema([(name, pa.list_(pa.int64())) for name in row]))

    placed = rows.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<long>, place binary")
    # Equal vectors may be a third of all rows: their ids spread them over several ranges.
    placed = placed.repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place")
    return placed.select("vec_id", "vector").mapInArrow(cut, "ids array<long>, vectors array<long>, low array<long>, high array<long>")


def unpack(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A batch of blocks as the arguments of ``assign``."""
    vectors = part["vectors"].flatten().to_numpy().reshape(-1, width)
    return vectors, np.diff(part["ids"].offsets.to_numpy()), matrix(part["low"], width), matrix(part["high"], width)


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each cluster with vectors: their number, their summed squared distances, and their sum."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        n, far, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for part in parts:
            vectors, *boxes = unpack(part, width)
            cluster, distance = assign(vectors, *boxes, centroids)
            n += np.bincount(cluster, minlength=k)
            for c in range(k):
                far[c] += distance[cluster == c].sum()
                sums[c] += vectors[cluster == c].sum(0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "n": n, "far": far, "sums": sums.tolist()})

    parts = blocks.mapInArrow(add, "cluster long, n long, far long, sums array<long>")
    total = parts.select("cluster", "n", "far", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n"), F.sum("far"), F.sum("col"))
    out: dict[int, tuple[int, int, list[int]]] = {}
    for cluster, _, n, far, value in sorted(total.collect()):
        if n:
            out.setdefault(cluster, (n, far, []))[2].append(value)
    return out


def cluster_vectors(embeddings: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of moving centroids to their vectors' mean.

    Components are taken as floor(scale * x). The first centroids are the ``k`` vectors
    (all, if fewer) whose ids have the smallest SHA-256 together with ``seed``; vectors
    without an id come last. Means are rounded down; a centroid without vectors stays.
    Of equally near centroids the one with the smaller number wins.

    Vectors of another length, and ones that are NULL or have a component that is NULL,
    NaN or infinite, are left out. Repeated rows count and return as often as they occur.
    An empty table gives an empty result. Components too large for 64-bit distances are an error.
    """
    rows = whole_number_vectors(embeddings, scale).where(F.size("vector") == width).select(F.col("vec_id").cast("long"), "vector")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return embeddings.sparkSession.createDataFrame([], schema)
    blocks = stored(blocks_on_curve(rows, width), "vector-blocks")
    for _ in range(rounds):
        centroids = centroids.copy()
        for cluster, (n, _, sums) in cluster_sums(blocks, centroids).items():
            centroids[cluster] = [value // n for value in sums]
    inertia = np.zeros(len(centroids), np.int64)
    for cluster, (_, far, _) in cluster_sums(blocks, centroids).items():
        inertia[cluster] = far
    hashes = np.array([sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def label(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            vectors, *boxes = unpack(part, width)
            cluster, distance = assign(vectors, *boxes, centroids)
            total = np.full(len(cluster), inertia.sum())
            columns = [part["ids"].flatten(), cluster.astype(np.int32), distance, inertia[cluster], total, hashes[cluster]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema.replace(",", "").split()[::2])

    return blocks.mapInArrow(label, schema)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings`` in eight clusters."""
    return cluster_vectors(table(spark, folder, "embeddings"))
