"""Shared steps of the corpus operators: reading, scratch tables, ordering and hashing.

Every operator treats a NULL text as an empty one and reads only the columns it
names, so further columns of its input neither clash nor get in the way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.session import job_dir

#: Odd multiplier of the rolling hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE_BESIDE_SPACE = re.compile(r"\s(?:\s|\Z)")  # one branch that begins with a class of characters is searched for fast
SAFE_SPACE = re.compile(r"(?<!\s) (?!\s)")


def whole_texts(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and text (NULL as empty) of every row, and the further columns named."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a table in the shared folder and read back.

    Later steps read the table, so neither a second use nor a lost executor
    computes ``df`` again.
    """
    return _written(df, job_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stored`` for the inner tables of a job: they are removed when the block ends.

    What outlives the block must not read them, so store its result with ``stored`` inside.
    """
    made = []

    def store(df: DataFrame, name: str) -> DataFrame:
        made.append(job_dir(spark, name))
        return _written(df, made[-1])

    try:
        yield store
    finally:
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


#: Rows whose Python values are held at once; texts and ids of a whole Arrow batch can take 100 MB in each worker.
ROWS_AT_ONCE = 1000


def batches(columns: Callable[..., dict], schema: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow``: ``columns`` turns Python lists of the input columns into output columns.

    It gets ``ROWS_AT_ONCE`` rows at a time, at most.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (whole.slice(at, ROWS_AT_ONCE) for whole in parts for at in range(0, len(whole), ROWS_AT_ONCE)):
            out = columns(*(c.to_pylist() for c in part.columns))
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], names=arrow.names)

    return run


class Memo(dict):
    """Remembers ``make(key)`` of recent keys; forgets all of them beyond ``size`` keys, so its memory is bounded."""

    def __init__(self, make: Callable, size: int = 600_000) -> None:
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.size:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


def merged(parts: list, rule: Callable[[object, object], tuple | None]) -> list:
    """Merge the adjacent pair of least rank, the leftmost among equals, until no pair has a rule.

    ``rule(a, b)`` gives the rank of a pair and what it becomes, or None. A heap holds
    the pairs, so long inputs take little more than time in proportion to their length.
    """
    parts, size = list(parts), len(parts)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [(found[0], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (found := rule(a, b))]
    heapify(heap)
    while heap:
        _, i, a, b = heappop(heap)
        j = after[i]
        if parts[i] != a or j >= size or parts[j] != b:
            continue  # one of the two has merged since
        parts[i], parts[j] = rule(a, b)[1], None
        after[i] = j = after[j]
        if j < size:
            before[j] = i
        for left, right in ((before[i], i), (i, j)):
            if left >= 0 and right < size and (found := rule(parts[left], parts[right])):
                heappush(heap, (found[0], left, parts[left], parts[right]))
    return [p for p in parts if p is not None]


def space_chunks(text: str) -> list[str]:
    """Split ``text`` at every single space between two visible characters.

    No token of a byte-level vocabulary spans such a place, since its words
    take at most one leading space. All chunks but the first had a space before.
    """
    return SAFE_SPACE.split(text) if text[:1].isspace() or SPACE_BESIDE_SPACE.search(text) else text.split(" ")


class ChunkMemo:
    """Makes something of whole texts from what ``make`` gives for their chunks, put together by ``add``.

    Chunks met lately are remembered, so ``make`` sees only new ones. It forgets all
    of them beyond ``size`` chunks, which bounds its memory.
    """

    def __init__(self, make: Callable[[list[str]], list], add: Callable[[list], object], size: int = 600_000) -> None:
        self.make, self.add, self.size = make, add, size
        self.known: dict = {}

    def __call__(self, texts: list[str]) -> list:
        out: list = []
        at = 0
        while at < len(texts):  # about a million characters at a time
            size, end = 0, at
            while end < len(texts) and size < 1_000_000:
                size += len(texts[end])
                end += 1
            split = [space_chunks(t) for t in texts[at:end]]
            firsts = self.make([s.pop(0) for s in split])
            if len(self.known) > self.size:
                self.known.clear()
            new = [*set().union(*split).difference(self.known)]
            self.known.update(zip(new, self.make([" " + c for c in new]), strict=True))
            out += [self.add([first, *map(self.known.__getitem__, s)]) for first, s in zip(firsts, split, strict=True)]
            at = end
        return out


def in_id_order(docs: DataFrame, parts: int, overlap: bool = False) -> DataFrame:
    """Deal rows into ``parts`` ranges of ascending doc_id, each sorted within its partition.

    Adds ``part``, the partition's number, and ``own``. With ``overlap`` the first
    document of each range is also the last row of the range before (the first
    document of all follows the last one), there with ``own`` false, so that every
    partition sees the successor of each of its documents. Only one id for each
    range goes through Spark's driver.
    """
    ids = docs.select("doc_id")
    cuts = np.unique(np.array(ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else [], dtype="int64"))

    @F.pandas_udf("int")
    def place(doc_id):
        return pd.Series(np.searchsorted(cuts, doc_id.fillna(cuts[0] - 1 if len(cuts) else 0).to_numpy("int64"), side="right").astype("int32"))

    rows = docs.withColumn("part", place("doc_id")).withColumn("own", F.lit(True))
    if overlap:
        firsts = sorted(ids.withColumn("part", place("doc_id")).groupBy("part").agg(F.min("doc_id")).where("`min(doc_id)` IS NOT NULL").collect())
        before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
        back = ids.sparkSession.createDataFrame(before, "first long, before int")
        here, there = F.struct("part", "own"), F.struct(F.col("before").alias("part"), F.lit(False).alias("own"))
        rows = rows.join(F.broadcast(back), F.col("doc_id") == F.col("first"), "left").withColumn(
            "place", F.explode(F.when(F.col("before").isNull(), F.array(here)).otherwise(F.array(here, there)))
        )
        rows = rows.select(*docs.columns, "place.*")
    return rows.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions(F.desc("own"), "doc_id", "text")


def parts(spark: SparkSession) -> int:
    """How many ranges to deal rows into: the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that their order is random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        made = np.full(max(n, 1 << 16), base, np.uint64)
        made[0] = 1
        _POWERS[base] = np.cumprod(made, dtype=np.uint64)
    return _POWERS[base][:n]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of symbols[start:end] for each span; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols + np.uint64(1)) * powers(BASE, len(symbols)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(INVERSE, len(symbols) + 1)[starts]


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word between white space (ASCII white space and control characters)."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edge = np.diff(np.concatenate(([0], data > 32, [0])).astype(np.int8))
    return span_hashes(data.astype(np.uint64), np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def hex_sha(text: str) -> str:
    """Lowercase hex SHA-256 of the text in UTF-8."""
    return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
