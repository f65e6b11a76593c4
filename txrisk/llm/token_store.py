"""Token ids of a corpus as ORC files in document order.

ORC keeps the ids of a column together and packs runs of integers in few bits. A
stripe can be read alone, so many tasks share one file; minima, maxima and Bloom
filters of doc_id for every group of rows let a reader of few documents skip the
rest. The files are sorted by doc_id, which makes those ranges narrow.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.llm.corpus import ChunkMemo, Memo, in_id_order, parts, table, whole_texts
from txrisk.llm.token_counts import CUTS, SHOWN
from txrisk.session import job_dir

LAYOUT = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(32 << 20),
}


SCHEMA = "doc_id long, part int, n_tokens int, ids array<int>"
#: How a tokenizer file says that ``CUTS`` cut its texts.
USUAL_CUTS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
#: Characters whose kind (letter, number, space or other) is the same in every Unicode version.
LATIN = re.compile("[\0-\u024f]*")


class TextEncoder:
    """Ids of whole texts by the tokenizers library, for one tokenizer file's content (JSON, byte-level BPE).

    Most of the library's time goes into cutting texts, not into merging. Where a file cuts
    as usual, Latin text is cut here and the library's model merges each new word once.
    """

    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.library = Tokenizer.from_buffer(content)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        file = json.loads(content)
        usual = not file.get("normalizer") and USUAL_CUTS.items() <= (file.get("pre_tokenizer") or {}).items()
        self.plain = ChunkMemo(self._word_ids if usual else self._ids, b"".join)
        self.model, self.words = self.library.model, Memo(self._merged, 300_000)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(max(file["model"]["vocab"].values()) + 1)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(SHOWN)
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(shown)])

    def _word_ids(self, texts: list[str]) -> list[bytes]:
        known = self.words.__getitem__
        return [b"".join(map(known, CUTS.findall(t))) if LATIN.fullmatch(t) else self._ids([t])[0] for t in texts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; texts with special strings aren't cut into chunks."""
        whole = [any(s in t for s in self.special) for t in texts]
        special = iter(self._ids([t for t, w in zip(texts, whole, strict=True) if w]))
        plain = iter(self.plain([t for t, w in zip(texts, whole, strict=True) if not w]))
        return [next(special if w else plain) for w in whole]


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(content: bytes) -> TextEncoder:
    """The worker's encoder for a file's content, built once."""
    if hash(content) not in _ENCODERS:
        _ENCODERS[hash(content)] = TextEncoder(content)
    return _ENCODERS[hash(content)]


def write_token_ids(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id``, and write (doc_id, part, n_tokens, ids) to the new folder ``path``.

    Rows lie in ascending doc_id order over the files; ``part`` numbers the file.
    ``n_tokens`` lets a reader place documents without unpacking their ids.
    A NULL text is an empty one and has the end id only. Rows without doc_id come first.
    """
    with open(tokenizer_path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch in rows:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [b + end for b in encoder(content.value).encode(part.column("text").to_pylist())]
                sizes = np.array([len(b) // 4 for b in ids], np.int32)
                offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int32))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("part"), pa.array(sizes), lists], names=["doc_id", "part", "n_tokens", "ids"])

    rows = in_id_order(whole_texts(docs), parts(docs.sparkSession)).select("doc_id", "part", "text")
    rows.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).orc(path)


def read_token_ids(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The stored rows; with ``doc_ids`` only those documents, reading only row groups that may hold them."""
    rows = spark.read.schema(SCHEMA).orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin([*doc_ids]))


def token_index(stored: DataFrame) -> DataFrame:
    """Where each document's ids start in the corpus, their number and their CRC-32, from the stored rows.

    Only counts are shuffled, and a file's rows never meet those of another one: a
    running sum within each file, plus the total of the files before it.
    """

    def sums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            crc = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(np.diff(ends), pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "part", "n_tokens", "ids_crc32"],
            )

    rows = stored.select("doc_id", "part", "ids").mapInArrow(sums, "doc_id long, part int, n_tokens long, ids_crc32 long")
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file: small enough to broadcast.
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of the table ``documents`` (byte_bpe_50k of TOKENIZER_DIR) and index the files."""
    path = job_dir(spark, "token-ids")
    write_token_ids(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_index(read_token_ids(spark, path))
