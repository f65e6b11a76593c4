"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint holds the ``SIZE`` smallest distinct hashes of all runs of ``WIDTH``
characters. The fingerprint of two texts together is made from theirs alone, so
parts of a text or of a corpus can be done apart and merged. Two fingerprints tell
how alike their texts are, how much of one is in the other, and how many distinct
shingles a text has.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.corpus import hex_sha, in_id_order, mixed, parts, span_hashes, table, whole_texts

SIZE = 64
WIDTH = 8
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint(text: str) -> np.ndarray:
    """The smallest distinct shingle hashes, ascending; a shorter text is one shingle, an empty one has none."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.arange(max(len(chars) - WIDTH + 1, min(len(chars), 1)))
    hashes = mixed(span_hashes(chars, starts, np.minimum(starts + WIDTH, len(chars))))
    few = np.unique(np.partition(hashes, 4 * SIZE)[: 4 * SIZE] if len(hashes) > 4 * SIZE else hashes)
    return (few if len(few) >= SIZE else np.unique(hashes))[:SIZE]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of both texts' shingles together."""
    return np.union1d(a, b)[:SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both texts (1 for two empty texts)."""
    both = merge(a, b)
    return float(np.isin(both, a, assume_unique=True)[np.isin(both, b, assume_unique=True)].sum() / len(both)) if len(both) else 1.0


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below SIZE."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) * 2.0**64 / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second one has (1 if the first is empty)."""
    return min(1.0, likeness(a, b) * distinct_shingles(merge(a, b)) / distinct_shingles(a)) if len(a) else 1.0


def as_text(a: np.ndarray) -> str:
    """A fingerprint as Base64 text."""
    return b64encode(a.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The fingerprint that ``as_text`` wrote."""
    return np.frombuffer(b64decode(text), ">u8").astype(np.uint64)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the beginning of another text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of its edited text, and their likeness.

    The edited text takes its last half from the next document in doc_id order, the
    last document's from the first one. ``near_next`` compares with that next document.
    A NULL text is an empty one; a single document follows itself. Of rows that share a
    doc_id the one with the lesser text comes first.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in rows:
            out: list[tuple] = []
            for doc_id, text, own in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "own")), strict=True):
                mark = fingerprint(text)
                if last is not None:
                    was, old, old_mark = last
                    new = edited(old, text)
                    new_mark = fingerprint(new)
                    out.append((was, len(old), hex_sha(new), as_text(old_mark), as_text(new_mark), likeness(old_mark, new_mark), likeness(old_mark, mark)))
                last = (doc_id, text, mark)
                if not own:
                    last = None
                    break
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = zip(*out, strict=True) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    rows = in_id_order(whole_texts(docs), parts(docs.sparkSession), overlap=True)
    return rows.select("doc_id", "text", "own").mapInArrow(run, SCHEMA)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the table ``documents``."""
    return fingerprint_documents(table(spark, folder, "documents"))
