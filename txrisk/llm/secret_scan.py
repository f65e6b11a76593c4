"""Find secrets in documents and tell live-looking ones from copied examples.

A credential that many owners publish, or that stands all over one owner's repositories,
is an example from some manual; one that a single owner has in a few places is likelier
to be live. So every candidate value is counted over the whole corpus by the distinct
repositories and owners that have it. A text copied elsewhere takes its secrets along, which
says nothing about them: for tokens each distinct text counts for one owner.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.corpus import stored, table

#: Kinds of spans in their order; the last is found by its look and its owners alone.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: A value of more owners than this is a copied example.
LIVE_OWNERS = 1
#: So is one of more repositories than this; an owner's own key may stand in several of them.
LIVE_REPOS = 10

FOUND = "row long, doc_id long, text_key binary, n_assign long, n_access long, n_hex long, base_sha256 string, spans array<struct<start:int,kind:int,end:int>>, values array<struct<value:binary,start:int,kind:int,end:int>>, repo string, owner string"


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of assignments, access keys and long hexadecimal runs, in order."""
    spans = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        spans += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text)]
    return sorted(spans)


def looks_random(value: str) -> bool:
    """Small and capital letters and digits, with few repeats."""
    return any(map(str.isdigit, value)) and value.lower() != value != value.upper() and len(set(value)) >= 0.5 * min(len(value), 32)


def more_spans(text: str, taken: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Random-looking runs outside the spans already found, which are in order of their starts."""
    out, at, end = [], 0, 0
    for m in TOKEN.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            end, at = max(end, taken[at][2]), at + 1
        if end <= m.start() and looks_random(m[0]):
            out.append((m.start(), 3, m.end(), m[0]))
    return out


def scan_secrets(docs: DataFrame, repo: str = "doc_id", owner: str = "source", live_owners: int = LIVE_OWNERS, live_repos: int = LIVE_REPOS) -> DataFrame:
    """Secrets of every document, one row for each row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans found by pattern, and
    ``base_sha256`` hashes them as kind:start:end joined by commas. ``spans`` lists these and
    also random-looking tokens that are live: at most ``live_owners`` owners and
    ``live_repos`` repositories have the value, where equal texts count once. ``n_live`` and
    ``n_copied`` count the document's values that are live and that aren't; for those found by
    pattern, which are listed either way, every owner of a copy counts. ``repo`` and
    ``owner`` name the columns that tell repositories and owners; all NULLs count as one.
    A NULL text is an empty one.
    """

    schema = to_arrow_schema(StructType.fromDDL(FOUND))

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for part in parts:
            out = []
            for doc_id, text, own_repo, own in zip(*(c.to_pylist() for c in part.columns), strict=True):
                base = base_spans(text)
                named = [f"{KINDS[k]}:{i}:{j}" for i, k, j, _ in base]
                values = [{"value": blake2b(v.encode(), digest_size=16).digest(), "start": i, "kind": k, "end": j} for i, k, j, v in base + more_spans(text, base)]
                kinds = [k for _, k, _, _ in base]
                spans = [{"start": i, "kind": k, "end": j} for i, k, j, _ in base]
                text_key = blake2b(text.encode(), digest_size=16).digest() if values else None
                out.append((row, doc_id, text_key, *map(kinds.count, range(3)), sha256(",".join(named).encode()).hexdigest(), spans, values, own_repo, own))
                row += 1
            columns = zip(*out, strict=True) if out else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], names=schema.names)

    who = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((repo, "repo"), (owner, "owner"))]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *who)
    found = stored(texts.mapInArrow(scan, FOUND), "secrets")
    uses = found.where(F.size("values") > 0).select("row", "text_key", "repo", "owner", F.inline("values"))
    owners = uses.groupBy("value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repo").alias("repos"))
    texts_with = uses.groupBy("value", "text_key").agg(F.min("owner").alias("owner"), F.min("repo").alias("repo"))
    own_texts = texts_with.groupBy("value").agg(F.countDistinct("owner").alias("text_owners"), F.countDistinct("repo").alias("text_repos"))
    counted = F.when(F.col("kind") == 3, F.col("text_owners")).otherwise(F.col("owners"))
    live = (counted <= live_owners) & (F.col("text_repos") <= live_repos)
    judged = uses.join(owners.join(own_texts, "value"), "value").groupBy("row").agg(
        F.count_if(live).alias("n_live"),
        F.count_if(~live).alias("n_copied"),
        F.max("repos").alias("most_repos"),
        F.collect_list(F.when(live & (F.col("kind") == 3), F.struct("start", "kind", "end"))).alias("more"),
    )
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"]))
    return found.join(judged, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(text, ",").alias("spans"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied", "most_repos"))
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the table ``documents``; each document is a repository, its source the owner."""
    return scan_secrets(table(spark, folder, "documents"))
